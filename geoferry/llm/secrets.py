"""Find secrets in texts: by their own look, and by the names that they are assigned to."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.session import ship_package
from geoferry.sources.tables import load_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
# Runs of these characters have one possible start and end, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# A name, a sign of assignment, and a quoted literal or a bare value, as in most programming languages, JSON, YAML, INI and shell
# files. No part can match in two ways, so the search takes one pass.
PAIR = re.compile(r"""
    (?<![\w$.-]) (?P<name>[A-Za-z_$][\w$.-]*+) ["'\]]{0,2}+ [ \t]{0,8}+ (?: :=|=>|=(?!=)|:(?!:) ) [ \t]{0,8}+
    (?: "(?P<double>(?:[^"\\\n]|\\.){1,4096}+)" | '(?P<single>(?:[^'\\\n]|\\.){1,4096}+)' | (?P<bare>\$?\{?[\w+/.=~@%-]++)\}? )""", re.X)
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# How surely a word in a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9, "token": 0.9,
             "apikey": 1.0, "pass": 0.8, "pin": 0.5, "auth": 0.6, "bearer": 0.9, "salt": 0.6, "signature": 0.5}
# A key is secret by the word before it: "sort key" is not.
KEY_OWNERS = {"api", "access", "private", "secret", "encryption", "signing", "auth", "client", "master", "account", "ssh", "service", "license"}
# Values that stand in for a secret in examples and templates.
STAND_INS = re.compile(r"(?i)^(?:change_?me|example|dummy|placeholder|todo|none|null|true|false|undefined|redacted|your[_-].*|<.*>|(.)\1*)$")
# A pair counts as a secret from this product of its name's and its literal's scores.
LEAST_SCORE = 0.5


def name_score(name: str) -> float:
    """How surely a variable, key or option of this name holds a secret (0 to 1)."""
    words = [w.lower() for w in WORD.findall(name)]
    owned = any(b in ("key", "keys") and a in KEY_OWNERS for a, b in zip(words, words[1:]))
    return max([SENSITIVE.get(w, 0.0) for w in words] + [0.9 * owned])


def literal_score(value: str, quoted: bool) -> float:
    """How much a literal looks like a secret (0 to 1): its length times the bits in each of its characters, 20 being enough.

    Unquoted words of letters alone are most likely prose or types.
    """
    if len(value) < 6 or STAND_INS.match(value) or not quoted and value.isalpha():
        return 0.0
    bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, bits / 20)


def assigned_secrets(text: str) -> list[tuple[int, int, float]]:
    """Start, end and score of every assignment whose literal reaches a sensitive name.

    A value that is the name of an earlier or later assignment stands for what that one holds, over any number of
    steps; the span is then that of the literal's own assignment. If a name is assigned again, the last literal counts.
    """
    pairs, holds = [], {}
    for m in PAIR.finditer(text):
        value = m[m.lastgroup]
        name = m["name"].strip("-.$")
        pairs.append((name, value, m.lastgroup != "bare", m.span()))
        holds[name] = len(pairs) - 1
    found: dict[tuple[int, int], float] = {}
    for name, value, quoted, span in pairs:
        score = name_score(name)
        if score < LEAST_SCORE:
            continue
        seen: set[str] = set()
        while (source := value.strip("${}")) in holds and source not in seen and (not quoted or value.startswith("$")):
            seen.add(source)
            _, value, quoted, span = pairs[holds[source]]
        if (score := score * literal_score(value, quoted)) >= LEAST_SCORE:
            found[span] = max(score, found.get(span, 0.0))
    return [(*span, score) for span, score in found.items()]


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as an index) and end of the secrets that match a fixed pattern, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: every secret's ``kind, start, end`` (code points), ``score``, and whether it is ``plain``.

    Plain ones match a fixed pattern and score 1. The others are of kind ``assign``: a name and the literal that it
    holds, found by reading the text as source code or configuration. Those that touch a plain one are left
    out. Secrets are in order of their starts. A null text has none. A column named ``secrets`` is replaced, others are kept.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("secrets")
    names = docs.columns
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("plain", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = []
            for text in batch["text"]:
                text = text.as_py() or ""
                plain = plain_secrets(text)
                more = [(a, 0, b, score) for a, b, score in assigned_secrets(text) if not any(a < p[2] and p[0] < b for p in plain)]
                spans = sorted([(*p, 1.0, True) for p in plain] + [(*m, False) for m in more])
                every.append([{"kind": KINDS[k], "start": a, "end": b, "score": score, "plain": is_plain} for a, k, b, score, is_plain in spans])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(every, kind)], [*names, "secrets"])

    schema = docs.select("*", F.lit(None).cast("array<struct<kind:string,start:int,end:int,score:double,plain:boolean>>").alias("secrets")).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets each document has, with digests of where they stand."""
    found = secrets(load_table(spark, tables, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["plain"])

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS),
                        F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
