"""Find personal data in texts, disguised or not, and return where it stands in the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.session import ship_package
from geoferry.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so the look-behind changes no result.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo"))
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}
SPELLED = rf"(?<![^\W\d_])(?:{'|'.join(DIGITS)})(?![^\W\d_])"
# Signs in brackets count anywhere, as does a plain " dot "; a plain " at " only before a name with a disguised
# dot: "name at host dot com" but not "look at host.com".
BRACKETED = re.compile(r"\s?[(\[{<]\s?(at|dot)\s?[)\]}>]\s?", re.I)
DOT = re.compile(" dot ", re.I)
ANY_DOT = r"(?: dot |\s?[(\[{<]\s?dot\s?[)\]}>]\s?)"
AT = re.compile(rf" at (?=[\w.-]+{ANY_DOT}[\w-])", re.I)
# Four or more digits, as the shortest address has, of which some are spelled, perhaps after a plus.
NUMBER = re.compile(rf"(?:\bplus[ -]+|\+)?(?:[0-9]|{SPELLED})(?:(?:[ ().-]{{0,3}}|{ANY_DOT})(?:[0-9]|{SPELLED})){{3,}}", re.I)
NUMBER_PART = re.compile(rf"plus[ -]+|{SPELLED}", re.I)


class Lookalikes(dict):
    """Maps a code point to the ASCII character that it imitates, if any, else to itself."""

    def __missing__(self, code: int) -> int:
        plain = LOOKALIKES.get(chr(code)) or unicodedata.normalize("NFKC", chr(code))
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


PLAIN = Lookalikes()


def luhn(digits: str) -> bool:
    twice = str.maketrans("0123456789", "0246813579")
    even, odd = digits[-2::-2].translate(twice), digits[-1::-2]
    return (sum(map(int, even)) + sum(map(int, odd))) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Kind (as an index), start and end of each identifier, leftmost first within its kind."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1
        if start < at and (match := DOMAIN.match(text, at)):
            found.append((0, start, match.end()))
            free = match.end()
        at = text.find("@", free)
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def replacements(text: str) -> list[tuple[int, int, str]]:
    """Disguised signs and digits: start, end and what they stand for, in order, without overlaps."""
    found = [(*m.span(), "@" if m[1].lower() == "at" else ".") for m in BRACKETED.finditer(text)]
    found += [(*m.span(), ".") for m in DOT.finditer(text)]
    if found:
        found += [(*m.span(), "@") for m in AT.finditer(text)]
    for m in NUMBER.finditer(text):
        found += [(*d.span(), DIGITS.get(d[0].lower(), "+")) for d in NUMBER_PART.finditer(text, *m.span())]
    kept: list[tuple[int, int, str]] = []
    for one in sorted(found):
        if not kept or one[0] >= kept[-1][1]:
            kept.append(one)
    return kept


def disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only once look-alikes, spelled digits and worded signs are
    undone, as spans of the source. Those that touch a plain one are left out."""
    clear = text if text.isascii() else text.translate(PLAIN)
    swaps = replacements(clear)
    if clear == text and not swaps:
        return []
    parts, new_starts, old_starts, at, length = [], [0], [0], 0, 0
    for start, end, sign in swaps:
        parts += [clear[at:start], sign]
        length += start - at
        new_starts += [length, length + 1]
        old_starts += [start, end]
        length, at = length + 1, end
    clear = "".join([*parts, clear[at:]])

    def source(place: int) -> int:
        k = bisect_right(new_starts, place) - 1
        return old_starts[k] + place - new_starts[k]

    def source_end(place: int) -> int:
        k = bisect_right(new_starts, place - 1) - 1  # the end of what the last character stands for
        return old_starts[k + 1] if k % 2 else old_starts[k] + place - new_starts[k]

    found = [(kind, source(start), source_end(end)) for kind, start, end in identifiers(clear)]
    return [x for x in found if not any(x[1] < p[2] and p[1] < x[2] for p in plain)]


def personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """``docs`` with ``spans``: every identifier's ``kind, start, end`` (code points) and whether it is ``plain``.

    Plain ones match their pattern as written; the others only after disguises
    are undone. Spans are in the order of ``KINDS``, then of their starts. A
    null text has none. With ``redact``, ``text`` has ``<kind>`` in place of
    each span; overlapping spans are replaced as one. A column named ``spans``
    is replaced, others are kept.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("spans")
    names = docs.columns
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], []
            for text in batch["text"]:
                text = text.as_py()
                plain = identifiers(text or "")
                every = sorted([(*x, True) for x in plain] + [(*x, False) for x in disguised(text or "", plain)])
                spans.append([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in every])
                if redact and every:
                    parts, at = [], 0
                    for kind, start, end, _ in sorted(every, key=lambda x: (x[1], -x[2])):
                        if start >= at:
                            parts += [text[at:start], f"<{KINDS[kind]}>"]
                        at = max(at, end)
                    text = "".join([*parts, text[at:]])
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if redact and c == "text" else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, span_type)], [*names, "spans"])

    schema = docs.select("*", F.lit(None).cast("array<struct<kind:string,start:int,end:int,plain:boolean>>").alias("spans")).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(scan, schema)


def document_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """How much personal data each document has, with digests of where it stands."""
    found = personal_data(load_table(spark, tables, "documents").select("doc_id", "text"))

    def plain(kind: str):
        return F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")

    def places(plain_only: bool):
        spans = F.filter("spans", lambda s: s["plain"]) if plain_only else F.col("spans")
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(plain(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(places(True), 256).alias("base_sha256"), places(False).alias("spans"))
