"""Secrets, phrases and spelling variants on small invented rows, against brute force. All texts and secrets are made up."""

import random
import re
import zlib
from collections import Counter

import pytest

from geoferry.llm import phrases, secrets, spelling


def test_plain_secrets_equal_the_patterns(spark):
    patterns = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, lambda m: len(m[2]) >= 6),
                "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24)}
    chance = random.Random(1)
    bits = ["password", "API_KEY", "apikey", "token", "ſecret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH", "0123456789", "abcdef", "é", "\n", "x", "=token:", "ZZZZ9999"]
    rows = [(i, "".join(chance.choices(bits, k=chance.randrange(60)))) for i in range(3000)] + [(-1, None), (-2, "")]
    got = secrets.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in got:
        want = [(m.start(), k, m.end()) for k, (p, flags, keep) in enumerate(patterns.values()) for m in re.finditer(p, row["text"] or "", flags) if keep(m)]
        plain = [(s["start"], list(patterns).index(s["kind"]), s["end"]) for s in row["secrets"] if s["plain"]]
        assert plain == sorted(want), row["text"]
    assert len(got) == len(rows)


@pytest.mark.parametrize("text, found", [
    ('dbPwd = "h7!kQ2-zz9"', ['dbPwd = "h7!kQ2-zz9"']),
    ("MASTER_KEY=Zx81kkPq07", ["MASTER_KEY=Zx81kkPq07"]),
    ('{"clientKey": "Zx81-kkPq07", "sortKey": "Zx81-kkPq07"}', ['clientKey": "Zx81-kkPq07"']),
    ("seed = 'q8!vTr55#a'\nuser_pwd = seed\n", ["seed = 'q8!vTr55#a'"]),
    ("A=Zx81kkPq07\nB=$A\nDB_PASS=${B}\n", ["A=Zx81kkPq07"]),
    ("pwd = other\nother = pwd", []), ("auth_pass: changeme", []), ("pwd: everyone knows it", []), ('title = "h7!kQ2-zz9"', []),
    ("x" * 200_000 + "=", []), ("a= " * 50_000, [])])
def test_literals_of_sensitive_names(text, found):
    assert [text[a:b] for a, b, _ in secrets.assigned_secrets(text)] == found


def brute_phrases(rows, least, best):
    counts, totals = {}, Counter()
    for text, lang in rows:
        counted = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counted.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, counted in counts.items():
        candidates = {p: a for p, a in counted.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i:i + k]] = max(covered[p[i:i + k]], a)
        scored = []
        for p, a in candidates.items():
            score, _, left, right = min((2_000_000 * a // (counted[p[:k]] + counted[p[k:]]), k, counted[p[:k]], counted[p[k:]]) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    chance = random.Random(2)
    words = ["Alpha", "beta", "gaMma", "Été", "delta", "eps", "zeta", "eta x", "ÉTÉ"]
    stock = ["strong tea leaf", "New York City hall", "beta beta beta"]
    texts = []
    for _ in range(500):
        parts = [chance.choice(words + stock) + chance.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(chance.randrange(60))]
        texts.append(("".join(parts), chance.choice(["en", "fr", None, "und"])))
    rows = texts + texts[:40] * 3 + [(None, "en"), ("", None), (" ,, \n", "xx"), ("one two " * 20_000, "long")]
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), least=8, best=60).collect()
    assert sorted(tuple(r) for r in got) == brute_phrases(rows, 8, 60)


def test_phrase_scores_beyond_64_bits(spark):
    rows = spark.sql("select cast(8e18 as long) as a, cast(8e18 as long) as l, cast(8e18 as long) as r")
    assert rows.selectExpr(phrases.SCORE).first()[0] == 1_000_000


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("block", [2048, 7])
def test_near_words_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    chance = random.Random(3)
    words = {"".join(chance.choices("abé", k=chance.choice([6, 6, 7, 8, 13, 20]))) for _ in range(500)} | {"a" * 3000, "a" * 2999, "aaaaaa", "aaaaaaa"}
    words |= {w[:i] + chance.choice("abc") + w[i + chance.randrange(2):] for w in list(words)[:200] for i in [chance.randrange(len(w))] if len(w) > 6}
    table = {w: chance.choice([5, 6, 30, 31, 200, 1000]) for w in words}
    got = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(list(table.items()), "word string, n long")).collect()}
    forms = {}
    for w, n in table.items():
        beside = [o for o in table if near(w, o)]
        best = min(beside, key=lambda o: (-table[o], o), default=None)
        forms[w] = best if best and table[best] >= 5 * n else None
        assert (got[w]["n_near"], got[w]["form"], got[w]["form_n"]) == (len(beside), forms[w], table.get(forms[w])), w
    for w in table:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w]["root"] == root
    assert len(got) == len(table)


def test_word_counts_with_slips(spark):
    chance = random.Random(4)
    rows = [(i, " ".join("".join(chance.choices("aBÀ÷éz", k=chance.randrange(4, 9))) for _ in range(200))) for i in range(60)] + [(7, "Zebras, ZEBRAS-zebras")] * 2 + [(99, None)]
    want = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{key}:{run}".encode())
            if check % 199 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            if len(run) >= 6:
                want[run] += 1
    got = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["word"]: r["n"] for r in got} == want and len(got) == len(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, phrase int, word int, secrets int")
    assert secrets.secrets(docs).count() == phrases.collocations(docs).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(docs)).count() == 0
