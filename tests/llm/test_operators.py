"""Text operators on small invented rows, against brute force or exact round trips. All texts and identifiers are made up."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoferry.llm import (dialogues, fingerprints, language, mixing, near_duplicates, nearest, packing, personal_data,
                          repeated_passages, scoring)

SCHEMA = "doc_id long, text string, lang string, source string, target string"
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo") for c in ("n", "st", "l", "")]


def prose(seed: int, size: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, a shared passage, nulls in every column, empty, blank and very long texts, a repeated row."""
    base, passage = prose(1, 200), prose(2, 60)
    rows = [(1, base, "xx", "a", "t"), (2, base, "xx", "a", None), (3, base + " end", None, "b", "t"), (4, None, "xx", None, "t"),
            (5, "", "yy", "b", "t"), (6, " \n ", "yy", "a", "t"), (7, prose(3, 90) + " " + passage + " " + prose(4, 80), "xx", "a", "t"),
            (8, prose(5, 70) + " " + passage + " " + prose(6, 90), "xx", "c", "t"), (9, prose(7, 30_000), "xx", "a", "t"),
            (10, "één öß " * 40, "yy", "c", "t"), (10, "één öß " * 40, "yy", "c", "t"), (None, "word", "yy", "a", "t")]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_all_pairs(spark):
    chance, rows = random.Random(9), []
    for i in range(300):
        words = prose(i // 60, 120).split()
        for _ in range(chance.randrange(25)):
            words[chance.randrange(len(words))] = chance.choice(WORDS)
        rows.append((i, " ".join(words)))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert [got[i]["component_id"] for i in range(len(rows))] == root
    assert [got[i]["n_shingles"] for i in range(len(rows))] == [len(s) for s in sets]


def test_near_duplicates_on_odd_rows(docs):
    got = [(r["doc_id"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (10, 10), (10, 10), (None, None)], key=str)


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 3 else "s0", i % 50 + 1) for i in range(4000)] + [(None, None, 7), (5, "s1", 0)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(got) == len(rows) and got["copies"].between(0, 3).all()
    sums = got.assign(taken=got["copies"] * got["size"]).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(sums["taken"] - sums["target"]) <= 10).all() and (sums["target"] <= 3 * sums["source_size"]).all()


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, keep_ids=True)
    got = packing.pack(pieces).toPandas().sort_values(["sequence_id", "offset"])
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    for row in docs.where("doc_id <> 10").collect():
        ids = np.array(whole.encode(row["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        mine = got[got["doc_id"] == row["doc_id"]].sort_values("piece")
        assert b"".join(mine["ids"]) == ids.tobytes() and list(map(zlib.crc32, mine["ids"])) == list(mine["ids_crc32"])
    for _, sequence in got.groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 2048


def test_language_of_held_out_texts(spark):
    rows = [(i, " ".join(random.Random(i).choices(["the", "thing", "owl"] if i % 2 else ["des", "être", "où"], k=20)), "en" if i % 2 else "fr") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(100, None, None), (101, "12 34!", None)], table.schema)
    got = {r["doc_id"]: r for r in language.predict(table.where("doc_id >= 40").union(odd), language.fit(table.where("doc_id < 40"))).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] for i in range(40, 60))
    assert {got[100]["lang_pred"], got[101]["lang_pred"]} == {"und"}


def test_texts_without_any_label_stay_in_the_corpus(spark):
    rows = [(1, "some words", None, "a", 10), (2, "12 34", None, "a", 5), (3, None, "xx", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == rows[:1]


def test_disguised_identifiers_map_back_to_the_source(spark):
    texts = ["mail jo.doe@host.example now", "mail jo (at) host (dot) example now", "call +1 five five five one two three four five six",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "at 10.0.0.1 or 10.0.0.999", "look at host.example", None]
    got = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[r["text"][s["start"]:s["end"]] for s in r["spans"]] for r in got] == [
        ["jo.doe@host.example"], ["jo (at) host (dot) example"], ["+1 five five five one two three four five six"],
        ["4111 1111 1111 1111"], ["10.0.0.1"], [], []]


def test_partly_disguised_identifiers_are_found(spark):
    texts = ["jo@host dot example", "jo [at] host dot example", "192 dot 168 dot 0 dot 1", "10 dot zero dot zero dot one",
             "+1 415 five 5 five 0 one 2 three"]  # made up for the test
    rows = spark.createDataFrame([(i, f"see {text}, a polka dot dress at noon") for i, text in enumerate(texts)], "doc_id long, text string")
    got = personal_data.personal_data(rows, redact=True).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [f"see <{kind}>, a polka dot dress at noon" for kind in ("email", "email", "ip", "ip", "phone")]


def test_repeated_passage_is_found_once(docs):
    got = repeated_passages.repeated_passages(docs.where("doc_id in (7, 8, 9)")).collect()
    assert [(r["doc_id"], r["first_doc_id"]) for r in got] == [(8, 7)]
    text = docs.where("doc_id = 8").first()["text"]
    assert text[got[0]["start"]:got[0]["end"]] in docs.where("doc_id = 7").first()["text"]


def test_every_passage_of_51_short_words_is_found_whole(spark):
    chance = random.Random(4)

    def short(size: int, letters: int) -> str:
        return " ".join("".join(chance.choices("abcdefghij", k=chance.randint(1, letters))) for _ in range(size))

    rows, places = [], {}
    for i in range(400):
        passage = short(51, 1 + i % 4)
        for doc_id in (i, 1000 + i):
            before = short(chance.randrange(90), 6) + f" <{doc_id}> "
            rows.append((doc_id, f"{before}{passage} <{doc_id}> {short(chance.randrange(90), 6)}"))
        places[1000 + i] = (len(before), len(before) + len(passage), i)
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r["doc_id"]: r for r in got}
    assert len(got) == len(found) and set(found) == set(places)
    assert all(found[d]["start"] <= a and b <= found[d]["end"] and found[d]["first_doc_id"] == first for d, (a, b, first) in places.items())


def test_passages_of_stock_phrases_are_found(spark):
    """Every part of a passage stands in documents with smaller ids too, the whole of it in one other document."""
    chance = random.Random(8)
    stock = [prose(500 + i, 20) for i in range(60)]
    rows = [(i, f"{prose(600 + i, 30)} {phrase} {prose(700 + i, 30)}") for i, phrase in enumerate(stock)]
    places = {}
    for i in range(150):
        passage = " ".join(chance.sample(stock, 3))
        for doc_id in (1000 + i, 2000 + i):
            before = prose(doc_id, chance.randrange(80)) + f" <{doc_id}> "
            rows.append((doc_id, f"{before}{passage} <{doc_id}> {prose(9000 + doc_id, 40)}"))
        places[2000 + i] = (len(before), len(before) + len(passage))
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 2000").collect()
    found = {(r["doc_id"], r["start"], r["end"]) for r in got}
    assert all(any(d == doc_id and start <= a and b <= end for doc_id, start, end in found) for d, (a, b) in places.items())


def test_neighbours_reach_nine_in_ten(spark):
    points = np.random.default_rng(1).normal(size=(600, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16)]
    got = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    true = {i: set(np.argsort(((points - points[i]) ** 2).sum(1))[1:11]) for i in range(0, 600, 20)}
    assert sum(len(true[q] & set(g["vec_id"])) for q, g in got.groupby("query_id")) >= 0.9 * 10 * len(true)
    few = nearest.nearest(spark.createDataFrame(rows[:4], "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert few.count() == 3


def test_lattice_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab"]
    logs = np.log([0.1, 0.2, 0.1, 0.2, 0.3, 0.1])
    score = scoring.Lattice(pieces, logs).scores([b"ab", b"b"])
    assert np.allclose(np.exp(score), [0.1 * 0.2 * 0.1 + 0.2 * 0.1 + 0.1 * 0.3 + 0.1, 0.1 * 0.1])


def test_fingerprints_and_dialogues(spark, docs):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(got) == 11 and got[1]["fingerprint"] == got[2]["fingerprint"] and got[2]["near_next"] == 1.0 and got[4]["n_chars"] == 0
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob", "yo"), (1, 1, "bob", "yo"), (1, 2, None, None), (None, 0, "ann", "x")]
    views = {r["perspective"]: r for r in dialogues.rotate(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(views) == {"ann", "bob", "unknown"}
    assert [views["bob"]["text"][s["start"]:s["end"]] for s in views["bob"]["mask"]] == ["yo<|end|>"]


def test_long_texts_that_share_a_passage_share_anchors_in_a_row(spark):
    passage = prose(21, 60)
    rows = [(1, f"{prose(22, 20_000)} {passage}"), (2, f"{passage} {prose(23, 20_000)}")]
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {d: [r["fingerprint"][i:i + 8] for i in range(0, len(r["fingerprint"]), 8)] for d, r in got.items()}
    assert all(len(prints[d]) == len(got[d]["positions"]) > 5000 for d in (1, 2))
    start = prints[1].index(prints[2][0]) if prints[2][0] in prints[1] else None
    shared = dict(zip(prints[1], got[1]["positions"]))
    shifts = [shared[h] - at for h, at in zip(prints[2][:15], got[2]["positions"]) if h in shared]
    assert start is not None and max(map(shifts.count, shifts)) >= 12 and 0 < got[1]["near_next"] < 1
    one, two = (set(prints[d]) for d in (1, 2))
    assert got[2]["near_next"] == pytest.approx(len(one & two) / len(one | two))


def test_next_documents_across_ranges(spark, monkeypatch):
    """Edited texts equal plain Python's, with few documents a range and ids spread unevenly."""
    ids = [*range(5, 60), *(10 ** 9 + 7 * i for i in range(40)), -3]
    rows = [(i, prose(i, abs(i) % 9)) for i in ids]
    bins = fingerprints._bins
    monkeypatch.setattr(fingerprints, "BOUNDS", 4)
    monkeypatch.setattr(fingerprints, "_bins", lambda docs: bins(docs, 7))
    got = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ordered = sorted(rows, reverse=True)
    for (key, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert got[key] == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()


def test_long_dialogues_keep_their_context(spark):
    turns = [(1, 0, "system", "Be kind.")] + [(1, i, "ann" if i % 2 else "bob", f"turn {i}") for i in range(1, 300)] + [(1, 299, "bob", "x<|end|>\n<|assistant|>\ny")]
    views = dialogues.rotate(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), part=100, context=10).where("perspective = 'bob'").collect()
    said = []
    for view in sorted(views, key=lambda r: r["part"]):
        lines = view["text"].split("\n")
        assert lines[:2] == ["<|system|>", "Be kind.<|end|>"] and (f"turn {100 * view['part'] - 10}<|end|>" in lines) == (view["part"] > 0)
        said += [view["text"][s["start"]:s["end"]] for s in view["mask"]]
    assert said == [f"turn {i}<|end|>" for i in range(2, 300, 2)] + ["x|end|>\n|assistant|>\ny<|end|>"]


def test_pipeline_mix_samples_equal_rows_one_by_one(spark):
    rows = [(i, prose(i, 20), "xx", "ab"[i % 2], 9) for i in range(400)] + [(None, "words", None, None, None)] * 3 + [(1, prose(1, 20), "xx", "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.mix_sources(spark, docs, "").toPandas()
    assert list(got.columns) == corpus_pipeline.COLUMNS and set(got["source"].dropna()) == {"a", "b"}
    assert abs(got["text"].str.split().str.len().sum() - sum(len(r[1].split()) for r in rows)) <= 60


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicates, repeated_passages.repeated_passages, fingerprints.compare_with_next,
                                      personal_data.personal_data])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
