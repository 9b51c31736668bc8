"""Jaro distance, the fuzzy join, pattern matching and parcel IDs."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from geoferry.functions import text
from geoferry.operators import fuzzy, names
from geoferry.plans import geocode
from tests.conftest import data_dir


@pytest.mark.parametrize("a,b,d,within", [
    ("kamloop", "kamloops", 0.041667, True), ("kamlopos", "kamloops", 0.041667, True),
    ("kamloups", "kamloops", 0.083333, False), ("martha", "marhta", 0.055556, False),
    ("abcdefghijklmnopq", "abcdefghijklmnopqrst", 0.05, True), ("abcdef", "bcadef", 0.083333, False),
    ("café", "cafe", 0.166667, False), ("tamarden", "tamardens", 0.037037, True),
    ("dovora", "dovroa", 0.055556, False), ("", "abc", 1.0, False)])
def test_jaro(a, b, d, within):
    assert text.jaro_distance(a, b) == pytest.approx(d, abs=1e-6)
    assert text.jaro_within(a, b) is within


def test_fuzzy_join_equals_brute_force(spark):
    """Every pair within 0.05 over the whole small tables, and nothing else."""
    tables = data_dir("sf0.001")
    ats = spark.read.parquet(f"{tables}/ats_records.parquet")
    places = spark.read.parquet(f"{tables}/place_names.parquet")
    locs = ats.select(F.lower("PROJECT_LOCATION").alias("a")).where("a is not null").distinct()
    nm = places.select(F.lower("geographical_name").alias("b")).distinct()
    got = {(r["a"], r["b"]) for r in fuzzy.similar_pairs(locs, "a", nm, "b").collect()}
    la = [r["a"] for r in locs.collect()]
    lb = [r["b"] for r in nm.collect()]
    want = {(x, y) for x in la for y in lb if text.jaro_within(x, y)}
    assert got == want and want


@pytest.mark.parametrize("limit", [Fraction(0), Fraction(1, 20), Fraction(1, 10), Fraction(1, 4)])
def test_fuzzy_join_odd_strings(spark, limit):
    # invented strings: repeats, accents, near-threshold pairs and one long text
    left = spark.createDataFrame([("abcdefghijklmnopq",), ("aaaa",), ("bélmra lake",), ("x" * 5000,), ("hope",), ("lake 🛶 x",)], "a string")
    right = spark.createDataFrame([("abcdefghijklmnopqrst",), ("aaab",), ("bélmar lake",), ("hopes",), ("h",), ("lake 🛶 x",), ("lake a x",)], "b string")
    got = {(r["a"], r["b"]) for r in fuzzy.similar_pairs(left, "a", right, "b", limit).collect()}
    want = {(x, y) for (x,) in left.collect() for (y,) in right.collect()
            if text.jaro_within(x, y, limit.numerator, limit.denominator)}
    assert got == want


def test_fuzzy_join_compares_few_other_pairs(spark):
    """Names of the same few syllables and equal length are alike in many letters, yet few are compared."""
    pick = random.Random(7)  # invented names
    names_ = sorted({" ".join("".join(pick.choices(["ma", "ro", "ti", "ke", "su", "la", "no", "vi"], k=k)) for k in (3, 4)) for _ in range(3000)})
    df = spark.createDataFrame([(n[:-1],) for n in names_], "a string").distinct()
    pairs = fuzzy.candidate_pairs(df.toDF("_a"), df.toDF("_b"))
    assert df.count() <= pairs.distinct().count() < 10 * df.count()


@pytest.mark.parametrize("limit", [Fraction(1, 20), Fraction(1, 10), Fraction(1, 4)])
def test_few_edits_keep_every_similar_pair(spark, limit):
    pick = random.Random(3)  # invented strings
    words = ["".join(pick.choices("abcd ", k=pick.randint(1, 24))) for _ in range(300)]

    def changed(w):
        i = pick.randrange(len(w))
        return pick.choice([w[:i] + w[i + 1:], w[:i] + w[i + 1:i + 2] + w[i:i + 1] + w[i + 2:], w[:i] + "x" + w[i:], w[i:] + w[:i]])

    pairs = [(w, v) for w in words for v in (changed(w), changed(changed(w) or w)) if v]
    df = spark.createDataFrame(pairs, "_a string, _b string")
    kept = {tuple(r) for r in df.where(fuzzy.few_edits(limit)).collect()}
    similar = {p for p in pairs if text.jaro_within(*p, limit.numerator, limit.denominator)}
    assert similar and similar <= kept


def test_names_with_swapped_syllables_take_many_edits(spark):
    df = spark.createDataFrame([("lorosa tamett bay", "tamosa lorett bay"), ("lorosa tamett bay", "lorosa tamtet bay")], "_a string, _b string")
    assert [r[0] for r in df.select(fuzzy.few_edits(fuzzy.MAX_DISTANCE)).collect()] == [False, True]


def test_pattern_matches(spark):
    places = spark.createDataFrame([
        ("Hope", 1.0, 2.0), ("HOPE", 3.0, 4.0), ("Astir_Canyon", 5.0, 6.0), ("Lorith\\Canyon", 7.0, 8.0),
        ("50%_Lake", 9.0, 10.0), ("%Bay", 11.0, 12.0), ("_x_", 13.0, 14.0), ("a\\%b", 15.0, 16.0),
        ("%%ab%%", 17.0, 18.0)],
        "geographical_name string, latitude double, longitude double")
    texts = spark.createDataFrame([(t,) for t in [
        "hope", "near Hope", "astir canyon", "astirXcanyon", "lorithcanyon", "Lorith\\Canyon", "50 big Lake",
        "50%ZLake", "sunny bay", "axa", "xx", "a%b", "aXb", "ab", None]], "location string")
    got = {(r["location"], r["geographical_name"]) for r in
           names.ilike_matches(texts, "location", names.place_name_averages(places), "geographical_name").collect()}
    assert got == {("hope", "Hope"), ("hope", "HOPE"), ("astir canyon", "Astir_Canyon"),
                   ("astirXcanyon", "Astir_Canyon"), ("lorithcanyon", "Lorith\\Canyon"),
                   ("50%ZLake", "50%_Lake"), ("50 big Lake", "50%_Lake"), ("sunny bay", "%Bay"),
                   ("axa", "_x_"), ("aXb", "_x_"), ("a%b", "a\\%b"), ("ab", "%%ab%%")}


def test_parcel_ids(spark):
    # invented location texts
    rows = [("Private Land - Parcel ID: 012-345-678 - Legal Description: LOT 1",),
            ("Private Land - Parcel ID:123-456-78X   - Legal Description: LOT 2",),
            ("Private Land - Parcel ID: 12-34 - Legal Description: x",),
            ("Private Land - Parcel ID: 012-345-678\n - Legal Description: split across lines",),
            ("nothing here",), (None,)]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "AUTHORIZATION_ID long, PROJECT_LOCATION string")
    got = {r["AUTHORIZATION_ID"]: (r["parcel_text"], r["parcel_id_9"], r["PID"]) for r in geocode.parcel_id_extract(df).collect()}
    assert got[0] == ("012-345-678", "012345678", 12345678)
    assert got[1] == ("123-456-78X", "12345678X", None)
    assert got[2] == ("12-34", None, None)
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None) and got[5] == (None, None, None)


def test_exact_and_remainder(spark):
    ats = spark.createDataFrame([(1, "Hope"), (1, "elsewhere"), (2, "hope"), (3, None), (4, "Hope"), (4, "Hope")],
                                "AUTHORIZATION_ID long, PROJECT_LOCATION string")
    for c in geocode.ATS_COLUMNS[2:]:
        ats = ats.withColumn(c, F.lit(None).cast("timestamp_ntz" if c == "RECEIVED_DATE" else "string"))
    places = spark.createDataFrame([(10, "Hope", 49.0, -121.0), (11, "Hope", 50.0, -122.0), (12, "hope", None, -1.0)],
                                   "geographical_name_id long, geographical_name string, latitude double, longitude double")
    exact = geocode.geocode_exact(ats, places)
    assert sorted((r["AUTHORIZATION_ID"], r["latitude"]) for r in exact.collect()) == [(1, 49.0), (4, 49.0), (4, 49.0)]
    rest = geocode.geocode_unmatched(ats, exact)
    assert sorted(r["AUTHORIZATION_ID"] for r in rest.collect()) == [2, 3]


def test_loose_patterns_go_to_the_texts(spark):
    """Texts aren't shuffled once for each of their pieces to meet a few names with wildcards at both ends."""
    texts = spark.createDataFrame([("near Hope Lake",), ("Hopeville",), ("x",)], "location string")
    names_ = spark.createDataFrame([("%hope%",), ("%",), ("_ope%",)], "name string")
    found = names.ilike_matches(texts, "location", names_, "name")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_p_piece" not in plan and "CartesianProduct" not in plan
    assert sorted(map(tuple, found.collect())) == [
        ("Hopeville", "%"), ("Hopeville", "%hope%"), ("Hopeville", "_ope%"), ("near Hope Lake", "%"), ("near Hope Lake", "%hope%"), ("x", "%")]
