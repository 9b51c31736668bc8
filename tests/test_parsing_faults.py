"""Inputs that look almost right: payloads, shapes and place names, all made up."""

from pyspark.sql import functions as F

from geoferry.functions.wkt import with_parsed
from geoferry.operators import names
from geoferry.plans import exports, shapes


def test_only_one_strict_json_object_is_accepted(spark):
    payloads = ['{"HVA_SKEY": 1}', ' {"HVA_SKEY": "2", "more": [1]} ', "{'HVA_SKEY': 3}", '{"HVA_SKEY": NaN}', '{"HVA_SKEY": 4} {"HVA_SKEY": 5}',
                '{"HVA_SKEY": 6}, {"HVA_SKEY": 7}', '{"HVA_SKEY": 8', '[{"HVA_SKEY": 9}]', "", None,
                '{"a":1}]}', '{"a":1}] {}', '{"HVA_SKEY":1}] garbage }']
    rows = spark.createDataFrame(list(enumerate(payloads)), "record_no int, payload string")
    got = exports.with_payload(rows).orderBy("record_no").collect()
    assert [r["_malformed"] for r in got] == [False, False] + [True] * 11


def test_letters_in_place_of_coordinates_are_no_shape(spark):
    texts = ["POINT(1 2)", "POINT(1e3 2E1)", "POINT(P)", "polygon((p,p,p,p))"]
    rows = with_parsed(spark.createDataFrame(list(enumerate(texts)), "n int, w string"), "w", "_g", 3005)
    assert [r["valid"] for r in rows.orderBy("n").select(F.col("_g.valid").alias("valid")).collect()] == [True, True, False, False]


def test_empty_polygon_has_no_area(spark):
    rows = spark.createDataFrame([(1, 1, 5.0, "POLYGON EMPTY"), (2, 2, 0.0, "POLYGON EMPTY")],
                                 "MAP_FEATURE_ID long, HVA_SKEY long, FEATURE_AREA double, GEOMETRY string")
    got = {r["MAP_FEATURE_ID"]: (r["computed_area_ha"], r["rel_diff"]) for r in shapes.feature_area_check(rows).collect()}
    assert got == {1: (0.0, 1.0), 2: (0.0, None)}


def test_names_with_wildcards_at_both_ends(spark):
    places = spark.createDataFrame([("%lake%",), ("İ_x",), ("%",), ("%a%b%",), ("_\\%z%",)], "name string")
    texts = spark.createDataFrame([("Blue Lake North",), ("İax",), ("xaxxb",), ("q%zz",)], "text string")
    got = {tuple(r) for r in names.ilike_matches(texts, "text", places, "name").collect()}
    every = {(t, "%") for t in ("Blue Lake North", "İax", "xaxxb", "q%zz")}
    assert got == every | {("Blue Lake North", "%lake%"), ("İax", "İ_x"), ("xaxxb", "%a%b%"), ("q%zz", "_\\%z%")}
