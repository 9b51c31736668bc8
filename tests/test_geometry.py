"""WKT parsing, representative points, containment and the projection."""


import pytest
from pyspark.sql import functions as F

from geoferry.functions import albers, measures, wkt
from geoferry.plans import shapes

SQUARE = "POLYGON((0 0,4 0,4 4,0 4,0 0))"
U = "POLYGON((0 0,3 0,3 3,2 3,2 1,1 1,1 3,0 3,0 0))"
RING = "POLYGON((0 0,10 0,10 10,0 10,0 0),(4 4,6 4,6 6,4 6,4 4))"

# shape, centroid, interior point, representative point (values of the
# standard centroid and interior-point rules)
POINT_CASES = [
    (SQUARE, (2, 2), (2, 2), (2, 2)),
    (U, (1.5, 19 / 14), (0.5, 2), (0.5, 2)),
    (RING, (5, 5), (2, 5), (2, 5)),
    ("MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)),((6 0,10 0,10 2,6 2,6 0)))", (17 / 3, 1), (8, 1), (8, 1)),
    ("LINESTRING(0 0,4 0,4 3)", (20 / 7, 9 / 14), (4, 0), (4, 0)),
    ("LINESTRING(0 0,4 0)", (2, 0), (0, 0), (2, 0)),
    ("MULTILINESTRING((0 0,2 0),(0 4,6 4))", (2.5, 3), (0, 4), (0, 4)),
    ("POINT(1 2)", (1, 2), (1, 2), (1, 2)),
    ("MULTIPOINT((0 0),(1 0),(5 0))", (2, 0), (1, 0), (1, 0)),
]


def test_measures(spark):
    """Areas and centroids, also of rings drawn either way and of shapes without area or length."""
    texts = [(t, c, None) for t, c, *_rest in POINT_CASES] + [
        (SQUARE, (2, 2), 16), (RING, (5, 5), 96), ("POLYGON((0 0,0 4,4 4,4 0,0 0))", (2, 2), 16),
        ("POLYGON((0 0,10 0,10 10,0 10,0 0),(1 1,1 3,3 3,3 1,1 1))", (492 / 96, 492 / 96), 96),
        ("POLYGON((0 0,2 0,4 0,0 0))", (2, 0), 0), ("LINESTRING(1 1,1 1)", (1, 1), 0), ("POLYGON EMPTY", None, 0),
        ("no shape", None, None), (None, None, None)]
    df = wkt.with_parsed(spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "i int, w string"), "w", "g")
    got = df.select("i", measures.centroid(F.col("g")).alias("c"), measures.area(F.col("g")).alias("a")).collect()
    for r in got:
        text, centre, area = texts[r["i"]]
        assert (r["c"] and tuple(r["c"])) == (centre and pytest.approx(centre)), text
        if area is not None or not text or text == "no shape":
            assert r["a"] == area, text


def test_points_through_spark(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_r) in enumerate(POINT_CASES)], "MAP_FEATURE_ID long, GEOMETRY string")
    got = {r["MAP_FEATURE_ID"]: (r["point_x"], r["point_y"]) for r in shapes.representative_points(df).collect()}
    for i, (_t, _c, _i, rep) in enumerate(POINT_CASES):
        assert got[i] == pytest.approx(rep)


CONTAINS = [
    (SQUARE, "POINT(2 2)", True), (SQUARE, "POINT(4 2)", False), (SQUARE, SQUARE, True),
    (SQUARE, "LINESTRING(0 0,4 0)", False), (SQUARE, "LINESTRING(0 0,2 2)", True),
    (SQUARE, "POLYGON((3 1,5 1,5 2,3 2,3 1))", False), (U, "LINESTRING(0.5 2,2.5 2)", False),
    (U, "LINESTRING(1 2,2 2)", False), (RING, "POINT(5 5)", False),
    (RING, "POLYGON((2 2,8 2,8 8,2 8,2 2))", False), (RING, "POLYGON((4 4,6 4,6 6,4 6,4 4))", False),
]


@pytest.mark.parametrize("x,y,lon,lat", [
    (1000000, 0, -126.0, 45.0), (1000000, 1000000, -126.0, 54.0034889),
    (1200000, 450000, -123.2676905, 49.0315653), (800000, 1500000, -129.4261148, 58.4417690)])
def test_albers_inverse(spark, x, y, lon, lat):
    row = spark.createDataFrame([(float(x), float(y))], "x double, y double").select(
        albers.to_lonlat(F.col("x"), F.col("y")).alias("p")).first()["p"]
    assert row["lon"] == pytest.approx(lon, abs=1e-7)
    assert row["lat"] == pytest.approx(lat, abs=1e-7)
    assert albers.to_lonlat_py(x, y) == pytest.approx((row["lon"], row["lat"]), abs=1e-12)


def test_parse_edge_cases(spark):
    texts = ["polygon ( ( 0 0 , 1 0 , 1 1 , 0 0 ) )", "POLYGON EMPTY", "POLYGON((0 0,1 0,1 1,0 0)", "garbage",
             None, "POINT(1 2, 3 4)", "MULTIPOINT(0 0, 1 0)", "POINT(.5 5.)", "POLYGON((0 0,1 0,,1 1,0 0))"]
    df = wkt.with_parsed(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, w string"), "w", "g")
    got = {r["id"]: (r["valid"], r["empty"], r["kind"]) for r in df.select("id", "g.valid", "g.empty", "g.kind").collect()}
    assert got[0] == (True, False, "POLYGON")
    assert got[1] == (True, True, "POLYGON")
    assert got[2][0] is False and got[3][0] is False and got[5][0] is False and got[8][0] is False
    assert got[4] == (None, None, None)
    assert got[6] == (True, False, "MULTIPOINT")
    assert got[7] == (True, False, "POINT")


def test_wkt_round_trip(spark):
    texts = [RING, "MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)),((6 0,10 0,10 2,6 2,6 0),(7 1,8 1,8 1.5,7 1)))",
             "MULTILINESTRING((0 0,2 0),(0 4,6 4))", "MULTIPOINT((0 0),(1 0))", "POINT(1 2)", "POLYGON EMPTY"]
    df = wkt.with_parsed(spark.createDataFrame([(t,) for t in texts], "w string"), "w", "g")
    df = wkt.with_wkt(df, "g", "back")
    df = wkt.with_parsed(df, "back", "g2")
    for r in df.select("g", "g2").collect():
        assert r["g"] == r["g2"]


def test_shape_problems(spark):
    texts = [("a", "POLYGON((0 0,1 0,1 1))"), ("b", "POLYGON((0 0,1 0,1 1,2 2))"), ("c", "LINESTRING(1 1)"),
             ("d", "POLYGON EMPTY"), ("e", "not wkt"), ("f", SQUARE), ("g", None)]
    df = wkt.with_shape_problem(spark.createDataFrame(texts, "k string, w string"), "w", "p")
    got = {r["k"]: r["p"] for r in df.collect()}
    assert got == {"a": "too_few_points", "b": "unclosed_ring", "c": "too_few_points", "d": "empty",
                   "e": "unparsable", "f": None, "g": None}
