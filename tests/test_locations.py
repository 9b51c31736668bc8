"""Location, copy and fan-out jobs on small invented tables, with the rows their rules ask for."""

import datetime as dt
import json

from pyspark.sql import functions as F

from geoferry.plans import exports, permits, shapes
from tests import test_permits

tables, _square = test_permits.tables, test_permits._square


def _regions(spark):
    return spark.createDataFrame([(1, "North Region", _square(1000000, 500000, 1200000, 600000))],
                                 "region_id long, REGION_NAME string, geometry string")


def test_repeated_shape_rows_count_once_each(spark, tables):
    p, harvest, roads, boundaries, _places = tables
    twice = harvest.where("MAP_FEATURE_ID = 11").union(harvest.where("MAP_FEATURE_ID = 11"))
    got = permits.permit_boundaries(p.where("authorization_id = 1"), twice, roads, boundaries).collect()
    assert [(r["geometry_source"], r["nr_district"]) for r in got] == [("area", "Alpha District")] * 2


def test_fanout_lists_permits_that_multiply(spark, tables):
    got = permits.permit_fanout(tables[0], permits.permit_locations(*tables)).collect()
    # 1: two shapes by two names; 2: one GUID in two spellings; 3: two names
    assert sorted((r["authorization_id"], r["input_rows"], r["output_rows"]) for r in got) == [(1, 1, 4), (2, 1, 2), (3, 1, 2)]


def test_region_and_district_summaries(spark, tables):
    located = permits.permit_locations(*tables)
    regions = {(r["nr_region"], r["permit_rows"], r["located"], r["authorizations"]) for r in
               permits.region_permit_summary(located).collect()}
    assert regions == {("North Region", 4, 4, 2), ("Recorded", 4, 4, 2), (" recorded ", 1, 0, 1), (None, 2, 0, 1)}
    districts = permits.district_feature_summary(tables[1], tables[3], located).collect()
    # the straddling shape's centre lies on the border, in neither interior
    assert {(r["boundary_id"], r["features"], r["permits"]) for r in districts} == {(1, 1, 2), (2, 0, 2)}


def test_unassigned_shapes_say_why(spark, tables):
    _p, harvest, roads, boundaries, _places = tables
    far = spark.createDataFrame([("EF" * 16, 3, "LINESTRING(10 10,20 20)")], roads.schema)
    got = {(r["row_key"], r["reason"], r["districts_touched"]) for r in
           shapes.unassigned_shapes(harvest, roads.union(far), boundaries).collect()}
    assert got == {("12", "crosses_border", 2), ("EF" * 16, "outside", 0)}


def test_filled_cells_agree_with_the_exact_test(spark):
    """Squares on, beside and across the border of a slanted district that fills some grid cells."""
    district = "POLYGON((1000000 500000,1300000 520000,1280000 800000,1020000 780000,1000000 500000))"
    boundaries = spark.createDataFrame([(1, "R", "D", "D1", district)],
                                       "boundary_id long, nr_region_boundary string, nr_district_boundary string, org_unit_code string, geom string")
    corners = [(x, y) for x in range(980000, 1320000, 13000) for y in range(490000, 810000, 17000)]
    feats = spark.createDataFrame([(i, _square(x, y, x + 9000, y + 9000)) for i, (x, y) in enumerate(corners)],
                                  "MAP_FEATURE_ID long, GEOMETRY string")
    ring = [(1000000, 500000), (1300000, 520000), (1280000, 800000), (1020000, 780000), (1000000, 500000)]

    def inside(x, y):  # the district is convex and runs anticlockwise
        return all((bx - ax) * (y - ay) - (by - ay) * (x - ax) >= 0 for (ax, ay), (bx, by) in zip(ring, ring[1:]))

    want = {i for i, (x, y) in enumerate(corners) if all(inside(x + a, y + b) for a in (0, 9000) for b in (0, 9000))}
    got = shapes.shape_district_containment(feats, boundaries).where("boundary_id is not null")
    assert {r["MAP_FEATURE_ID"] for r in got.collect()} == want and 0 < len(want) < len(corners)


def test_exported_records_are_located(spark, tables):
    shape = _square(1010000, 510000, 1020000, 520000)
    rows = [(1, dt.datetime(2020, 1, 1), "f", json.dumps({"MAP_FEATURE_ID": 7, "HVA_SKEY": 5, "GEOMETRY": shape})),
            (2, dt.datetime(2020, 1, 1), "f", json.dumps({"MAP_FEATURE_ID": 8, "GEOMETRY": "POLYGON EMPTY"})),
            (3, dt.datetime(2020, 1, 1), "f", json.dumps({"MAP_FEATURE_ID": 9})),
            (4, dt.datetime(2020, 1, 1), "f", "{'MAP_FEATURE_ID': 9}")]
    table = spark.createDataFrame(rows, exports.EXPORT_SCHEMA)
    got = exports.locate_features(exports.parse_fta_exports(table)[0], _regions(spark), tables[3]).collect()
    assert [(r["record_no"], r["NR_REGION"], r["NR_DISTRICT"]) for r in got] == [(1, "North Region", "Alpha District")]
    reasons = {r["record_no"]: r["reason"] for r in exports.fta_export_quarantine(table).collect()}
    assert reasons == {2: "bad_geometry", 3: "no_geometry", 4: "malformed_json"}


def test_geometry_copy_keeps_the_old_rows_when_a_shape_is_not_wkt(spark, tables, tmp_path):
    source = tables[1].withColumn("FEATURE_PERIMETER", F.lit(1.0))
    copied, rejects = exports.replicate_geometry(spark, source.where("MAP_FEATURE_ID <> 14"), str(tmp_path))
    assert sorted(r["map_feature_id"] for r in copied.collect()) == [11, 12, 13] and rejects.count() == 0
    assert copied.schema["geometry"].metadata == {"srid": 3005}
    kept, rejects = exports.replicate_geometry(spark, source, str(tmp_path))
    assert kept.count() == 3 and [r["MAP_FEATURE_ID"] for r in rejects.collect()] == [14]
