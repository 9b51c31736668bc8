"""The permit location job on small invented tables covering every fallback."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoferry.operators import sizing
from geoferry.operators.sizing import left_join_by_key
from geoferry.plans import exports, permits

SQ = "POLYGON(({x0} {y0},{x1} {y0},{x1} {y1},{x0} {y1},{x0} {y0}))"


def _square(x0, y0, x1, y1):
    return SQ.format(x0=x0, y0=y0, x1=x1, y1=y1)


def _permits(spark, rows):
    """Permit rows from dicts; absent columns are null."""
    types = {"authorization_id": T.LongType(), "project_id": T.LongType(), "map_feature_id": T.LongType(),
             "road_section_id": T.LongType(), "nrsos_smart_form_id": T.LongType(), "hva_skey": T.LongType(),
             "harvest_area": T.DoubleType(), "age": T.IntegerType(), "road_section_guid": T.BinaryType()}
    for c in permits.PERMIT_COLUMNS:
        if c.endswith("_date") or c == "current_expiry_date_calc":
            types[c] = T.TimestampNTZType()
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in permits.PERMIT_COLUMNS])
    out = []
    for r in rows:
        r = dict(r, authorization_id=int(r["authorization_id"]), hva_skey=r.get("hva"),
                 road_section_guid=bytes.fromhex(r["guid"]) if r.get("guid") else None)
        out.append(tuple(r.get(c) for c in permits.PERMIT_COLUMNS))
    return spark.createDataFrame(out, schema)


@pytest.fixture
def tables(spark):
    # invented permits, shapes, roads, boundaries and places
    boundaries = spark.createDataFrame([
        (1, "North Region", "Alpha District", "D1", _square(1000000, 500000, 1100000, 600000)),
        (2, "North Region", "Beta District", "D2", _square(1100000, 500000, 1200000, 600000))],
        "boundary_id long, nr_region_boundary string, nr_district_boundary string, org_unit_code string, geom string")
    harvest = spark.createDataFrame([
        (11, 100, _square(1010000, 510000, 1020000, 520000)),      # inside Alpha
        (12, 100, _square(1095000, 510000, 1105000, 520000)),      # straddles Alpha and Beta
        (13, 200, "POLYGON EMPTY"),                                 # parses, no point
        (14, 300, "not wkt"),                                       # unparsable: counts as no shape
        (15, 400, None)],
        "MAP_FEATURE_ID long, HVA_SKEY long, GEOMETRY string").withColumn(
        "FEATURE_AREA", F.lit(1).cast("decimal(19,4)"))
    roads = spark.createDataFrame([
        ("AB" * 16, 1, "LINESTRING(1150000 550000,1160000 550000,1160000 560000)"),
        ("ab" * 16, 1, "LINESTRING(1150000 550000,1160000 550000,1160000 560000)"),
        ("CD" * 16, 2, None)],
        "road_section_guid string, road_section_id long, geometry string")
    places = spark.createDataFrame([
        (1, "Hope", 49.0, -121.0), (2, "HOPE", 50.0, -122.0), (3, "Nowhere", None, -1.0)],
        "geographical_name_id long, geographical_name string, latitude double, longitude double")
    p = _permits(spark, [
        dict(authorization_id="1", hva=100, location="hope", ats_region_name="Recorded"),
        dict(authorization_id="2", guid="ab" * 16, location=None, ats_region_name="Recorded"),
        dict(authorization_id="3", hva=200, location="Hope", ats_region_name="Recorded"),
        dict(authorization_id="4", hva=300, guid="CD" * 16, location="nowhere", ats_region_name=" recorded "),
        dict(authorization_id="5", location=None, ats_region_name=None),
        dict(authorization_id="5", location=None, ats_region_name=None)])
    return p, harvest, roads, boundaries, places


def test_permit_locations_cases(spark, tables):
    out = permits.permit_locations(*tables)
    assert out.columns == permits.LOCATION_COLUMNS
    rows = [(r["authorization_id"], r["nr_region"], r["nr_district"],
             None if r["latitude"] is None else round(r["latitude"], 3)) for r in out.collect()]
    by = {}
    for aid, *rest in rows:
        by.setdefault(aid, []).append(tuple(rest))
    # two area shapes x two name case variants; only shape 11 sits in a district
    assert len(by[1]) == 4
    assert sorted(r[1] for r in by[1] if r[1]) == ["Alpha District", "Alpha District"]
    assert sorted(r[0] for r in by[1]) == ["North Region", "North Region", "Recorded", "Recorded"]
    # GUID stored twice in different case matches twice; the road lies in Beta
    assert sorted(by[2]) == [("North Region", "Beta District", by[2][0][2])] * 2
    # empty shape: no point, no boundary, coordinates from each matching name's average
    assert sorted(by[3]) == [("Recorded", None, 49.0), ("Recorded", None, 50.0)]
    # unparsable area shape counts as none; the road has no shape; name has no latitude
    assert by[4] == [(" recorded ", None, None)]
    # repeated rows stay repeated
    assert by[5] == [(None, None, None), (None, None, None)]


def test_unlocated_reasons(spark, tables):
    detail = permits.permit_locations_detail(*tables)
    got = sorted((r["authorization_id"], r["reason"]) for r in permits.unlocated_permits(detail).collect())
    assert got == [(4, "name_without_coordinates"), (5, "no_point_no_name"), (5, "no_point_no_name")]


def test_geometry_merge_sources(spark, tables):
    p, harvest, roads, _b, _g = tables
    got = sorted((r["authorization_id"], r["geometry_source"]) for r in
                 permits.permit_geometry_merge(p, harvest, roads).collect())
    assert got == [(1, "area"), (1, "area"), (2, "road"), (2, "road"), (3, "area"), (4, None), (5, None), (5, None)]


def test_export_merge_is_order_independent(spark):
    rows = [(1, dt.datetime(2020, 1, 1), "f", '{"MAP_FEATURE_ID": 7, "UPDATE_TIMESTAMP": "2019-01-01T00:00:00"}'),
            (2, dt.datetime(2020, 6, 1), "f", '{"MAP_FEATURE_ID": 7, "UPDATE_TIMESTAMP": "2018-01-01T00:00:00"}'),
            (3, dt.datetime(2020, 7, 1), "f", '{"MAP_FEATURE_ID": 7, "UPDATE_TIMESTAMP": "2019-01-01T00:00:00"}'),
            (4, dt.datetime(2020, 7, 1), "f", '{"MAP_FEATURE_ID": "8"}'),
            (5, dt.datetime(2020, 7, 1), "f", '{"MAP_FEATURE_ID": 8, "UPDATE_TIMESTAMP": "bad"'),
            (6, dt.datetime(2020, 8, 1), "f", '{"MAP_FEATURE_ID": 8, "UPDATE_TIMESTAMP": null}')]
    df = spark.createDataFrame(rows, exports.EXPORT_SCHEMA)
    parsed, bad = exports.parse_fta_exports(df)
    assert [r["record_no"] for r in bad.collect()] == [5]
    import tempfile
    results = []
    for order in ([1, 2, 3, 4, 6], [6, 4, 3, 2, 1]):
        table = tempfile.mkdtemp(prefix="geoferry-merge-") + "/current"
        for rec in order:
            exports.merge_exports(table, parsed.where(F.col("record_no") == rec))
        exports.merge_exports(table, parsed.where(F.col("record_no") == order[0]))
        from geoferry.sources import sinks
        results.append(sorted((r["MAP_FEATURE_ID"], r["record_no"]) for r in sinks.read_table(spark, table).collect()))
    assert results[0] == results[1] == [(7, 3), (8, 6)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batched_export_merge_equals_brute_force(spark, scale):
    """The yearly-batch upsert over the whole export table keeps, per feature,
    the record a plain sort of all its parsed records puts last."""
    import os
    import tempfile

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(tuple(r) for r in exports.feature_exports_latest_job(
        spark, tables, tempfile.mkdtemp(prefix="geoferry-latest-") + "/current").collect())
    parsed, _ = exports.parse_fta_exports(spark.read.parquet(os.path.join(tables, "fta_exports.parquet")))
    oldest = dt.datetime.min
    best = {}
    for r in parsed.collect():
        if r["MAP_FEATURE_ID"] is None:
            continue
        key = (r["UPDATE_TIMESTAMP"] is not None, r["UPDATE_TIMESTAMP"] or oldest, r["exported_at"] or oldest,
               r["record_no"])
        if r["MAP_FEATURE_ID"] not in best or key > best[r["MAP_FEATURE_ID"]][0]:
            best[r["MAP_FEATURE_ID"]] = (key, tuple(r[c] for c in exports.LATEST_COLUMNS))
    want = sorted(v[1] for v in best.values())
    assert len(got) == len(want) > 0
    assert got == want


def test_batched_export_merge_keeps_exports_without_time(spark):
    """Exports with no export time form their own batch and still take part."""
    import tempfile

    # invented export rows; record 3 has no export time
    rows = [(1, dt.datetime(2019, 1, 1), "f", '{"MAP_FEATURE_ID": 7, "UPDATE_TIMESTAMP": "2019-01-01T00:00:00"}'),
            (2, dt.datetime(2021, 1, 1), "f", '{"MAP_FEATURE_ID": 7, "UPDATE_TIMESTAMP": "2018-01-01T00:00:00"}'),
            (3, None, "f", '{"MAP_FEATURE_ID": 8, "UPDATE_TIMESTAMP": "2020-01-01T00:00:00"}'),
            (4, dt.datetime(2020, 1, 1), "f", '{"MAP_FEATURE_ID": 8, "UPDATE_TIMESTAMP": "2019-06-01T00:00:00"}'),
            (5, None, "f", '{"MAP_FEATURE_ID": 9}')]
    folder = tempfile.mkdtemp(prefix="geoferry-exports-")
    spark.createDataFrame(rows, exports.EXPORT_SCHEMA).write.parquet(f"{folder}/fta_exports.parquet")
    got = sorted((r["MAP_FEATURE_ID"], r["record_no"]) for r in
                 exports.feature_exports_latest_job(spark, folder, f"{folder}/current").collect())
    assert got == [(7, 1), (8, 3), (9, 5)]


def test_rows_without_a_key_are_dealt_to_all_tasks(spark):
    """They match nothing, stay as they are, repeats included, and don't meet in one task."""
    left = spark.range(4000).selectExpr("id", "if(id % 4 = 0, id, null) AS k").unionAll(spark.createDataFrame([(1, None)], "id long, k long"))
    right = spark.createDataFrame([(0, "a"), (0, "b"), (8, "c"), (None, "d")], "r long, name string").hint("merge")
    joined = left_join_by_key(left, right, "k", "r")
    assert joined.columns == ["id", "k", "r", "name"] and joined.count() == 4002
    assert sorted(tuple(r) for r in joined.where("name is not null").collect()) == [(0, 0, 0, "a"), (0, 0, 0, "b"), (8, 8, 8, "c")]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = joined.where("k is null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 2900


def test_permits_of_one_place_are_located_by_many_tasks(spark, tables, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    # invented permits, all with the same location and no shape
    rows = _permits(spark, [dict(authorization_id=i, location="hope") for i in range(2000)])
    located = permits.permit_locations(rows, *tables[1:]).withColumn("task", F.spark_partition_id())
    per_task = [r["count"] for r in located.groupBy("task").count().collect()]
    assert sum(per_task) == 2 * 2000  # two names match
    assert len(per_task) > 10 and max(per_task) < 1000
