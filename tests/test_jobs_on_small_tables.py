"""Joins, locations and exports on small invented tables, against rows worked out by hand."""

import datetime as dt
import tempfile

import pytest

from geoferry.functions import albers
from geoferry.plans import permits, replication, shapes

DAY = dt.datetime(2026, 1, 1)


def square(left, low, size, hole=False):
    def ring(x, y, s):
        return f"({x} {y}, {x + s} {y}, {x + s} {y + s}, {x} {y + s}, {x} {y})"

    return f"POLYGON({ring(left, low, size)}{', ' + ring(left + size // 4, low + size // 4, size // 2) if hole else ''})"


@pytest.fixture(scope="module")
def harvest(spark):
    rows = [(1, 10, 2.5, square(1000, 1000, 10)), (2, 10, None, square(90_000, 1000, 10)), (3, 11, 1.0, None), (4, 12, 4.0, "POLYGON((1 1, 2"),
            (5, 13, 1.0, "polygon empty")]
    return spark.createDataFrame(rows, "MAP_FEATURE_ID long, HVA_SKEY long, FEATURE_AREA double, GEOMETRY string").selectExpr(
        "MAP_FEATURE_ID", "HVA_SKEY", "cast(FEATURE_AREA as decimal(19,4)) FEATURE_AREA", "GEOMETRY")


@pytest.fixture(scope="module")
def permit_rows(spark):
    rows = [(1, "FTA", 10, 7, b"\xab\x01", "Mill Bay"), (1, "FTA", 10, 7, b"\xab\x01", "Mill Bay"), (2, "FTA", 12, None, b"\xcd\x02", "mill bay"),
            (3, "RRS", None, None, None, None), (4, "RRS", 99, None, b"\xef\x03", "elsewhere")]
    return spark.createDataFrame(rows, "authorization_id long, source_system_acronym string, hva_skey long, map_feature_id long, "
                                       "road_section_guid binary, location string")


@pytest.fixture(scope="module")
def districts(spark):
    rows = [(1, "West", "Low", square(0, 0, 50_000)), (2, "West", "Over", square(500, 500, 40_000)), (3, "East", "Far", square(60_000, 0, 50_000)),
            (4, "East", "Torn", square(40_000, 0, 30_000))]
    return spark.createDataFrame(rows, "boundary_id long, nr_region_boundary string, nr_district_boundary string, geom string")


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([(1, "West", square(0, 0, 50_000)), (2, "East", square(50_000, 0, 60_000))], "region_id long, REGION_NAME string, geometry string")


def test_permits_meet_every_shape_of_their_authority(permit_rows, harvest):
    got = sorted((r["authorization_id"], r["shape_map_feature_id"] or 0, str(r["feature_area"])) for r in permits.permit_shape_join(permit_rows, harvest).collect())
    # An authority's feature whose shape doesn't parse is no match.
    assert got == [(1, 1, "2.5000")] * 2 + [(1, 2, "None")] * 2 + [(2, 0, "None"), (3, 0, "None"), (4, 0, "None")]


def test_permits_meet_roads_whatever_the_case(spark, permit_rows):
    roads = spark.createDataFrame([("AB01", 1, "LINESTRING(0 0, 1 1)"), ("ab01", 1, None), ("Cd02", 2, "LINESTRING(0")],
                                  "road_section_guid string, road_section_id long, geometry string")
    got = sorted(tuple("-" if v is None else v for v in r[:3]) for r in permits.permit_road_join(permit_rows, roads).collect())
    assert got == [(1, "ab01", "AB01")] * 2 + [(1, "ab01", "ab01")] * 2 + [(2, "cd02", "Cd02"), (3, "-", "-"), (4, "ef03", "-")]


def test_locations_that_match_several_names(spark, permit_rows):
    places = spark.createDataFrame([("Mill Bay", 50.0, -120.0), ("MILL BAY", 51.0, -121.0), ("M%y", 52.0, None), ("Mill Bay", 54.0, -122.0)],
                                   "geographical_name string, latitude double, longitude double")
    got = sorted(tuple(r) for r in permits.ambiguous_location_matches(permit_rows, places).collect())
    names = ["M%y", "MILL BAY", "Mill Bay"]
    assert got == [("Mill Bay", 3, names, 2), ("mill bay", 3, names, 1)]


def test_location_counts_and_authority_summary(permit_rows, harvest):
    assert {tuple(r) for r in permits.approx_distinct_locations(permit_rows).collect()} == {("FTA", 3, 2), ("RRS", 1, 1)}
    got = {r["HVA_SKEY"]: (r["features"], r["with_shape"], str(r["area_ha"]), r["permit_rows"])
           for r in permits.harvest_authority_shape_summary(harvest, permit_rows).collect()}
    assert got == {10: (2, 2, "2.5000", 2), 11: (1, 0, "1.0000", 0), 12: (1, 0, "4.0000", 1), 13: (1, 0, "1.0000", 0)}


def test_area_quartiles_of_each_district(harvest, districts):
    got = {r["boundary_id"]: (r["n"], float(r["p25"]), float(r["p75"])) for r in permits.feature_area_quantiles(harvest, districts).collect()}
    assert got == {1: (1, 2.5, 2.5), 2: (1, 2.5, 2.5)}  # the feature in the eastern district has no recorded area


def test_harvest_shapes_and_parcels_in_districts(spark, harvest, districts, regions):
    located = sorted((r["MAP_FEATURE_ID"], r["NR_REGION"], r["NR_DISTRICT"]) for r in shapes.locate_harvest_shapes(harvest, regions, districts).collect())
    assert located == [(1, "West", "Low"), (1, "West", "Over"), (2, "East", "Far")]
    parcels = spark.createDataFrame([(7, square(1000, 1000, 10)), (7, square(1000, 1000, 10)), (8, square(-900, 0, 10)), (9, "nowhere"), (9, None)], "PID long, SHAPE string")
    got = sorted(tuple("-" if v is None else v for v in r[:5]) for r in shapes.locate_parcels(parcels, districts).collect())
    assert got == [(7, 1005.0, 1005.0, "West", "Low")] * 2 + [(7, 1005.0, 1005.0, "West", "Over")] * 2 + [(8, -895.0, 5.0, "-", "-")]


def test_districts_against_their_regions(districts, regions):
    got = {r["boundary_id"]: tuple(r)[3:] for r in shapes.district_region_consistency(districts, regions).collect()}
    assert got == {1: (1, True, True), 2: (1, True, True), 3: (1, True, True), 4: (0, False, False)}


def test_layers_and_parsed_shapes(spark, harvest, districts, regions):
    layers = {(r["layer"], r["name"]): (r["num_parts"], r["num_holes"], r["area_m2"]) for r in shapes.load_boundary_layers(regions, districts).collect()}
    assert len(layers) == 6 and layers["region", "West"] == (1, 0, 2.5e9)
    ringed = spark.createDataFrame([(9, square(0, 0, 100, hole=True))], "MAP_FEATURE_ID long, GEOMETRY string")
    parsed = {r["MAP_FEATURE_ID"]: r for r in shapes.ingest_wkt_features(harvest.select("MAP_FEATURE_ID", "GEOMETRY").union(ringed)).collect()}
    assert [parsed[9][c] for c in ("kind", "srid", "num_parts", "num_rings", "num_points", "xmin", "ymax", "valid")] == ["POLYGON", 3005, 1, 2, 10, 0.0, 100.0, True]
    assert parsed[4]["kind"] is None and not parsed[4]["valid"] and parsed[5]["num_points"] == 0


def test_exported_shapes_are_in_degrees(spark, harvest):
    got = {r["MAP_FEATURE_ID"]: r["wkt_4326"] for r in shapes.export_shapes_lonlat(harvest).collect()}
    assert set(got) == {1, 2, 5}
    corner = got[1].partition("((")[2].partition(",")[0].split()
    assert [float(v) for v in corner] == pytest.approx(albers.to_lonlat_py(1000, 1000), abs=1e-6)
    roads = spark.createDataFrame([("a", 1, "LINESTRING(1000000 0, 1200000 450000)"), ("b", 2, None)], "road_section_guid string, road_section_id long, geometry string")
    (line,) = shapes.export_roads_lonlat(roads).collect()
    ends = [[float(v) for v in p.split()] for p in line["wkt_4326"].partition("(")[2].rstrip(")").split(",")]
    assert ends == [pytest.approx([-126, 45], abs=1e-6), pytest.approx([-123.2676905, 49.0315653], abs=1e-6)]


def test_stored_queries_run_only_where_marked(spark):
    root = tempfile.mkdtemp(prefix="geoferry-test-")
    spark.range(7).write.parquet(f"{root}/things.parquet")
    rows = [("Y", "SELECT * FROM things WHERE id > 2"), ("Y", "SELECT * FROM missing"), ("y", "SELECT 1"), (None, "SELECT 1")]
    control = spark.createDataFrame(rows, "customsql_ind string, customsql_query string").selectExpr(
        "*", *(f"cast('x' as string) {c}" for c in replication.CONTROL_COLUMNS if not c.startswith("customsql")))
    got = [(r["extract_rows"], r["status"]) for r in replication.custom_sql_extracts(spark, control, replication.FolderSource(root)).collect()]
    assert got == [(4, "extracted"), (None, "failed")]
