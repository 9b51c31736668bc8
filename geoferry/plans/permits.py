"""The permit location job and the reports built on it.

Every permit row gets a region, district, latitude and longitude:

1. its harvest area shapes (by ``hva_skey``) and its road sections (by the
   GUID bytes as hex, case ignored) are attached, both joins multiplying rows;
2. the merged shape is the area shape, else a parsable road shape;
3. the merged shape's representative point (in degrees) and the district
   boundaries that wholly contain it come from per-shape tables computed once
   per distinct shape, never per permit row;
4. the location text is matched to place-name averages as a whole-string
   case-insensitive pattern, on distinct texts;
5. coordinates fall back from the shape's point to the matched name's average,
   and the region from the boundary's to the recorded one.

No permit row is dropped and repeated rows stay repeated. Permit rows are wide,
so the steps above run on their keys alone (see ``_beside_keys``) and the rows
are moved once, to join what was found for their keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoferry.functions import text, wkt
from geoferry.operators import names, spatial
from geoferry.operators.sizing import in_small_parts, left_join_by_key, spread
from geoferry.plans.shapes import (boundary_layer, with_geometry, with_lonlat, with_representative_point)
from geoferry.session import fresh_workspace, materialize, ship_package
from geoferry.sources import sinks
from geoferry.sources.tables import load_table

PERMIT_COLUMNS = [
    "ministry", "business_area", "source_system_acronym", "permit_id", "authorization_type", "cutting_permit_id",
    "harvest_auth_status", "authorization_id", "auth_status", "status_date", "issue_date",
    "current_expiry_date_calc", "location", "harvest_area", "received_date", "app_decision_date",
    "app_issuance_date", "project_name", "project_description", "property_subclass", "project_location",
    "project_id", "accepted_date", "rejected_date", "adjudication_date", "permit_status", "map_feature_id",
    "road_section_id", "road_section_status", "organization_unit_name", "nrsos_smart_form_id", "update_date",
    "ats_region_name", "hva_skey", "road_section_guid", "age"]

LOCATION_COLUMNS = PERMIT_COLUMNS + ["nr_region", "nr_district", "latitude", "longitude"]

# What a permit row's place depends on, and among how many shares the rows of a frequent key are dealt.
PLACE_KEYS = ["hva_skey", "road_section_guid", "location"]
SHARES = 64


# --------------------------------------------------------------------------
# per-shape tables


def area_shapes(harvest: DataFrame) -> DataFrame:
    """Harvest rows whose GEOMETRY parses (an empty shape still counts)."""
    return with_geometry(spread(harvest), "GEOMETRY").where(F.col("_g.valid"))


def road_rows(roads: DataFrame) -> DataFrame:
    """Every road row with its lower-case GUID and whether its shape parses."""
    return (with_geometry(spread(roads), "geometry")
            .withColumn("_guid_lower", F.lower("road_section_guid"))
            .withColumn("_road_valid", F.coalesce(F.col("_g.valid"), F.lit(False))))


def shape_points(harvest: DataFrame, roads: DataFrame) -> DataFrame:
    """Every parsable area shape and every road row, with its point in degrees.

    ``_hva`` or ``_guid_lower`` is what permits name the shape by; ``_shape``
    numbers the rows, so repeated ids stay apart. The rows are written once:
    permits and boundaries are both joined to them, and neither join parses a
    shape again.
    """
    areas = area_shapes(harvest).select(F.col("HVA_SKEY").alias("_hva"), F.lit(None).cast("string").alias("_guid_lower"),
                                        F.lit(True).alias("_parsed"), "_g")
    lines = road_rows(roads).select(F.lit(None).cast(harvest.schema["HVA_SKEY"].dataType).alias("_hva"), "_guid_lower",
                                    F.col("_road_valid").alias("_parsed"), "_g")
    pts = (with_representative_point(areas.withColumn("_area", F.lit(True)).unionByName(lines.withColumn("_area", F.lit(False))))
           .withColumns({"_px": F.col("_rp.x"), "_py": F.col("_rp.y"), "_shape": F.monotonically_increasing_id()}))
    return materialize(with_lonlat(pts, "_px", "_py", "_lon", "_lat").drop("_rp", "_px", "_py"))


def location_matches(permits: DataFrame, places: DataFrame) -> DataFrame:
    """(location, geographical_name, average_lat, average_lon) for every
    distinct location text and every place-name average it matches."""
    locs = materialize(permits.select("location").where(F.col("location").isNotNull()).distinct())
    averages = materialize(names.place_name_averages(places))
    return names.ilike_matches(locs, "location", averages, "geographical_name")


# --------------------------------------------------------------------------
# stages


def permit_shape_join(permits: DataFrame, harvest: DataFrame) -> DataFrame:
    hs = area_shapes(harvest).select(F.col("HVA_SKEY").alias("_hva"),
                                     F.col("MAP_FEATURE_ID").alias("shape_map_feature_id"),
                                     F.col("FEATURE_AREA").alias("feature_area"))
    return (left_join_by_key(permits, hs, "hva_skey", "_hva")
            .select("authorization_id", "source_system_acronym", "hva_skey", "map_feature_id",
                    "shape_map_feature_id", "feature_area"))


def permit_road_join(permits: DataFrame, roads: DataFrame) -> DataFrame:
    rs = road_rows(roads).select("_guid_lower", F.col("road_section_guid").alias("_rguid"),
                                 F.col("road_section_id").alias("_rid"), "_road_valid")
    p = permits.withColumn("guid_hex", text.hex_key(F.col("road_section_guid")))
    return (left_join_by_key(p, rs, "guid_hex", "_guid_lower")
            .select("authorization_id", "guid_hex", F.col("_rguid").alias("road_section_guid"),
                    F.col("_rid").alias("road_section_id"), F.col("_road_valid").alias("has_geometry")))


def _merged(permits: DataFrame, areas: DataFrame, roads: DataFrame) -> DataFrame:
    """Permit rows times matching area shapes times matching road rows, with
    the merged shape chosen: ``_src`` is 'area', 'road' or null.

    ``areas`` has ``_hva, _area_shape`` and ``roads`` ``_guid_lower,
    _road_shape``, null where a road's shape doesn't parse; ``_merged_shape`` is
    the chosen one's.
    """
    p = permits.withColumn("_guid_hex", text.hex_key(F.col("road_section_guid")))
    # Shape tables are joined by key; adaptive execution broadcasts them when
    # their measured size is small and otherwise splits skewed permit keys.
    p = left_join_by_key(p, areas, "hva_skey", "_hva")
    p = left_join_by_key(p, roads, "_guid_hex", "_guid_lower")
    src = (F.when(F.col("_area_shape").isNotNull(), F.lit("area"))
           .when(F.col("_road_shape").isNotNull(), F.lit("road")))
    return p.withColumn("_src", src).withColumn("_merged_shape", F.coalesce("_area_shape", "_road_shape"))


def permit_geometry_merge(permits: DataFrame, harvest: DataFrame, roads: DataFrame) -> DataFrame:
    m = _merged(permits, area_shapes(harvest).select(F.col("HVA_SKEY").alias("_hva"), F.col("GEOMETRY").alias("_area_shape")),
                road_rows(roads).select("_guid_lower", F.when(F.col("_road_valid"), F.col("geometry")).alias("_road_shape")))
    return m.select("authorization_id", "hva_skey", F.col("_guid_hex").alias("guid_hex"),
                    F.col("_src").alias("geometry_source"), F.col("_merged_shape").alias("geometry"))


def _with_places(permits: DataFrame, harvest: DataFrame, roads: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Merged rows with the merged shape's point and containing boundaries."""
    shapes = shape_points(harvest, roads)
    m = _merged(permits, shapes.where("_area").select("_hva", F.col("_shape").alias("_area_shape")),
                shapes.where("not _area").select("_guid_lower", F.when(F.col("_parsed"), F.col("_shape")).alias("_road_shape")))
    inside = spatial.containing(shapes, ["_shape"], "_g", boundary_layer(boundaries), "boundary_id")
    attrs = boundaries.select("boundary_id", F.col("nr_region_boundary").alias("_b_region"),
                              F.col("nr_district_boundary").alias("_b_district"))
    places = (shapes.where("_parsed").select("_shape", "_lon", "_lat").join(inside, "_shape", "left")
              .join(attrs, "boundary_id", "left"))
    return left_join_by_key(m, places, "_merged_shape", "_shape")


def _beside_keys(permits: DataFrame, find: Callable[[DataFrame], DataFrame], *found: str) -> DataFrame:
    """Every permit row beside the columns ``found`` of each row that ``find`` returns for its keys.

    ``find`` gets distinct keys without the other columns. A key comes once for each share of its permit rows, so that
    even the rows of a very frequent one, or without any, are joined by many tasks.
    """
    share = F.pmod(F.xxhash64("authorization_id", "map_feature_id", "road_section_id", "status_date", "update_date"), F.lit(SHARES))
    # Structs are equal if their fields are, nulls included.
    rows = permits.withColumn("_key", F.struct(*PLACE_KEYS, share.alias("_share")))
    places = find(rows.select("_key.*").distinct()).select(F.struct(*PLACE_KEYS, "_share").alias("_place_key"), *found)
    return (in_small_parts(rows, "_key").join(places, F.col("_key") == F.col("_place_key"), "left")
            .drop("_key", "_place_key"))


def permit_boundaries(permits: DataFrame, harvest: DataFrame, roads: DataFrame, boundaries: DataFrame) -> DataFrame:
    w = _beside_keys(permits, lambda keys: _with_places(keys, harvest, roads, boundaries),
                     "_src", "boundary_id", "_b_region", "_b_district")
    return w.select("authorization_id", F.col("_src").alias("geometry_source"), "boundary_id", "ats_region_name",
                    F.coalesce(F.col("_b_region"), F.col("ats_region_name")).alias("nr_region"),
                    F.col("_b_district").alias("nr_district"))


def permit_locations_detail(permits: DataFrame, harvest: DataFrame, roads: DataFrame,
                            boundaries: DataFrame, places: DataFrame) -> DataFrame:
    """The location job's rows with the matched name kept alongside."""
    matches = location_matches(permits, places).select(
        F.col("location").alias("_mloc"), F.col("geographical_name").alias("_name"),
        F.col("average_lat").alias("_avg_lat"), F.col("average_lon").alias("_avg_lon"))
    w = _beside_keys(permits, lambda keys: left_join_by_key(_with_places(keys, harvest, roads, boundaries), matches,
                                                            "location", "_mloc"),
                     "_b_region", "_b_district", "_lat", "_lon", "_name", "_avg_lat", "_avg_lon")
    has_point = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    return (w.withColumn("nr_region", F.coalesce(F.col("_b_region"), F.col("ats_region_name")))
            .withColumn("nr_district", F.col("_b_district"))
            .withColumn("latitude", F.when(has_point, F.col("_lat")).otherwise(F.col("_avg_lat")))
            .withColumn("longitude", F.when(has_point, F.col("_lon")).otherwise(F.col("_avg_lon"))))


def permit_locations(permits, harvest, roads, boundaries, places) -> DataFrame:
    return permit_locations_detail(permits, harvest, roads, boundaries, places).select(*LOCATION_COLUMNS)


def location_ilike_match(permits: DataFrame, places: DataFrame) -> DataFrame:
    matches = location_matches(permits, places).withColumnRenamed("location", "_mloc")
    return (left_join_by_key(permits, matches, "location", "_mloc")
            .select("authorization_id", "location", "geographical_name", "average_lat", "average_lon"))


def permits_located_by_name(permits: DataFrame, places: DataFrame) -> DataFrame:
    bare = permits.where(F.col("hva_skey").isNull() & F.col("road_section_guid").isNull())
    matches = location_matches(bare, places).withColumnRenamed("location", "_mloc")
    return (left_join_by_key(bare, matches, "location", "_mloc")
            .select("authorization_id", "source_system_acronym", "location", "geographical_name",
                    F.col("ats_region_name").alias("nr_region"), F.lit(None).cast("string").alias("nr_district"),
                    F.col("average_lat").alias("latitude"), F.col("average_lon").alias("longitude")))


# --------------------------------------------------------------------------
# reports


def ambiguous_location_matches(permits: DataFrame, places: DataFrame) -> DataFrame:
    matches = location_matches(permits, places)
    per = matches.groupBy("location").agg(F.array_sort(F.collect_set("geographical_name")).alias("names"))
    per = per.withColumn("n_names", F.size("names").cast("int")).where(F.col("n_names") >= 2)
    counts = permits.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("permit_rows"))
    return per.join(counts, "location").select("location", "n_names", "names", "permit_rows")


def unlocated_permits(detail: DataFrame) -> DataFrame:
    missing = detail.where(F.col("latitude").isNull() | F.col("longitude").isNull())
    reason = F.when(F.col("_name").isNotNull() & (F.col("_avg_lat").isNull() | F.col("_avg_lon").isNull()),
                    F.lit("name_without_coordinates")).otherwise(F.lit("no_point_no_name"))
    return missing.select("authorization_id", "source_system_acronym", "location", "hva_skey",
                          "road_section_guid", reason.alias("reason"))


def permit_orphan_keys(permits: DataFrame, harvest: DataFrame, roads: DataFrame) -> DataFrame:
    known_hva = harvest.select(F.col("HVA_SKEY").alias("_k")).distinct()
    known_guid = roads.select(F.lower("road_section_guid").alias("_g")).distinct()
    hva = (permits.where(F.col("hva_skey").isNotNull())
           .join(known_hva, F.col("hva_skey") == F.col("_k"), "left_anti")
           .select("authorization_id", "source_system_acronym", F.lit("hva_skey").alias("key_kind"),
                   F.col("hva_skey").cast("string").alias("key_value")))
    g = permits.where(F.col("road_section_guid").isNotNull()).withColumn("_h", text.hex_key(F.col("road_section_guid")))
    guid = (g.join(known_guid, F.col("_h") == F.col("_g"), "left_anti")
            .select("authorization_id", "source_system_acronym", F.lit("road_section_guid").alias("key_kind"),
                    F.col("_h").alias("key_value")))
    return hva.unionByName(guid)


def region_permit_summary(located: DataFrame) -> DataFrame:
    has = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return located.groupBy("nr_region", "source_system_acronym").agg(
        F.count(F.lit(1)).alias("permit_rows"), F.count(F.when(has, F.lit(1))).alias("located"),
        F.countDistinct("authorization_id").alias("authorizations"))


def duplicate_permit_rows(permits: DataFrame) -> DataFrame:
    g = permits.groupBy(*PERMIT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return g.select("authorization_id", "source_system_acronym", "status_date", "update_date", "location", "copies")


def permit_fanout(permits: DataFrame, located: DataFrame) -> DataFrame:
    """Groups of identical permit rows that come out of the location job more
    often than they went in. One aggregation over both sides, grouping on all
    36 columns (nulls group together)."""
    ins = permits.select(*PERMIT_COLUMNS, F.lit(1).alias("_in"), F.lit(0).alias("_out"))
    outs = located.select(*PERMIT_COLUMNS, F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    g = ins.unionByName(outs).groupBy(*PERMIT_COLUMNS).agg(
        F.sum("_in").cast("long").alias("input_rows"), F.sum("_out").cast("long").alias("output_rows"))
    return g.where(F.col("output_rows") > F.col("input_rows")).select(
        "authorization_id", "source_system_acronym", "location", "hva_skey", "input_rows", "output_rows")


def approx_distinct_locations(permits: DataFrame) -> DataFrame:
    """Rows with a location and an estimate (HyperLogLog++, 1% standard error)
    of distinct location texts, per source system."""
    return permits.groupBy("source_system_acronym").agg(
        F.count("location").alias("exact_rows"),
        F.approx_count_distinct("location", rsd=0.01).alias("distinct_locations"))


def harvest_authority_shape_summary(harvest: DataFrame, permits: DataFrame) -> DataFrame:
    g = with_geometry(spread(harvest), "GEOMETRY")
    per = g.groupBy("HVA_SKEY").agg(
        F.count(F.lit(1)).alias("features"),
        F.count(F.when(wkt.is_usable(F.col("_g")), F.lit(1))).alias("with_shape"),
        F.sum("FEATURE_AREA").cast("decimal(29,4)").alias("area_ha"))
    refs = (permits.where(F.col("hva_skey").isNotNull()).groupBy(F.col("hva_skey").alias("_ref"))
            .agg(F.count(F.lit(1)).alias("permit_rows")))
    out = per.join(refs, per["HVA_SKEY"] == refs["_ref"], "left")
    return out.select("HVA_SKEY", "features", "with_shape", "area_ha",
                      F.coalesce(F.col("permit_rows"), F.lit(0)).cast("long").alias("permit_rows"))


def _feature_districts(harvest: DataFrame, boundaries: DataFrame) -> DataFrame:
    """(MAP_FEATURE_ID, FEATURE_AREA, boundary_id) for features whose
    representative point lies in a district's interior."""
    df = with_representative_point(with_geometry(spread(harvest), "GEOMETRY").where(wkt.is_usable(F.col("_g"))))
    pts = materialize(df.select("MAP_FEATURE_ID", "FEATURE_AREA", F.col("_rp.x").alias("point_x"),
                                F.col("_rp.y").alias("point_y")))
    hits = spatial.holding_point(pts, ["MAP_FEATURE_ID"], "point_x", "point_y", boundary_layer(boundaries),
                                 "boundary_id")
    return pts.select("MAP_FEATURE_ID", "FEATURE_AREA").join(hits, "MAP_FEATURE_ID")


def district_feature_summary(harvest: DataFrame, boundaries: DataFrame, located: DataFrame) -> DataFrame:
    feats = _feature_districts(harvest, boundaries).groupBy("boundary_id").agg(
        F.count(F.lit(1)).alias("features"), F.sum("FEATURE_AREA").alias("_area"))
    permits = located.where(F.col("nr_district").isNotNull()).groupBy("nr_district").agg(
        F.count(F.lit(1)).alias("_permits"))
    b = boundaries.select("boundary_id", "nr_region_boundary", "nr_district_boundary")
    out = b.join(feats, "boundary_id", "left").join(permits, b["nr_district_boundary"] == permits["nr_district"], "left")
    return out.select("boundary_id", "nr_region_boundary", "nr_district_boundary",
                      F.coalesce(F.col("features"), F.lit(0)).cast("long").alias("features"),
                      F.coalesce(F.col("_area"), F.lit(0)).cast("decimal(29,4)").alias("feature_area_ha"),
                      F.coalesce(F.col("_permits"), F.lit(0)).cast("long").alias("permits"))


def feature_area_quantiles(harvest: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Approximate quartiles of recorded feature area per district (the
    percentile sketch merges partial results, so no district's values are
    gathered in one place)."""
    feats = _feature_districts(harvest, boundaries).where(F.col("FEATURE_AREA").isNotNull())
    q = feats.groupBy("boundary_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("FEATURE_AREA", [0.25, 0.5, 0.75], 10_000).alias("_q"))
    return q.select("boundary_id", "n", F.col("_q")[0].cast("decimal(19,4)").alias("p25"),
                    F.col("_q")[1].cast("decimal(19,4)").alias("p50"), F.col("_q")[2].cast("decimal(19,4)").alias("p75"))


# --------------------------------------------------------------------------
# jobs over a folder of landed tables


def _load(spark: SparkSession, d: str, *tables: str):
    ship_package(spark)
    return [load_table(spark, d, t) for t in tables]


_ALL = ("permit_records", "harvest_shapes", "road_sections", "nr_boundaries", "place_names")


def publish_permit_table(located: DataFrame, table: str) -> DataFrame:
    """Commit the location job's rows as the dashboard's permit table and
    return the committed rows."""
    sinks.commit(located, table)
    return sinks.read_table(located.sparkSession, table)


def permit_locations_job(spark, tables_dir, table: str | None = None):
    """The flagship job: locate every permit row and publish the permit table."""
    located = permit_locations(*_load(spark, tables_dir, *_ALL))
    return publish_permit_table(located, table or f"{fresh_workspace(spark, 'permit-table')}/permit_locations")


def permit_shape_join_job(spark, tables_dir):
    return permit_shape_join(*_load(spark, tables_dir, "permit_records", "harvest_shapes"))


def permit_road_join_job(spark, tables_dir):
    return permit_road_join(*_load(spark, tables_dir, "permit_records", "road_sections"))


def permit_geometry_merge_job(spark, tables_dir):
    return permit_geometry_merge(*_load(spark, tables_dir, "permit_records", "harvest_shapes", "road_sections"))


def permit_boundaries_job(spark, tables_dir):
    return permit_boundaries(*_load(spark, tables_dir, "permit_records", "harvest_shapes", "road_sections",
                                    "nr_boundaries"))


def place_name_averages_job(spark, tables_dir):
    return names.place_name_averages(*_load(spark, tables_dir, "place_names"))


def location_ilike_match_job(spark, tables_dir):
    return location_ilike_match(*_load(spark, tables_dir, "permit_records", "place_names"))


def permits_located_by_name_job(spark, tables_dir):
    return permits_located_by_name(*_load(spark, tables_dir, "permit_records", "place_names"))


def ambiguous_location_matches_job(spark, tables_dir):
    return ambiguous_location_matches(*_load(spark, tables_dir, "permit_records", "place_names"))


def unlocated_permits_job(spark, tables_dir):
    return unlocated_permits(permit_locations_detail(*_load(spark, tables_dir, *_ALL)))


def permit_orphan_keys_job(spark, tables_dir):
    return permit_orphan_keys(*_load(spark, tables_dir, "permit_records", "harvest_shapes", "road_sections"))


def region_permit_summary_job(spark, tables_dir):
    return region_permit_summary(permit_locations(*_load(spark, tables_dir, *_ALL)))


def duplicate_permit_rows_job(spark, tables_dir):
    return duplicate_permit_rows(*_load(spark, tables_dir, "permit_records"))


def permit_fanout_job(spark, tables_dir):
    inputs = _load(spark, tables_dir, *_ALL)
    return permit_fanout(inputs[0], permit_locations(*inputs))


def approx_distinct_locations_job(spark, tables_dir):
    return approx_distinct_locations(*_load(spark, tables_dir, "permit_records"))


def harvest_authority_shape_summary_job(spark, tables_dir):
    return harvest_authority_shape_summary(*_load(spark, tables_dir, "harvest_shapes", "permit_records"))


def district_feature_summary_job(spark, tables_dir):
    inputs = _load(spark, tables_dir, *_ALL)
    return district_feature_summary(inputs[1], inputs[3], permit_locations(*inputs))


def feature_area_quantiles_job(spark, tables_dir):
    return feature_area_quantiles(*_load(spark, tables_dir, "harvest_shapes", "nr_boundaries"))


# --------------------------------------------------------------------------
# reference SQL (DuckDB)

PLACE_NAME_AVERAGES_SQL = """
SELECT geographical_name, avg(latitude) AS average_lat, avg(longitude) AS average_lon
FROM place_names GROUP BY geographical_name
"""

LOCATION_ILIKE_MATCH_SQL = f"""
SELECT p.authorization_id, p.location, g.geographical_name, g.average_lat, g.average_lon
FROM permit_records p
LEFT JOIN ({PLACE_NAME_AVERAGES_SQL}) g ON p.location ILIKE g.geographical_name ESCAPE '\\'
"""

PERMITS_LOCATED_BY_NAME_SQL = f"""
SELECT p.authorization_id, p.source_system_acronym, p.location, g.geographical_name,
       p.ats_region_name AS nr_region, CAST(NULL AS VARCHAR) AS nr_district,
       g.average_lat AS latitude, g.average_lon AS longitude
FROM permit_records p
LEFT JOIN ({PLACE_NAME_AVERAGES_SQL}) g ON p.location ILIKE g.geographical_name ESCAPE '\\'
WHERE p.hva_skey IS NULL AND p.road_section_guid IS NULL
"""

DUPLICATE_PERMIT_ROWS_SQL = f"""
SELECT authorization_id, source_system_acronym, status_date, update_date, location, count(*) AS copies
FROM permit_records
GROUP BY {", ".join(PERMIT_COLUMNS)}
HAVING count(*) >= 2
"""

PERMIT_ORPHAN_KEYS_SQL = """
SELECT authorization_id, source_system_acronym, 'hva_skey' AS key_kind, CAST(hva_skey AS VARCHAR) AS key_value
FROM permit_records p
WHERE hva_skey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM harvest_shapes h WHERE h."HVA_SKEY" = p.hva_skey)
UNION ALL
SELECT authorization_id, source_system_acronym, 'road_section_guid', lower(hex(road_section_guid))
FROM permit_records p
WHERE road_section_guid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM road_sections r WHERE lower(r.road_section_guid) = lower(hex(p.road_section_guid)))
"""


# --------------------------------------------------------------------------
# monthly trend


def permit_backlog_monthly(permits: DataFrame) -> DataFrame:
    """Applications received, closed and open at the end of each month, per source system.

    Repeated rows count once. An application closes at its decision or rejection, whichever
    comes first but not before it was received. Every system has a row for every month in which any
    application could be received, quiet months too.
    """
    received = F.col("received_date")
    closing = F.least(*[F.when(F.col(c) >= received, F.col(c)) for c in ("app_decision_date", "rejected_date")])

    def event(at: Column, is_received: int) -> Column:
        return F.struct(F.trunc(at.cast("date"), "month").alias("month"), F.lit(is_received).alias("received"),
                        F.lit(1 - is_received).alias("closed"))

    events = (permits.where(received.isNotNull()).select(*PERMIT_COLUMNS).distinct()
              .select("source_system_acronym", F.explode(F.array(event(received, 1), event(closing, 0))).alias("_e"))
              .select("source_system_acronym", "_e.*").where("month is not null"))
    sums = [F.sum(c).cast("long").alias(c) for c in ("received", "closed")]
    monthly = materialize(events.groupBy("source_system_acronym", "month").agg(*sums))
    first, last = monthly.where("received > 0").agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    quiet = monthly.select("source_system_acronym").distinct().select(
        "source_system_acronym", F.explode(months).alias("month"), F.lit(0).alias("received"), F.lit(0).alias("closed"))
    so_far = Window.partitionBy("source_system_acronym").orderBy("month")
    return (monthly.unionByName(quiet).where(F.col("month") <= F.lit(last).cast("date"))
            .groupBy("source_system_acronym", "month").agg(*sums)
            .withColumn("open_at_end", F.sum(F.col("received") - F.col("closed")).over(so_far)))


def permit_backlog_monthly_job(spark, tables_dir):
    return permit_backlog_monthly(load_table(spark, tables_dir, "permit_records"))
