"""The dashboard's tables: located permits, exported features and authorizations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.functions import albers, wkt
from geoferry.operators import spatial
from geoferry.plans import exports, geocode, permits
from geoferry.plans.shapes import boundary_layer, with_geometry, with_lonlat, with_representative_point
from geoferry.session import materialize, shared_dir, ship_package
from geoferry.sources import sinks
from geoferry.sources.tables import load_table

POINT = ["AUTHORIZATION_ID", "match_type", "longitude", "latitude", "point_x", "point_y"]


def _at_place(matches: DataFrame, match_type: str) -> DataFrame:
    """Matches of a place, with its point in metres too."""
    metres = albers.from_lonlat(F.col("longitude"), F.col("latitude"))
    return (matches.withColumns({"_m": metres, "match_type": F.lit(match_type)})
            .withColumns({"point_x": F.col("_m.x"), "point_y": F.col("_m.y")}).select(*POINT))


def authorization_points(results: dict[str, DataFrame]) -> DataFrame:
    """One best point per located authorization, from the results of the geocoding cascade.

    An exact match comes before a fuzzy one and that before a parcel. Of several
    exact matches the latest received record counts, then the location first in
    code-point order; of several parcels with a usable shape the one with the smallest PID.
    """
    latest_first = F.struct(F.col("RECEIVED_DATE").isNull(), F.lit("9999-12-31").cast("timestamp_ntz") - F.col("RECEIVED_DATE"),
                            "PROJECT_LOCATION")
    exact = (results["exact"].where("longitude is not null").groupBy("AUTHORIZATION_ID")
             .agg(F.min_by(F.struct("longitude", "latitude"), latest_first).alias("_p")).select("AUTHORIZATION_ID", "_p.*"))
    fuzzy = results["fuzzy"].where("longitude is not null and latitude is not null")
    shapes = with_geometry(results["parcel"].where("SHAPE is not null"), "SHAPE").where(wkt.is_usable(F.col("_g")))
    first = shapes.groupBy("AUTHORIZATION_ID").agg(F.min_by("SHAPE", "PID").alias("SHAPE"))
    parcel = with_representative_point(with_geometry(first, "SHAPE")).select(
        "AUTHORIZATION_ID", F.lit("parcel").alias("match_type"), F.col("_rp.x").alias("point_x"), F.col("_rp.y").alias("point_y"))
    found = (_at_place(exact, "exact").unionByName(_at_place(fuzzy, "fuzzy"))
             .unionByName(with_lonlat(parcel, "point_x", "point_y").select(*POINT)))
    # The kinds sort in the order in which they count.
    return found.groupBy("AUTHORIZATION_ID").agg(F.min_by(F.struct(*POINT[1:]), F.expr(
        "array_position(array('exact', 'fuzzy', 'parcel'), match_type)")).alias("_b")).select("AUTHORIZATION_ID", "_b.*")


def with_district(points: DataFrame, key: str, boundaries: DataFrame) -> DataFrame:
    """Add ``nr_region`` and ``nr_district`` of the district whose interior holds (point_x, point_y); of
    several the one with the smallest id. ``key`` identifies a row."""
    points = materialize(points)
    held = spatial.holding_point(points, [key], "point_x", "point_y", boundary_layer(boundaries), "boundary_id")
    names = boundaries.select("boundary_id", F.col("nr_region_boundary").alias("nr_region"), F.col("nr_district_boundary").alias("nr_district"))
    district = held.groupBy(key).agg(F.min("boundary_id").alias("boundary_id")).join(names, "boundary_id").drop("boundary_id")
    return points.join(district, key, "left")


def locate_authorizations(ats: DataFrame, results: dict[str, DataFrame], boundaries: DataFrame) -> DataFrame:
    """Every authorization with its best location, region and district, or nulls if it has none."""
    located = with_district(authorization_points(results), "AUTHORIZATION_ID", boundaries)
    return (ats.select("AUTHORIZATION_ID").distinct().join(located, "AUTHORIZATION_ID", "left")
            .select("AUTHORIZATION_ID", "match_type", "longitude", "latitude", "nr_region", "nr_district"))


# --------------------------------------------------------------------------
# jobs over a folder of landed tables


def locate_authorizations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    ats, places, parcels, boundaries = (load_table(spark, tables_dir, t) for t in ("ats_records", "place_names", "parcels", "nr_boundaries"))
    return locate_authorizations(ats, geocode.write_cascade(ats, places, parcels), boundaries)


def refresh_dashboard_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the dashboard's tables and publish them under ``<root>/permits``, ``features`` and ``authorizations``.

    Without ``root`` they are in ``geoferry-dashboard`` in the shared folder, the same place on every run. Readers open
    them with ``sinks.read_table``. No table is replaced before the rows of all three are written. Returns the size of each.
    """
    ship_package(spark)
    root = root or f"{shared_dir(spark)}/geoferry-dashboard"
    permit, harvest, roads, boundaries, regions, places, records = (load_table(spark, tables_dir, t) for t in (
        "permit_records", "harvest_shapes", "road_sections", "nr_boundaries", "nr_regions", "place_names", "fta_exports"))
    sinks.commit_all({
        f"{root}/permits": permits.permit_locations(permit, harvest, roads, boundaries, places),
        f"{root}/features": exports.locate_features(exports.parse_fta_exports(records)[0], regions, boundaries),
        f"{root}/authorizations": locate_authorizations_job(spark, tables_dir)})
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    sizes = [sinks.read_table(spark, f"{root}/{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("table_rows"),
                                                           F.count_if(located).alias("located_rows"))
             for name in ("permits", "features", "authorizations")]
    return sizes[0].unionAll(sizes[1]).unionAll(sizes[2])
