"""Places of the gazetteer as readable locations: the one nearest to a feature, and those that texts mention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.functions import albers
from geoferry.operators import names
from geoferry.operators.neighbours import nearest
from geoferry.operators.sizing import spread
from geoferry.plans import dashboard
from geoferry.plans.shapes import with_geometry, with_representative_point
from geoferry.session import materialize, ship_package
from geoferry.sources.tables import load_table

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def nearest_place_names(harvest: DataFrame, roads: DataFrame, places: DataFrame) -> DataFrame:
    """Every harvest feature and road section with the nearest place and its distance in metres.

    Distances are straight lines in the BC Albers plane. Repeated names are separate places, and the smallest id wins
    ties. A feature without a point keeps its row, with nulls. Places outside the valid range of degrees don't count.
    """
    shapes = (harvest.select(F.lit("harvest").alias("feature_kind"), F.col("MAP_FEATURE_ID").cast("string").alias("feature_key"),
                             F.col("GEOMETRY").alias("_wkt"))
              .unionAll(roads.select(F.lit("road"), "road_section_guid", "geometry")))
    points = with_representative_point(with_geometry(spread(shapes), "_wkt"))
    points = materialize(points.select("feature_kind", "feature_key", F.col("_rp.x").alias("x"), F.col("_rp.y").alias("y"),
                                       F.monotonically_increasing_id().alias("_row")))
    metres = albers.from_lonlat(F.col("longitude"), F.col("latitude"))
    known = (places.where("latitude between -90 and 90 and longitude between -180 and 180")
             .select("geographical_name_id", metres.alias("_m")).select("geographical_name_id", "_m.x", "_m.y"))
    found = nearest(points, "_row", known, "geographical_name_id")
    named = found.join(places.select("geographical_name_id", "geographical_name"), "geographical_name_id")
    return points.join(named, "_row", "left").select("feature_kind", "feature_key", "geographical_name_id", "geographical_name", "distance_m")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD_CHARACTER}+)"), 1)


def _quoted(text: Column) -> Column:
    """A regular expression that finds ``text`` itself, standing free of other words."""
    literal = F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(F.lit(f"(?<!{WORD_CHARACTER})\\Q"), literal, F.lit(f"\\E(?!{WORD_CHARACTER})"))


def mentioned_places(texts: DataFrame, text_col: str, places: DataFrame) -> DataFrame:
    """(text, every place whose name stands in it as whole words), case ignored. ``texts`` holds distinct texts.

    The words of a name follow each other in a text that mentions it. So texts and names meet by the first two words
    of the name, or its only one, and only these pairs are compared in full.
    """
    name = F.lower(F.trim("geographical_name"))
    keyed = places.withColumns({"_name": name, "_w": _words(name)}).where(F.size("_w") > 0)
    keyed = keyed.withColumn("_key", F.array_join(F.slice("_w", 1, 2), " ")).drop("_w")
    words = texts.where(F.col(text_col).isNotNull()).withColumn("_text", F.lower(text_col)).withColumn("_w", _words(F.col("_text")))
    pairs = F.zip_with("_w", F.slice("_w", F.lit(2), F.size("_w")), lambda a, b: F.concat(a, F.lit(" "), b))
    offered = words.withColumn("_key", F.explode(F.array_distinct(F.concat("_w", pairs)))).drop("_w")
    hits = offered.join(keyed, "_key").where(F.regexp_like("_text", _quoted(F.col("_name"))))
    return hits.withColumn("name_length", F.length("_name")).drop("_key", "_text", "_name")


def locate_authorizations_by_mention(ats: DataFrame, located: DataFrame, places: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Authorizations without a location in ``located``, placed by the longest place name that their free text mentions.

    On ties the place with the smallest id counts, then the text first in code-point order. Names without a letter or
    digit and places without both coordinates don't count. Authorizations that mention no place have no row.
    """
    open_ = ats.join(located.where("match_type is not null").select("AUTHORIZATION_ID"), "AUTHORIZATION_ID", "left_anti")
    open_ = materialize(open_.select("AUTHORIZATION_ID", "PROJECT_LOCATION").distinct())
    known = (names.first_per_name(places).where("latitude is not null and longitude is not null")
             .where(F.col("geographical_name").rlike(r"[\p{L}\p{N}]")))
    hits = mentioned_places(spread(open_.select("PROJECT_LOCATION").distinct()), "PROJECT_LOCATION", known)
    # The best place of each text first, so that a text shared by many authorizations meets them only once.
    order = F.struct(-F.col("name_length"), "geographical_name_id")
    place = F.struct("name_length", "geographical_name_id", "geographical_name", "longitude", "latitude")
    best = hits.groupBy("PROJECT_LOCATION").agg(F.min_by(place, order).alias("_p"))
    chosen = F.struct(-F.col("_p.name_length"), F.col("_p.geographical_name_id"), F.col("PROJECT_LOCATION"))
    found = (open_.join(best, "PROJECT_LOCATION").groupBy("AUTHORIZATION_ID")
             .agg(F.min_by(F.struct("PROJECT_LOCATION", "_p"), chosen).alias("_b"))
             .select("AUTHORIZATION_ID", "_b.PROJECT_LOCATION", "_b._p.geographical_name", "_b._p.longitude", "_b._p.latitude"))
    found = found.withColumn("_m", albers.from_lonlat(F.col("longitude"), F.col("latitude")))
    found = found.withColumns({"point_x": F.col("_m.x"), "point_y": F.col("_m.y")}).drop("_m")
    return dashboard.with_district(found, "AUTHORIZATION_ID", boundaries).select(
        "AUTHORIZATION_ID", "PROJECT_LOCATION", "geographical_name", "longitude", "latitude", "nr_region", "nr_district")


# --------------------------------------------------------------------------
# jobs over a folder of landed tables


def nearest_place_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return nearest_place_names(*(load_table(spark, tables_dir, t) for t in ("harvest_shapes", "road_sections", "place_names")))


def locate_authorizations_by_mention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = dashboard.locate_authorizations_job(spark, tables_dir)
    ats, places, boundaries = (load_table(spark, tables_dir, t) for t in ("ats_records", "place_names", "nr_boundaries"))
    return locate_authorizations_by_mention(ats, located, places, boundaries)
