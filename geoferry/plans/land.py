"""Harvest features against their surroundings: land claimed twice, and openings that lie close together.

Shapes are WKT in BC Albers metres. Null shapes and unusable ones (see ``wkt.with_shape_problem``) take no part.
Feature ids are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoferry.functions import udfs, wkt
from geoferry.operators.pairs import groups, meeting_boxes
from geoferry.operators.sizing import spread
from geoferry.plans.geocode import parcel_first_per_pid
from geoferry.plans.shapes import with_geometry
from geoferry.session import materialize, ship_package
from geoferry.sources.tables import load_table

OPENING_DISTANCE = 500.0


def _usable(shapes: DataFrame, key: str, text: str, *others: str) -> DataFrame:
    """(id, others..., shape, box corners) of every usable shape, parsed once."""
    sound = wkt.with_shape_problem(shapes.where(F.col(text).isNotNull()), text, "_problem").where("_problem is null")
    g = F.col("_g")
    return materialize(with_geometry(spread(sound), text).select(
        F.col(key).alias("id"), *others, udfs.flat(g).alias("shape"), wkt.bbox(g).alias("_box")).select("*", "_box.*").drop("_box"))


def _side(shapes: DataFrame, end: str) -> DataFrame:
    return shapes.select(F.col("id").alias(end), F.col("shape").alias(f"_{end}"))


def harvest_land_conflicts(harvest: DataFrame, parcels: DataFrame, least_m2: float = 1.0) -> DataFrame:
    """Land claimed twice: each harvest feature with every parcel, and with every feature of another harvest authority,
    that it shares more than ``least_m2`` square metres with.

    Two features are given once, the smaller id first. A repeated parcel counts with its first shape. Features without
    an authority key conflict with parcels only.
    """
    features = _usable(harvest, "MAP_FEATURE_ID", "GEOMETRY", "HVA_SKEY")
    plots = _usable(parcel_first_per_pid(parcels), "PID", "SHAPE")
    holder = features.select("id", "HVA_SKEY")
    rivals = (meeting_boxes(features, features).where("a < b")
              .join(holder.toDF("a", "_one"), "a").join(holder.toDF("b", "_two"), "b").where("_one <> _two"))

    def shared(conflict, pairs, others):
        return (pairs.select("a", "b").join(_side(features, "a"), "a").join(_side(others, "b"), "b")
                .select(F.lit(conflict).alias("conflict"), F.col("a").alias("MAP_FEATURE_ID"), F.col("b").alias("other_id"),
                        udfs.shared_area("_a", "_b").alias("overlap_m2")))

    found = shared("parcel", meeting_boxes(features, plots), plots).unionAll(shared("authority", rivals, features))
    return found.where(F.col("overlap_m2") > least_m2)


def harvest_opening_clusters(harvest: DataFrame, distance: float = OPENING_DISTANCE) -> DataFrame:
    """Harvest features grouped into continuous openings, with the number of features and the recorded hectares of each.

    Features at most ``distance`` metres apart belong together, and so do all that a chain of such neighbours joins. An
    opening is named for its smallest feature id. Features with the same shape are compared with others once.
    """
    keyed = harvest.withColumn("_same", F.sha2("GEOMETRY", 256))
    features = _usable(keyed, "MAP_FEATURE_ID", "GEOMETRY", "FEATURE_AREA", "_same")
    first = features.groupBy("_same").agg(F.min("id").alias("first_id"))
    shapes = materialize(features.join(first.select(F.col("first_id").alias("id")), "id", "left_semi"))
    near = (meeting_boxes(shapes, shapes, distance).where("a < b")
            .join(_side(shapes, "a"), "a").join(_side(shapes, "b"), "b")
            .where(udfs.within_distance("_a", "_b", F.lit(distance))).select("a", "b"))
    opening = groups(materialize(near)).withColumnRenamed("id", "first_id")
    member = materialize(features.join(first, "_same").join(opening, "first_id", "left").select(
        F.col("id").alias("MAP_FEATURE_ID"), F.coalesce("group_id", "first_id").alias("cluster_id"), "FEATURE_AREA"))
    totals = member.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_features"),
        F.coalesce(F.sum("FEATURE_AREA"), F.lit(0)).cast("decimal(29,4)").alias("cluster_area_ha"))
    return member.join(totals, "cluster_id").select("MAP_FEATURE_ID", "cluster_id", "cluster_features", "cluster_area_ha")


# --------------------------------------------------------------------------
# jobs


def harvest_land_conflicts_job(spark, tables_dir):
    ship_package(spark)
    return harvest_land_conflicts(load_table(spark, tables_dir, "harvest_shapes"), load_table(spark, tables_dir, "parcels"))


def harvest_opening_clusters_job(spark, tables_dir):
    ship_package(spark)
    return harvest_opening_clusters(load_table(spark, tables_dir, "harvest_shapes"))
