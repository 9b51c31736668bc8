"""The nearest of many places for each of many points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoferry.session import materialize

# A search that finds nothing certain goes on with cells so many times as wide.
GROWTH = 4


def _cell(v: Column, width: float) -> Column:
    return F.floor(v / F.lit(width)).cast("long")


def _beside(points: DataFrame, around: DataFrame) -> DataFrame:
    """Points with the places around them. Each place stands in nine cells, which Spark's estimate for a broadcast leaves out."""
    return points.join(around.hint("merge"), ["cx", "cy"])


def nearest(points: DataFrame, key: str, places: DataFrame, place_id: str) -> DataFrame:
    """(``key``, ``place_id``, distance_m): the place nearest to each point, the smallest id on ties.

    Both sides have ``x`` and ``y`` in metres. A point looks at the places in the nine grid cells around it. What it
    finds is certain if nothing outside these cells can be as near; the other points look again with wider cells. The
    first width gives a cell about one place, so that few points need a second look and none meets all places but
    those that lie far from every place. The smallest distance is found first and the place at that distance second:
    Spark keeps the smallest number of each point in a hash table, but would sort all pairs for the smallest of
    (distance, place). Points without coordinates have no row, nor has any point without places.
    """
    at = places.where("x is not null and y is not null").groupBy("x", "y").agg(F.min(place_id).alias(place_id))
    at = materialize(at.select(F.col("x").alias("_px"), F.col("y").alias("_py"), place_id))
    n, wide, high = at.agg(F.count("*"), F.max("_px") - F.min("_px"), F.max("_py") - F.min("_py")).first()
    left = materialize(points.where("x is not null and y is not null").select(key, "x", "y"))
    width = max((max(wide or 0.0, 1000.0) * max(high or 0.0, 1000.0) / max(n, 1)) ** 0.5, 1.0)
    found = []
    while n and not left.isEmpty():
        around = (at.withColumn("cx", F.explode(F.sequence(_cell(F.col("_px"), width) - 1, _cell(F.col("_px"), width) + 1)))
                  .withColumn("cy", F.explode(F.sequence(_cell(F.col("_py"), width) - 1, _cell(F.col("_py"), width) + 1))))
        here = left.withColumn("cx", _cell(F.col("x"), width)).withColumn("cy", _cell(F.col("y"), width))
        distance = F.hypot(F.col("x") - F.col("_px"), F.col("y") - F.col("_py"))
        # The way to the nearest side of the nine cells.
        reach = width + F.least(F.col("x") - F.col("cx") * width, (F.col("cx") + 1) * width - F.col("x"),
                                F.col("y") - F.col("cy") * width, (F.col("cy") + 1) * width - F.col("y"))
        best = _beside(here, around).groupBy(key, "x", "y", "cx", "cy").agg(F.min(distance).alias("distance_m"))
        near = materialize(best.where(F.col("distance_m") < reach))
        sure = materialize(_beside(near, around).where(distance == F.col("distance_m"))
                           .groupBy(key, "distance_m").agg(F.min(place_id).alias(place_id)).select(key, place_id, "distance_m"))
        found.append(sure)
        left = materialize(left.join(sure.select(key), key, "left_anti"))
        width *= GROWTH
    if not found:
        return left.join(at, F.lit(False)).select(key, place_id, F.lit(None).cast("double").alias("distance_m"))
    return reduce(DataFrame.unionAll, found)
