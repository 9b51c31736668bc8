"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoferry.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a, b``); the root is the component's smallest node.

    Each round points all larger neighbours of a node at its smallest one, then
    its smaller neighbours at the smallest of these, until every link leads
    straight to a root. Only minima are taken per node, so a node with very many
    links is summed up by many tasks. The number of rounds grows with the
    logarithm of the longest path.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        wide = wide.distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        moved = wide.join(least, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        after = stored(moved.where("a <> b").distinct(), "links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            roots = after.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        links = after
