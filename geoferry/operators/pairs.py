"""Pairs of neighbouring shapes within and between large tables, and the groups that such pairs form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoferry.session import fresh_workspace


def _cells(lo: str, hi: str, width: Column) -> Column:
    return F.explode(F.sequence(F.floor(F.col(lo) / width), F.floor(F.col(hi) / width)))


def _spread(boxes: DataFrame) -> DataFrame:
    """Boxes by the cells of ``_level`` that they reach; a cell of level n is 2**n wide."""
    width = F.pow(F.lit(2.0), F.col("_level"))
    return boxes.withColumn("cx", _cells("xmin", "xmax", width)).withColumn("cy", _cells("ymin", "ymax", width))


def meeting_boxes(left: DataFrame, right: DataFrame, within: float = 0.0) -> DataFrame:
    """(a, b) for every box of ``left`` and ``right`` (id, xmin, ymin, xmax, ymax) less than ``within`` apart on both axes.

    Every box is at home in grid cells about as wide as itself, at most four, and meets the boxes of its own size and
    smaller ones there. So a few huge shapes among many small ones cost few comparisons, and no cell width has to suit
    all. A pair counts only in the cell that holds the lower left corner of what both boxes share, hence once.
    """
    def sized(boxes, grow):
        box = boxes.select("id", *((F.col(c) - grow).alias(c) for c in ("xmin", "ymin")),
                           *((F.col(c) + grow).alias(c) for c in ("xmax", "ymax"))).where("xmin is not null")
        extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"), F.lit(1.0))
        return box.withColumn("_size", F.ceil(F.log2(extent)).cast("int"))

    left, right = sized(left, within), sized(right, 0.0)
    # One number for each power of two between the smallest and the largest shape.
    levels = sorted(r[0] for r in left.select("_size").union(right.select("_size")).distinct().collect())
    if not levels:
        return left.select(F.col("id").alias("a")).join(right.select(F.col("id").alias("b")), F.lit(False))

    def meet(large, small, strictly):
        home = _spread(large.withColumn("_level", F.col("_size")))
        above = F.filter(F.array(*map(F.lit, levels)), lambda n: (n > F.col("_size")) if strictly else (n >= F.col("_size")))
        guests = _spread(small.withColumn("_level", F.explode(above)))
        width = F.pow(F.lit(2.0), F.col("_level"))
        h, g = home.alias("h"), guests.alias("g")
        x, y = F.greatest("h.xmin", "g.xmin"), F.greatest("h.ymin", "g.ymin")
        return (h.join(g, ["_level", "cx", "cy"])
                .where((x <= F.least("h.xmax", "g.xmax")) & (y <= F.least("h.ymax", "g.ymax"))
                       & (F.floor(x / width) == F.col("cx")) & (F.floor(y / width) == F.col("cy"))))

    return (meet(left, right, False).select(F.col("h.id").alias("a"), F.col("g.id").alias("b"))
            .unionAll(meet(right, left, True).select(F.col("g.id").alias("a"), F.col("h.id").alias("b"))))


def _written(df: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder. Unlike a checkpoint, it forgets the size estimate of the plan behind it,
    which joins would otherwise multiply round after round."""
    path = fresh_workspace(df.sparkSession, "groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def groups(links: DataFrame) -> DataFrame:
    """(id, group_id) for every id in ``links`` (a, b): the smallest id that a chain of links leads to.

    Every id points at the smallest id known to it. A round lets each link join what its two ends point at, the larger
    to the smallest such partner, and then follows the pointers once more. Links inside one group drop out, so
    that rounds get smaller; long chains halve rather than shrink by one. Each round is written to the shared folder.
    """
    ends = links.select("a", "b").union(links.select("b", "a"))
    found = _written(ends.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("group_id")))
    open_links = links
    while True:
        # Follow pointers to their ends: each step doubles the way that a pointer covers.
        while True:
            onward = found.select(F.col("id").alias("group_id"), F.col("group_id").alias("_next"))
            moved = found.join(onward, "group_id").select("id", F.col("_next").alias("group_id"), (F.col("_next") != F.col("group_id")).alias("_moved"))
            moved = _written(moved)
            found = moved.drop("_moved")
            if moved.where("_moved").isEmpty():
                break
        at = lambda end: found.select(F.col("id").alias(end), F.col("group_id").alias(f"_{end}"))
        open_links = _written(open_links.join(at("a"), "a").join(at("b"), "b").where("_a <> _b")
                                 .select(F.greatest("_a", "_b").alias("a"), F.least("_a", "_b").alias("b")).distinct())
        if open_links.isEmpty():
            return found
        # A group's end points at its smallest partner; all others follow in the next round.
        hops = open_links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("_to"))
        found = _written(found.join(hops, "id", "left").select("id", F.coalesce("_to", "group_id").alias("group_id")))
