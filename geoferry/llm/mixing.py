"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoferry.llm.text import stored, word_count
from geoferry.llm.totals import running_totals
from geoferry.sources.tables import load_table

# Expected copies are counted in units of this fraction, so that sums are exact.
UNITS = 1 << 24
# Of so many places to start from, each source takes the one that brings it nearest to its target.
STARTS = 64
# A source's documents of about one size are summed up in slices of some so many documents.
SLICE = 20_000


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the size of the whole corpus by them. No target exceeds
    ``most_copies`` times its source; the excess goes to the others by weight.
    That is a common level per unit of weight, found by adding up the sources
    in the order in which they reach their limit.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, every = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    levels = limited.withColumn("level", level)
    # The first source below its limit sets the level for all that are.
    common = F.min_by(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")),
                      F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("most") / F.col("weight"))).over(every)
    target = F.least("most", F.coalesce(common * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3,
        seed: int = 17) -> DataFrame:
    """Add ``source_size, target, copies`` to documents that have ``doc_id, source, size``.

    Every document of a source expects the same number of copies, target by
    size. These are summed up within the source, starting from an
    offset, and a document is taken once for each whole number that the sum
    passes. Documents are ordered by size in steps of 9 %, so each source's
    copies come near its target in size as well as in number. The offset is the one of ``STARTS``, spread evenly from a random
    one, whose copies come nearest to the target. A document with
    null text has size 0 and may get copies of nothing; repeated rows are
    sampled one by one; an empty table gives no rows. Columns that have the names
    of the new ones are replaced, others kept. Reruns agree. ``sized`` is read more than once and
    moved between tasks, so it should hold no texts.
    """
    targets = source_targets(sized, weights, most_copies).withColumnRenamed("source", "_source")
    rows = (sized.drop("source_size", "target", "copies")
            .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("_units", F.coalesce(F.floor(F.try_divide("target", "source_size") * UNITS), F.lit(0))))
    step = F.floor(F.log2(F.col("size") + 1) * 8).cast("int")
    slices = max(16, -(-sized.count() // SLICE))
    summed = stored(running_totals(rows, "source", F.col("_units"), ["doc_id", "size"], "_before", stratum=step, salts=slices), "expected-copies")
    random = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(UNITS))

    def copies(start: Column) -> Column:
        first = F.col("_before") + start
        return F.floor((first + F.col("_units")) / UNITS) - F.floor(first / UNITS)

    starts = [random + k * (UNITS // STARTS) for k in range(STARTS)]
    taken = summed.groupBy("source", "target").agg(*(F.sum(copies(start) * F.col("size")).alias(f"_{k}") for k, start in enumerate(starts)))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"_{k}") - F.col("target")), start.alias("start")) for k, start in enumerate(starts))))
    chosen = taken.select(F.col("source").alias("_source"), nearest["start"].alias("_start"))
    placed = summed.join(chosen, F.col("source").eqNullSafe(F.col("_source")))
    return placed.withColumn("copies", copies(F.col("_start")).cast("long")).drop("_units", "_before", "_source", "_start")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = load_table(spark, tables, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target",
                             (F.col("copies") * F.col("size")).alias("taken"))
