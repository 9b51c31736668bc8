"""Size checks that guard every broadcast, and even shares of rows for every task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when both its row count and its weight (an
# estimate of its serialised size in bytes) stay under these bounds.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Wide rows that one task of a join should get.
ROWS_PER_TASK = 100_000


def fits_in_broadcast(df: DataFrame, weight: Column | None = None,
                      max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure ``df`` (one small aggregate job) and say whether it may be broadcast.

    ``weight`` estimates bytes per row; without it 64 bytes per row are assumed.
    The aggregate stops early in spirit: it is only run on sides that are
    expected to be small (layers, gazetteers, per-cell indexes).
    """
    w = weight if weight is not None else F.lit(64)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(w.cast("long")).alias("b")).first()
    n, b = row["n"], row["b"] or 0
    return n <= max_rows and b <= max_bytes


def broadcast_if_small(df: DataFrame, weight: Column | None = None, **bounds) -> DataFrame:
    """``F.broadcast(df)`` when it passes the size check, else ``df`` unchanged,
    leaving Spark to plan a shuffle join (with adaptive skew handling)."""
    return F.broadcast(df) if fits_in_broadcast(df, weight, **bounds) else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an under-partitioned input across all cores before CPU-heavy
    per-row work (geometry parsing, kernels). Inputs that already have at least
    as many partitions as the cluster has cores pass through untouched, so on
    large multi-file tables this adds no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def in_small_parts(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` to so many tasks that each gets about ``ROWS_PER_TASK`` rows. Smaller tables, for which
    the session's number of shuffle partitions does, are left to the join that follows."""
    parts = -(-df.count() // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key) if parts > usual else df


def left_join_by_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` with the rows of ``right`` of the same key, if any. No column may be in both.

    Rows without a key match nothing, but a plain join sends them all to one task. Here the join also compares a hash of
    the key, for which such rows have a hash of their own columns, so that they are dealt to all tasks.
    """
    kind = left.schema[left_key].dataType
    own = F.when(F.col(left_key).isNull(), F.xxhash64(*left.columns)).otherwise(F.xxhash64(left_key))
    # Small numbers take little room in a shuffle.
    dealt = left.withColumn("_dealt_left", F.pmod(own, F.lit(1000)))
    keyed = right.withColumn("_dealt_right", F.pmod(F.xxhash64(F.col(right_key).cast(kind)), F.lit(1000)))
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_dealt_left") == F.col("_dealt_right"))
    return dealt.join(keyed, same, "left").drop("_dealt_left", "_dealt_right")
