"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, key: str, amount: Column, order: list[str], out: str,
                   stratum: Column | None = None, salts: int = 256) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows before this one with the same ``key``.

    Rows are ordered by ``stratum`` first, then by a hash of the ``order``
    columns, then by those columns. The hash cuts every key into ``salts``
    slices per stratum, so that a key holding a third of all rows is still
    summed by many tasks; only the slices' sums, at most ``salts`` for each
    stratum, meet in one window. ``amount`` must be an integer, which makes the
    totals equal on every run. Null keys form a group of their own. ``df`` is
    read twice.
    """
    cut = df.withColumns({"_stratum": stratum if stratum is not None else F.lit(0),
                          "_salt": F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"),
                          "_amount": amount.cast("long")})
    slices = ["_stratum", "_salt"]
    earlier = Window.partitionBy("_key").orderBy("_in_stratum", "_in_salt").rowsBetween(Window.unboundedPreceding, -1)
    sums = (cut.groupBy(F.col(key).alias("_key"), *(F.col(c).alias(f"_in{c}") for c in slices))
            .agg(F.sum("_amount").alias("_sum"))
            .withColumn("_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))))
    within = Window.partitionBy(key, *slices).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = cut.withColumn("_inner", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    same = (F.col(key).eqNullSafe(F.col("_key")) & (F.col("_stratum") == F.col("_in_stratum"))
            & (F.col("_salt") == F.col("_in_salt")))
    return (rows.join(sums, same).withColumn(out, F.col("_earlier") + F.col("_inner"))
            .select(*df.columns, out))
