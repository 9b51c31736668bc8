"""Exactly-once micro-batch outputs for Structured Streaming jobs.

``foreachBatch`` may run a batch again after a failure. Each batch's output is
therefore committed as its own versioned table named by the batch id; a batch
that is already committed is skipped, and a batch that failed part-way left
no commit, so its rerun writes it whole. Readers take the union of committed
batches. Together with the query checkpoint this means a stop at any point
neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoferry.sources import sinks


def batch_table(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:012d}"


def commit_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Commit one batch's rows under ``root`` unless already committed."""
    table = batch_table(root, batch_id)
    if sinks.exists(df.sparkSession, table):
        return False
    sinks.commit(df, table)
    return True


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return []
    out = []
    for st in fs.listStatus(fs_path):
        name = st.getPath().getName()
        if name.startswith("batch-"):
            out += [f"{root}/{name}/{version}" for version in sinks.newest(spark, f"{root}/{name}")[1]]
    return sorted(out)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batch outputs under ``root`` as one DataFrame."""
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
