"""The audit table of replication runs: a log that is only added to.

Every write goes to a folder of its own and takes nothing away, so runs of
several applications can't lose each other's rows, however long one of them
stalls. Resetting a day adds a row that starts a new generation for that
application and run date; readers see the newest generation only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()), T.StructField("application_name", T.StringType()),
    T.StructField("etl_layer", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("batch_run_date", T.DateType())])
LOG_SCHEMA = T.StructType(AUDIT_SCHEMA.fields + [T.StructField("generation", T.LongType()),
                                                 T.StructField("is_reset", T.BooleanType())])
DAY = ["application_name", "batch_run_date"]


def _log(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(table)


def _add(rows: DataFrame, table: str, generation: int, is_reset: bool) -> None:
    logged = rows.withColumns({"generation": F.lit(generation).cast("long"), "is_reset": F.lit(is_reset)})
    logged.select(*LOG_SCHEMA.names).write.mode("errorifexists").parquet(f"{table}/{uuid.uuid4().hex}")


def _generation(spark: SparkSession, table: str, application: str, run_date: dt.date) -> int:
    day = _log(spark, table).where((F.col("application_name") == application) & (F.col("batch_run_date") == F.lit(run_date)))
    return day.where("is_reset").agg(F.max("generation")).first()[0] or 0


def create(history: DataFrame, table: str) -> None:
    """Start an audit table with earlier audit rows, which may be none."""
    _add(history, table, 0, False)


def read(spark: SparkSession, table: str) -> DataFrame:
    """The audit rows that count: of a day that was reset, those written since."""
    log = _log(spark, table)
    resets = log.where("is_reset").groupBy(*DAY).agg(F.max("generation").alias("_newest"))
    rows = log.where("not is_reset").join(resets, DAY, "left")
    return rows.where("_newest is null or generation >= _newest").select(*AUDIT_SCHEMA.names)


def reset(spark: SparkSession, table: str, application: str, run_date: dt.date) -> None:
    """Take one application's rows of one run date out of the audit table."""
    mark = spark.createDataFrame([(None, application, None, None, run_date)], AUDIT_SCHEMA)
    _add(mark, table, _generation(spark, table, application, run_date) + 1, True)


def append(rows: DataFrame, table: str, application: str, run_date: dt.date) -> None:
    """Add one application's rows of one run date, as one file that readers see whole or not at all."""
    generation = _generation(rows.sparkSession, table, application, run_date)
    _add(rows.coalesce(1), table, generation, False)
