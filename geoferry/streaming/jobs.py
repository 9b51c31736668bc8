"""Structured Streaming versions of the ingest, locate, geocode and audit jobs.

Each job reads a landing location as a file stream (new files are new
arrivals), runs the same DataFrame code as the batch job, and adds each
row exactly once, through Spark's own file sink or by batch (``batches``). Nothing is
dropped for lateness: the results do not depend on event time, so no
watermark is needed and records arriving months late are handled like any
other. Progress lives in the checkpoint folder, so a restarted job resumes
where it stopped.

``run_available`` processes everything that has arrived and stops
(``availableNow``); long-running deployments start the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoferry.plans import exports as ex
from geoferry.plans import geocode as gc
from geoferry.plans.shapes import prepare_districts
from geoferry.session import fresh_workspace, ship_package
from geoferry.sources import sinks
from geoferry.sources.audit_log import AUDIT_SCHEMA
from geoferry.sources.tables import load_table
from geoferry.streaming.batches import commit_batch, read_batches

ATS_SCHEMA = T.StructType([
    T.StructField("AUTHORIZATION_ID", T.LongType()), T.StructField("PROJECT_LOCATION", T.StringType()),
    T.StructField("PROJECT_NAME", T.StringType()), T.StructField("AUTHORIZATION_TYPE", T.StringType()),
    T.StructField("FILE_NUMBER", T.StringType()), T.StructField("APPLICATION_STATUS", T.StringType()),
    T.StructField("RECEIVED_DATE", T.TimestampNTZType()), T.StructField("REGION_NAME", T.StringType())])


def landing_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None,
                   files_per_batch: int = 32) -> DataFrame:
    """A stream of the Parquet files arriving at ``path`` (a folder or glob),
    taken in arrival order, up to ``files_per_batch`` files per micro-batch."""
    r = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        r = r.option("basePath", base_path)
    return r.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything that has arrived, then stop."""
    q = (stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def append_available(rows: DataFrame, path: str) -> None:
    """Add the rows of everything that has arrived to the Parquet folder ``path``, each once, then stop.

    Spark's file sink keeps a log of the files that count in the folder, which ``read_appended`` follows."""
    q = (rows.writeStream.format("parquet").option("checkpointLocation", f"{path}/_checkpoint")
         .trigger(availableNow=True).start(path))
    q.awaitTermination()


def read_appended(rows: DataFrame, path: str) -> DataFrame:
    """What ``append_available`` has added so far; ``rows`` gives the columns."""
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_exports(spark: SparkSession, landing: str, out_root: str, base_path: str | None = None) -> DataFrame:
    """Parse arriving export records into ``<out_root>/parsed``, put malformed payloads in
    ``<out_root>/quarantine``, and return all records parsed so far."""
    parsed, bad = ex.parse_fta_exports(landing_stream(spark, landing, ex.EXPORT_SCHEMA, base_path))
    append_available(bad, f"{out_root}/quarantine")
    append_available(parsed, f"{out_root}/parsed")
    return read_appended(parsed, f"{out_root}/parsed")


def locate_exports(spark: SparkSession, landing: str, regions: DataFrame, boundaries: DataFrame,
                   out_root: str, base_path: str | None = None) -> None:
    """Locate arriving export records against the fixed boundary layers, which are prepared once."""
    ship_package(spark)
    districts = prepare_districts(regions, boundaries)

    def handle(batch: DataFrame, batch_id: int) -> None:
        commit_batch(ex.fta_export_quarantine(batch), f"{out_root}/quarantine", batch_id)
        parsed, _ = ex.parse_fta_exports(batch)
        commit_batch(ex.locate_features(parsed, regions, boundaries, districts), f"{out_root}/located", batch_id)

    run_available(landing_stream(spark, landing, ex.EXPORT_SCHEMA, base_path), handle, f"{out_root}/_checkpoint")


def geocode_exact_stream(spark: SparkSession, landing: str, places: DataFrame, out_root: str,
                         base_path: str | None = None) -> DataFrame:
    """Exact-name geocoding of arriving authorization records into ``<out_root>/exact``; returns all matches so far."""
    matches = gc.geocode_exact(landing_stream(spark, landing, ATS_SCHEMA, base_path), places)
    append_available(matches, f"{out_root}/exact")
    return read_appended(matches, f"{out_root}/exact")


def audit_counts_stream(spark: SparkSession, landing: str, out_root: str, base_path: str | None = None) -> None:
    """Running audit outcome counts per application, date, status and table in ``<out_root>/counts``,
    which ``audit_counts`` reads.

    Spark keeps the counts with the stream's progress and gives all of them after each
    batch, so a batch that runs again after a stop replaces the table by the same counts.
    """
    rows = landing_stream(spark, landing, AUDIT_SCHEMA, base_path)
    counts = rows.groupBy("application_name", "batch_run_date", "status", "object_name").agg(F.count("*").alias("audit_rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.commit(batch, f"{out_root}/counts")

    run_available(counts, handle, f"{out_root}/_checkpoint", "complete")


def audit_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts of all audit rows that have arrived so far."""
    return rollup(sinks.read_table(spark, f"{out_root}/counts"))


def rollup(state: DataFrame) -> DataFrame:
    return state.groupBy("application_name", "batch_run_date", "status").agg(
        F.sum("audit_rows").cast("long").alias("audit_rows"), F.countDistinct("object_name").alias("tables"))


# --------------------------------------------------------------------------
# jobs over a folder of landed tables: the table file is the landing stream


def _landing(tables_dir: str, name: str) -> tuple[str, str]:
    return f"{tables_dir.rstrip('/')}/{name}.parquet*", tables_dir.rstrip("/")


def stream_fta_exports_ingest_job(spark, tables_dir, out_root: str | None = None):
    path, base = _landing(tables_dir, "fta_exports")
    return ingest_exports(spark, path, out_root or fresh_workspace(spark, "exports-stream"), base)


def stream_locate_features_job(spark, tables_dir, out_root: str | None = None):
    out_root = out_root or fresh_workspace(spark, "locate-stream")
    path, base = _landing(tables_dir, "fta_exports")
    regions, boundaries = load_table(spark, tables_dir, "nr_regions"), load_table(spark, tables_dir, "nr_boundaries")
    locate_exports(spark, path, regions, boundaries, out_root, base)
    schema = T.StructType([
        T.StructField("record_no", T.LongType()), T.StructField("HVA_SKEY", T.LongType()),
        T.StructField("MAP_FEATURE_ID", T.LongType()), T.StructField("HARVEST_AUTH_STATUS_CODE", T.StringType()),
        T.StructField("FILE_TYPE_CODE", T.StringType()), T.StructField("UPDATE_TIMESTAMP", T.TimestampNTZType()),
        T.StructField("NR_REGION", T.StringType()), T.StructField("NR_DISTRICT", T.StringType()),
        T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType())])
    return read_batches(spark, f"{out_root}/located", schema)


def stream_geocode_exact_job(spark, tables_dir, out_root: str | None = None):
    path, base = _landing(tables_dir, "ats_records")
    return geocode_exact_stream(spark, path, load_table(spark, tables_dir, "place_names"),
                                out_root or fresh_workspace(spark, "geocode-stream"), base)


def stream_audit_status_counts_job(spark, tables_dir, out_root: str | None = None):
    out_root = out_root or fresh_workspace(spark, "audit-stream")
    path, base = _landing(tables_dir, "audit_batch_status")
    audit_counts_stream(spark, path, out_root, base)
    return audit_counts(spark, out_root)
