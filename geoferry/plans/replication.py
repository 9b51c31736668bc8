"""Full-refresh replication driven by a control table, with an audit log.

Only the control rows (one per table) and the outcomes (one per attempted
load) reach the driver; table rows move from the source to the target
through the executors, one distributed read and write per table. Every
target load is atomic (``geoferry.sources.sinks``): a failed or interrupted
load leaves the old rows, an empty extract leaves the target untouched. One
table's failure never stops the others.

Audited runs first delete the application's audit rows for the run date, then
load, then append one audit row per success or failure, so a rerun on the same
day (also after a stop part-way) ends as if one complete run had happened.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from geoferry.session import fresh_workspace, materialize
from geoferry.sources import audit_log, sinks
from geoferry.sources.tables import load_table

CONTROL_COLUMNS = ["application_name", "source_schema_name", "source_table_name", "target_schema_name",
                   "target_table_name", "truncate_flag", "cdc_flag", "full_inc_flag", "cdc_column",
                   "replication_order", "customsql_ind", "customsql_query"]

# The tables that manifests may copy.
MANIFEST_SOURCE_TABLES = ("harvest_shapes", "permit_records", "fta_exports", "road_sections", "parcels",
                          "ats_records", "place_names", "nr_regions", "nr_boundaries")

OUTCOME_SCHEMA = T.StructType([
    T.StructField("application_name", T.StringType()), T.StructField("source_table_name", T.StringType()),
    T.StructField("target_table", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("error", T.StringType())])

# --------------------------------------------------------------------------
# the control table


def active_tables(control: DataFrame, application: str) -> DataFrame:
    """Control rows one application replicates, with their start position:
    replication_order ascending (nulls last), then source_table_name; rows
    equal in both share a position. The control table holds one row per
    table, so the global ordering window is small."""
    sel = control.where((F.col("application_name") == application) & (F.col("active_ind") == "Y"))
    w = Window.orderBy(F.asc_nulls_last("replication_order"), F.asc("source_table_name"))
    return sel.select(F.rank().over(w).cast("int").alias("position"), *CONTROL_COLUMNS)


def control_rows_check(control: DataFrame) -> DataFrame:
    """Rows the replication would silently skip, misread or load twice."""
    active = F.col("active_ind") == "Y"
    key = ["application_name", "source_schema_name", "source_table_name"]
    dup_keys = (control.where(active).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*key).withColumn("_dup", F.lit(True)))
    c = control.join(dup_keys, key, "left")
    blank_sql = F.col("customsql_query").isNull() | (F.regexp_replace(F.col("customsql_query"), r"(?U)\s", "") == "")
    issues = F.array_compact(F.array(
        F.when(~F.coalesce(active, F.lit(False)) & (F.upper(F.trim(F.col("active_ind"))) == "Y"),
               F.lit("inactive_near_miss")),
        F.when(F.coalesce(F.col("customsql_ind") == "Y", F.lit(False)) & blank_sql, F.lit("custom_sql_missing")),
        F.when(~blank_sql & ~F.coalesce(F.col("customsql_ind") == "Y", F.lit(False)), F.lit("custom_sql_ignored")),
        F.when(F.coalesce(active, F.lit(False)) & F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_active")),
        F.when(F.coalesce(F.lower("target_table_name") != F.lower("source_table_name"), F.lit(False)),
               F.lit("target_name_ignored"))))
    return c.select("application_name", "source_schema_name", "source_table_name", "target_table_name",
                    F.explode(issues).alias("issue"))


# --------------------------------------------------------------------------
# sources and targets


@dataclass
class FolderSource:
    """Tables landed as ``<root>/<table>.parquet`` (or ``<root>/<schema>/<table>.parquet``)."""

    root: str
    by_schema: bool = False

    def path(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema}/{table}.parquet" if self.by_schema else f"{self.root}/{table}.parquet"

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(schema, table))

    def query(self, spark: SparkSession, schema: str, sql: str) -> DataFrame:
        """Run a stored query against this source's tables, by bare name, in an
        isolated session so its views never leak into the caller's. Only the
        tables whose names occur in the query text are registered."""
        import re
        session = spark.newSession()
        words = {w.lower() for w in re.findall(r"[A-Za-z_][A-Za-z0-9_]*", sql)}
        folder = f"{self.root}/{schema}" if self.by_schema else self.root
        fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())
        for st in fs.listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)):
            name = st.getPath().getName()
            if name.endswith(".parquet") and name[: -len(".parquet")].lower() in words:
                session.read.parquet(st.getPath().toString()).createOrReplaceTempView(name[: -len(".parquet")])
        return session.sql(sql)


@dataclass
class ListedSource:
    """The listed tables of a folder, found by name in any case."""

    root: str
    tables: tuple[str, ...]

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        name = {t.lower(): t for t in self.tables}.get(table.lower())
        if name is None:
            raise FileNotFoundError(f"no source table {schema}.{table}")
        return load_table(spark, self.root, name)


@dataclass
class JdbcSource:
    """Tables read over JDBC. ``split_columns`` names a numeric, date or timestamp column for each table
    (``SCHEMA.TABLE``) that tasks should read in ranges; its bounds are measured before each read."""

    url: str
    properties: dict
    split_columns: dict[str, str] = field(default_factory=dict)
    rows_per_task: int = 1_000_000
    fetch_size: int = 10_000

    def _load(self, spark: SparkSession, options: dict) -> DataFrame:
        options = {"url": self.url, "fetchsize": self.fetch_size, **self.properties, **options}
        return spark.read.format("jdbc").options(**options).load()

    def split_options(self, column: str, low, high, rows: int) -> dict:
        """Options that read a table in ranges of ``column``; rows outside of the bounds, nulls included, are read as well."""
        tasks = -(-rows // self.rows_per_task)
        if tasks < 2 or low is None or low == high:
            return {}
        return {"partitionColumn": column, "lowerBound": low, "upperBound": high, "numPartitions": tasks}

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        name = f"{schema}.{table}"
        column, options = self.split_columns.get(name), {}
        if column:
            bounds = self._load(spark, {"dbtable": f"(SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT(*) AS n FROM {name}) b"})
            options = self.split_options(column, *bounds.first())
        return self._load(spark, {"dbtable": name, **options})

    def query(self, spark: SparkSession, schema: str, sql: str) -> DataFrame:
        return self._load(spark, {"dbtable": f"({sql}) q"})


@dataclass
class FolderTarget:
    """Versioned tables at ``<root>/<schema>/<table>``, replaced atomically."""

    root: str

    def path(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema}/{table}"


# --------------------------------------------------------------------------
# replication


def _target_name(row: dict) -> str:
    return row.get("target_table") or row["source_table_name"]


def _load_one(spark, row: dict, source, target, custom_sql: bool) -> dict:
    app, schema, table = row["application_name"], row["source_schema_name"], row["source_table_name"]
    tname = f"{row['target_schema_name']}.{_target_name(row)}"
    out = {"application_name": app, "source_table_name": table, "target_table": tname,
           "status": "failed", "rows_loaded": None, "error": None}
    try:
        if custom_sql and row.get("customsql_ind") == "Y":
            extract = source.query(spark, schema, row["customsql_query"])
        else:
            extract = source.read(spark, schema, table)
        rows = sinks.truncate_load(extract, target.path(row["target_schema_name"], _target_name(row)))
        if rows == 0:
            out["status"] = "skipped"
        else:
            out["status"], out["rows_loaded"] = "success", int(rows)
    except Exception as exc:
        out["error"] = f"{type(exc).__name__}: {exc}"
    return out


def _load_all(spark, work: list[dict], source, target, custom_sql: bool, parallelism: int) -> list[dict]:
    """Load each work row, starting them in list order with up to
    ``parallelism`` tables in flight; returns one outcome per work row.

    Rows that share a target load one after another, so it ends with the last one's rows."""
    by_target: dict[str, list[int]] = {}
    for i, row in enumerate(work):
        by_target.setdefault(target.path(row["target_schema_name"], _target_name(row)), []).append(i)

    def load(rows: list[int]) -> list[tuple[int, dict]]:
        return [(i, _load_one(spark, work[i], source, target, custom_sql)) for i in rows]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        loaded = dict(outcome for group in pool.map(load, by_target.values()) for outcome in group)
    return [loaded[i] for i in range(len(work))]


def replicate(spark: SparkSession, work: list[dict], source, target, custom_sql: bool,
              parallelism: int = 4) -> DataFrame:
    """Load each work row (see ``_load_all``); one outcome row each."""
    return spark.createDataFrame(_load_all(spark, work, source, target, custom_sql, parallelism), OUTCOME_SCHEMA)


def work_list(control: DataFrame, application: str) -> list[dict]:
    """The small list of control rows to load, in start order."""
    rows = active_tables(control, application).orderBy("position", "source_schema_name").collect()
    return [r.asDict() for r in rows]


def replicate_application(spark: SparkSession, control: DataFrame, application: str, source, target,
                          parallelism: int = 4) -> DataFrame:
    """Copy every active table of one application by full refresh; stored
    queries and the audit table are not used."""
    return replicate(spark, work_list(control, application), source, target, False, parallelism)


def audit_rerun_reset(spark: SparkSession, audit_table: str, application: str, run_date: dt.date) -> DataFrame:
    """Delete one application's audit rows for the run date (rows with nulls
    in either column stay) and return the audit table."""
    audit_log.reset(spark, audit_table, application, run_date)
    return audit_log.read(spark, audit_table)


def audit_rows(outcomes: DataFrame, application: str, run_date: dt.date) -> DataFrame:
    """One audit row per success or failure; skipped loads add nothing."""
    return outcomes.where(F.col("status").isin("success", "failed")).select(
        F.col("source_table_name").alias("object_name"), F.lit(application).alias("application_name"),
        F.lit("replication").alias("etl_layer"), F.col("status"), F.lit(run_date).alias("batch_run_date"))


def audit_append(spark: SparkSession, audit_table: str, outcomes: DataFrame, application: str,
                 run_date: dt.date) -> DataFrame:
    """Append the run's audit rows, once per run, and return the audit table."""
    audit_log.append(audit_rows(outcomes, application, run_date), audit_table, application, run_date)
    return audit_log.read(spark, audit_table)


def replicate_audited(spark: SparkSession, control: DataFrame, application: str, run_date: dt.date | None,
                      source, target, audit_table: str, parallelism: int = 4) -> DataFrame:
    """The default entry point: reset the day's audit rows, load every active
    table (stored query when its indicator is exactly 'Y'), then audit.

    Without a run date, the session's ``current_date()`` is read once, so the
    reset and every audit row of the run carry the same day."""
    if run_date is None:
        run_date = spark.range(1).select(F.current_date()).first()[0]
    work = work_list(control, application)
    audit_rerun_reset(spark, audit_table, application, run_date)
    outcomes = replicate(spark, work, source, target, True, parallelism)
    audit_append(spark, audit_table, outcomes, application, run_date)
    return outcomes


def manifest_work_list(manifest_id: int, text: str | None) -> list[dict]:
    """Tables of one JSON manifest, in list order: ``init.source_schema``,
    ``init.target_schema`` and ``sor_object[{obj, cdc_column}]``. Source names
    are upper-cased; target names are kept as written. Raises ``ValueError`` for text that is not JSON,
    ``LookupError``, ``TypeError`` or ``AttributeError`` for JSON that lacks a part."""
    manifest = json.loads(text or "")
    return [{"application_name": None, "source_schema_name": manifest["init"]["source_schema"],
             "source_table_name": entry["obj"].upper(), "target_schema_name": manifest["init"]["target_schema"],
             "target_table": entry["obj"], "manifest_id": manifest_id, "position": position}
            for position, entry in enumerate(manifest["sor_object"], 1)]


def replicate_from_manifests(spark: SparkSession, manifests: DataFrame, source, target,
                             parallelism: int = 4) -> tuple[DataFrame, DataFrame]:
    """Copy the tables that manifests (``manifest_id, manifest``) list, in order of id and list.

    Returns one outcome per listed table, and the manifests that are not JSON or incomplete with
    the reason; these copy nothing. A failed table or manifest does not stop the rest.
    """
    work, rejected = [], []
    for row in manifests.select("manifest_id", "manifest").orderBy("manifest_id").collect():
        try:
            work += manifest_work_list(row["manifest_id"], row["manifest"])
        except (ValueError, LookupError, TypeError, AttributeError) as exc:
            rejected.append((row["manifest_id"], f"{type(exc).__name__}: {exc}"))
    outcomes = [(row["manifest_id"], row["position"], f"{row['source_schema_name']}.{row['source_table_name']}",
                 out["target_table"], out["status"], out["rows_loaded"], out["error"])
                for row, out in zip(work, _load_all(spark, work, source, target, False, parallelism))]
    return (spark.createDataFrame(outcomes, "manifest_id long, position int, source_table string, "
                                            "target_table string, status string, rows_loaded long, error string"),
            spark.createDataFrame(rejected, "manifest_id long, reason string"))


# --------------------------------------------------------------------------
# incremental replication


def merge_newer_rows(source: DataFrame, table: str, key: list[str], changed_at: str | None,
                     propagate_deletes: bool, parts: int = 64) -> DataFrame:
    """Bring a replica up to date with the source rows changed since its last copy.

    Source rows with a later ``changed_at`` than any in the replica replace the
    row with their key or are added; all do if the replica is empty or
    ``changed_at`` is None. If a key has several such rows, the latest counts. With
    ``propagate_deletes``, rows whose key is in no source row go. Null keys equal
    each other. Only those of the table's ``parts`` are rewritten that changed.

    Returns the replica's rows with ``_action``: ``inserted``, ``updated`` or ``kept``.
    """
    spark, columns = source.sparkSession, source.columns
    old = sinks.read_table(spark, table)
    mark = old.agg(F.max(changed_at)).first()[0] if changed_at else None
    newer = source if mark is None else source.where(F.col(changed_at) > F.lit(mark))
    order = F.struct(F.col(changed_at) if changed_at else F.lit(0), F.xxhash64(*columns))
    newer = newer.groupBy(*key).agg(F.max_by(F.struct(*columns), order).alias("_row")).select("_row.*", F.lit(False).alias("_gone"))

    def same(other: DataFrame):
        """The columns of a key under other names, and the condition that joins them."""
        named = other.select(*(F.col(k).alias(f"_key_{k}") for k in key)).distinct()
        return named, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key))

    changes = newer
    if propagate_deletes:
        gone = old.join(*same(source), "left_anti").select(*columns, F.lit(True).alias("_gone"))
        changes = newer.unionByName(gone)

    def resolve(rows: DataFrame, changes: DataFrame) -> DataFrame:
        return rows.select(*columns).join(*same(changes), "left_anti").unionByName(changes.where("not _gone").select(*columns))

    changes = materialize(changes)
    merged = sinks.merge(table, changes, key, resolve, parts)
    fresh, is_fresh = same(changes.where("not _gone"))
    known = old.select(*key).distinct().withColumn("_known", F.lit(True))
    fresh = fresh.join(known, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key)), "left")
    fresh = fresh.select(*(f"_key_{k}" for k in key), F.when(F.col("_known"), "updated").otherwise("inserted").alias("_action"))
    return merged.join(fresh, is_fresh, "left").select(*columns, F.coalesce("_action", F.lit("kept")).alias("_action"))


def merge_replicas(spark: SparkSession, keys: DataFrame, source, target_root: str, geometry: dict[str, str]) -> DataFrame:
    """Incremental replication of the tables in ``geometry``, which names the shape column of each.

    ``keys`` (``source_table_name, key_columns, cdc_column, propagate_deletes``) says how each table is merged into
    its replica at ``<target_root>/<table>``. Returns one row per replica row with what happened to it.
    """
    rules = {r["source_table_name"]: r for r in keys.where(F.col("source_table_name").isin(*geometry)).collect()}
    merged = []
    for table, shape in geometry.items():
        rule = rules[table]
        rows = merge_newer_rows(source.read(spark, "", table), f"{target_root}/{table}", rule["key_columns"], rule["cdc_column"],
                                rule["propagate_deletes"])
        changed_at = F.col(rule["cdc_column"]) if rule["cdc_column"] else F.lit(None)
        merged.append(rows.select(F.lit(table).alias("table_name"), F.concat_ws("|", *(F.col(k).cast("string") for k in rule["key_columns"])).alias("row_key"),
                                  changed_at.cast("timestamp_ntz").alias("updated_at"), F.col(shape).alias("geometry"), F.col("_action").alias("action")))
    return reduce(DataFrame.unionByName, merged)


# --------------------------------------------------------------------------
# audit reports


def audit_daily_summary(audit: DataFrame) -> DataFrame:
    return audit.groupBy("application_name", "batch_run_date", "status").agg(
        F.count(F.lit(1)).alias("audit_rows"), F.countDistinct("object_name").alias("tables"))


def last_run_status(audit: DataFrame) -> DataFrame:
    a = audit.where(F.col("application_name").isNotNull() & F.col("object_name").isNotNull()
                    & F.col("batch_run_date").isNotNull())
    key = ["application_name", "object_name"]
    last = a.groupBy(*key).agg(
        F.max("batch_run_date").alias("last_run_date"),
        F.countDistinct(F.when(F.col("status") == "failed", F.col("batch_run_date"))).alias("failed_runs"),
        F.max(F.when(F.col("status") == "success", F.col("batch_run_date"))).alias("last_success_date"))
    day = (a.join(last.select(*key, "last_run_date"), key)
           .where(F.col("batch_run_date") == F.col("last_run_date"))
           .groupBy(*key).agg(F.max(F.col("status") == "failed").alias("_any_failed"), F.max("status").alias("_s")))
    out = last.join(day, key)
    return out.select(*key, "last_run_date",
                      F.when(F.col("_any_failed"), F.lit("failed")).otherwise(F.col("_s")).alias("last_status"),
                      F.col("failed_runs").cast("long"), "last_success_date")


def stale_replicas(control: DataFrame, audit: DataFrame, as_of: dt.date, limit_days: int = 7) -> DataFrame:
    cands = control.where(F.col("active_ind") == "Y").select("application_name", "source_table_name").distinct()
    ok = (audit.where((F.col("status") == "success") & (F.col("batch_run_date") <= F.lit(as_of)))
          .groupBy("application_name", F.col("object_name").alias("source_table_name"))
          .agg(F.max("batch_run_date").alias("last_success")))
    out = cands.join(ok, ["application_name", "source_table_name"], "left")
    out = out.withColumn("days_since", F.datediff(F.lit(as_of), F.col("last_success")).cast("int"))
    return out.where(F.col("last_success").isNull() | (F.col("days_since") > limit_days)).select(
        "application_name", "source_table_name", "last_success", "days_since")


def unaudited_tables(control: DataFrame, audit: DataFrame, application: str, run_date: dt.date) -> DataFrame:
    tables = (control.where((F.col("application_name") == application) & (F.col("active_ind") == "Y"))
              .select("application_name", "source_table_name").distinct())
    seen = (audit.where((F.col("application_name") == application) & (F.col("batch_run_date") == F.lit(run_date)))
            .select(F.col("object_name").alias("source_table_name")).distinct())
    return tables.join(seen, "source_table_name", "left_anti").select("application_name", "source_table_name")


def custom_sql_extracts(spark: SparkSession, control: DataFrame, source) -> DataFrame:
    """For every control row whose indicator is exactly 'Y', run its stored
    query at the source and report the extract's row count or the error."""
    rows = [r.asDict() for r in control.where(F.col("customsql_ind") == "Y").select(*CONTROL_COLUMNS).collect()]
    out = []
    for r in rows:
        rec = {"application_name": r["application_name"], "source_table_name": r["source_table_name"],
               "customsql_query": r["customsql_query"], "extract_rows": None, "status": "failed", "error": None}
        try:
            rec["extract_rows"] = source.query(spark, r["source_schema_name"], r["customsql_query"]).count()
            rec["status"] = "extracted"
        except Exception as exc:
            rec["error"] = f"{type(exc).__name__}: {exc}"
        out.append(rec)
    schema = T.StructType([T.StructField("application_name", T.StringType()),
                           T.StructField("source_table_name", T.StringType()),
                           T.StructField("customsql_query", T.StringType()),
                           T.StructField("extract_rows", T.LongType()), T.StructField("status", T.StringType()),
                           T.StructField("error", T.StringType())])
    return spark.createDataFrame(out, schema)


# --------------------------------------------------------------------------
# jobs over a folder of landed tables


def latest_audit_date(audit: DataFrame, application: str | None = None) -> dt.date:
    """The most recent run date in the audit history (optionally of one application)."""
    a = audit if application is None else audit.where(F.col("application_name") == application)
    return a.agg(F.max("batch_run_date")).first()[0]


def active_tables_job(spark, tables_dir, application: str = "FTA"):
    return active_tables(load_table(spark, tables_dir, "cdc_master_table_list"), application)


def control_rows_check_job(spark, tables_dir):
    return control_rows_check(load_table(spark, tables_dir, "cdc_master_table_list"))


def audit_daily_summary_job(spark, tables_dir):
    return audit_daily_summary(load_table(spark, tables_dir, "audit_batch_status"))


def last_run_status_job(spark, tables_dir):
    return last_run_status(load_table(spark, tables_dir, "audit_batch_status"))


def stale_replicas_job(spark, tables_dir, as_of: dt.date | None = None, limit_days: int = 7):
    audit = load_table(spark, tables_dir, "audit_batch_status")
    return stale_replicas(load_table(spark, tables_dir, "cdc_master_table_list"), audit,
                          as_of or latest_audit_date(audit), limit_days)


def unaudited_tables_job(spark, tables_dir, application: str = "FTA", run_date: dt.date | None = None):
    audit = load_table(spark, tables_dir, "audit_batch_status")
    return unaudited_tables(load_table(spark, tables_dir, "cdc_master_table_list"), audit, application,
                            run_date or latest_audit_date(audit, application))


def replicate_application_job(spark, tables_dir, application: str = "FTA", target_root: str | None = None):
    target = FolderTarget(target_root or fresh_workspace(spark, "replica"))
    return replicate_application(spark, load_table(spark, tables_dir, "cdc_master_table_list"), application,
                                 FolderSource(tables_dir), target)


def replicate_from_manifest_job(spark, tables_dir, target_root: str | None = None):
    """Outcomes of all manifests; those that are not JSON or incomplete go to ``<target_root>/_rejected_manifests``."""
    root = target_root or fresh_workspace(spark, "manifest-replica")
    outcomes, rejected = replicate_from_manifests(spark, load_table(spark, tables_dir, "replication_manifests"),
                                                  ListedSource(tables_dir, MANIFEST_SOURCE_TABLES), FolderTarget(root))
    sinks.commit(rejected, f"{root}/_rejected_manifests")
    return outcomes


def custom_sql_extract_job(spark, tables_dir):
    return custom_sql_extracts(spark, load_table(spark, tables_dir, "cdc_master_table_list"),
                               FolderSource(tables_dir))



# --------------------------------------------------------------------------
# reference SQL (DuckDB)

ACTIVE_TABLES_SQL = """
SELECT CAST(rank() OVER (ORDER BY replication_order ASC NULLS LAST, source_table_name) AS INTEGER) AS position,
       application_name, source_schema_name, source_table_name, target_schema_name, target_table_name,
       truncate_flag, cdc_flag, full_inc_flag, cdc_column, replication_order, customsql_ind, customsql_query
FROM cdc_master_table_list
WHERE application_name = 'FTA' AND active_ind = 'Y'
"""

AUDIT_DAILY_SUMMARY_SQL = """
SELECT application_name, batch_run_date, status, count(*) AS audit_rows, count(DISTINCT object_name) AS tables
FROM audit_batch_status GROUP BY 1, 2, 3
"""

LAST_RUN_STATUS_SQL = """
WITH a AS (SELECT * FROM audit_batch_status
           WHERE application_name IS NOT NULL AND object_name IS NOT NULL AND batch_run_date IS NOT NULL),
last AS (SELECT application_name, object_name, max(batch_run_date) AS last_run_date,
                count(DISTINCT CASE WHEN status = 'failed' THEN batch_run_date END) AS failed_runs,
                max(CASE WHEN status = 'success' THEN batch_run_date END) AS last_success_date
         FROM a GROUP BY 1, 2)
SELECT l.application_name, l.object_name, l.last_run_date,
       CASE WHEN bool_or(a.status = 'failed') THEN 'failed' ELSE max(a.status) END AS last_status,
       l.failed_runs, l.last_success_date
FROM last l JOIN a ON a.application_name = l.application_name AND a.object_name = l.object_name
                  AND a.batch_run_date = l.last_run_date
GROUP BY l.application_name, l.object_name, l.last_run_date, l.failed_runs, l.last_success_date
"""

UNAUDITED_TABLES_SQL = """
WITH d AS (SELECT max(batch_run_date) AS day FROM audit_batch_status WHERE application_name = 'FTA')
SELECT DISTINCT c.application_name, c.source_table_name
FROM cdc_master_table_list c
WHERE c.application_name = 'FTA' AND c.active_ind = 'Y'
  AND NOT EXISTS (SELECT 1 FROM audit_batch_status a, d
                  WHERE a.application_name = 'FTA' AND a.object_name = c.source_table_name
                    AND a.batch_run_date = d.day)
"""

STALE_REPLICAS_SQL = """
WITH d AS (SELECT max(batch_run_date) AS day FROM audit_batch_status),
c AS (SELECT DISTINCT application_name, source_table_name FROM cdc_master_table_list WHERE active_ind = 'Y'),
s AS (SELECT a.application_name, a.object_name, max(a.batch_run_date) AS last_success
      FROM audit_batch_status a, d WHERE a.status = 'success' AND a.batch_run_date <= d.day GROUP BY 1, 2)
SELECT c.application_name, c.source_table_name, s.last_success,
       CAST(d.day - s.last_success AS INTEGER) AS days_since
FROM c CROSS JOIN d
LEFT JOIN s ON s.application_name = c.application_name AND s.object_name = c.source_table_name
WHERE s.last_success IS NULL OR d.day - s.last_success > 7
"""
