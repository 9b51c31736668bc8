"""Exported feature records: parsing, quarantine, location, merge and the
geometry copy.

Payloads are JSON objects read with a fixed schema (no inference pass over
the data). Malformed payloads and unusable shapes go to a quarantine with the
reason, so every export row lands in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from geoferry.functions import wkt
from geoferry.operators.sizing import spread
from geoferry.plans.shapes import SRID, Districts, _locate_points, with_geometry, with_lonlat, with_representative_point
from geoferry.session import fresh_workspace, ship_package
from geoferry.sources import sinks
from geoferry.sources.tables import load_table

PAYLOAD_FIELDS = ["HVA_SKEY", "MAP_FEATURE_ID", "FOREST_FILE_ID", "CUTTING_PERMIT_ID", "HARVEST_AUTH_STATUS_CODE",
                  "FILE_TYPE_CODE", "UPDATE_TIMESTAMP", "GEOMETRY"]
# Every field is read as text so that numbers, numeric strings and other
# values all arrive unchanged; the typed columns are derived from the text.
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS]
                              + [T.StructField("_corrupt", T.StringType())])
EXPORT_SCHEMA = T.StructType([T.StructField("record_no", T.LongType()),
                              T.StructField("exported_at", T.TimestampNTZType()),
                              T.StructField("source_file", T.StringType()),
                              T.StructField("payload", T.StringType())])
PARSED_COLUMNS = ["record_no", "exported_at"] + PAYLOAD_FIELDS


def _integer(text: F.Column) -> F.Column:
    """Integer text (optionally signed) as bigint; anything else is null."""
    return F.when(text.rlike(r"^[-+]?[0-9]+$"), text.try_cast("long"))


def with_payload(exports: DataFrame) -> DataFrame:
    """Add ``_j`` (the parsed payload) and ``_malformed``."""
    # The payload is read as the first of two array elements. The second holds its hash, so a payload that
    # closes the array itself, or holds more than one object, can't be taken for one object.
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    seal = F.sha2("payload", 256)
    sealed = F.concat(F.lit("["), "payload", F.lit(', {"HVA_SKEY": "'), seal, F.lit('"}]'))
    df = exports.withColumn("_all", F.from_json(sealed, T.ArrayType(PAYLOAD_SCHEMA), strict)).withColumn("_j", F.get("_all", F.lit(0)))
    single = ((F.size("_all") == 2) & (F.get("_all", F.lit(1))["HVA_SKEY"] == seal) & F.col("_j").isNotNull()
              & F.col("payload").rlike(r"(?U)^\s*\{"))
    malformed = ~F.coalesce(single, F.lit(False))
    return df.withColumn("_malformed", malformed).drop("_all")


def parsed_rows(df: DataFrame, *more: str) -> DataFrame:
    """Typed columns of well-formed payloads (after ``with_payload``), and ``more`` columns of the exports."""
    j = F.col("_j")
    return df.where(~F.col("_malformed")).select(
        "record_no", "exported_at",
        _integer(j["HVA_SKEY"]).alias("HVA_SKEY"), _integer(j["MAP_FEATURE_ID"]).alias("MAP_FEATURE_ID"),
        j["FOREST_FILE_ID"].alias("FOREST_FILE_ID"), j["CUTTING_PERMIT_ID"].alias("CUTTING_PERMIT_ID"),
        j["HARVEST_AUTH_STATUS_CODE"].alias("HARVEST_AUTH_STATUS_CODE"), j["FILE_TYPE_CODE"].alias("FILE_TYPE_CODE"),
        j["UPDATE_TIMESTAMP"].try_cast("timestamp_ntz").alias("UPDATE_TIMESTAMP"), j["GEOMETRY"].alias("GEOMETRY"), *more)


def parse_fta_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed records, malformed payloads with record_no and source_file)."""
    df = with_payload(exports)
    bad = df.where(F.col("_malformed")).select("record_no", "source_file", "exported_at",
                                               F.lit("malformed_json").alias("reason"))
    return parsed_rows(df), bad


def fta_export_quarantine(exports: DataFrame) -> DataFrame:
    """Every export row that cannot be parsed or located, with the first reason."""
    df = with_payload(exports)
    g = with_geometry(df.where(~F.col("_malformed")).withColumn("_geom_text", F.col("_j.GEOMETRY")), "_geom_text")
    reason = (F.when(F.col("_geom_text").isNull(), F.lit("no_geometry"))
              .when(~F.col("_g.valid") | F.col("_g.empty"), F.lit("bad_geometry")))
    shapes = g.select("record_no", "source_file", "exported_at", reason.alias("reason")).where(F.col("reason").isNotNull())
    bad = df.where(F.col("_malformed")).select("record_no", "source_file", "exported_at",
                                               F.lit("malformed_json").alias("reason"))
    return bad.unionByName(shapes)


def locate_features(records: DataFrame, regions: DataFrame, boundaries: DataFrame,
                    prepared: Districts | None = None) -> DataFrame:
    """Parsed records with a usable shape, reduced to a point in degrees and
    labelled with the regions and districts whose interior holds it."""
    g = with_geometry(records, "GEOMETRY").where(wkt.is_usable(F.col("_g")))
    g = with_representative_point(g)
    pts = g.select("record_no", "HVA_SKEY", "MAP_FEATURE_ID", "HARVEST_AUTH_STATUS_CODE", "FILE_TYPE_CODE",
                   "UPDATE_TIMESTAMP", F.col("_rp.x").alias("point_x"), F.col("_rp.y").alias("point_y"))
    located = with_lonlat(_locate_points(pts, ["record_no"], regions, boundaries, prepared), "point_x", "point_y")
    return located.select("record_no", "HVA_SKEY", "MAP_FEATURE_ID", "HARVEST_AUTH_STATUS_CODE", "FILE_TYPE_CODE",
                          "UPDATE_TIMESTAMP", "NR_REGION", F.col("nr_district_boundary").alias("NR_DISTRICT"),
                          "longitude", "latitude")


# Of two records of a feature the later one in this order is current; a null sorts before any time.
NEWEST = ("UPDATE_TIMESTAMP", "exported_at", "record_no")
LATEST_COLUMNS = ["MAP_FEATURE_ID", "record_no", "HVA_SKEY", "HARVEST_AUTH_STATUS_CODE", "UPDATE_TIMESTAMP", "GEOMETRY"]


def latest_per_feature(records: DataFrame) -> DataFrame:
    """One row per MAP_FEATURE_ID: latest UPDATE_TIMESTAMP (null oldest), then
    latest exported_at, then largest record_no. ``max_by`` reduces partially
    on each executor, so a feature exported many times costs no skew."""
    keep = F.struct("record_no", "exported_at", "HVA_SKEY", "HARVEST_AUTH_STATUS_CODE", "UPDATE_TIMESTAMP", "GEOMETRY")
    best = records.where(F.col("MAP_FEATURE_ID").isNotNull()).groupBy("MAP_FEATURE_ID").agg(
        F.max_by(keep, F.struct(*NEWEST)).alias("_b"))
    return best.select("MAP_FEATURE_ID", "_b.record_no", "_b.exported_at", "_b.HVA_SKEY",
                       "_b.HARVEST_AUTH_STATUS_CODE", "_b.UPDATE_TIMESTAMP", "_b.GEOMETRY")


def feature_status_history(records: DataFrame) -> DataFrame:
    """Periods in which a feature kept one authority status, whatever order its exports arrived in.

    Of records with one feature and UPDATE_TIMESTAMP, the latest exported counts.
    The last period of a feature is open: its ``valid_to`` is null.
    """
    counted = (records.where("MAP_FEATURE_ID is not null and UPDATE_TIMESTAMP is not null")
               .groupBy("MAP_FEATURE_ID", "UPDATE_TIMESTAMP")
               .agg(F.max_by(F.struct("HARVEST_AUTH_STATUS_CODE"), F.struct("exported_at", "record_no")).alias("_s")))
    feature = Window.partitionBy("MAP_FEATURE_ID")
    in_time = feature.orderBy("UPDATE_TIMESTAMP")
    numbered = counted.select("MAP_FEATURE_ID", "_s.HARVEST_AUTH_STATUS_CODE", "UPDATE_TIMESTAMP",
                              F.row_number().over(in_time).alias("_row"), F.count("*").over(feature).alias("_rows"),
                              F.lag("_s").over(in_time).alias("_before"))
    starts = numbered.where(F.col("_before").isNull() | ~F.col("_before.HARVEST_AUTH_STATUS_CODE").eqNullSafe(
        F.col("HARVEST_AUTH_STATUS_CODE")))
    next_row = F.coalesce(F.lead("_row").over(in_time), F.col("_rows") + 1)
    return starts.select("MAP_FEATURE_ID", "HARVEST_AUTH_STATUS_CODE", F.col("UPDATE_TIMESTAMP").alias("valid_from"),
                         F.lead("UPDATE_TIMESTAMP").over(in_time).alias("valid_to"),
                         (next_row - F.col("_row")).cast("long").alias("updates"))


def feature_status_history_job(spark, tables_dir):
    return feature_status_history(parse_fta_exports(load_table(spark, tables_dir, "fta_exports"))[0])


CURRENT_COLUMNS = ["MAP_FEATURE_ID", "record_no", "exported_at", "HVA_SKEY", "HARVEST_AUTH_STATUS_CODE", "UPDATE_TIMESTAMP",
                   "GEOMETRY"]


def merge_exports(current_table: str, batch: DataFrame, parts: int = 64) -> DataFrame:
    """Upsert a batch of parsed records into the current feature table and return the table.

    The merge keeps, per feature, the newest record of the old rows and the
    batch together, so applying batches in any order or twice gives the same
    table; late exports never overwrite newer ones. Only those of the table's
    ``parts`` are rewritten that hold features of the batch.
    """
    incoming = latest_per_feature(batch).select(*CURRENT_COLUMNS)
    return sinks.merge(current_table, incoming, ["MAP_FEATURE_ID"],
                       lambda old, new: latest_per_feature(old.select(*CURRENT_COLUMNS).unionByName(new)), parts)


def merge_history(records: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge records file by file into current features, for all files in one job.

    ``records`` are parsed records with their ``source_file``, ``files`` has the
    ``source_file`` of every batch; batches merge in that order. Features don't
    depend on each other, so each one is merged batch by batch on its own: what is current
    after a batch is the newer of the batch's best record and what was current before.

    Returns one row per batch (``source_file, records, inserted, updated, unchanged,
    features_after, matches_one_shot``), and the merged table's history: per feature
    and change the ``source_file`` since which a ``record_no`` is current. The last column of
    the batches tells whether the table after the batch equals one merge of
    all records up to it, which is worked out from the single records.
    """
    newest = F.struct(*NEWEST)
    records = records.where("MAP_FEATURE_ID is not null")
    in_order = Window.partitionBy("MAP_FEATURE_ID").orderBy("source_file")
    merged = (records.groupBy("MAP_FEATURE_ID", "source_file").agg(F.count("*").alias("records"), F.max(newest).alias("_best"))
              .withColumn("_now", F.max("_best").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_before", F.lag("_now").over(in_order)))
    # The same table from one merge of all records up to each file: the frame takes in whole files.
    at_once = (records.withColumn("_all", F.max(newest).over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
               .groupBy("MAP_FEATURE_ID", "source_file").agg(F.max("_all.record_no").alias("_one_shot")))
    steps = merged.join(at_once, ["MAP_FEATURE_ID", "source_file"], "left").select(
        "MAP_FEATURE_ID", "source_file", "records", F.col("_now.record_no").alias("record_no"),
        F.col("_before").isNull().alias("_new"), (~F.col("_now.record_no").eqNullSafe(F.col("_before.record_no"))).alias("_changed"),
        (~F.col("_now.record_no").eqNullSafe(F.col("_one_shot"))).cast("int").alias("_differs"))
    # A feature differs until a later batch sets it right.
    steps = steps.withColumn("_turned", F.col("_differs") - F.coalesce(F.lag("_differs").over(in_order), F.lit(0)))
    number = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    per_file = files.select("source_file").distinct().join(steps, "source_file", "left").groupBy("source_file").agg(
        number("records").alias("records"), number(F.col("_new").cast("int")).alias("inserted"),
        number((F.col("_changed") & ~F.col("_new")).cast("int")).alias("updated"),
        number((~F.col("_changed")).cast("int")).alias("unchanged"), number("_turned").alias("_turned"))
    # One row per file is left, few enough for running totals over all of them.
    so_far = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    batches = per_file.select("source_file", "records", "inserted", "updated", "unchanged",
                              F.sum("inserted").over(so_far).alias("features_after"),
                              (F.sum("_turned").over(so_far) == 0).alias("matches_one_shot"))
    return batches, steps.where("_changed").select("MAP_FEATURE_ID", "source_file", "record_no")


GEOMETRY_SOURCE_COLUMNS = ["HVA_SKEY", "MAP_FEATURE_ID", "FEATURE_AREA", "FEATURE_PERIMETER"]


def replicate_geometry(spark: SparkSession, source: DataFrame, target_root: str, source_table: str = "harvest_shapes",
                       columns: list[str] = GEOMETRY_SOURCE_COLUMNS, geometry: str = "GEOMETRY"):
    """Copy a feature table through WKT into ``<target_root>/<lower-cased
    table>`` with lower-cased columns. The target's ``geometry`` column names
    its reference system, EPSG:3005, in its metadata (``srid``).

    Rows without a shape are skipped; the target is replaced even when no row
    has one. If any shape is not WKT the load fails, the target keeps its old
    rows, and the rejected rows are returned. Returns (target rows, rejects).
    """
    g = with_geometry(source.where(F.col(geometry).isNotNull()), geometry)
    rejects = g.where(~F.col("_g.valid")).select(*columns, F.col(geometry).alias("geometry"))
    target = f"{target_root}/{source_table.lower()}"
    if rejects.limit(1).count() > 0:
        return (sinks.read_table(spark, target) if sinks.exists(spark, target) else None), rejects
    rows = g.select(wkt.normalize(F.col(geometry)).alias("geometry", metadata={"srid": SRID}),
                    *[F.col(c).alias(c.lower()) for c in columns])
    sinks.commit(rows, target)
    return sinks.read_table(spark, target), rejects


# --------------------------------------------------------------------------
# jobs over a folder of landed tables


def parse_fta_exports_job(spark, tables_dir, quarantine_table: str | None = None):
    parsed, bad = parse_fta_exports(load_table(spark, tables_dir, "fta_exports"))
    sinks.commit(bad, quarantine_table or f"{fresh_workspace(spark, 'export-quarantine')}/quarantine")
    return parsed


def fta_export_quarantine_job(spark, tables_dir):
    ship_package(spark)
    return fta_export_quarantine(load_table(spark, tables_dir, "fta_exports"))


def locate_features_job(spark, tables_dir, out_root: str | None = None):
    """Parse, quarantine, locate and publish the located records (no shapes)."""
    ship_package(spark)
    exports = load_table(spark, tables_dir, "fta_exports")
    root = out_root or fresh_workspace(spark, "located-features")
    sinks.commit(fta_export_quarantine(exports), f"{root}/quarantine")
    parsed, _ = parse_fta_exports(spread(exports))
    located = locate_features(parsed, load_table(spark, tables_dir, "nr_regions"),
                              load_table(spark, tables_dir, "nr_boundaries"))
    sinks.commit(located, f"{root}/located")
    return sinks.read_table(spark, f"{root}/located")


def feature_exports_latest_job(spark, tables_dir, current_table: str | None = None, parts: int = 16):
    """Upsert the exports into the current feature table one batch at a time,
    a batch being one year of exports, in arrival order.

    The exports are parsed once and staged partitioned by batch, so each merge
    reads only its own partition instead of parsing every export again.
    """
    parsed, _ = parse_fta_exports(load_table(spark, tables_dir, "fta_exports"))
    workspace = fresh_workspace(spark, "features-current")
    staged = f"{workspace}/staged"
    parsed.withColumn("_batch", F.year("exported_at")).write.partitionBy("_batch").parquet(staged)
    parsed = spark.read.parquet(staged)
    table = current_table or f"{workspace}/current"
    current = merge_exports(table, parsed.limit(0), parts)
    for batch in [r["_batch"] for r in parsed.select("_batch").distinct().orderBy("_batch").collect()]:
        current = merge_exports(table, parsed.where(F.col("_batch").eqNullSafe(batch)), parts)
    return current.select(*LATEST_COLUMNS)


def feature_export_batches_job(spark, tables_dir, history_table: str | None = None):
    """Merge the exports file by file, keep the merged table with its history, and report on every file."""
    workspace = fresh_workspace(spark, "feature-batches")
    exports = load_table(spark, tables_dir, "fta_exports")
    with_payload(exports).transform(parsed_rows, "source_file").select(
        "MAP_FEATURE_ID", "source_file", *NEWEST).write.parquet(f"{workspace}/records")
    batches, history = merge_history(spark.read.parquet(f"{workspace}/records"), exports)
    sinks.commit(history, history_table or f"{workspace}/history")
    return batches


def replicate_geometry_job(spark, tables_dir, target_root: str | None = None):
    root = target_root or fresh_workspace(spark, "geometry-replica")
    rows, rejects = replicate_geometry(spark, load_table(spark, tables_dir, "harvest_shapes"), root)
    sinks.commit(rejects, f"{root}/_rejected_wkt")
    if rows is None:
        raise ValueError("geometry load failed: some shapes are not WKT; see the rejected-WKT table")
    return rows
