"""Permit reports for the dashboard: how long decisions take, and how many permits lie in each map tile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoferry.plans import permits
from geoferry.session import materialize
from geoferry.sources.tables import load_table

DAY = 86_400_000_000  # microseconds
FINEST_ZOOM = 12


def _microseconds(start: Column, end: Column) -> Column:
    """The exact time between two timestamps, with or without a time zone."""
    gap = end - start
    hours = F.extract(F.lit("DAY"), gap).cast("long") * 24 + F.extract(F.lit("HOUR"), gap)
    seconds = (hours * 60 + F.extract(F.lit("MINUTE"), gap)) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")


def permit_processing_times(rows: DataFrame) -> DataFrame:
    """Median and 90th percentile of days from receipt to decision, per source system, authorization type and year.

    Repeated rows count once. An application is decided at its decision or rejection, whichever comes first but not
    before it was received; others don't count. Both figures are durations that occur: the smallest one that half, or
    nine tenths, of the group don't exceed. Durations are first counted by whole days, which tells the day that holds
    each figure; only the durations of that day are then put in order, so no task sorts a whole group.
    """
    received = F.col("received_date")
    decision = F.least(*[F.when(F.col(c) >= received, F.col(c)) for c in ("app_decision_date", "rejected_date")])
    group = F.struct("source_system_acronym", "authorization_type", F.year("_decision").alias("decision_year"))
    decided = rows.select(*permits.PERMIT_COLUMNS).distinct().withColumn("_decision", decision).where("_decision is not null")
    counts = (decided.select(group.alias("g"), _microseconds(received, F.col("_decision")).alias("took"))
              .groupBy("g", "took").agg(F.count("*").alias("n")).withColumn("day", F.floor(F.col("took") / DAY)))
    counts = materialize(counts)
    whole, so_far = Window.partitionBy("g"), Window.partitionBy("g").orderBy("day")
    days = counts.groupBy("g", "day").agg(F.sum("n").alias("n")).select(
        "g", "day", "n", F.sum("n").over(whole).alias("decisions"), (F.sum("n").over(so_far) - F.col("n")).alias("before"))
    # The figure is the duration at this place in the group's order.
    wanted = days.withColumn("tenths", F.explode(F.array(F.lit(5), F.lit(9)))).withColumn(
        "place", F.expr("(decisions * tenths + 9) div 10 - before")).where("place between 1 and n").drop("n", "before")
    within = Window.partitionBy("g", "tenths").orderBy("took")
    figures = (counts.join(wanted, ["g", "day"]).withColumn("reached", F.sum("n").over(within)).where("reached >= place")
               .groupBy("g", "decisions", "tenths").agg(F.min("took").alias("took")))

    def days_at(tenths: int) -> Column:
        return F.max(F.when(F.col("tenths") == tenths, F.col("took"))) / F.lit(float(DAY))

    return figures.groupBy("g", "decisions").agg(days_at(5).alias("median_days"), days_at(9).alias("p90_days")).select(
        "g.*", "decisions", "median_days", "p90_days")


def permit_map_tiles(located: DataFrame) -> DataFrame:
    """Permit rows and distinct authorizations per web-map tile, for zoom levels 0 to 12.

    Rows without a point, or from 85 degrees north or south on, are on no tile. Rows are first counted per
    authorization in the finest tiles; coarser tiles add these counts up, so a crowded tile is never one task's work.
    """
    phi = F.radians("latitude")
    finest = float(2 ** FINEST_ZOOM)
    x = F.floor((F.col("longitude") + 180) / 360 * finest)
    y = F.floor((1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / F.pi()) / 2 * finest)
    shown = located.where("latitude > -85 and latitude < 85 and longitude >= -180 and longitude < 180")
    tiles = (shown.select(x.alias("x"), y.alias("y"), "authorization_id").groupBy("x", "y", "authorization_id")
             .agg(F.count("*").alias("n")).withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(FINEST_ZOOM)))))
    step = f"shiftright({{}}, {FINEST_ZOOM} - zoom)"
    per_authorization = tiles.groupBy("zoom", F.expr(step.format("x")).alias("tile_x"), F.expr(step.format("y")).alias("tile_y"),
                                      "authorization_id").agg(F.sum("n").alias("n"))
    return per_authorization.groupBy("zoom", F.col("tile_x").cast("int").alias("tile_x"), F.col("tile_y").cast("int").alias("tile_y")).agg(
        F.sum("n").alias("permit_rows"), F.count("authorization_id").alias("authorizations"))


PERMIT_PROCESSING_TIMES_SQL = f"""
WITH decided AS (
  SELECT source_system_acronym, authorization_type, received_date,
         least(CASE WHEN app_decision_date >= received_date THEN app_decision_date END,
               CASE WHEN rejected_date >= received_date THEN rejected_date END) AS decision
  FROM (SELECT DISTINCT {", ".join(permits.PERMIT_COLUMNS)} FROM permit_records)),
durations AS (SELECT *, epoch_us(decision) - epoch_us(received_date) AS took FROM decided WHERE decision IS NOT NULL)
SELECT source_system_acronym, authorization_type, CAST(year(decision) AS INTEGER) AS decision_year, count(*) AS decisions,
       quantile_disc(took, 0.5) / 86400000000.0 AS median_days, quantile_disc(took, 0.9) / 86400000000.0 AS p90_days
FROM durations GROUP BY ALL
"""


def permit_processing_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return permit_processing_times(load_table(spark, tables_dir, "permit_records"))


def permit_map_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return permit_map_tiles(permits.permit_locations_job(spark, tables_dir))
