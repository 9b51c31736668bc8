"""Data-quality reports over the gazetteer, road sections and parcel fabric.

Each report is one grouping of the table on a normalised key, so it costs a
single shuffle with partial aggregation; collected lists are bounded by the
number of distinct spellings or rows of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoferry.sources.tables import load_table

PLACE_NAME_CASE_VARIANTS_SQL = """
SELECT lower(trim(geographical_name, ' \t\n\r')) AS normal_name,
       list_sort(list_distinct(list(geographical_name))) AS variants,
       count(*) AS gazetteer_rows
FROM place_names
WHERE geographical_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT geographical_name) >= 2
"""

ROAD_GUID_CASE_DUPLICATES_SQL = """
SELECT lower(road_section_guid) AS guid_lower,
       list_sort(list_distinct(list(road_section_guid))) AS spellings,
       list_sort(list_distinct(list(road_section_id))) AS road_section_ids,
       count(*) AS section_rows
FROM road_sections
GROUP BY 1
HAVING count(DISTINCT road_section_guid) >= 2
"""

PARCEL_PID_DUPLICATES_SQL = """
SELECT "PID", count(*) AS parcel_rows, count(DISTINCT "SHAPE") AS distinct_shapes,
       min("WHEN_UPDATED") AS first_updated, max("WHEN_UPDATED") AS last_updated
FROM parcels
WHERE "PID" IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
"""


def place_name_case_variants(places: DataFrame) -> DataFrame:
    """Names spelled several ways that differ only in case or surrounding blanks."""
    normal = F.lower(F.regexp_replace(F.col("geographical_name"), r"(?U)^\s+|\s+$", ""))
    g = places.where(F.col("geographical_name").isNotNull()).groupBy(normal.alias("normal_name")).agg(
        F.array_sort(F.collect_set("geographical_name")).alias("variants"), F.count(F.lit(1)).alias("gazetteer_rows"))
    return g.where(F.size("variants") >= 2)


def road_guid_case_duplicates(roads: DataFrame) -> DataFrame:
    g = roads.groupBy(F.lower("road_section_guid").alias("guid_lower")).agg(
        F.array_sort(F.collect_set("road_section_guid")).alias("spellings"),
        F.array_sort(F.collect_set("road_section_id")).alias("road_section_ids"),
        F.count(F.lit(1)).alias("section_rows"))
    return g.where(F.size("spellings") >= 2)


def parcel_pid_duplicates(parcels: DataFrame) -> DataFrame:
    g = parcels.where(F.col("PID").isNotNull()).groupBy("PID").agg(
        F.count(F.lit(1)).alias("parcel_rows"), F.countDistinct("SHAPE").alias("distinct_shapes"),
        F.min("WHEN_UPDATED").alias("first_updated"), F.max("WHEN_UPDATED").alias("last_updated"))
    return g.where(F.col("parcel_rows") >= 2)


def place_name_case_variants_job(spark, tables_dir):
    return place_name_case_variants(load_table(spark, tables_dir, "place_names"))


def road_guid_case_duplicates_job(spark, tables_dir):
    return road_guid_case_duplicates(load_table(spark, tables_dir, "road_sections"))


def parcel_pid_duplicates_job(spark, tables_dir):
    return parcel_pid_duplicates(load_table(spark, tables_dir, "parcels"))


def replica_differences(source: DataFrame, replica: DataFrame, table_name: str) -> DataFrame:
    """One row per key (the first column) whose rows are missing in the replica, extra there or changed.

    Null equals null. Of a key that repeats, the sets of distinct rows are compared,
    and a column has changed if its set of values has.
    """
    key, *others = source.columns
    sides = source.withColumn("_copy", F.lit(False)).unionByName(replica.withColumn("_copy", F.lit(True)))
    row = F.struct(*others)
    both = sides.groupBy(key).agg(F.array_sort(F.collect_set(F.when(~F.col("_copy"), row))).alias("_source"),
                                  F.array_sort(F.collect_set(F.when(F.col("_copy"), row))).alias("_replica"))

    def values(rows: str, col: str) -> Column:
        return F.array_sort(F.array_distinct(F.transform(rows, lambda r: F.struct(r[col]))))

    changed = F.array_compact(F.array(*[F.when(values("_source", c) != values("_replica", c), F.lit(c))
                                        for c in others]))
    difference = (F.when(F.size("_replica") == 0, "missing").when(F.size("_source") == 0, "extra")
                  .otherwise("changed"))
    return both.where("_source != _replica").select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
        difference.alias("difference"), F.when(difference == "changed", changed).alias("changed_columns"))


def replica_differences_job(spark, tables_dir):
    """Harvest shapes and road sections against their replicas."""
    shapes, roads = (replica_differences(load_table(spark, tables_dir, name),
                                         load_table(spark, tables_dir, f"{name}_replica"), name)
                     for name in ("harvest_shapes", "road_sections"))
    return shapes.unionByName(roads)
