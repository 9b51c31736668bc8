"""Geocoding authorization records from free-text locations.

The cascade: exact name matches first; every authorization without one forms
the remainder, computed once, on which fuzzy name matching and parcel-ID
matching both run. The three results stay separate (an authorization may be
found by both fuzzy and parcel matching).

Reductions that pick one row per key (first gazetteer row per name, best
fuzzy match per authorization, first parcel per PID) use ``min_by`` so they
aggregate partially before the shuffle and a hot key never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.functions import text
from geoferry.operators import fuzzy, names
from geoferry.operators.sizing import broadcast_if_small
from geoferry.session import fresh_workspace, ship_package
from geoferry.sources import sinks
from geoferry.sources.tables import load_table

ATS_COLUMNS = ["AUTHORIZATION_ID", "PROJECT_LOCATION", "PROJECT_NAME", "AUTHORIZATION_TYPE", "FILE_NUMBER",
               "APPLICATION_STATUS", "RECEIVED_DATE", "REGION_NAME"]


def gazetteer_first_per_name(places: DataFrame) -> DataFrame:
    return names.first_per_name(places)


def geocode_exact(ats: DataFrame, places: DataFrame) -> DataFrame:
    """Records whose location equals a place name exactly (case, blanks and
    accents matter), keeping only places with a latitude."""
    first = gazetteer_first_per_name(places).where(F.col("latitude").isNotNull())
    first = broadcast_if_small(first.select(
        F.col("geographical_name").alias("PROJECT_LOCATION"), "latitude", "longitude"))
    return (ats.select(*ATS_COLUMNS).join(first, "PROJECT_LOCATION")
            .select(*ATS_COLUMNS, "latitude", "longitude", F.lit("exact").alias("match_type")))


def geocode_unmatched(ats: DataFrame, exact: DataFrame) -> DataFrame:
    """Every record of an authorization with no exact match at all."""
    matched = exact.select("AUTHORIZATION_ID").distinct()
    return ats.select(*ATS_COLUMNS).join(matched, "AUTHORIZATION_ID", "left_anti")


def fuzzy_name_candidates(unmatched: DataFrame, places: DataFrame) -> DataFrame:
    """Each remaining record paired with every first-per-name place whose
    lower-cased name is within Jaro distance 0.05 of its lower-cased location."""
    first = gazetteer_first_per_name(places).withColumn("_nl", F.lower("geographical_name"))
    recs = unmatched.select("AUTHORIZATION_ID", "PROJECT_LOCATION").withColumn("_ll", F.lower("PROJECT_LOCATION"))
    pairs = fuzzy.similar_pairs(recs.select("_ll").distinct(), "_ll", first.select("_nl").distinct(), "_nl")
    return (recs.join(pairs, "_ll").join(first, "_nl")
            .select("AUTHORIZATION_ID", "PROJECT_LOCATION", "geographical_name", "geographical_name_id",
                    F.col("distance").alias("jaro_winkler")))


def geocode_fuzzy(candidates: DataFrame, places: DataFrame) -> DataFrame:
    """The best candidate per authorization: smallest distance, then smallest
    place id, then the location first in code-point order."""
    order = F.struct("jaro_winkler", "geographical_name_id", "PROJECT_LOCATION")
    best = candidates.groupBy("AUTHORIZATION_ID").agg(
        F.min_by(F.struct("PROJECT_LOCATION", "geographical_name", "geographical_name_id", "jaro_winkler"),
                 order).alias("_b"))
    first = gazetteer_first_per_name(places).select("geographical_name_id", "latitude", "longitude")
    return (best.select("AUTHORIZATION_ID", "_b.*").join(first, "geographical_name_id")
            .select("AUTHORIZATION_ID", "PROJECT_LOCATION", "geographical_name", "latitude", "longitude",
                    "jaro_winkler", F.lit("fuzzy").alias("match_type")))


def parcel_id_extract(ats: DataFrame) -> DataFrame:
    p = text.parcel_text(F.col("PROJECT_LOCATION"))
    df = ats.select("AUTHORIZATION_ID", "PROJECT_LOCATION", p.alias("parcel_text"))
    df = df.withColumn("parcel_id_9", text.parcel_id_9(F.col("parcel_text")))
    return df.withColumn("PID", text.parcel_pid(F.col("parcel_id_9")))


def parcel_first_per_pid(parcels: DataFrame) -> DataFrame:
    """One parcel per PID: earliest WHEN_UPDATED, then SHAPE first in
    code-point order with a null SHAPE last."""
    order = F.struct("WHEN_UPDATED", F.col("SHAPE").isNull(), "SHAPE")
    best = parcels.where(F.col("PID").isNotNull()).groupBy("PID").agg(
        F.min_by(F.struct("SHAPE", "WHEN_UPDATED"), order).alias("_b"))
    return best.select("PID", "_b.SHAPE", "_b.WHEN_UPDATED")


def geocode_parcel(unmatched: DataFrame, parcels: DataFrame) -> DataFrame:
    """Remaining records that name a nine-character parcel ID, with the shape
    of that parcel (null when the ID is not numeric or has no parcel)."""
    ids = parcel_id_extract(unmatched).where(F.col("parcel_id_9").isNotNull())
    first = parcel_first_per_pid(parcels).select("PID", "SHAPE")
    return ids.join(first, "PID", "left").select("AUTHORIZATION_ID", "PROJECT_LOCATION", "parcel_id_9", "PID", "SHAPE")


def geocode_all(ats: DataFrame, places: DataFrame, parcels: DataFrame,
                materialize=None) -> dict[str, DataFrame]:
    """The three results of the cascade, sharing one remainder.

    ``materialize(name, df) -> df`` may write an intermediate once (the
    remainder) and return it read back, so fuzzy and parcel matching reuse
    it instead of recomputing the exact match."""
    exact = geocode_exact(ats, places)
    remainder = geocode_unmatched(ats, exact)
    if materialize is not None:
        remainder = materialize("remainder", remainder)
    candidates = fuzzy_name_candidates(remainder, places)
    return {"exact": exact, "remainder": remainder, "candidates": candidates,
            "fuzzy": geocode_fuzzy(candidates, places), "parcel": geocode_parcel(remainder, parcels)}


def write_cascade(ats: DataFrame, places: DataFrame, parcels: DataFrame, out_root: str | None = None) -> dict[str, DataFrame]:
    """The exact, fuzzy and parcel results, each written once as a table under ``out_root`` and read back."""
    root = out_root or fresh_workspace(ats.sparkSession, "geocode")

    def written(name: str, df: DataFrame) -> DataFrame:
        sinks.commit(df, f"{root}/{name}")
        return sinks.read_table(df.sparkSession, f"{root}/{name}")

    results = geocode_all(ats, places, parcels, written)
    return {name: written(name, results[name]) for name in ("exact", "fuzzy", "parcel")}


def geocode_locations(results: dict[str, DataFrame]) -> DataFrame:
    """The three results in one frame, tagged by match_type and never merged."""
    cols = ["match_type", "AUTHORIZATION_ID", "PROJECT_LOCATION", "name", "latitude", "longitude",
            "jaro_winkler", "PID", "SHAPE"]
    e = results["exact"].select(F.lit("exact").alias("match_type"), "AUTHORIZATION_ID", "PROJECT_LOCATION",
                                F.col("PROJECT_LOCATION").alias("name"), "latitude", "longitude",
                                F.lit(None).cast("double").alias("jaro_winkler"), F.lit(None).cast("long").alias("PID"),
                                F.lit(None).cast("string").alias("SHAPE"))
    f = results["fuzzy"].select(F.lit("fuzzy").alias("match_type"), "AUTHORIZATION_ID", "PROJECT_LOCATION",
                                F.col("geographical_name").alias("name"), "latitude", "longitude", "jaro_winkler",
                                F.lit(None).cast("long").alias("PID"), F.lit(None).cast("string").alias("SHAPE"))
    p = results["parcel"].select(F.lit("parcel").alias("match_type"), "AUTHORIZATION_ID", "PROJECT_LOCATION",
                                 F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("latitude"),
                                 F.lit(None).cast("double").alias("longitude"),
                                 F.lit(None).cast("double").alias("jaro_winkler"), "PID", "SHAPE")
    return e.unionByName(f).unionByName(p).select(*cols)


def geocode_match_flags(ats: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    ids = ats.select("AUTHORIZATION_ID").distinct()
    e = results["exact"].select("AUTHORIZATION_ID").distinct().withColumn("has_exact", F.lit(True))
    f = results["fuzzy"].select("AUTHORIZATION_ID").distinct().withColumn("has_fuzzy", F.lit(True))
    p = (results["parcel"].where(F.col("SHAPE").isNotNull()).select("AUTHORIZATION_ID").distinct()
         .withColumn("has_parcel", F.lit(True)))
    out = ids.join(e, "AUTHORIZATION_ID", "left").join(f, "AUTHORIZATION_ID", "left").join(p, "AUTHORIZATION_ID", "left")
    out = out.fillna(False, ["has_exact", "has_fuzzy", "has_parcel"])
    return out.withColumn("located", F.col("has_exact") | F.col("has_fuzzy") | F.col("has_parcel"))


def geocode_parcel_misses(parcel_rows: DataFrame, parcels: DataFrame) -> DataFrame:
    """Parcel references that found no shape, with why."""
    known = parcels.where(F.col("PID").isNotNull()).select("PID").distinct().withColumn("_known", F.lit(True))
    misses = parcel_rows.where(F.col("SHAPE").isNull()).join(known, "PID", "left")
    reason = (F.when(F.col("PID").isNull(), F.lit("not_numeric"))
              .when(F.col("_known").isNull(), F.lit("no_parcel"))
              .otherwise(F.lit("parcel_without_shape")))
    return misses.select("AUTHORIZATION_ID", "PROJECT_LOCATION", "parcel_id_9", "PID", reason.alias("reason"))


# --------------------------------------------------------------------------
# jobs over a folder of landed tables


def _inputs(spark: SparkSession, d: str):
    ship_package(spark)
    return load_table(spark, d, "ats_records"), load_table(spark, d, "place_names"), load_table(spark, d, "parcels")


def gazetteer_first_per_name_job(spark, tables_dir):
    return gazetteer_first_per_name(load_table(spark, tables_dir, "place_names"))


def geocode_exact_job(spark, tables_dir):
    ats, places, _ = _inputs(spark, tables_dir)
    return geocode_exact(ats, places)


def geocode_unmatched_job(spark, tables_dir):
    ats, places, _ = _inputs(spark, tables_dir)
    return geocode_unmatched(ats, geocode_exact(ats, places))


def fuzzy_name_candidates_job(spark, tables_dir):
    ats, places, _ = _inputs(spark, tables_dir)
    return fuzzy_name_candidates(geocode_unmatched(ats, geocode_exact(ats, places)), places)


def geocode_fuzzy_job(spark, tables_dir):
    ats, places, parcels = _inputs(spark, tables_dir)
    return geocode_all(ats, places, parcels)["fuzzy"]


def parcel_id_extract_job(spark, tables_dir):
    return parcel_id_extract(load_table(spark, tables_dir, "ats_records"))


def parcel_first_per_pid_job(spark, tables_dir):
    return parcel_first_per_pid(load_table(spark, tables_dir, "parcels"))


def geocode_parcel_job(spark, tables_dir):
    ats, places, parcels = _inputs(spark, tables_dir)
    return geocode_all(ats, places, parcels)["parcel"]


def geocode_locations_job(spark, tables_dir, out_root: str | None = None):
    """The whole cascade: the remainder is written once and reused, and the
    exact, fuzzy and parcel results are written as three tables."""
    return geocode_locations(write_cascade(*_inputs(spark, tables_dir), out_root))


def geocode_match_flags_job(spark, tables_dir):
    ats, places, parcels = _inputs(spark, tables_dir)
    return geocode_match_flags(ats, write_cascade(ats, places, parcels))


def geocode_parcel_misses_job(spark, tables_dir):
    ats, places, parcels = _inputs(spark, tables_dir)
    return geocode_parcel_misses(geocode_all(ats, places, parcels)["parcel"], parcels)


# --------------------------------------------------------------------------
# reference SQL (DuckDB) for the queries whose result SQL states exactly

GAZETTEER_FIRST_PER_NAME_SQL = """
SELECT geographical_name, geographical_name_id, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY geographical_name ORDER BY geographical_name_id) AS rn
      FROM place_names WHERE geographical_name IS NOT NULL)
WHERE rn = 1
"""

_FIRST = "(" + GAZETTEER_FIRST_PER_NAME_SQL + ")"

GEOCODE_EXACT_SQL = f"""
SELECT a.AUTHORIZATION_ID, a.PROJECT_LOCATION, a.PROJECT_NAME, a.AUTHORIZATION_TYPE, a.FILE_NUMBER,
       a.APPLICATION_STATUS, a.RECEIVED_DATE, a.REGION_NAME, g.latitude, g.longitude, 'exact' AS match_type
FROM ats_records a JOIN {_FIRST} g ON a.PROJECT_LOCATION = g.geographical_name
WHERE g.latitude IS NOT NULL
"""

GEOCODE_UNMATCHED_SQL = f"""
SELECT a.AUTHORIZATION_ID, a.PROJECT_LOCATION, a.PROJECT_NAME, a.AUTHORIZATION_TYPE, a.FILE_NUMBER,
       a.APPLICATION_STATUS, a.RECEIVED_DATE, a.REGION_NAME
FROM ats_records a
WHERE a.AUTHORIZATION_ID NOT IN (SELECT AUTHORIZATION_ID FROM ({GEOCODE_EXACT_SQL}))
"""

PARCEL_ID_EXTRACT_SQL = r"""
SELECT AUTHORIZATION_ID, PROJECT_LOCATION, parcel_text, parcel_id_9,
       CASE WHEN regexp_full_match(parcel_id_9, '[0-9]{9}') THEN CAST(parcel_id_9 AS BIGINT) END AS PID
FROM (SELECT *, CASE WHEN length(replace(parcel_text, '-', '')) = 9 THEN replace(parcel_text, '-', '') END AS parcel_id_9
      FROM (SELECT AUTHORIZATION_ID, PROJECT_LOCATION,
                   CASE WHEN regexp_matches(PROJECT_LOCATION, 'Private Land - Parcel ID:([^\n]*?)- Legal Description:')
                        THEN regexp_replace(regexp_extract(PROJECT_LOCATION,
                             'Private Land - Parcel ID:([^\n]*?)- Legal Description:', 1), '^\s+|\s+$', '', 'g')
                   END AS parcel_text
            FROM ats_records))
"""

PARCEL_FIRST_PER_PID_SQL = """
SELECT "PID", "SHAPE", "WHEN_UPDATED"
FROM (SELECT *, row_number() OVER (PARTITION BY "PID" ORDER BY "WHEN_UPDATED", "SHAPE" IS NULL, "SHAPE") AS rn
      FROM parcels WHERE "PID" IS NOT NULL)
WHERE rn = 1
"""

GEOCODE_PARCEL_SQL = f"""
SELECT e.AUTHORIZATION_ID, e.PROJECT_LOCATION, e.parcel_id_9, e.PID, p."SHAPE"
FROM (SELECT * FROM ({PARCEL_ID_EXTRACT_SQL})
      WHERE AUTHORIZATION_ID NOT IN (SELECT AUTHORIZATION_ID FROM ({GEOCODE_EXACT_SQL}))) e
LEFT JOIN ({PARCEL_FIRST_PER_PID_SQL}) p ON e.PID = p."PID"
WHERE e.parcel_id_9 IS NOT NULL
"""
