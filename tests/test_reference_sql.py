"""Queries compared with their reference SQL, run by DuckDB on the same tables."""

import pytest

from geoferry.plans import geocode, permit_reports, permits, quality, replication
from tests.compare import duckdb_rows, same_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    ("place_name_averages", permits.place_name_averages_job, permits.PLACE_NAME_AVERAGES_SQL),
    ("location_ilike_match", permits.location_ilike_match_job, permits.LOCATION_ILIKE_MATCH_SQL),
    ("permits_located_by_name", permits.permits_located_by_name_job, permits.PERMITS_LOCATED_BY_NAME_SQL),
    ("duplicate_permit_rows", permits.duplicate_permit_rows_job, permits.DUPLICATE_PERMIT_ROWS_SQL),
    ("permit_orphan_keys", permits.permit_orphan_keys_job, permits.PERMIT_ORPHAN_KEYS_SQL),
    ("permit_processing_times", permit_reports.permit_processing_times_job, permit_reports.PERMIT_PROCESSING_TIMES_SQL),
    ("gazetteer_first_per_name", geocode.gazetteer_first_per_name_job, geocode.GAZETTEER_FIRST_PER_NAME_SQL),
    ("geocode_exact", geocode.geocode_exact_job, geocode.GEOCODE_EXACT_SQL),
    ("geocode_unmatched", geocode.geocode_unmatched_job, geocode.GEOCODE_UNMATCHED_SQL),
    ("parcel_id_extract", geocode.parcel_id_extract_job, geocode.PARCEL_ID_EXTRACT_SQL),
    ("parcel_first_per_pid", geocode.parcel_first_per_pid_job, geocode.PARCEL_FIRST_PER_PID_SQL),
    ("geocode_parcel", geocode.geocode_parcel_job, geocode.GEOCODE_PARCEL_SQL),
    ("place_name_case_variants", quality.place_name_case_variants_job, quality.PLACE_NAME_CASE_VARIANTS_SQL),
    ("road_guid_case_duplicates", quality.road_guid_case_duplicates_job, quality.ROAD_GUID_CASE_DUPLICATES_SQL),
    ("parcel_pid_duplicates", quality.parcel_pid_duplicates_job, quality.PARCEL_PID_DUPLICATES_SQL),
    ("active_tables", replication.active_tables_job, replication.ACTIVE_TABLES_SQL),
    ("audit_daily_summary", replication.audit_daily_summary_job, replication.AUDIT_DAILY_SUMMARY_SQL),
    ("last_run_status", replication.last_run_status_job, replication.LAST_RUN_STATUS_SQL),
    ("unaudited_tables", replication.unaudited_tables_job, replication.UNAUDITED_TABLES_SQL),
    ("stale_replicas", replication.stale_replicas_job, replication.STALE_REPLICAS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    tables = data_dir(scale)
    cols, got = spark_rows(job(spark, tables))
    ref_cols, want = duckdb_rows(sql, tables)
    assert [c.lower() for c in cols] == [c.lower() for c in ref_cols]
    ok, detail = same_rows(got, want)
    assert ok, detail
