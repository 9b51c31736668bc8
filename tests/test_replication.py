"""Atomic loads, replication outcomes, audit resets and reruns."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from geoferry.plans import replication as rp
from geoferry.sources import audit_log, sinks
from tests.conftest import data_dir

TARGET = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("note", T.StringType())])


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="geoferry-test-run-")


def test_positional_binding_and_padding(spark, workdir):
    table = f"{workdir}/t"
    sinks.commit(spark.createDataFrame([(9, "old", "x")], TARGET), table)
    n = sinks.truncate_load(spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string"), table)
    assert n == 3
    rows = sorted(tuple(r) for r in sinks.read_table(spark, table).collect())
    assert rows == [(1, "a", None), (1, "a", None), (2, None, None)]
    assert sinks.read_table(spark, table).schema == TARGET


def test_failed_and_empty_loads_keep_old_rows(spark, workdir):
    table = f"{workdir}/t"
    sinks.commit(spark.createDataFrame([(9, "old", "x")], TARGET), table)
    with pytest.raises(Exception):
        sinks.truncate_load(spark.createDataFrame([(1, "a", "b", "c")], "a long, b string, c string, d string"), table)
    with pytest.raises(Exception):
        # a value that cannot be stored: text in a bigint column
        sinks.truncate_load(spark.createDataFrame([("not a number", "a")], "a string, b string"), table)
    assert sinks.truncate_load(spark.createDataFrame([], "a long, b string"), table) == 0
    assert [tuple(r) for r in sinks.read_table(spark, table).collect()] == [(9, "old", "x")]
    names = os.listdir(table)
    assert len([n for n in names if n.startswith("v-")]) == 1


def _control(spark, rows):
    cols = ["application_name", "source_schema_name", "source_table_name", "target_schema_name", "target_table_name",
            "truncate_flag", "cdc_flag", "full_inc_flag", "cdc_column", "replication_order", "customsql_ind",
            "customsql_query", "active_ind"]
    schema = T.StructType([T.StructField(c, T.IntegerType() if c == "replication_order" else T.StringType())
                           for c in cols])
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


def test_replicate_audited_outcomes_and_rerun(spark, workdir):
    src = data_dir("sf0.001")
    control = _control(spark, [
        dict(application_name="A", source_schema_name="S", source_table_name="region", target_schema_name="t",
             target_table_name="other_name", replication_order=1, active_ind="Y"),
        dict(application_name="A", source_schema_name="S", source_table_name="missing_table", target_schema_name="t",
             replication_order=2, active_ind="Y"),
        dict(application_name="A", source_schema_name="S", source_table_name="nation", target_schema_name="t",
             replication_order=None, active_ind="Y", customsql_ind="Y",
             customsql_query="SELECT * FROM nation WHERE n_nationkey < 0"),
        dict(application_name="A", source_schema_name="S", source_table_name="part", target_schema_name="t",
             replication_order=0, active_ind="y"),
        dict(application_name="B", source_schema_name="S", source_table_name="supplier", target_schema_name="t",
             replication_order=0, active_ind="Y")])
    audit = f"{workdir}/audit"
    day = dt.date(2026, 1, 2)
    audit_schema = audit_log.AUDIT_SCHEMA
    audit_log.create(spark.createDataFrame([("region", "A", "replication", "failed", day),
                                        ("x", "B", "replication", "success", day),
                                        ("y", None, "replication", "success", day)], audit_schema), audit)
    target = rp.FolderTarget(f"{workdir}/targets")
    for _ in range(2):
        out = {r["source_table_name"]: r for r in rp.replicate_audited(
            spark, control, "A", day, rp.FolderSource(src), target, audit).collect()}
        assert set(out) == {"region", "missing_table", "nation"}
        assert out["region"]["status"] == "success" and out["region"]["rows_loaded"] == 5
        assert out["region"]["target_table"] == "t.region"
        assert out["missing_table"]["status"] == "failed" and out["missing_table"]["error"]
        assert out["nation"]["status"] == "skipped"
        rows = sorted((r["object_name"], r["application_name"], r["status"])
                      for r in audit_log.read(spark, audit).collect())
        assert rows == [("missing_table", "A", "failed"), ("region", "A", "success"),
                        ("x", "B", "success"), ("y", None, "success")]
    assert sinks.read_table(spark, f"{workdir}/targets/t/region").count() == 5
    assert not sinks.exists(spark, f"{workdir}/targets/t/nation")


def test_active_tables_order_and_positions(spark):
    control = _control(spark, [
        dict(application_name="A", source_table_name="b", replication_order=None, active_ind="Y"),
        dict(application_name="A", source_table_name="a", replication_order=2, active_ind="Y"),
        dict(application_name="A", source_table_name="a", replication_order=2, active_ind="Y"),
        dict(application_name="A", source_table_name="c", replication_order=1, active_ind="Y "),
        dict(application_name="A", source_table_name="d", replication_order=1, active_ind="Y")])
    got = sorted((r["position"], r["source_table_name"]) for r in rp.active_tables(control, "A").collect())
    assert got == [(1, "d"), (2, "a"), (2, "a"), (4, "b")]


def test_audit_reset_is_idempotent(spark, workdir):
    audit = f"{workdir}/audit"
    day = dt.date(2026, 1, 2)
    audit_log.create(spark.createDataFrame([("t", "A", "replication", "success", day),
                                        ("t", "A", "replication", "success", dt.date(2026, 1, 1)),
                                        ("t", None, "replication", "success", day)], audit_log.AUDIT_SCHEMA), audit)
    once = sorted(tuple(r) for r in rp.audit_rerun_reset(spark, audit, "A", day).fillna("-").collect())
    twice = sorted(tuple(r) for r in rp.audit_rerun_reset(spark, audit, "A", day).fillna("-").collect())
    assert once == twice and len(once) == 2


def test_control_rows_check(spark):
    control = _control(spark, [
        dict(application_name="A", source_schema_name="S", source_table_name="t1", target_table_name="T1",
             active_ind="y"),
        dict(application_name="A", source_schema_name="S", source_table_name="t2", target_table_name="other",
             active_ind="Y", customsql_ind="Y", customsql_query="  "),
        dict(application_name="A", source_schema_name="S", source_table_name="t3", target_table_name="t3",
             active_ind="Y", customsql_ind="N", customsql_query="select 1"),
        dict(application_name="A", source_schema_name="S", source_table_name="t3", target_table_name="t3",
             active_ind="Y")])
    got = sorted((r["source_table_name"], r["issue"]) for r in rp.control_rows_check(control).collect())
    assert got == [("t1", "inactive_near_miss"), ("t2", "custom_sql_missing"), ("t2", "target_name_ignored"),
                   ("t3", "custom_sql_ignored"), ("t3", "duplicate_active"), ("t3", "duplicate_active")]


def test_replicate_from_manifests(spark, workdir):
    manifests = spark.createDataFrame([
        (2, '{"init": {"source_schema": "s", "target_schema": "t"}, "sor_object": [{"obj": "Nation"}]}'),
        (1, '{"init": {"source_schema": "S", "target_schema": "t"}, "sor_object": ['
            '{"obj": "region", "cdc_column": "x"}, {"obj": "part", "cdc_column": null}, {"obj": "region"}]}'),
        (3, '{"init": {"source_schema": "S"'), (4, None), (5, '{"init": {"source_schema": "S", "target_schema": "t"}}'),
        (6, '{"init": null, "sor_object": [{"obj": "x"}]}'), (7, '[1]')], "manifest_id long, manifest string")
    out, rejected = rp.replicate_from_manifests(
        spark, manifests, rp.ListedSource(data_dir("sf0.001"), ("region", "nation")), rp.FolderTarget(workdir))
    assert [tuple(r)[:6] for r in out.collect()] == [
        (1, 1, "S.REGION", "t.region", "success", 5), (1, 2, "S.PART", "t.part", "failed", None),
        (1, 3, "S.REGION", "t.region", "success", 5), (2, 1, "s.NATION", "t.Nation", "success", 25)]
    assert [r["manifest_id"] for r in rejected.collect()] == [3, 4, 5, 6, 7]
    assert sinks.read_table(spark, f"{workdir}/t/region").count() == 5


def test_layer_and_json_sources(spark, workdir):
    from geoferry.sources.tables import json_records, layer
    tables = data_dir("sf0.01")
    regions = layer(spark, f"{tables}/nr_regions.parquet", {"REGION_NAME": "NR_REGION"}, "geometry")
    assert regions.columns == ["NR_REGION", "_wkt", "_g"]
    assert regions.where("_g.valid").count() == regions.count() == 8
    os.makedirs(f"{workdir}/records")
    # Invented records: an array over several lines, one that starts with a mark and blanks, lines, and an empty file.
    for n, text in enumerate(['[{"AUTHORIZATION_ID": 1, "PROJECT_LOCATION": "Hope\\n"},\n {"AUTHORIZATION_ID": 2}]', "\ufeff  \n\n[ ]",
                              '\n{"PROJECT_LOCATION": "", "AUTHORIZATION_ID": 3}\n{"AUTHORIZATION_ID": 3}\n', ""]):
        with open(f"{workdir}/records/{n}.json", "w", encoding="utf-8") as out:
            out.write(text)
    got = json_records(spark, f"{workdir}/records", "AUTHORIZATION_ID long, PROJECT_LOCATION string").collect()
    assert sorted(tuple(r) for r in got if r[1] is not None) == [(1, "Hope\n"), (3, "")]
    assert sorted(r[0] for r in got) == [1, 2, 3, 3]


def test_run_date_defaults_to_one_current_date(spark, workdir):
    control = _control(spark, [dict(application_name="A", source_schema_name="S", source_table_name="region",
                                    target_schema_name="t", replication_order=1, active_ind="Y")])
    audit = f"{workdir}/audit"
    audit_log.create(spark.createDataFrame([], audit_log.AUDIT_SCHEMA), audit)
    rp.replicate_audited(spark, control, "A", None, rp.FolderSource(data_dir("sf0.001")),
                         rp.FolderTarget(f"{workdir}/tgt"), audit)
    days = {r["batch_run_date"] for r in audit_log.read(spark, audit).collect()}
    assert days == {dt.date.today()} or len(days) == 1


def test_runs_of_one_audit_table_keep_each_others_rows(spark, workdir):
    """A run of application B stalls from before A's reset until after A's rows are written."""
    audit, day = f"{workdir}/audit", dt.date(2026, 1, 2)
    rows = [spark.createDataFrame([(name, app, "replication", "success", day)], audit_log.AUDIT_SCHEMA)
            for name, app in (("old", "A"), ("theirs", "B"), ("new", "A"), ("newest", "A"))]
    audit_log.create(rows[0], audit)
    audit_log.reset(spark, audit, "B", day)
    audit_log.reset(spark, audit, "A", day)
    audit_log.append(rows[2], audit, "A", day)
    audit_log.append(rows[1], audit, "B", day)
    assert sorted(r["object_name"] for r in audit_log.read(spark, audit).collect()) == ["new", "theirs"]
    audit_log.reset(spark, audit, "A", day)
    audit_log.append(rows[3], audit, "A", day)
    assert sorted(r["object_name"] for r in audit_log.read(spark, audit).collect()) == ["newest", "theirs"]


def test_a_load_that_stalls_before_it_is_published(spark, workdir, monkeypatch):
    """Another load is published while the first one waits to rename its pointer: both stay readable, the last wins."""
    table, publish = f"{workdir}/t", sinks._publish
    one, two = (spark.createDataFrame([(n,)], "id long") for n in (1, 2))

    def stalled(*args):
        monkeypatch.setattr(sinks, "_publish", publish)
        sinks.commit(two, table)
        publish(*args)

    monkeypatch.setattr(sinks, "_publish", stalled)
    sinks.commit(one, table)
    assert [r["id"] for r in sinks.read_table(spark, table).collect()] == [1]
    assert sinks.newest(spark, table)[0] == 2


def test_a_pointer_left_by_a_stopped_writer_changes_nothing(spark, workdir):
    table = f"{workdir}/t"
    sinks.commit(spark.createDataFrame([(1,)], "id long"), table)
    open(f"{table}/_current/.left-behind", "w").close()
    assert [r["id"] for r in sinks.read_table(spark, table).collect()] == [1]
    assert sinks.truncate_load(spark.createDataFrame([(2,)], "id long"), table) == 1


def test_tables_replaced_together_stay_if_one_fails(spark, workdir):
    sinks.commit(spark.createDataFrame([(1,)], "id long"), f"{workdir}/a")
    with pytest.raises(Exception):
        sinks.commit_all({f"{workdir}/a": spark.createDataFrame([(2,)], "id long"),
                          f"{workdir}/b": spark.range(1).selectExpr("cast('x' as int) AS id")})
    assert [r["id"] for r in sinks.read_table(spark, f"{workdir}/a").collect()] == [1]
    assert not sinks.exists(spark, f"{workdir}/b")


def test_jdbc_ranges_are_measured_for_each_table():
    source = rp.JdbcSource("jdbc:none", {}, {"S.T": "ID"}, rows_per_task=100)
    assert source.split_options("ID", 5, 900, 250) == {"partitionColumn": "ID", "lowerBound": 5, "upperBound": 900, "numPartitions": 3}
    assert source.split_options("ID", None, None, 0) == source.split_options("ID", 5, 900, 100) == source.split_options("ID", 5, 5, 900) == {}


def _replica(spark, rows):
    return spark.createDataFrame(rows, "id string, part int, changed timestamp_ntz, note string")


def test_newer_rows_replace_add_and_delete(spark, workdir):
    day = [dt.datetime(2026, 1, n) for n in range(1, 6)]
    old = [("a", 1, day[0], "old"), ("A", 1, day[1], "same"), ("gone", 1, day[0], None), (None, 1, day[0], "null key"), ("back", 1, day[2], "x")]
    new = [("a", 1, day[3], "new"), ("a", 1, day[4], "newest"), ("A", 1, day[1], "late change"), ("added", 1, day[3], None),
           (None, 1, day[3], "still null"), ("back", 1, None, "no time"), ("too old", 1, day[1], None)]
    want = {("a", "newest", "updated"), ("A", "same", "kept"), (None, "still null", "updated"), ("added", None, "inserted"), ("back", "x", "kept")}
    for deletes in (True, False):
        table = f"{workdir}/t{deletes}"
        sinks.commit(_replica(spark, old), table)
        got = rp.merge_newer_rows(_replica(spark, new), table, ["id", "part"], "changed", deletes, parts=4).collect()
        assert {(r["id"], r["note"], r["_action"]) for r in got} == (want if deletes else want | {("gone", None, "kept")})
        assert len(got) == 5 + (not deletes)
        again = rp.merge_newer_rows(_replica(spark, new), table, ["id", "part"], "changed", deletes, parts=4).collect()
        assert {(r["id"], r["note"]) for r in again} == {(r["id"], r["note"]) for r in got} and {r["_action"] for r in again} == {"kept"}


def test_merge_into_an_empty_replica_takes_every_row(spark, workdir):
    sinks.commit(_replica(spark, []), f"{workdir}/t")
    got = rp.merge_newer_rows(_replica(spark, [("a", 1, None, "x")]), f"{workdir}/t", ["id"], "changed", True).collect()
    assert [(r["id"], r["_action"]) for r in got] == [("a", "inserted")]
    none_left = rp.merge_newer_rows(_replica(spark, []), f"{workdir}/t", ["id"], "changed", True)
    assert none_left.count() == 0 and none_left.columns[:4] == ["id", "part", "changed", "note"]


def test_rows_with_one_target_load_in_turn(spark, workdir):
    """A table listed with and without a stored query ends with the last row's extract."""
    row = dict(application_name="A", source_schema_name="S", source_table_name="region", target_schema_name="t")
    work = [dict(row, customsql_ind=None),
            dict(row, customsql_ind="Y", customsql_query="SELECT * FROM region WHERE r_regionkey < 2")]
    out = rp.replicate(spark, work, rp.FolderSource(data_dir("sf0.001")), rp.FolderTarget(workdir), True)
    assert [r["rows_loaded"] for r in out.collect()] == [5, 2]
    assert sinks.read_table(spark, f"{workdir}/t/region").count() == 2
