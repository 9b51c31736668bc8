"""Merging exported records into the current feature table, against plain Python."""

import datetime as dt
import random
import tempfile

from geoferry.plans import exports
from geoferry.sources import sinks

RECORD = ("record_no long, exported_at timestamp_ntz, HVA_SKEY long, MAP_FEATURE_ID long, HARVEST_AUTH_STATUS_CODE string, "
          "UPDATE_TIMESTAMP timestamp_ntz, GEOMETRY string, source_file string")
START = dt.datetime(2026, 1, 1)


def invented_records(seed, size, features):
    """Records with late, repeated and missing update times, some without a feature."""
    chance = random.Random(seed)
    return [(n, START + dt.timedelta(days=chance.randrange(9)), n % 5, chance.choice([None, *range(features)]), chance.choice("AB"),
             chance.choice([None, *(START + dt.timedelta(hours=h) for h in range(6))]), None, f"file-{chance.randrange(7)}") for n in range(size)]


def newest(records):
    best = {}
    for r in records:
        order = (r[5] is not None, r[5] or START, r[1], r[0])
        if r[3] is not None and (r[3] not in best or order > best[r[3]][0]):
            best[r[3]] = (order, r[0])
    return {feature: record_no for feature, (_, record_no) in best.items()}


def test_files_merged_one_by_one(spark):
    records = invented_records(3, 120, 25)
    files = sorted({r[7] for r in records}) + ["file-9"]
    table = f"{tempfile.mkdtemp(prefix='geoferry-test-')}/current"
    rows = spark.createDataFrame(records, RECORD)
    batches, history = exports.merge_history(rows, spark.createDataFrame([(f,) for f in files * 2], "source_file string"))
    got = {r["source_file"]: r for r in batches.collect()}
    assert sorted(got) == files
    before = {}
    for name in files:
        batch = [r for r in records if r[7] == name and r[3] is not None]
        after = newest([r for r in records if r[7] <= name])
        touched = {r[3] for r in batch}
        inserted = len(touched - set(before))
        updated = sum(f in before and before[f] != after[f] for f in touched)
        assert tuple(got[name]) == (name, len(batch), inserted, updated, len(touched) - inserted - updated, len(after), True)
        before = after
    # The table merged for real, two files apart, holds the same records as the end of the history.
    for name in ("file-4", "file-0", "file-4"):
        merged = exports.merge_exports(table, rows.where(rows["source_file"] == name), parts=5)
    assert {r["MAP_FEATURE_ID"]: r["record_no"] for r in merged.collect()} == newest([r for r in records if r[7] in ("file-0", "file-4")])
    last = {r["MAP_FEATURE_ID"]: r["record_no"] for r in history.orderBy("source_file").collect()}
    assert last == before


def test_overlapping_merges_lose_nothing_and_leave_other_parts(spark, monkeypatch):
    table = f"{tempfile.mkdtemp(prefix='geoferry-test-')}/current"
    rows = spark.createDataFrame([(n, START, 0, n, "A", START, None, "f") for n in range(40)], RECORD)
    exports.merge_exports(table, rows.where("record_no < 38"), parts=8)
    untouched, publish = set(sinks.newest(spark, table)[1]), sinks._publish

    def interrupted(*args):
        monkeypatch.setattr(sinks, "_publish", publish)
        exports.merge_exports(table, rows.where("record_no = 38"), parts=8)
        publish(*args)

    monkeypatch.setattr(sinks, "_publish", interrupted)
    merged = exports.merge_exports(table, rows.where("record_no = 39"), parts=8)
    assert sorted(r["record_no"] for r in merged.collect()) == list(range(40))
    assert len(untouched - set(sinks.newest(spark, table)[1])) <= 2


def test_merging_nothing_makes_an_empty_table(spark):
    table = f"{tempfile.mkdtemp(prefix='geoferry-test-')}/current"
    none = spark.createDataFrame([], RECORD)
    assert exports.merge_exports(table, none).columns == exports.CURRENT_COLUMNS
    batches, history = exports.merge_history(none, spark.createDataFrame([("f",)], "source_file string"))
    assert [tuple(r) for r in batches.collect()] == [("f", 0, 0, 0, 0, 0, True)] and history.count() == 0
