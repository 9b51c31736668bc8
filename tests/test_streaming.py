"""Streaming jobs: same rows as the batch jobs, and restarts neither lose nor repeat."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from geoferry.plans import exports, replication
from geoferry.sources import sinks
from geoferry.streaming import jobs
from tests.compare import same_rows
from tests.conftest import data_dir


def _landing_copy(spark, tables, name, parts):
    """Split one landed table into several arrival files in a fresh folder."""
    landing = tempfile.mkdtemp(prefix="geoferry-landing-")
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    for i in range(parts):
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.parquet(f"{landing}/part{i}")
    files = []
    for i in range(parts):
        for f in os.listdir(f"{landing}/part{i}"):
            if f.endswith(".parquet"):
                files.append(f"{landing}/part{i}/{f}")
    flat = tempfile.mkdtemp(prefix="geoferry-arrivals-")
    for i, f in enumerate(files):
        shutil.copy(f, f"{flat}/{i:04d}.parquet")
    return flat


def test_ingest_restart_no_loss_no_repeat(spark):
    tables = data_dir("sf0.01")
    flat = _landing_copy(spark, tables, "fta_exports", 4)
    staging = tempfile.mkdtemp(prefix="geoferry-arriving-")
    out = tempfile.mkdtemp(prefix="geoferry-stream-out-")
    names = sorted(os.listdir(flat))
    shutil.copy(f"{flat}/{names[0]}", staging)
    jobs.ingest_exports(spark, staging, out)          # first run sees one file, then stops
    for n in names[1:]:
        shutil.copy(f"{flat}/{n}", staging)
    jobs.ingest_exports(spark, staging, out)          # restart picks up the rest
    got = jobs.ingest_exports(spark, staging, out)    # nothing new: nothing repeated
    want, _ = exports.parse_fta_exports(spark.read.parquet(f"{tables}/fta_exports.parquet"))
    ok, detail = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, detail


def test_audit_counts_survive_a_stop_and_match_batch(spark, monkeypatch):
    tables = data_dir("sf0.01")
    flat = _landing_copy(spark, tables, "audit_batch_status", 3)
    out = tempfile.mkdtemp(prefix="geoferry-stream-out-")
    publish = sinks._publish

    def stop_after_commit(*args):
        publish(*args)
        raise InterruptedError("stopped before the batch was logged as done")

    monkeypatch.setattr(sinks, "_publish", stop_after_commit)
    with pytest.raises(Exception):
        jobs.audit_counts_stream(spark, flat, out)
    monkeypatch.setattr(sinks, "_publish", publish)
    jobs.audit_counts_stream(spark, flat, out)
    jobs.audit_counts_stream(spark, flat, out)
    got = jobs.audit_counts(spark, out)
    want = replication.audit_daily_summary(spark.read.parquet(f"{tables}/audit_batch_status.parquet"))
    ok, detail = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()])
    assert ok, detail
