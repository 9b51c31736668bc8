"""The package reaches Python workers from any kind of shared folder."""

import os
import subprocess
import sys
import textwrap

import pytest


@pytest.mark.parametrize("importable", [False, True])
def test_package_reaches_workers_through_a_store_that_only_hadoop_reads(tmp_path, importable):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {root!r})
        from pyspark.sql import SparkSession
        from geoferry.session import ship_package
        s = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
             .config("spark.hadoop.fs.viewfs.mounttable.shared.link./jobs", "file://{tmp_path}")
             .config("spark.checkpoint.dir", "viewfs://shared/jobs").getOrCreate())
        ship_package(s)
        ship_package(s)
        print("FOUND", s.sparkContext.parallelize([0], 1).map(lambda _: __import__("geoferry").__name__).first())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | ({"PYTHONPATH": root} if importable else {})
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert "FOUND geoferry" in done.stdout, done.stderr[-2000:]
    assert bool(list(tmp_path.glob("geoferry-pkg-*.zip"))) != importable
