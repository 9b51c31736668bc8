"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "geoferry", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions coalesce and skewed join
    keys are split at run time; the UI stays off because batch jobs have no
    use for it.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job outputs that must survive executor loss go here. The
    setting must be present: a machine-local fallback would not be visible to
    other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/geoferry-{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def _workers_have_package(spark: SparkSession) -> bool:
    """Whether a Python worker can import this package as things are."""
    name = __package__

    def found(_: int) -> bool:
        import importlib.util

        return importlib.util.find_spec(name) is not None

    return spark.sparkContext.parallelize([0], 1).map(found).first()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Executors run the Arrow kernels in their own Python processes. If these
    can't import the package yet (installed, or sent with ``--py-files``), it is
    zipped once per application into the shared folder, through the Hadoop file
    system and so on any kind of store, and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if not _workers_have_package(spark):
        root = os.path.dirname(os.path.abspath(__file__))
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
            for folder, _dirs, files in os.walk(root):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        archive.write(full, os.path.relpath(full, os.path.dirname(root)))
        target = sc._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/geoferry-pkg-{app}-{uuid.uuid4().hex[:8]}.zip")
        store = target.getFileSystem(sc._jsc.hadoopConfiguration())
        out = store.create(target, False)
        out.write(bytearray(packed.getvalue()))
        out.close()
        sc.addPyFile(store.makeQualified(target).toString())
    _SHIPPED.add(app)


def materialize(df):
    """Cut the lineage of a frame that later steps read more than once.

    Kernel results (points, containment matches) would otherwise be computed
    again for every consumer. The rows are written by a reliable
    ``checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``,
    so a lost executor never forces the kernels to run again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
