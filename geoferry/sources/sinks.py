"""Tables that are replaced whole or in parts, on any Hadoop file system.

A table is a folder of immutable Parquet copies and small numbered files that name the current ones::

    <table>/v-<id>/            rows of one load
    <table>/_current/<number>  the folders that make up the table since this number

A load writes its rows first, then the numbered file under a hidden name, and
publishes it by one rename, which fails if another writer took the number. So
readers see the old rows or all of the new ones, however long a writer stalls. The store must
refuse to rename over a file, as HDFS does; on local disks only the threads of
one process are kept apart.

Read tables with ``read_table``: the folder itself mixes all copies. A failed
load removes its own copy, nothing else is ever deleted.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURRENT = "_current"
_PUBLISHING = threading.Lock()


class Superseded(Exception):
    """Another writer published first."""


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def newest(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """Number of the last publication (0 for none) and the folders that make up the table."""
    fs, folder = _fs(spark, f"{table}/{CURRENT}")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(n) for n in names if n.isdigit()), default=0)
    if not number:
        return 0, []
    stream = fs.open(_fs(spark, f"{table}/{CURRENT}/{number:015d}")[1])
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return number, text.split("\n")


def exists(spark: SparkSession, table: str) -> bool:
    return newest(spark, table)[0] > 0


def _read(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*(f"{table}/{f}" for f in folders))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The published rows of a table."""
    number, folders = newest(spark, table)
    if not number:
        raise FileNotFoundError(f"no published table at {table}")
    return _read(spark, table, folders)


def _discard(spark: SparkSession, table: str, version: str) -> None:
    fs, folder = _fs(spark, f"{table}/{version}")
    if fs.exists(folder):
        fs.delete(folder, True)


def _write(df: DataFrame, table: str, *partition_by: str) -> str:
    """Write rows that no reader sees yet; a failed write leaves nothing."""
    version = f"v-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{table}/{version}")
    except Exception:
        _discard(df.sparkSession, table, version)
        raise
    return version


def _publish(spark: SparkSession, table: str, folders: list[str], base: int | None = None) -> None:
    """Make ``folders`` the table; with ``base``, only if that is still its newest number."""
    fs, hidden = _fs(spark, f"{table}/{CURRENT}/.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(bytearray("\n".join(folders).encode()))
    out.close()
    while True:
        number = (newest(spark, table)[0] if base is None else base) + 1
        target = _fs(spark, f"{table}/{CURRENT}/{number:015d}")[1]
        with _PUBLISHING:
            if not fs.exists(target) and fs.rename(hidden, target):
                return
        if not fs.exists(target):
            raise OSError(f"cannot publish {target.toString()}")
        if base is not None:
            fs.delete(hidden, False)
            raise Superseded(f"{table} was published as number {number} already")


def commit(df: DataFrame, table: str) -> None:
    """Replace the whole table by ``df``. If loads overlap, the last to finish wins."""
    commit_all({table: df})


def commit_all(tables: dict[str, DataFrame]) -> None:
    """Replace several tables, none before the rows of all are written."""
    written: dict[str, str] = {}
    try:
        for table, df in tables.items():
            written[table] = _write(df, table)
    except Exception:
        for table, version in written.items():
            _discard(df.sparkSession, table, version)
        raise
    for table, version in written.items():
        _publish(tables[table].sparkSession, table, [version])


def merge(table: str, changes: DataFrame, key: list[str], resolve: Callable[[DataFrame, DataFrame], DataFrame],
          parts: int = 64) -> DataFrame:
    """Merge ``changes`` into a table and return the table.

    The table is cut into ``parts`` by a hash of its ``key``. ``resolve(old, changes)``
    gets the old rows of those parts that the changes fall into and returns
    their new rows; only these parts are read and written. If another writer
    publishes meanwhile, the merge is done again on the newer rows. A table that isn't cut
    into so many parts yet is cut by its first merge. ``changes`` is read more than once.
    """
    spark = changes.sparkSession
    part = F.concat_ws("-", F.pmod(F.xxhash64(*key), F.lit(parts)), F.lit(parts))
    touched = {f"_part={r[0]}" for r in changes.select(part).distinct().collect()}
    while touched or not exists(spark, table):
        number, folders = newest(spark, table)
        kept = [f for f in folders if f.rpartition("/")[2] not in touched]
        if any(not f.endswith(f"-{parts}") for f in kept):
            kept = []
        replaced = [f for f in folders if f not in kept]
        old = _read(spark, table, replaced or folders) if folders else changes
        rows = resolve(old if replaced else old.limit(0), changes)
        version = _write(rows.withColumn("_part", part).repartition("_part"), table, "_part")
        fs, folder = _fs(spark, f"{table}/{version}")
        written = [s.getPath().getName() for s in fs.listStatus(folder)]
        now = kept + [f"{version}/{name}" for name in written if name.startswith("_part=")]
        try:
            _publish(spark, table, now or [_write(rows.limit(0), table)], number)
            break
        except Superseded:
            _discard(spark, table, version)
    return read_table(spark, table)


def bind_by_position(extract: DataFrame, target: T.StructType) -> DataFrame:
    """Bind extract columns to the target's columns by position.

    The i-th extract column fills the i-th target column, cast to its type
    (an impossible value fails the load, as ANSI casts raise); target columns
    past the extract's width are null. More extract columns than target
    columns is an error.
    """
    src = extract.columns
    if len(src) > len(target.fields):
        raise ValueError(f"extract has {len(src)} columns, target only {len(target.fields)}")
    cols = []
    for i, f in enumerate(target.fields):
        if i < len(src):
            cols.append(F.col(f"`{src[i]}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return extract.select(*cols)


def truncate_load(extract: DataFrame, table: str) -> int:
    """Replace all rows of an existing table with ``extract``, atomically.

    Columns bind by position (``bind_by_position``). Returns the number of
    rows loaded; an empty extract loads nothing and leaves the old rows, and a
    failed load raises with the old rows still current. A table that does not
    exist yet is created with the extract's own columns.
    """
    spark = extract.sparkSession
    if exists(spark, table):
        extract = bind_by_position(extract, read_table(spark, table).schema)
    # The row count is observed while the version is written, so the extract is read once.
    seen = Observation(f"load-{uuid.uuid4().hex[:8]}")
    version = _write(extract.observe(seen, F.count(F.lit(1)).alias("rows")), table)
    rows = int(seen.get.get("rows", 0))
    if rows == 0:
        _discard(spark, table, version)
        return 0
    _publish(spark, table, [version])
    return rows
