"""Reading landed tables, JSON record files and boundary layers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoferry.functions import wkt


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table: ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of the JSON files at ``path``: arrays of objects, or one object per line.

    The first character of a file tells which. A file with an array is read whole by
    one task, a file of lines is split across tasks. Absent fields are null. Raises if a record
    isn't JSON. Columns come from ``schema``.
    """
    strict = spark.read.schema(schema).option("mode", "FAILFAST")
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        arrays = list(pool.map(lambda f: _first_character(spark, f) == "[", files))
    chosen = [[f for f, is_array in zip(files, arrays) if is_array is wanted] for wanted in (True, False)]
    parts = [strict.option("multiLine", many_lines).json(some) for some, many_lines in zip(chosen, (True, False)) if some]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def _first_character(spark: SparkSession, file: str) -> str:
    """The first character of a text file that is no blank, byte order mark or line break."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(file))
    stream = name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(name)
    try:
        while block := bytes(stream.readNBytes(256)):
            if text := block.decode("utf-8", "ignore").lstrip("\ufeff \t\r\n"):
                return text[0]
        return ""
    finally:
        stream.close()


def layer(spark: SparkSession, path: str, columns: dict[str, str], geometry: str, srid: int = 3005,
          fmt: str = "parquet") -> DataFrame:
    """A landed boundary, gazetteer or parcel layer: the wanted attribute
    columns renamed (``{source: target}``) plus the parsed geometry in ``_g``."""
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.option("multiLine", True)
    df = reader.load(path)
    df = df.select(*[F.col(c).alias(t) for c, t in columns.items()], F.col(geometry).alias("_wkt"))
    return wkt.with_parsed(df, "_wkt", "_g", srid)
