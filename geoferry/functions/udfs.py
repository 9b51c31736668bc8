"""Arrow-batched pandas UDFs around the NumPy geometry kernels.

Geometries cross into Python flattened (see ``flat``), so Arrow hands each
batch over as plain numeric arrays rather than nested structs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from geoferry.functions import kernels as K
from geoferry.functions import overlay

_XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
_XY_USED = T.StructType(_XY.fields + [T.StructField("used_centroid", T.BooleanType())])


def flat(geom: Column) -> Column:
    """The kernel input of a parsed geometry; null unless it is usable."""
    return F.when(geom.isNotNull() & geom["valid"] & ~geom["empty"], F.struct(
        geom["kind"].alias("kind"), geom["xs"].alias("xs"), geom["ys"].alias("ys"),
        geom["ring_sizes"].alias("ring_sizes"), geom["part_rings"].alias("part_rings")))


def _shapes(df: pd.DataFrame):
    """Yield a Shape (or None) per row of a flattened-geometry struct batch."""
    kinds, xs, ys = df["kind"], df["xs"], df["ys"]
    rs, ps = df["ring_sizes"], df["part_rings"]
    for i in range(len(df)):
        k = kinds.iat[i]
        if k is None or (isinstance(k, float) and np.isnan(k)):
            yield None
        else:
            yield K.Shape.from_flat(k, xs.iat[i], ys.iat[i], rs.iat[i], ps.iat[i])


@pandas_udf(_XY)
def interior_point_xy(g: pd.DataFrame, centroid: pd.DataFrame) -> pd.DataFrame:
    centres = centroid[["x", "y"]].to_numpy(dtype=float)
    out = [None if s is None else K.interior_point(s, c) for s, c in zip(_shapes(g), centres)]
    return pd.DataFrame([(np.nan, np.nan) if p is None else p for p in out], columns=["x", "y"])


@pandas_udf(_XY_USED)
def representative_point_xy(g: pd.DataFrame, centroid: pd.DataFrame) -> pd.DataFrame:
    centres = centroid[["x", "y"]].to_numpy(dtype=float)
    xs, ys, used = [], [], []
    for s, c in zip(_shapes(g), centres):
        p = None if s is None else K.representative_point(s, c)
        if p is None:
            xs.append(np.nan), ys.append(np.nan), used.append(None)
        else:
            xs.append(p[0]), ys.append(p[1]), used.append(p[2])
    return pd.DataFrame({"x": xs, "y": ys, "used_centroid": pd.array(used, dtype="boolean")})


@pandas_udf(T.BooleanType())
def contains_shape(outer: pd.DataFrame, inner: pd.DataFrame) -> pd.Series:
    res = [None if (a is None or b is None) else K.contains(a, b)
           for a, b in zip(_shapes(outer), _shapes(inner))]
    return pd.Series(pd.array(res, dtype="boolean"))


@pandas_udf(T.BooleanType())
def interiors_meet(outer: pd.DataFrame, inner: pd.DataFrame) -> pd.Series:
    res = [None if (a is None or b is None) else K.interiors_meet(a, b)
           for a, b in zip(_shapes(outer), _shapes(inner))]
    return pd.Series(pd.array(res, dtype="boolean"))


@pandas_udf(T.DoubleType())
def shared_area(one: pd.DataFrame, other: pd.DataFrame) -> pd.Series:
    return pd.Series([None if (a is None or b is None) else overlay.shared_area(a, b)
                      for a, b in zip(_shapes(one), _shapes(other))], dtype="float64")


@pandas_udf(T.BooleanType())
def within_distance(one: pd.DataFrame, other: pd.DataFrame, distance: pd.Series) -> pd.Series:
    res = [None if (a is None or b is None) else overlay.within_distance(a, b, d)
           for a, b, d in zip(_shapes(one), _shapes(other), distance)]
    return pd.Series(pd.array(res, dtype="boolean"))


@pandas_udf(T.BooleanType())
def point_in_interior(x: pd.Series, y: pd.Series, polygon: pd.DataFrame) -> pd.Series:
    res = []
    for px, py, s in zip(x, y, _shapes(polygon)):
        if s is None or px is None or py is None or np.isnan(px) or np.isnan(py):
            res.append(None)
        else:
            res.append(K.point_in_interior(float(px), float(py), s))
    return pd.Series(pd.array(res, dtype="boolean"))


def cut_into_cells(polygons: DataFrame, key: str, geom: str, cell: float, margin: float) -> DataFrame:
    """(key, cx, cy, filled, piece) for every grid cell that a flattened polygon reaches (see ``kernels.cell_pieces``)."""
    def cut(batches):
        for batch in batches:
            shapes = _shapes(batch)
            for name, shape in zip(batch[key], shapes):
                rows = [(name, cx, cy, filled, *piece.flat()) for cx, cy, piece, filled in K.cell_pieces(shape, cell, margin)]
                yield pd.DataFrame(rows, columns=[key, "cx", "cy", "filled", "xs", "ys", "ring_sizes", "part_rings"])

    arrays = "xs array<double>, ys array<double>, ring_sizes array<int>, part_rings array<int>"
    schema = T.StructType([polygons.schema[key]]).add("cx", "long").add("cy", "long").add("filled", "boolean")
    schema = T.StructType(schema.fields + T.StructType.fromDDL(arrays).fields)
    pieces = polygons.select(key, f"{geom}.*").mapInPandas(cut, schema)
    piece = F.struct(F.lit("MULTIPOLYGON").alias("kind"), "xs", "ys", "ring_sizes", "part_rings")
    return pieces.select(key, "cx", "cy", "filled", piece.alias("piece"))


def nan_to_null(c: Column) -> Column:
    """Kernels report a missing point as NaN; surface it as SQL null."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
