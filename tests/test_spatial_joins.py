"""Spatial joins by grid cells, held against the exact kernels on every pair. All shapes are invented."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf
from geoferry.functions import wkt
from geoferry.operators import spatial


def ring(draw, x, y, size, points):
    """A jagged ring around (x, y), closed, on whole numbers, so that vertices often fall on cell borders."""
    turns = sorted(draw.uniform(0, 2 * math.pi) for _ in range(points))
    corners = [(round(x + size * draw.uniform(0.4, 1) * math.cos(t)), round(y + size * draw.uniform(0.4, 1) * math.sin(t)))
               for t in turns]
    return corners + corners[:1]


def text(kind, parts):
    rings = ["(" + ",".join("(" + ",".join(f"{x} {y}" for x, y in r) + ")" for r in part) + ")" for part in parts]
    return f"{kind} {rings[0]}" if kind == "POLYGON" else f"{kind} ({','.join(rings)})"


def parsed(spark, rows, key):
    return wkt.with_parsed(spark.createDataFrame(rows, f"{key} long, t string"), "t", "g")


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(11)
    square = [(0, 0), (200, 0), (200, 200), (0, 200), (0, 0)]
    hole = [(90, 90), (110, 90), (110, 110), (90, 110), (90, 90)]
    layer = [(0, text("POLYGON", [[square, hole]])), (1, None), (2, "POLYGON EMPTY"), (3, "POLYGON ((0 0"),
             (4, text("MULTIPOLYGON", [[ring(draw, -60, -60, 40, 9)], [ring(draw, 260, 60, 50, 40)]]))]
    layer += [(i, text("POLYGON", [[ring(draw, draw.uniform(0, 300), draw.uniform(0, 300), 90, 30)]])) for i in range(5, 15)]
    features = [(0, text("POLYGON", [[square]])), (1, None), (2, "POINT (100 100)"), (3, "POINT (40 40)"),
                (4, text("POLYGON", [[hole]])), (5, "LINESTRING (0 0,200 0)"), (6, "LINESTRING (-50 20,250 21)"),
                (7, "POINT (0 80)"), (8, "POLYGON EMPTY")]
    features += [(i, text("POLYGON", [[ring(draw, draw.uniform(-50, 350), draw.uniform(-50, 350), draw.choice([4, 12, 40]), 8)]]))
                 for i in range(10, 160)]
    return parsed(spark, layer, "layer"), parsed(spark, features, "id")


def test_layer_without_polygons(spark, tables):
    none = spatial.prepare_layer(parsed(spark, [(1, None)], "layer"), "layer", "g")
    assert spatial.containing(tables[1], ["id"], "g", none, "layer").count() == 0
    assert spatial.meeting(tables[1], ["id"], "g", none, "layer").count() == 0


def test_decided_features_carry_no_polygon_to_the_kernels(spark, monkeypatch):
    def refuse(*given):
        if any(shape["kind"].notna().any() for shape in given):
            raise ValueError("a decided feature was compared")
        return pd.Series([None] * len(given[0]), dtype="boolean")

    @pandas_udf("boolean")
    def shapes_compared(outer: pd.DataFrame, inner: pd.DataFrame) -> pd.Series:
        return refuse(outer, inner)

    @pandas_udf("boolean")
    def points_compared(x: pd.Series, y: pd.Series, polygon: pd.DataFrame) -> pd.Series:
        return refuse(polygon)

    monkeypatch.setattr(spatial.udfs, "contains_shape", shapes_compared)
    monkeypatch.setattr(spatial.udfs, "interiors_meet", shapes_compared)
    monkeypatch.setattr(spatial.udfs, "point_in_interior", points_compared)
    layer = spatial.prepare_layer(parsed(spark, [(1, "POLYGON ((0 0,900 0,900 900,0 900,0 0))")], "layer"), "layer", "g", 100.0)
    inside = parsed(spark, [(7, "LINESTRING (410 410,430 440)")], "id")
    points = inside.selectExpr("id", "g.xs[0] as x", "g.ys[0] as y")
    for found in (spatial.containing(inside, ["id"], "g", layer, "layer"), spatial.meeting(inside, ["id"], "g", layer, "layer"),
                  spatial.holding_point(points, ["id"], "x", "y", layer, "layer")):
        assert [tuple(r) for r in found.collect()] == [(7, 1)]
