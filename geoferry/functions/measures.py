"""Area and centre of mass of parsed geometries as native column expressions.

Each measure is one fold over a shape's vertices. A fold reads every array once, so a shape of any size costs time in
proportion to its vertices, and no Python worker takes part. Sums are kept relative to the first vertex, since squares
of projected coordinates would lose the digits that small shapes need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoferry.functions import wkt


def _vertices(geom: Column) -> Column:
    """Every vertex with ``turn``: 1 where it opens a shell or line, -1 where it opens a hole, else 0."""
    opens = F.flatten(F.transform(geom["part_rings"], lambda rings: F.concat(
        F.array(F.lit(1)), F.array_repeat(F.lit(-1), rings - 1))))
    turns = F.flatten(F.zip_with(opens, geom["ring_sizes"], lambda turn, size: F.concat(
        F.array(turn), F.array_repeat(F.lit(0), size - 1))))
    return F.zip_with(F.arrays_zip(geom["xs"], geom["ys"]), turns, lambda v, turn: F.struct(
        v.getField("xs").alias("x"), v.getField("ys").alias("y"), turn.alias("turn")))


def _numbers(**values) -> Column:
    return F.struct(*[(v if isinstance(v, Column) else F.lit(float(v))).cast("double").alias(k) for k, v in values.items()])


def _closed(s: Column) -> dict[str, Column]:
    """The totals once the current ring is added. Its drawing direction doesn't count, only shell or hole."""
    sign = F.signum(s["ring"]) * s["side"]
    return {"area": s["area"] + sign * s["ring"], "ax": s["ax"] + sign * s["rx"], "ay": s["ay"] + sign * s["ry"]}


def _area_sums(geom: Column) -> Column:
    """struct<x0, y0, area, ax, ay>: the first vertex, twice the area and six times the first moments."""
    start = _numbers(x0=geom["xs"][0], y0=geom["ys"][0], px=0, py=0, side=1, ring=0, rx=0, ry=0, area=0, ax=0, ay=0)

    def step(s, v):
        x, y = v["x"] - s["x0"], v["y"] - s["y0"]
        cross = s["px"] * y - x * s["py"]
        along = _numbers(x0=s["x0"], y0=s["y0"], px=x, py=y, side=s["side"], ring=s["ring"] + cross,
                         rx=s["rx"] + (s["px"] + x) * cross, ry=s["ry"] + (s["py"] + y) * cross,
                         area=s["area"], ax=s["ax"], ay=s["ay"])
        opening = _numbers(x0=s["x0"], y0=s["y0"], px=x, py=y, side=v["turn"], ring=0, rx=0, ry=0, **_closed(s))
        return F.when(v["turn"] == 0, along).otherwise(opening)

    return F.aggregate(_vertices(geom), start, step, lambda s: _numbers(x0=s["x0"], y0=s["y0"], **_closed(s)))


def _length_sums(geom: Column) -> Column:
    """struct<x0, y0, length, lx, ly, n, sx, sy>: length and twice its moments, vertices and their sums."""
    start = _numbers(x0=geom["xs"][0], y0=geom["ys"][0], px=0, py=0, length=0, lx=0, ly=0, n=0, sx=0, sy=0)

    def step(s, v):
        x, y = v["x"] - s["x0"], v["y"] - s["y0"]
        piece = F.when(v["turn"] == 0, F.hypot(x - s["px"], y - s["py"])).otherwise(F.lit(0.0))
        return _numbers(x0=s["x0"], y0=s["y0"], px=x, py=y, length=s["length"] + piece,
                        lx=s["lx"] + (s["px"] + x) * piece, ly=s["ly"] + (s["py"] + y) * piece,
                        n=s["n"] + 1, sx=s["sx"] + x, sy=s["sy"] + y)

    return F.aggregate(_vertices(geom), start, step)


def _polygonal(geom: Column) -> Column:
    return geom["kind"].isin("POLYGON", "MULTIPOLYGON")


def area(geom: Column) -> Column:
    """Planar area: shells added, holes subtracted, parts summed; 0 for points, lines and empty shapes, null if
    the text was null or not a geometry."""
    return (F.when(wkt.is_usable(geom) & _polygonal(geom), _area_sums(geom)["area"] / 2)
            .when(geom["valid"], F.lit(0.0)))


def _by_area(s: Column) -> Column:
    return F.when(s["area"] != 0, F.struct((s["x0"] + s["ax"] / (3 * s["area"])).alias("x"),
                                           (s["y0"] + s["ay"] / (3 * s["area"])).alias("y")))


def _by_length(s: Column) -> Column:
    return (F.when(s["length"] > 0, F.struct((s["x0"] + s["lx"] / (2 * s["length"])).alias("x"),
                                             (s["y0"] + s["ly"] / (2 * s["length"])).alias("y")))
            .otherwise(F.struct((s["x0"] + s["sx"] / s["n"]).alias("x"), (s["y0"] + s["sy"] / s["n"]).alias("y"))))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def centroid(geom: Column) -> Column:
    """struct<x, y>: the centre of mass by area for polygons, by length for lines, the mean of points. A polygon
    without area counts as its outline, a line without length as its points. Null for a missing or empty shape."""
    points = geom["kind"].isin("POINT", "MULTIPOINT")
    mean = F.struct((F.aggregate(geom["xs"], F.lit(0.0), lambda a, x: a + x) / F.size(geom["xs"])).alias("x"),
                    (F.aggregate(geom["ys"], F.lit(0.0), lambda a, y: a + y) / F.size(geom["ys"])).alias("y"))
    outline = _let(_length_sums(geom), _by_length)
    return F.when(wkt.is_usable(geom), F.when(points, mean).otherwise(
        F.coalesce(F.when(_polygonal(geom), _let(_area_sums(geom), _by_area)), outline)))
