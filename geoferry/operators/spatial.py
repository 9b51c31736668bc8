"""Spatial joins of feature tables against polygon layers.

Spark has no spatial index, so each join is an equi-join on grid cells:

* the layer (districts, regions) is cut into the cells that it reaches; each
  cell carries only the local piece of a polygon, however long its rings are;
* each feature is keyed by the cell of one anchor point. A polygon that
  contains the feature contains that point, so it has a piece in that cell: no
  match is lost and no pair is produced twice;
* a feature whose box lies in a cell that the polygon fills needs no more;
* boxes filter the other candidates, and only then does the exact predicate
  run, in an Arrow-batched kernel: on the local piece for features within one
  cell, on the whole polygon for the few that cross cells.

Features must carry a unique key; callers join the matches back to their own
rows, so duplicate input rows and unmatched rows are kept by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoferry.functions import udfs, wkt
from geoferry.operators.sizing import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from geoferry.session import materialize

# Grid cell edge in layer units (metres for EPSG:3005). Districts span
# hundreds of kilometres, so each covers a few dozen cells and fills many.
DEFAULT_CELL = 40_000.0
# Pieces reach beyond their cell by twice so many units, so that the cut is clear of everything in the cell.
MARGIN = 1.0


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def _in_one_cell(box: str, cell: float) -> Column:
    return ((_cell(F.col(f"{box}.xmin"), cell) == _cell(F.col(f"{box}.xmax"), cell))
            & (_cell(F.col(f"{box}.ymin"), cell) == _cell(F.col(f"{box}.ymax"), cell)))


@dataclass
class PreparedLayer:
    """A polygon layer ready for spatial joins: the grid-cell index (keys, boxes, local pieces and whether the
    polygon fills the cell) and the flattened shapes by key, each broadcast when the measured layer is small."""

    index: DataFrame
    shapes: DataFrame
    cell: float


def prepare_layer(layer: DataFrame, key: str, geom: str, cell: float = DEFAULT_CELL) -> PreparedLayer:
    """Parse-derived layer tables, written once and measured once.

    One checkpoint cuts the parse out of every join that uses the layer. The pieces hold every vertex of the layer
    at least once, so their size bounds that of the shapes too.
    """
    g = F.col(geom)
    base = materialize(layer.where(wkt.is_usable(g)).select(
        F.col(key).alias("_lk"), udfs.flat(g).alias("_lflat"), wkt.bbox(g).alias("_lbox"),
        g["srid"].alias("_lsrid")))
    pieces = udfs.cut_into_cells(base, "_lk", "_lflat", cell, MARGIN)
    index = materialize(pieces.join(base.select("_lk", "_lbox", "_lsrid"), "_lk").select(
        "_lk", "_lbox", "_lsrid", "cx", "cy", F.col("filled").alias("_filled"), F.col("piece").alias("_piece")))
    shapes = base.select("_lk", "_lflat")
    rows, vertices = index.agg(F.count(F.lit(1)), F.sum(F.size("_piece.xs"))).first()
    if rows <= MAX_BROADCAST_ROWS and 16 * (vertices or 0) <= MAX_BROADCAST_BYTES:
        index, shapes = F.broadcast(index), F.broadcast(shapes)
    return PreparedLayer(index, shapes, cell)


def _candidates(features: DataFrame, anchor_x: Column, anchor_y: Column, inner_box: Column,
                layer: PreparedLayer, srid: Column | None) -> DataFrame:
    """Features beside the polygons that may hold them. ``_sure`` ones do; ``_local`` ones lie in one cell, so that
    ``_piece`` decides."""
    cell = layer.cell
    f = features.select(anchor_x.alias("_ax"), anchor_y.alias("_ay"), inner_box.alias("_fbox"),
                        *([srid.alias("_fsrid")] if srid is not None else []), "*")
    f = f.where(F.col("_ax").isNotNull() & F.col("_ay").isNotNull())
    f = f.withColumn("cx", _cell(F.col("_ax"), cell)).withColumn("cy", _cell(F.col("_ay"), cell))
    cond = ((F.col("_fbox.xmin") >= F.col("_lbox.xmin")) & (F.col("_fbox.xmax") <= F.col("_lbox.xmax"))
            & (F.col("_fbox.ymin") >= F.col("_lbox.ymin")) & (F.col("_fbox.ymax") <= F.col("_lbox.ymax")))
    if srid is not None:
        cond = cond & (F.col("_fsrid") == F.col("_lsrid"))
    local = _in_one_cell("_fbox", cell)
    return (f.join(layer.index, ["cx", "cy"]).where(cond)
            .withColumn("_local", local).withColumn("_sure", local & F.col("_filled")))


def _unless(decided: Column, shape: Column) -> Column:
    """``shape`` for the rows that still need the exact predicate. Its kernel is handed every row, so the others carry none."""
    return F.when(~decided, shape)


def containing(features: DataFrame, keys: list[str], geom: str, layer: PreparedLayer,
               layer_key: str) -> DataFrame:
    """(keys..., layer_key) for every layer polygon that contains the whole
    feature shape: no point of the shape outside it, and the interiors meet."""
    g = F.col(geom)
    usable = features.where(wkt.is_usable(g)).select(*keys, udfs.flat(g).alias("_fflat"),
                                                      wkt.bbox(g).alias("_ibox"), g["srid"].alias("_isrid"))
    cand = _candidates(usable, F.element_at(F.col("_fflat.xs"), 1), F.element_at(F.col("_fflat.ys"), 1),
                       F.col("_ibox"), layer, F.col("_isrid"))
    # Whole rings are attached only to features that cross cells.
    cand = cand.withColumn("_ask", F.when(~F.col("_local"), F.col("_lk"))).join(
        layer.shapes.withColumnRenamed("_lk", "_ring_key"), F.col("_ask") == F.col("_ring_key"), "left")
    polygon = F.when(F.col("_local"), F.col("_piece")).otherwise(F.col("_lflat"))
    sure = F.col("_sure")
    hit = cand.where(sure | udfs.contains_shape(_unless(sure, polygon), _unless(sure, F.col("_fflat"))))
    return hit.select(*keys, F.col("_lk").alias(layer_key))


def holding_point(points: DataFrame, keys: list[str], x: str, y: str, layer: PreparedLayer,
                  layer_key: str) -> DataFrame:
    """(keys..., layer_key) for every layer polygon whose interior holds the point."""
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*keys, x, y)
    box = F.struct(F.col(x).alias("xmin"), F.col(y).alias("ymin"), F.col(x).alias("xmax"), F.col(y).alias("ymax"))
    cand = _candidates(pts, F.col(x), F.col(y), box, layer, None)
    sure = F.col("_sure")
    hit = cand.where(sure | udfs.point_in_interior(F.col(x), F.col(y), _unless(sure, F.col("_piece"))))
    return hit.select(*keys, F.col("_lk").alias(layer_key))


def meeting(features: DataFrame, keys: list[str], geom: str, layer: PreparedLayer, layer_key: str) -> DataFrame:
    """(keys..., layer_key) for every layer polygon whose interior the shape meets.

    A shape within one cell meets the polygon's piece there. One that crosses cells can meet a polygon anywhere along
    it, so its own box is exploded to cells and pairs are de-duplicated before the test with the whole polygon.
    """
    cell = layer.cell
    g = F.col(geom)
    usable = features.where(wkt.is_usable(g)).select(*keys, udfs.flat(g).alias("_fflat"), wkt.bbox(g).alias("_ibox"))
    overlap = ((F.col("_ibox.xmin") <= F.col("_lbox.xmax")) & (F.col("_ibox.xmax") >= F.col("_lbox.xmin"))
               & (F.col("_ibox.ymin") <= F.col("_lbox.ymax")) & (F.col("_ibox.ymax") >= F.col("_lbox.ymin")))
    filled = F.col("_filled")
    within = (usable.where(_in_one_cell("_ibox", cell))
              .withColumn("cx", _cell(F.col("_ibox.xmin"), cell)).withColumn("cy", _cell(F.col("_ibox.ymin"), cell))
              .join(layer.index, ["cx", "cy"]).where(overlap)
              .where(filled | udfs.interiors_meet(_unless(filled, F.col("_piece")), _unless(filled, F.col("_fflat")))))
    across = usable.where(~_in_one_cell("_ibox", cell))
    cells = (across.select(*keys, "_ibox")
             .withColumn("cx", F.explode(F.sequence(_cell(F.col("_ibox.xmin"), cell), _cell(F.col("_ibox.xmax"), cell))))
             .withColumn("cy", F.explode(F.sequence(_cell(F.col("_ibox.ymin"), cell), _cell(F.col("_ibox.ymax"), cell)))))
    pairs = cells.join(layer.index.drop("_piece"), ["cx", "cy"]).where(overlap).select(*keys, "_lk").distinct()
    cand = pairs.join(across.select(*keys, "_fflat"), keys).join(layer.shapes, "_lk")
    hit = cand.where(udfs.interiors_meet(F.col("_lflat"), F.col("_fflat")))
    return within.select(*keys, F.col("_lk").alias(layer_key)).unionAll(hit.select(*keys, F.col("_lk").alias(layer_key)))
