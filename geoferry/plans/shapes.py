"""Jobs over feature tables: parsing, measures, points, exports and location.

Every job takes DataFrames and returns a DataFrame; the ``*_job`` wrappers
read the landed tables from a folder. Shapes are WKT in BC Albers metres
(EPSG:3005). Per-shape work is narrow (no shuffle); only the spatial joins
against the district and region layers exchange data, and those layers are
small and broadcast behind a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.functions import albers, measures, udfs, wkt
from geoferry.operators import spatial
from geoferry.operators.sizing import spread
from geoferry.session import fresh_workspace, materialize, ship_package
from geoferry.sources import sinks
from geoferry.sources.tables import load_table

SRID = 3005


def with_geometry(df: DataFrame, text_col: str, out: str = "_g") -> DataFrame:
    """Add the parsed geometry struct of a WKT column."""
    return wkt.with_parsed(df, text_col, out, SRID)


def with_representative_point(df: DataFrame, geom: str = "_g", out: str = "_rp") -> DataFrame:
    """Add struct<x, y, used_centroid>: the centroid when the shape's interior
    holds it, else the interior point; nulls for a missing or empty shape."""
    rp = udfs.representative_point_xy(udfs.flat(F.col(geom)), measures.centroid(F.col(geom)))
    df = df.withColumn(out, rp)
    return df.withColumn(out, F.struct(udfs.nan_to_null(F.col(out)["x"]).alias("x"),
                                       udfs.nan_to_null(F.col(out)["y"]).alias("y"),
                                       F.col(out)["used_centroid"].alias("used_centroid")))


def with_lonlat(df: DataFrame, x: str, y: str, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    ll = albers.to_lonlat(F.col(x), F.col(y))
    return df.withColumn("_ll", ll).withColumn(lon, F.col("_ll.lon")).withColumn(lat, F.col("_ll.lat")).drop("_ll")


# --------------------------------------------------------------------------
# parsing and measures


def ingest_wkt_features(shapes: DataFrame) -> DataFrame:
    """Typed planar geometry summary of each harvest shape's WKT."""
    g = F.col("_g")
    ok = g["valid"]
    box = wkt.bbox(g)
    return with_geometry(shapes, "GEOMETRY").select(
        "MAP_FEATURE_ID",
        F.when(ok, g["kind"]).alias("kind"),
        F.when(ok, g["srid"]).alias("srid"),
        F.when(ok, wkt.num_parts(g)).alias("num_parts"),
        F.when(ok, wkt.num_rings(g)).alias("num_rings"),
        F.when(ok, wkt.num_points(g)).alias("num_points"),
        F.when(ok, box["xmin"]).alias("xmin"), F.when(ok, box["ymin"]).alias("ymin"),
        F.when(ok, box["xmax"]).alias("xmax"), F.when(ok, box["ymax"]).alias("ymax"),
        g["valid"].alias("valid"))


def shape_parse_check(harvest: DataFrame, roads: DataFrame) -> DataFrame:
    """Quarantine report: every non-null shape with its first WKT problem."""
    h = wkt.with_shape_problem(harvest, "GEOMETRY", "problem").select(
        F.lit("harvest_shapes").alias("table_name"), F.col("MAP_FEATURE_ID").cast("string").alias("row_key"),
        "problem")
    r = wkt.with_shape_problem(roads, "geometry", "problem").select(
        F.lit("road_sections").alias("table_name"), F.col("road_section_guid").alias("row_key"), "problem")
    return h.unionByName(r).where(F.col("problem").isNotNull())


def feature_centroids(shapes: DataFrame) -> DataFrame:
    """Centre of mass of every shape, worked out without Python; nulls for a missing or empty shape."""
    return (with_geometry(shapes, "GEOMETRY").select("MAP_FEATURE_ID", measures.centroid(F.col("_g")).alias("_c"))
            .select("MAP_FEATURE_ID", F.col("_c.x").alias("centroid_x"), F.col("_c.y").alias("centroid_y")))


def feature_interior_points(shapes: DataFrame) -> DataFrame:
    p = udfs.interior_point_xy(udfs.flat(F.col("_g")), measures.centroid(F.col("_g")))
    return (with_geometry(shapes, "GEOMETRY").select("MAP_FEATURE_ID", p.alias("_p"))
            .select("MAP_FEATURE_ID", udfs.nan_to_null(F.col("_p.x")).alias("point_x"),
                    udfs.nan_to_null(F.col("_p.y")).alias("point_y")))


def representative_points(shapes: DataFrame) -> DataFrame:
    df = with_representative_point(with_geometry(shapes, "GEOMETRY"))
    return df.select("MAP_FEATURE_ID", F.col("_rp.x").alias("point_x"), F.col("_rp.y").alias("point_y"),
                     F.col("_rp.used_centroid").alias("used_centroid"))


def harvest_shape_lonlat(shapes: DataFrame) -> DataFrame:
    rp = representative_points(shapes)
    return with_lonlat(rp, "point_x", "point_y").select("MAP_FEATURE_ID", "longitude", "latitude")


def with_lonlat_wkt(df: DataFrame, geom: str = "_g", out: str = "wkt_4326") -> DataFrame:
    """Add WKT of the same shape with every vertex converted to degrees."""
    g = F.col(geom)
    df = df.withColumn("_deg", F.transform(F.arrays_zip(g["xs"], g["ys"]),
                                           lambda v: albers.to_lonlat(v.getField("xs"), v.getField("ys"))))
    moved = wkt.with_coordinates(g, F.transform(F.col("_deg"), lambda d: d["lon"]),
                                 F.transform(F.col("_deg"), lambda d: d["lat"]))
    df = df.withColumn("_g_deg", moved)
    return wkt.with_wkt(df, "_g_deg", out).drop("_deg", "_g_deg")


def export_shapes_lonlat(shapes: DataFrame) -> DataFrame:
    df = with_geometry(shapes, "GEOMETRY").where(F.col("_g.valid"))
    return with_lonlat_wkt(df).select("MAP_FEATURE_ID", "wkt_4326")


def export_roads_lonlat(roads: DataFrame) -> DataFrame:
    df = with_geometry(roads, "geometry").where(F.col("_g.valid"))
    return with_lonlat_wkt(df).select("road_section_guid", "road_section_id", "wkt_4326")


def feature_area_check(shapes: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Features whose recorded hectares differ from their shape's area by more
    than ``threshold`` relative to the recorded value (or recorded as zero)."""
    g = F.col("_g")
    df = with_geometry(shapes, "GEOMETRY").where(
        F.col("FEATURE_AREA").isNotNull() & g["valid"] & g["kind"].isin("POLYGON", "MULTIPOLYGON"))
    df = df.withColumn("computed_area_ha", measures.area(g) / F.lit(10_000.0))
    recorded = F.col("FEATURE_AREA").cast("double")
    df = df.withColumn("rel_diff", F.when(recorded == 0, F.lit(None)).otherwise(
        F.abs(F.col("computed_area_ha") - recorded) / recorded))
    return df.where(F.col("rel_diff").isNull() | (F.col("rel_diff") > threshold)).select(
        "MAP_FEATURE_ID", "HVA_SKEY", F.col("FEATURE_AREA").alias("feature_area"),
        "computed_area_ha", "rel_diff")


def load_boundary_layers(regions: DataFrame, districts: DataFrame) -> DataFrame:
    """The region and district layers with their shape summaries, names kept exactly."""
    def summary(df, layer, name_col, geom_col):
        g = F.col("_g")
        box = wkt.bbox(g)
        return with_geometry(df, geom_col).select(
            F.lit(layer).alias("layer"), F.col(name_col).alias("name"), g["kind"].alias("kind"),
            wkt.num_parts(g).alias("num_parts"), wkt.num_holes(g).alias("num_holes"),
            measures.area(g).alias("area_m2"), box["xmin"].alias("xmin"), box["ymin"].alias("ymin"),
            box["xmax"].alias("xmax"), box["ymax"].alias("ymax"))
    return summary(regions, "region", "REGION_NAME", "geometry").unionByName(
        summary(districts, "district", "nr_district_boundary", "geom"))


# --------------------------------------------------------------------------
# spatial joins


def boundary_layer(boundaries: DataFrame) -> spatial.PreparedLayer:
    """The district boundaries prepared for spatial joins, keyed by boundary_id."""
    return spatial.prepare_layer(with_geometry(boundaries, "geom", "_bg"), "boundary_id", "_bg")


def region_layer(regions: DataFrame) -> spatial.PreparedLayer:
    """The region layer prepared for spatial joins, keyed by region_id."""
    return spatial.prepare_layer(with_geometry(regions, "geometry", "_bg"), "region_id", "_bg")


def shape_district_containment(shapes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Each parsable harvest shape with every district boundary containing it
    wholly; one row with null boundary columns when none does."""
    feats = with_geometry(shapes, "GEOMETRY").where(F.col("_g.valid"))
    hits = spatial.containing(feats, ["MAP_FEATURE_ID"], "_g", boundary_layer(boundaries), "boundary_id")
    attrs = boundaries.select("boundary_id", "nr_region_boundary", "nr_district_boundary")
    return (feats.select("MAP_FEATURE_ID").join(hits, "MAP_FEATURE_ID", "left")
            .join(attrs, "boundary_id", "left")
            .select("MAP_FEATURE_ID", "boundary_id", "nr_region_boundary", "nr_district_boundary"))


@dataclass
class Districts:
    """The boundary layers beside their prepared forms, for jobs that locate points again and again."""

    regions: DataFrame
    boundaries: DataFrame
    region_layer: spatial.PreparedLayer
    boundary_layer: spatial.PreparedLayer


def prepare_districts(regions: DataFrame, boundaries: DataFrame) -> Districts:
    return Districts(regions, boundaries, region_layer(regions), boundary_layer(boundaries))


def _locate_points(points: DataFrame, keys: list[str], regions: DataFrame | None,
                   boundaries: DataFrame, prepared: Districts | None = None) -> DataFrame:
    """Attach region names and district rows whose interior holds (point_x, point_y)."""
    points = materialize(points)
    out = points
    if regions is not None:
        rh = spatial.holding_point(points, keys, "point_x", "point_y",
                                   prepared.region_layer if prepared else region_layer(regions), "region_id")
        rn = regions.select("region_id", F.col("REGION_NAME").alias("NR_REGION"))
        out = out.join(rh.join(rn, "region_id").drop("region_id"), keys, "left")
    bh = spatial.holding_point(points, keys, "point_x", "point_y",
                               prepared.boundary_layer if prepared else boundary_layer(boundaries), "boundary_id")
    bn = boundaries.select("boundary_id", "nr_region_boundary", "nr_district_boundary")
    return out.join(bh.join(bn, "boundary_id"), keys, "left")


def locate_harvest_shapes(shapes: DataFrame, regions: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Representative point in degrees plus the regions and districts holding it."""
    df = with_representative_point(with_geometry(shapes, "GEOMETRY").where(wkt.is_usable(F.col("_g"))))
    pts = df.select("MAP_FEATURE_ID", "HVA_SKEY", F.col("_rp.x").alias("point_x"), F.col("_rp.y").alias("point_y"))
    located = _locate_points(pts, ["MAP_FEATURE_ID"], regions, boundaries)
    located = with_lonlat(located, "point_x", "point_y")
    return located.select("MAP_FEATURE_ID", "HVA_SKEY", "NR_REGION",
                          F.col("nr_district_boundary").alias("NR_DISTRICT"), "longitude", "latitude")


def locate_parcels(parcels: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every parcel with a parsable shape: point in degrees and the districts
    holding it. The spatial work runs once per distinct shape text."""
    rows = with_geometry(parcels, "SHAPE").where(F.col("_g.valid"))
    distinct = with_representative_point(with_geometry(rows.select("SHAPE").distinct(), "SHAPE"))
    pts = distinct.select("SHAPE", F.col("_rp.x").alias("point_x"), F.col("_rp.y").alias("point_y"))
    located = with_lonlat(_locate_points(pts, ["SHAPE"], None, boundaries), "point_x", "point_y")
    return rows.select("PID", "SHAPE").join(located, "SHAPE").select(
        "PID", "point_x", "point_y", "nr_region_boundary", "nr_district_boundary", "longitude", "latitude")


def locate_road_sections(roads: DataFrame, boundaries: DataFrame) -> DataFrame:
    df = with_representative_point(with_geometry(roads, "geometry").where(F.col("_g.valid")))
    pts = df.select("road_section_guid", "road_section_id", F.col("_rp.x").alias("point_x"),
                    F.col("_rp.y").alias("point_y"))
    located = with_lonlat(_locate_points(pts, ["road_section_guid"], None, boundaries), "point_x", "point_y")
    return located.select("road_section_guid", "road_section_id", "nr_region_boundary",
                          "nr_district_boundary", "longitude", "latitude")


def district_region_consistency(boundaries: DataFrame, regions: DataFrame) -> DataFrame:
    """Each district against the regions containing it and the region it names."""
    feats = with_geometry(boundaries, "geom", "_g")
    hits = spatial.containing(feats, ["boundary_id"], "_g", region_layer(regions), "region_id")
    names = regions.select("region_id", "REGION_NAME")
    hits = hits.join(names, "region_id")
    per = boundaries.select("boundary_id", "nr_district_boundary", "nr_region_boundary").join(
        hits, "boundary_id", "left")
    agg = per.groupBy("boundary_id", "nr_district_boundary", "nr_region_boundary").agg(
        F.count("region_id").cast("int").alias("containing_regions"),
        F.coalesce(F.max(F.col("REGION_NAME") == F.col("nr_region_boundary")), F.lit(False)).alias("named_region_contains"))
    return agg.withColumn("consistent", (F.col("containing_regions") == 1) & F.col("named_region_contains"))


def unassigned_shapes(harvest: DataFrame, roads: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Harvest and road shapes no district wholly contains, split into those
    crossing a border and those outside every district."""
    h = with_geometry(harvest, "GEOMETRY").select(
        F.lit("harvest_shapes").alias("table_name"), F.col("MAP_FEATURE_ID").cast("string").alias("row_key"), "_g")
    r = with_geometry(roads, "geometry").select(
        F.lit("road_sections").alias("table_name"), F.col("road_section_guid").alias("row_key"), "_g")
    feats = h.unionByName(r).where(wkt.is_usable(F.col("_g")))
    keys = ["table_name", "row_key"]
    layer = boundary_layer(boundaries)
    contained = spatial.containing(feats, keys, "_g", layer, "boundary_id").select(*keys).distinct()
    loose = materialize(feats.join(contained, keys, "left_anti"))
    met = spatial.meeting(loose, keys, "_g", layer, "boundary_id")
    touched = met.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("districts_touched"))
    out = loose.select(*keys).join(touched, keys, "left").fillna(0, ["districts_touched"])
    return out.withColumn("reason", F.when(F.col("districts_touched") > 0, F.lit("crosses_border"))
                          .otherwise(F.lit("outside"))).select("table_name", "row_key", "reason", "districts_touched")


# --------------------------------------------------------------------------
# jobs over a folder of landed tables


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    ship_package(spark)
    return spread(load_table(spark, d, name))


def ingest_wkt_features_job(spark, tables_dir):
    return ingest_wkt_features(_t(spark, tables_dir, "harvest_shapes"))


def shape_parse_check_job(spark, tables_dir, quarantine_table: str | None = None):
    """Write the shape quarantine report as a table and return its rows."""
    report = shape_parse_check(_t(spark, tables_dir, "harvest_shapes"), _t(spark, tables_dir, "road_sections"))
    table = quarantine_table or f"{fresh_workspace(spark, 'shape-quarantine')}/shape_quarantine"
    sinks.commit(report, table)
    return sinks.read_table(spark, table)


def feature_centroids_job(spark, tables_dir):
    return feature_centroids(_t(spark, tables_dir, "harvest_shapes"))


def feature_interior_points_job(spark, tables_dir):
    return feature_interior_points(_t(spark, tables_dir, "harvest_shapes"))


def representative_points_job(spark, tables_dir):
    return representative_points(_t(spark, tables_dir, "harvest_shapes"))


def harvest_shape_lonlat_job(spark, tables_dir):
    return harvest_shape_lonlat(_t(spark, tables_dir, "harvest_shapes"))


def export_shapes_lonlat_job(spark, tables_dir):
    return export_shapes_lonlat(_t(spark, tables_dir, "harvest_shapes"))


def export_roads_lonlat_job(spark, tables_dir):
    return export_roads_lonlat(_t(spark, tables_dir, "road_sections"))


def feature_area_check_job(spark, tables_dir):
    return feature_area_check(_t(spark, tables_dir, "harvest_shapes"))


def load_boundary_layers_job(spark, tables_dir):
    return load_boundary_layers(_t(spark, tables_dir, "nr_regions"), _t(spark, tables_dir, "nr_boundaries"))


def shape_district_containment_job(spark, tables_dir):
    return shape_district_containment(_t(spark, tables_dir, "harvest_shapes"), _t(spark, tables_dir, "nr_boundaries"))


def locate_harvest_shapes_job(spark, tables_dir):
    return locate_harvest_shapes(_t(spark, tables_dir, "harvest_shapes"), _t(spark, tables_dir, "nr_regions"),
                                 _t(spark, tables_dir, "nr_boundaries"))


def locate_parcels_job(spark, tables_dir):
    return locate_parcels(_t(spark, tables_dir, "parcels"), _t(spark, tables_dir, "nr_boundaries"))


def locate_road_sections_job(spark, tables_dir):
    return locate_road_sections(_t(spark, tables_dir, "road_sections"), _t(spark, tables_dir, "nr_boundaries"))


def district_region_consistency_job(spark, tables_dir):
    return district_region_consistency(_t(spark, tables_dir, "nr_boundaries"), _t(spark, tables_dir, "nr_regions"))


def unassigned_shapes_job(spark, tables_dir):
    return unassigned_shapes(_t(spark, tables_dir, "harvest_shapes"), _t(spark, tables_dir, "road_sections"),
                             _t(spark, tables_dir, "nr_boundaries"))
