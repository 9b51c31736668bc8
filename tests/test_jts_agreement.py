"""Agreement with the JTS library bundled with Spark, over whole real tables.

JTS is reached through the JVM gateway here only, to check results; the
library never uses it. Shapes JTS reports as invalid are skipped, since its
predicates refuse them.
"""

import pytest

from geoferry.plans import shapes
from tests.conftest import data_dir


def _jts(spark):
    try:
        return spark._jvm.org.locationtech.jts.io.WKTReader()
    except Exception:
        pytest.skip("JTS is not on the classpath")


def _expected_point(g):
    c = g.getCentroid()
    return c if g.contains(c) else g.getInteriorPoint()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_harvest_points_and_containment(spark, scale):
    reader = _jts(spark)
    tables = data_dir(scale)
    h = spark.read.parquet(f"{tables}/harvest_shapes.parquet")
    b = spark.read.parquet(f"{tables}/nr_boundaries.parquet")
    points = {r["MAP_FEATURE_ID"]: (r["point_x"], r["point_y"]) for r in shapes.representative_points(h).collect()}
    inside = {}
    for r in shapes.shape_district_containment(h, b).collect():
        inside.setdefault(r["MAP_FEATURE_ID"], set()).add(r["boundary_id"])
    bounds = {r["boundary_id"]: reader.read(r["geom"]) for r in b.collect()}
    checked = 0
    for r in h.collect():
        if r["GEOMETRY"] is None:
            continue
        try:
            g = reader.read(r["GEOMETRY"])
        except Exception:
            continue
        if g.isEmpty() or not g.isValid():
            continue
        checked += 1
        p = _expected_point(g)
        assert points[r["MAP_FEATURE_ID"]] == pytest.approx((p.getX(), p.getY()), abs=1e-6)
        want = {k for k, bg in bounds.items() if bg.contains(g)} or {None}
        assert inside[r["MAP_FEATURE_ID"]] == want
    assert checked > 0


def test_road_points_and_districts(spark):
    reader = _jts(spark)
    tables = data_dir("sf0.01")
    roads = spark.read.parquet(f"{tables}/road_sections.parquet")
    b = spark.read.parquet(f"{tables}/nr_boundaries.parquet")
    located = {}
    for r in shapes.locate_road_sections(roads, b).collect():
        located.setdefault(r["road_section_guid"], set()).add(r["nr_district_boundary"])
    bounds = {r["nr_district_boundary"]: reader.read(r["geom"]) for r in b.collect()}
    for r in roads.where("geometry is not null").collect():
        g = reader.read(r["geometry"])
        p = _expected_point(g)
        want = {k for k, bg in bounds.items() if bg.contains(p)} or {None}
        assert located[r["road_section_guid"]] == want
