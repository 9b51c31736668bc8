"""Overlaps, distances and openings, held against plain calculations. All shapes are invented."""

import math
import random

import numpy as np
import pytest

from geoferry.functions import overlay
from geoferry.operators.pairs import groups, meeting_boxes
from geoferry.plans import land


def box(x, y, right, top):
    return [(x, y), (right, y), (right, top), (x, top), (x, y)]


def drawn(draw, size):
    def one():
        x, y = draw.randrange(size - 1), draw.randrange(size - 1)
        return x, y, draw.randrange(x + 1, size), draw.randrange(y + 1, size)
    return [[one() for _ in range(draw.randrange(1, 4))] for _ in range(draw.randrange(1, 4))]


def covers(parts, x, y):
    """By the rule itself: in an odd number of a part's rectangles, for any part."""
    return any(sum(a < x < c and b < y < d for a, b, c, d in part) % 2 for part in parts)


def test_meeting_boxes_equal_every_pair(spark):
    """Boxes from points to one that covers all, repeated ones, and corners on cell borders."""
    draw = random.Random(6)

    def boxes(start):
        rows = [(start, -5000.0, -5000.0, 5000.0, 5000.0), (start + 1, 0.0, 0.0, 0.0, 0.0), (start + 2, None, None, None, None)]
        for i in range(start + 3, start + 120):
            x, y, w = draw.randrange(-64, 64), draw.randrange(-64, 64), draw.choice([0, 1, 2, 8, 33])
            rows.append((i, float(x), float(y), float(x + w), float(y + draw.choice([0, w]))))
        return rows

    one, other = boxes(0), boxes(1000)
    frames = [spark.createDataFrame(rows, "id long, xmin double, ymin double, xmax double, ymax double") for rows in (one, other)]
    for apart in (0.0, 3.0):
        got = sorted(tuple(r) for r in meeting_boxes(*frames, apart).collect())
        assert got == sorted((a[0], b[0]) for a in one for b in other if a[1] is not None and b[1] is not None
                             and a[1] - apart <= b[3] and b[1] <= a[3] + apart and a[2] - apart <= b[4] and b[2] <= a[4] + apart)


def test_groups_follow_long_chains(spark):
    draw = random.Random(7)
    ids = list(range(600))
    draw.shuffle(ids)
    links = list(zip(ids[:400], ids[1:401])) + [(ids[450], i) for i in ids[451:500]] + [(ids[500], ids[501]), (ids[501], ids[500]), (ids[502], ids[502])]
    expected = {i: min(ids[:401]) for i in ids[:401]} | {i: min(ids[450:500]) for i in ids[450:500]}
    expected |= {i: min(ids[500:502]) for i in ids[500:502]} | {ids[502]: ids[502]}
    got = groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["group_id"] for r in got} == expected and len(got) == len(expected)


def wkt(*rectangle):
    return "POLYGON ((" + ",".join(f"{x} {y}" for x, y in box(*rectangle)) + "))"


HARVEST = "MAP_FEATURE_ID long, HVA_SKEY long, FEATURE_AREA decimal(19,4), GEOMETRY string"


def test_land_conflicts(spark):
    harvest = spark.createDataFrame([
        (1, 10, None, wkt(0, 0, 10, 10)), (2, 10, None, wkt(5, 0, 15, 10)), (3, 11, None, wkt(9, 0, 20, 10)), (4, 12, None, wkt(20, 0, 30, 10)),
        (5, 13, None, None), (6, 13, None, "POLYGON EMPTY"), (7, 13, None, "POLYGON ((0 0,10 0,10 10,0 10))"), (8, 14, None, wkt(9, 0, 10, 1)),
        (9, None, None, wkt(0, 0, 10, 10))], HARVEST)
    parcels = spark.createDataFrame([(1, "2020-01-01", wkt(0, 0, 2, 2)), (1, "2021-01-01", wkt(0, 0, 9, 9)), (2, "2020-01-01", None), (3, "2020-01-01", wkt(29, 9, 40, 40))],
                                    "PID long, WHEN_UPDATED string, SHAPE string")
    got = sorted(tuple(r) for r in land.harvest_land_conflicts(harvest, parcels).collect())
    assert [g[:3] for g in got] == [("authority", 1, 3), ("authority", 2, 3), ("parcel", 1, 1), ("parcel", 9, 1)]
    assert [g[3] for g in got] == pytest.approx([10, 60, 4, 4])
    assert land.harvest_land_conflicts(harvest.limit(0), parcels.limit(0)).count() == 0


def test_opening_clusters(spark):
    harvest = spark.createDataFrame([
        (5, 1, 1, wkt(0, 0, 100, 100)), (3, 1, 2, wkt(600, 0, 700, 100)), (9, 2, None, wkt(1200, 0, 1300, 100)), (2, 2, None, wkt(1801, 0, 1900, 100)),
        (7, 1, 4, wkt(0, 0, 100, 100)), (1, 1, 4, None), (4, 1, 4, "POINT (")], "MAP_FEATURE_ID long, HVA_SKEY long, area int, GEOMETRY string")
    harvest = harvest.selectExpr("MAP_FEATURE_ID", "HVA_SKEY", "cast(area as decimal(19,4)) FEATURE_AREA", "GEOMETRY")
    got = land.harvest_opening_clusters(harvest)
    assert dict(got.dtypes)["cluster_area_ha"] == "decimal(29,4)"
    assert sorted((*r[:3], float(r[3])) for r in got.collect()) == [(2, 2, 1, 0), (3, 3, 4, 7), (5, 3, 4, 7), (7, 3, 4, 7), (9, 3, 4, 7)]
    assert land.harvest_opening_clusters(harvest.limit(0)).count() == 0


def test_only_real_crossings_split_a_shared_area():
    # The lines of two edges meet at height 10, but one edge ends at 4. The next two edges cross at 5.
    x, slope = np.array([0.0, 10.0]), np.array([1.0, 0.0])
    assert len(overlay._crossing_heights(x, slope, np.zeros(2), np.array([4.0, 20.0]), 0.0, 20.0)) == 0
    assert overlay._crossing_heights(np.array([0.0, 10.0]), np.array([1.0, -1.0]), np.zeros(2), np.full(2, 9.0), 0.0, 9.0).tolist() == [5.0]
