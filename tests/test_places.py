"""Nearest and mentioned places, and map tiles, held against plain calculations. All rows are invented."""

import math
import random

import pytest

from geoferry.operators import neighbours
from geoferry.operators.neighbours import nearest
from geoferry.plans import permit_reports, places
from geoferry.session import materialize

POINT = "id long, x double, y double"


def test_nearest_matches_brute_force(spark):
    """Also with a crowded corner, points far from every place, equal distances and repeated places."""
    draw = random.Random(3)
    known = [(i, draw.uniform(0, 90000), draw.uniform(0, 90000)) for i in range(60)]
    known += [(i, 1e6 + draw.uniform(0, 50), 1e6 + draw.uniform(0, 50)) for i in range(60, 160)]
    known += [(300, *known[5][1:]), (301, 200.0, -5000.0), (302, 0.0, -5000.0), (303, None, 1.0)]
    points = [(i, draw.uniform(-50000, 150000), draw.uniform(-50000, 150000)) for i in range(150)]
    points += [(500, 100.0, -5000.0), (501, -9e6, 4e6), (502, 1e6, 9e5), (503, None, None), (504, *known[5][1:])]
    got = nearest(spark.createDataFrame(points, POINT), "id", spark.createDataFrame(known, POINT).withColumnRenamed("id", "place"), "place")
    got = {r["id"]: (r["place"], r["distance_m"]) for r in got.collect()}
    for i, x, y in points:
        if x is None:
            assert i not in got
            continue
        distance, place = min((math.hypot(x - px, y - py), p) for p, px, py in known if px is not None)
        assert got[i] == (place, pytest.approx(distance, abs=1e-6))
    assert got[500][0] == 301 and got[504][0] == 5


def test_nearest_sorts_no_pairs(spark, monkeypatch):
    """Many pairs of point and place are reduced as they come, so that a task never holds them all."""
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(neighbours, "materialize", planned)
    draw = random.Random(5)
    rows = [(i, draw.uniform(0, 9000), draw.uniform(0, 9000)) for i in range(50)]
    nearest(spark.createDataFrame(rows, POINT), "id", spark.createDataFrame(rows, "place long, x double, y double"), "place")
    assert any("HashAggregate" in plan for plan in plans) and not any("SortAggregate" in plan for plan in plans)


def test_nearest_of_no_places(spark):
    none = spark.createDataFrame([], "place long, x double, y double")
    assert nearest(spark.createDataFrame([(1, 0.0, 0.0)], POINT), "id", none, "place").count() == 0


def test_nearest_place_names_keep_every_feature(spark):
    harvest = spark.createDataFrame([(1, "POINT(1000000 556000)"), (2, None), (3, "POLYGON EMPTY"), (4, "no shape")], "MAP_FEATURE_ID long, GEOMETRY string")
    roads = spark.createDataFrame([("aB", "LINESTRING(1000000 0,1000010 0)"), ("aB", None), (None, None)], "road_section_guid string, geometry string")
    gazetteer = spark.createDataFrame([(8, "Fir", 50.0, -126.0), (9, "Oak", 45.0, -126.0), (7, "Off the map", 95.0, -126.0), (6, "Unknown", None, 1.0)],
                                      "geographical_name_id long, geographical_name string, latitude double, longitude double")
    got = sorted((r[0], r[1] or "", r[2] or 0, r[3]) for r in places.nearest_place_names(harvest, roads, gazetteer).collect())
    assert got == [("harvest", "1", 8, "Fir"), ("harvest", "2", 0, None), ("harvest", "3", 0, None), ("harvest", "4", 0, None),
                   ("road", "", 0, None), ("road", "aB", 0, None), ("road", "aB", 9, "Oak")]


def test_mentions_are_whole_words(spark):
    names = ["Hope", " Hope Creek ", "St. John (East)", "Lac à l'Eau", "odd\\E.*", "(Bay)", "7 Mile", "---", "A  B"]
    gazetteer = spark.createDataFrame(list(enumerate(names)), "geographical_name_id long, geographical_name string")
    texts = {"near HOPE, km 3": {0}, "Hopeville and Hopé": set(), "Hope1": set(), "by hope creek": {0, 1}, "Hope  Creek": {0}, "st. john (east)": {2},
             "st. john east": set(), "au LAC À L'EAU!": {3}, "lac a l'eau": set(), "an odd\\E.* name": {4}, "odd name": set(), "x(bay)": set(), "x (bay)": {5}, "bay": set(),
             "km 7 mile": {6}, "17 mile": set(), "---": set(), "a  b": {8}, "a b": set(), "": set(), None: set(), "x " * 20000 + "hope": {0}}
    found = places.mentioned_places(spark.createDataFrame([(t,) for t in texts], "t string"), "t", gazetteer).collect()
    for text, expected in texts.items():
        assert {r["geographical_name_id"] for r in found if r["t"] == text} == expected, text
    assert len(found) == sum(map(len, texts.values()))


def test_authorizations_take_the_longest_mention(spark):
    ats = spark.createDataFrame([(1, "at Elm"), (1, "past Elm Hill"), (1, "by elm hill"), (2, "Elm"), (3, "Elm"), (4, "nowhere"), (5, "to Ash or Elm"), (6, None)],
                                "AUTHORIZATION_ID long, PROJECT_LOCATION string")
    located = spark.createDataFrame([(2, "exact"), (3, None)], "AUTHORIZATION_ID long, match_type string")
    gazetteer = spark.createDataFrame([(1, "Elm", 50.0, -126.0), (2, "Elm Hill", 50.5, -126.0), (3, "Ash", 51.0, -126.0), (4, "nowhere", None, -126.0)],
                                      "geographical_name_id long, geographical_name string, latitude double, longitude double")
    boundaries = spark.createDataFrame([(1, "R", "D", "POLYGON((900000 500000,1100000 500000,1100000 580000,900000 580000,900000 500000))")],
                                       "boundary_id long, nr_region_boundary string, nr_district_boundary string, geom string")
    got = sorted(tuple(r) for r in places.locate_authorizations_by_mention(ats, located, gazetteer, boundaries).collect())
    assert got == [(1, "by elm hill", "Elm Hill", -126.0, 50.5, None, None), (3, "Elm", "Elm", -126.0, 50.0, "R", "D"),
                   (5, "to Ash or Elm", "Elm", -126.0, 50.0, "R", "D")]


def test_map_tiles(spark):
    draw = random.Random(5)
    rows = [(draw.choice([None, 1, 2, 3]), draw.uniform(48, 60), draw.uniform(-139, -114)) for _ in range(200)]
    rows += [(9, 85.0, 0.0), (9, 0.0, 180.0), (9, None, 5.0), (9, -84.9, -180.0)]
    located = spark.createDataFrame(rows, "authorization_id long, latitude double, longitude double")
    expected = {}
    for key, lat, lon in rows:
        if lat is None or not (-85 < lat < 85 and -180 <= lon < 180):
            continue
        p = math.radians(lat)
        for z in range(13):
            tile = (z, math.floor((lon + 180) / 360 * 2 ** z), math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * 2 ** z))
            expected.setdefault(tile, []).append(key)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in permit_reports.permit_map_tiles(located).collect()}
    assert got == {t: (len(keys), len(set(keys) - {None})) for t, keys in expected.items()}
