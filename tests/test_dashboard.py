"""Best locations of authorizations, and the projection they need. All rows are invented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geoferry.functions import albers
from geoferry.plans import dashboard, geocode

DAY = dt.datetime(2026, 1, 1)
ATS = ("AUTHORIZATION_ID long, PROJECT_LOCATION string, PROJECT_NAME string, AUTHORIZATION_TYPE string, FILE_NUMBER string, "
       "APPLICATION_STATUS string, RECEIVED_DATE timestamp_ntz, REGION_NAME string")
PARCEL = "Private Land - Parcel ID: {} - Legal Description: none"


def test_projection_round_trip(spark):
    points = spark.sql("select -139 + x * 0.93 as lon, 48.2 + y * 0.61 as lat from (select explode(sequence(0, 27)) as x), (select explode(sequence(0, 19)) as y)")
    there = points.withColumn("m", albers.from_lonlat(F.col("lon").cast("double"), F.col("lat").cast("double")))
    back = there.withColumn("d", albers.to_lonlat(F.col("m.x"), F.col("m.y")))
    worst = back.agg(F.max(F.greatest(F.abs(F.col("d.lon") - F.col("lon")), F.abs(F.col("d.lat") - F.col("lat"))))).first()[0]
    assert worst < 1e-9
    known = spark.createDataFrame([(-126.0, 45.0), (-123.2676905, 49.0315653), (None, 50.0)], "lon double, lat double")
    got = [r["m"] for r in known.select(albers.from_lonlat(F.col("lon"), F.col("lat")).alias("m")).collect()]
    assert [pytest.approx(tuple(p), abs=0.01) for p in got[:2]] == [(1e6, 0.0), (1.2e6, 450000.0)] and got[2] is None


@pytest.fixture(scope="module")
def tables(spark):
    def rec(key, location, day=0):
        return (key, location, None, None, None, None, DAY + dt.timedelta(days=day), None)

    ats = spark.createDataFrame([
        rec(1, "Alder Bay", 0), rec(1, "Cedar Point", 3), rec(1, "Birch Lake", 3), rec(1, "Birch Lake", 3),  # latest record, then first text
        rec(2, "Half Known"), rec(2, PARCEL.format("000-000-007")),  # exact without a longitude: a match, but no location
        rec(3, "ALDER BAY"), rec(3, PARCEL.format("000-000-007")),  # fuzzy before parcel
        rec(4, PARCEL.format("000-000-009")), rec(4, PARCEL.format("000-000-007")), rec(4, PARCEL.format("000-000-001")),  # smallest usable PID
        rec(5, "nowhere"), rec(6, None)], ATS)
    places = spark.createDataFrame([(1, "Alder Bay", 50.0, -126.0), (2, "Birch Lake", 50.5, -126.0), (3, "Cedar Point", 51.0, -126.0),
                                    (4, "Half Known", 50.0, None), (5, "Alder Bay", 10.0, 10.0)],
                                   "geographical_name_id long, geographical_name string, latitude double, longitude double")
    square = "POLYGON(({0} {0}, {1} {0}, {1} {1}, {0} {1}, {0} {0}))"
    parcels = spark.createDataFrame([(7, square.format(500000, 500010), DAY), (9, square.format(600000, 600010), DAY), (1, "POLYGON EMPTY", DAY)],
                                    "PID long, SHAPE string, WHEN_UPDATED timestamp_ntz")
    around = "POLYGON((900000 500000, 1100000 500000, 1100000 {0}, 900000 {0}, 900000 500000))"
    boundaries = spark.createDataFrame([(2, "R", "wide", around.format(700000)), (1, "R", "low", around.format(580000)), (3, "Q", "corner", square.format(499000, 501000))],
                                       "boundary_id long, nr_region_boundary string, nr_district_boundary string, geom string")
    return ats, places, parcels, boundaries


def test_best_location_of_each_authorization(spark, tables):
    ats, places, parcels, boundaries = tables
    got = {r["AUTHORIZATION_ID"]: tuple(r)[1:] for r in dashboard.locate_authorizations(ats, geocode.write_cascade(ats, places, parcels), boundaries).collect()}
    # On the central meridian 50 degrees north is at about 556 km, 50.5 at 611 km.
    assert got[1] == ("exact", -126.0, 50.5, "R", "wide")
    assert got[3] == ("fuzzy", -126.0, 50.0, "R", "low")
    assert got[4][0] == "parcel" and got[4][3:] == ("Q", "corner")
    assert got[2] == got[5] == got[6] == (None,) * 5 and len(got) == 6


def test_cascade_keeps_three_results_apart(spark, tables):
    ats, places, parcels, _ = tables
    results = geocode.write_cascade(ats, places, parcels)
    rows = sorted((r["AUTHORIZATION_ID"], r["match_type"], r["name"] or r["PID"]) for r in geocode.geocode_locations(results).collect())
    assert rows == [(1, "exact", "Alder Bay"), (1, "exact", "Birch Lake"), (1, "exact", "Birch Lake"), (1, "exact", "Cedar Point"),
                    (2, "exact", "Half Known"), (3, "fuzzy", "Alder Bay"), (3, "parcel", 7), (4, "parcel", 1), (4, "parcel", 7), (4, "parcel", 9)]
    flags = {r["AUTHORIZATION_ID"]: tuple(r)[1:] for r in geocode.geocode_match_flags(ats, results).collect()}
    assert flags == {1: (True, False, False, True), 2: (True, False, False, True), 3: (False, True, True, True), 4: (False, False, True, True),
                     5: (False,) * 4, 6: (False,) * 4}
    misses = geocode.geocode_parcel_misses(results["parcel"], parcels)
    assert misses.count() == 0
    unknown = spark.createDataFrame([(8, PARCEL.format("000-000-002")), (8, PARCEL.format("00A-000-002"))], "AUTHORIZATION_ID long, PROJECT_LOCATION string")
    reasons = geocode.geocode_parcel_misses(geocode.geocode_parcel(unknown, parcels), parcels).collect()
    assert {(r["parcel_id_9"], r["reason"]) for r in reasons} == {("000000002", "no_parcel"), ("00A000002", "not_numeric")}


def test_best_fuzzy_match_among_ties(spark):
    """Equal distances go to the smallest place id, then to the first location text."""
    candidates = spark.createDataFrame([
        (1, "b", "B", 9, 0.01), (1, "a", "B", 9, 0.01), (1, "c", "A", 3, 0.02), (2, "d", "A", 3, 0.02), (2, "d", "B", 9, 0.02)],
        "AUTHORIZATION_ID long, PROJECT_LOCATION string, geographical_name string, geographical_name_id long, jaro_winkler double")
    places = spark.createDataFrame([(9, "B", 1.0, 2.0), (3, "A", 3.0, None)],
                                   "geographical_name_id long, geographical_name string, latitude double, longitude double")
    got = sorted(tuple(r) for r in geocode.geocode_fuzzy(candidates, places).collect())
    assert got == [(1, "a", "B", 1.0, 2.0, 0.01, "fuzzy"), (2, "d", "A", 3.0, None, 0.02, "fuzzy")]
