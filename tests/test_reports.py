"""Replica differences, status history and the monthly backlog on small invented tables."""

import datetime as dt

from pyspark.sql import functions as F

from geoferry.plans import exports, permits, quality


def test_replica_differences(spark):
    schema = "id long, name string, size double"
    source = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, None, 4.0), (5, "e", 5.0),
                                    (5, "e", 5.0)], schema)
    replica = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "C", None), (4, "", 4.0), (5, "e", 5.0),
                                     (6, "f", 6.0)], schema)

    def found(left, right):
        return {r["row_key"]: (r["difference"], r["changed_columns"])
                for r in quality.replica_differences(left, right, "t").collect()}

    same = {"3": ("changed", ["name", "size"]), "4": ("changed", ["name"])}
    assert found(source, replica) == same | {"6": ("extra", None)}
    assert found(replica, source) == same | {"6": ("missing", None)}


def test_feature_status_history(spark):
    def day(n):
        return dt.datetime(2020, 1, n)

    # feature, status, updated, exported, record
    rows = [(1, "HI", day(3), day(9), 5), (1, "HI", day(1), day(1), 1), (1, "A", day(5), day(5), 2),
            (1, "HI", day(7), day(7), 3), (1, "X", day(3), day(4), 4), (2, None, day(1), day(1), 6),
            (2, None, day(2), day(2), 7), (2, "A", day(3), day(3), 8), (None, "A", day(1), day(1), 9),
            (3, "A", None, day(1), 10)]
    records = spark.createDataFrame(rows, "MAP_FEATURE_ID long, HARVEST_AUTH_STATUS_CODE string, "
                                          "UPDATE_TIMESTAMP timestamp_ntz, exported_at timestamp_ntz, record_no long")
    got = {tuple(r) for r in exports.feature_status_history(records).collect()}
    assert got == {(1, "HI", day(1), day(5), 2), (1, "A", day(5), day(7), 1), (1, "HI", day(7), None, 1),
                   (2, None, day(1), day(3), 2), (2, "A", day(3), None, 1)}


def test_permit_backlog_monthly(spark):
    def at(month, day=1):
        return dt.datetime(2020, month, day)

    # system, received, decided, rejected; the second row repeats the first
    rows = [("FTA", at(1), at(2), at(3)), ("FTA", at(1), at(2), at(3)), ("FTA", at(1, 9), at(1, 2), None),
            ("ATS", at(3), None, at(5)), ("ATS", None, at(1), None)]
    table = spark.createDataFrame(rows, "source_system_acronym string, received_date timestamp_ntz, "
                                        "app_decision_date timestamp_ntz, rejected_date timestamp_ntz")
    for name in set(permits.PERMIT_COLUMNS) - set(table.columns):
        table = table.withColumn(name, F.lit(None).cast("string"))
    got = {(r[0], r[1].month): tuple(r[2:]) for r in permits.permit_backlog_monthly(table).collect()}
    assert got == {("FTA", 1): (2, 0, 2), ("FTA", 2): (0, 1, 1), ("FTA", 3): (0, 0, 1),
                   ("ATS", 1): (0, 0, 0), ("ATS", 2): (0, 0, 0), ("ATS", 3): (1, 0, 1)}
    assert permits.permit_backlog_monthly(table.where("false")).count() == 0
