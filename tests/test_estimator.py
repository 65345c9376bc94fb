"""The trained arrival model: labels, fallbacks and its error beside that of the means.

All rows here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from arrivalcast.operators import estimator

ASKED = "route int, lat double, lon double, station_id int"


def test_fallbacks(spark):
    seen = [(1, 10.0, 10.0, 7, 1000), (1, 10.0, 10.0, 7, 2000), (1, 30.0, 30.0, 7, 9000), (2, 50.0, 50.0, 8, 6000)]
    model = estimator.fit_arrival_model(spark.createDataFrame(seen, ASKED + ", actual_ms long"))
    asked = [(1, 10.0, 10.0, 7), (1, 20.0, 20.0, 7), (9, 50.0, 50.0, 8), (None, 50.0, 50.0, 99)]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(asked)], "i int, " + ASKED)
    found = [r.togo_ms for r in estimator.estimate_arrivals(rows, model).orderBy("i").collect()]
    assert found == [1500, 4000, 6000, 4500]  # by cell, by route and station, by station, overall
    untrained = estimator.fit_arrival_model(spark.createDataFrame([], ASKED + ", actual_ms long"))
    assert {r.togo_ms for r in estimator.estimate_arrivals(rows, untrained).collect()} == {1_800_000}


def test_labels_are_first_arrivals(spark):
    moment = F.timestamp_seconds("s").alias("moment")
    pings = spark.createDataFrame([(1, "a", 0), (2, "a", 100), (3, "a", 101), (4, "b", 0)], "ping_id int, vehicle_id string, s int")
    hits = spark.createDataFrame([("a", 7, 100), ("a", 7, 100), ("a", 7, 160), ("a", 8, 3600), ("a", 9, 3702)],
                                 "vehicle_id string, station_id int, s int")
    found = estimator.first_arrivals(pings.select("ping_id", "vehicle_id", moment),
                                     hits.select("vehicle_id", "station_id", moment))
    assert sorted(tuple(r) for r in found.select("ping_id", "station_id", "actual_ms").collect()) == [
        (1, 7, 100_000), (1, 8, 3_600_000), (2, 7, 0), (2, 8, 3_500_000), (3, 7, 59_000), (3, 8, 3_499_000)]
