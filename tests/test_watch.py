"""Live watches in several micro-batches and across restarts; all events are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from fleetlens.streaming import analyses

EVENT = "pickup_zone string, pickup_datetime timestamp"


def at(minute: float) -> dt.datetime:
    return dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_busiest_routes_are_found_within_the_error(spark):
    draw = random.Random(4)
    routes = [("A", "é\"B"), ("A", "C"), ("C", "A"), ("", "x")] * 400 + [(f"z{draw.randint(0, 30_000)}", "A") for _ in range(60_000)]
    routes += [("D", "D")] * 90 + [(None, "A"), ("A", None)] * 2000
    found = {(r[0], r[1]): r[2] for r in analyses.busiest_routes(spark.createDataFrame(routes, "pickup_zone string, dropoff_zone string")).collect()}
    true = Counter(r for r in routes if None not in r)
    n = sum(true.values())
    assert {r for r, k in true.items() if k >= 0.002 * n} <= set(found) and all(true[r] >= 0.0015 * n for r in found)
    assert all(abs(true[r] - k) <= 0.0005 * n for r, k in found.items())


def test_latest_fitting_peak_counts(spark):
    trips = spark.createDataFrame([(1, "A", at(10)), (2, "A", at(9.9)), (3, "A", at(12.5)), (4, "B", at(5)), (5, None, at(5)), (6, "A", None)],
                                  "trip_id int, pickup_zone string, pickup_datetime timestamp")
    peaks = spark.createDataFrame([(at(0), "A", 3), (at(3), "A", 4), (at(12), "A", 5), (at(5), None, 9)],
                                  "window_start timestamp, pickup_zone string, demand_count bigint")
    found = {r.trip_id: r.peak_trips for r in analyses.anomalies_in_peaks(trips, peaks).collect()}
    assert found == {1: 4, 2: 4, 3: 5}
    only = {r.trip_id: r.peak_trips for r in analyses.anomalies_in_peaks(trips, peaks.where("demand_count = 3")).collect()}
    assert only == {2: 3}  # a peak's reach ends ten minutes after its start
