"""Forecasts, vehicle waits and distinct-id estimates on small hand-worked rows (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from fleetlens.streaming import analyses


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 9, day, hour, minute, tzinfo=dt.timezone.utc)


def test_distinct_estimate_stays_close(spark):
    ids = spark.range(30_000).select((F.col("id") % 10_000).alias("trip_id"), F.lit("A").alias("pickup_zone"),
                                     F.lit(at(1, 8)).alias("pickup_datetime"))
    none = spark.createDataFrame([(None, "B", at(1, 8))], "trip_id bigint, pickup_zone string, pickup_datetime timestamp")
    found = {r.pickup_zone: r.approx_distinct_trip_ids for r in analyses.approx_distinct_trips(ids.union(none)).collect()}
    assert abs(found["A"] - 10_000) < 300 and found["B"] == 0
