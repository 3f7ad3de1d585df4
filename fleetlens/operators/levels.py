"""Lasting changes in the daily demand of pickup zones."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import normalized_label


def daily_demand(clean: DataFrame, first_day: str, days: int) -> DataFrame:
    """Per unified pickup zone with any trip in the period: its trips on each of the ``days`` days, as one list."""
    start = F.lit(first_day).cast("date")
    day = F.datediff(F.to_date("pickup_datetime"), start)
    spelled = clean.where("pickup_zone IS NOT NULL").groupBy("pickup_zone", day.alias("day")).agg(F.count("*").alias("n"))
    daily = (spelled.where(F.col("day").between(0, days - 1)).withColumn("pickup_zone", normalized_label("pickup_zone"))
             .groupBy("pickup_zone", "day").agg(F.sum("n").alias("n")))
    found = daily.groupBy("pickup_zone").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("n"))
    trips = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.try_element_at("n", d), F.lit(0)))
    return found.select("pickup_zone", trips.alias("trips"))


def change_days(trips: list[int], penalty: int) -> list[int]:
    """The days on which a new level starts, for the split into runs of days that costs least.

    A run costs the sum of squared differences from its mean, and each one after the first also
    ``penalty`` times one more than the mean of all days.  Of equal splits the one with fewest runs, then
    earliest changes, is taken.  Costs are whole numbers of a common fraction, so ties are exact.
    """
    n = len(trips)
    unit = math.lcm(*range(1, n + 1))
    another = penalty * (unit + sum(trips) * unit // n)
    best = [(0, 0, ())]  # for the first days: cost, runs, days of change
    for end in range(1, n + 1):
        total = squares = 0
        options = []
        for start in range(end - 1, -1, -1):
            total, squares = total + trips[start], squares + trips[start] ** 2
            cost, runs, changes = best[start]
            spread = unit * squares - total * total * (unit // (end - start))
            options.append((cost + spread + (another if start else 0), runs + 1, (*changes, start) if start else ()))
        best.append(min(options))
    return list(best[-1][2])


def level_changes(daily: DataFrame, first_day: str, penalty: int = 12) -> DataFrame:
    """Per zone and lasting change of its daily demand: change_date, and the mean trips per day of the runs before and after it."""
    @F.pandas_udf("array<int>")
    def changes(trips: pd.Series) -> pd.Series:
        return trips.map(lambda counts: change_days([int(c) for c in counts], penalty))

    split = daily.withColumn("starts", F.concat(F.array(F.lit(0)), changes("trips"), F.array(F.size("trips"))))
    runs = F.transform(F.sequence(F.lit(1), F.size("starts") - 2), lambda i: F.struct(
        F.element_at("starts", i).alias("a"), F.element_at("starts", i + 1).alias("b"), F.element_at("starts", i + 2).alias("c")))

    def mean(start, end):
        return F.aggregate(F.slice("trips", start + 1, end - start), F.lit(0).cast("bigint"), lambda s, x: s + x) / (end - start)

    found = split.where("size(starts) > 2").select("pickup_zone", "trips", F.explode(runs).alias("r"))
    return found.select("pickup_zone", F.date_add(F.lit(first_day).cast("date"), F.col("r.b")).alias("change_date"),
                        mean(F.col("r.a"), F.col("r.b")).alias("mean_before"), mean(F.col("r.b"), F.col("r.c")).alias("mean_after"))
