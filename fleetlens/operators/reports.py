"""Grouped reports over the clean trips table.

Counts are ``count(trip_id)`` (NULL ids do not count, so a group can show 0
trips).  Means and sums are exact on the shortest decimals of the doubles and
rounded half-up to cents (see :mod:`fleetlens.functions.exact`).  Every report
is a single hash aggregation with a map-side partial step, so a zone holding a
large share of all trips is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.exact import (
    exact_mean, exact_sum, finish_mean, finish_sum, half_up_percent, mean_parts, merge_parts,
    rounded_extreme, rounded_stddev,
)
from fleetlens.functions.labels import normalized_label, normalized_payment_label

# Measures of each report: output name -> (kind, input column).
ZONE_MEASURES = {
    "avg_fare": ("mean", "fare_amount"),
    "avg_distance": ("mean", "trip_distance"),
    "avg_tip": ("mean", "tip_amount"),
    "total_revenue": ("sum", "total_amount"),
}
PAYMENT_MEASURES = {
    "avg_fare": ("mean", "fare_amount"),
    "avg_tip": ("mean", "tip_amount"),
    "total_revenue": ("sum", "total_amount"),
}
PASSENGER_MEASURES = {
    "avg_fare": ("mean", "fare_amount"),
    "avg_distance": ("mean", "trip_distance"),
}
ROUTE_MEASURES = {"avg_fare": ("mean", "fare_amount")}

# Fare bands of the fare distribution: name -> [low, high); None is open.
FARE_BANDS = {
    "under_10": (None, 10.0),
    "fare_10_20": (10.0, 20.0),
    "fare_20_30": (20.0, 30.0),
    "fare_30_50": (30.0, 50.0),
    "over_50": (50.0, None),
}


def _measure(kind: str, column: str) -> Column:
    return exact_mean(column) if kind == "mean" else exact_sum(column)


def order_report(df: DataFrame, keys: list[str], by: str = "total_trips", descending: bool = True) -> DataFrame:
    """Count descending, then the group keys ascending with NULL first (repeatable ties)."""
    first = F.col(by).desc() if descending else F.col(by).asc()
    return df.orderBy(first, *[F.col(k).asc_nulls_first() for k in keys])


def grouped_report(df: DataFrame, keys: list[str], measures: dict) -> DataFrame:
    """``total_trips`` plus exact rounded measures per group of ``keys``."""
    aggs = [F.count("trip_id").alias("total_trips")]
    aggs += [_measure(kind, col).alias(name) for name, (kind, col) in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def zone_summary(clean: DataFrame) -> DataFrame:
    """Per pickup zone: trips, average fare, distance and tip, total revenue; busiest first."""
    return order_report(grouped_report(clean, ["pickup_zone"], ZONE_MEASURES), ["pickup_zone"])


def payment_summary(clean: DataFrame) -> DataFrame:
    """Per payment type (exact label): trips, average fare and tip, total revenue; busiest first."""
    return order_report(grouped_report(clean, ["payment_type"], PAYMENT_MEASURES), ["payment_type"])


def passenger_summary(clean: DataFrame) -> DataFrame:
    """Per passenger count: trips, average fare and distance; passenger count ascending."""
    return grouped_report(clean, ["passenger_count"], PASSENGER_MEASURES).orderBy(
        F.col("passenger_count").asc_nulls_first())


def route_summary(clean: DataFrame) -> DataFrame:
    """Per directed route (pickup zone, dropoff zone): trips and average fare; busiest first."""
    keys = ["pickup_zone", "dropoff_zone"]
    return order_report(grouped_report(clean, keys, ROUTE_MEASURES), keys)


def top_routes(clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest routes, ties settled by the zone names (a top-k, not a full sort)."""
    return route_summary(clean).limit(k)


def top_zones(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones with their zone-report figures."""
    return zone_summary(clean).limit(k)


def overall_stats(clean: DataFrame) -> DataFrame:
    """One row: trips, fare mean/min/max/sample stddev, mean distance, total revenue."""
    return clean.agg(
        F.count("trip_id").alias("total_trips"),
        exact_mean("fare_amount").alias("avg_fare"),
        rounded_extreme("fare_amount", "min").alias("min_fare"),
        rounded_extreme("fare_amount", "max").alias("max_fare"),
        rounded_stddev("fare_amount").alias("std_dev_fare"),
        exact_mean("trip_distance").alias("avg_distance"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def fare_distribution(clean: DataFrame, bands: dict | None = None) -> DataFrame:
    """One wide row: all rows and the count in each half-open fare band (0 on empty input)."""
    bands = bands or FARE_BANDS
    fare = F.col("fare_amount")
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, (low, high) in bands.items():
        cond = F.lit(True)
        if low is not None:
            cond = cond & (fare >= low)
        if high is not None:
            cond = cond & (fare < high)
        aggs.append(F.count_if(cond).cast("long").alias(name))
    return clean.agg(*aggs)


def _normalized_report(clean: DataFrame, key: str, measures: dict, normalize) -> DataFrame:
    """Report per normalized label, aggregating per raw label first.

    Rows are combined per raw spelling (mergeable partial sums), the distinct
    spellings are normalized, and the partials are merged per normalized label.
    Normalization therefore runs once per spelling, not once per trip.
    """
    parts = [F.count("trip_id").alias("total_trips")]
    for name, (_, col) in measures.items():
        parts += mean_parts(name, col)
    per_raw = clean.groupBy(key).agg(*parts).withColumn(key, normalize(F.col(key)))
    merged = [F.sum("total_trips").cast("long").alias("total_trips")]
    for name in measures:
        merged += merge_parts(name)
    finished = [F.col(key), F.col("total_trips")]
    for name, (kind, _) in measures.items():
        finished.append((finish_mean(name) if kind == "mean" else finish_sum(name)).alias(name))
    return order_report(per_raw.groupBy(key).agg(*merged).select(*finished), [key])


def zone_summary_normalized(clean: DataFrame) -> DataFrame:
    """Zone report with zone names unified across case, blanks and Unicode form."""
    return _normalized_report(clean, "pickup_zone", ZONE_MEASURES, normalized_label)


def payment_summary_normalized(clean: DataFrame) -> DataFrame:
    """Payment report with labels unified ("Credit card", "CREDIT CARD", "credit_card" meet)."""
    return _normalized_report(clean, "payment_type", PAYMENT_MEASURES, normalized_payment_label)


def hourly_zone_stats(clean: DataFrame) -> DataFrame:
    """Per UTC clock hour and pickup zone: trips, mean fare/distance/passengers, revenue.

    Unrounded; NaN in a group makes that measure NaN.
    """
    return (
        clean.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.window("pickup_datetime", "1 hour").alias("w"), "pickup_zone")
        .agg(F.count("trip_id").alias("total_trips"), F.avg("fare_amount").alias("avg_fare"),
             F.avg("trip_distance").alias("avg_distance"), F.sum("total_amount").alias("total_revenue"),
             F.avg("passenger_count").alias("avg_passengers"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pickup_zone",
                "total_trips", "avg_fare", "avg_distance", "total_revenue", "avg_passengers")
    )


def label_variants(trips: DataFrame, columns: tuple[str, ...] = ("pickup_zone", "dropoff_zone", "payment_type")) -> DataFrame:
    """Labels spelled in more than one way within a column.

    One row per (column, raw spelling) whose normalized form has at least two raw
    spellings.  Rows are counted per raw spelling first; only distinct spellings
    reach the normalizer and the window.
    """
    stacked = trips.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias("e")
    ).select("e.*").where(F.col("raw_value").isNotNull())
    counted = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    normalized = counted.withColumn("normalized_value", normalized_label("raw_value"))
    spellings = Window.partitionBy("column_name", "normalized_value")
    return (
        normalized.withColumn("spellings", F.count(F.lit(1)).over(spellings))
        .where(F.col("spellings") >= 2)
        .select("column_name", "raw_value", "normalized_value", "rows")
    )


def route_flow_balance(clean: DataFrame) -> DataFrame:
    """Per unordered pair of different known zones: trips each way and the net flow.

    zone_a is the smaller name by code point.  One aggregation keyed by the
    ordered pair, so both directions meet in one group without a self-join.
    """
    a, b = F.col("pickup_zone"), F.col("dropoff_zone")
    pairs = clean.where(a.isNotNull() & b.isNotNull() & (a != b)).select(
        F.least(a, b).alias("zone_a"), F.greatest(a, b).alias("zone_b"), (a < b).alias("a_to_b"))
    return (pairs.groupBy("zone_a", "zone_b")
            .agg(F.count_if("a_to_b").cast("long").alias("trips_a_to_b"),
                 F.count_if(~F.col("a_to_b")).cast("long").alias("trips_b_to_a"))
            .withColumn("net_flow", F.col("trips_a_to_b") - F.col("trips_b_to_a")))


def payment_mix_by_hour(clean: DataFrame) -> DataFrame:
    """Per UTC hour of day and normalized payment label: trips and their share of the hour (%).

    Counted per raw label first, so only distinct spellings are normalized; the
    share is rounded half-up to 2 dp from the exact quotient.
    """
    per_raw = (clean.where(F.col("pickup_datetime").isNotNull())
               .groupBy(F.hour("pickup_datetime").alias("pickup_hour"), "payment_type")
               .agg(F.count(F.lit(1)).alias("trips")))
    per_label = (per_raw.withColumn("payment_type", normalized_payment_label("payment_type"))
                 .groupBy("pickup_hour", "payment_type").agg(F.sum("trips").cast("long").alias("trips")))
    hour_total = F.sum("trips").over(Window.partitionBy("pickup_hour"))
    return per_label.withColumn("share_pct", half_up_percent(F.col("trips"), hour_total))


def revenue_rollup_by_day_zone(clean: DataFrame) -> DataFrame:
    """Daily revenue per pickup zone, with per-day and overall subtotals, in one aggregation.

    ``level`` tells the rows apart ("zone_day", "day", "all"), so a NULL zone or
    date of the data is not mistaken for a subtotal.  Grouping sets are
    expanded before the partial aggregation, so the rollup is one pass and one
    shuffle.
    """
    day = F.to_date("pickup_datetime").alias("pickup_date")
    level = (F.when(F.grouping_id() == 0, F.lit("zone_day")).when(F.grouping_id() == 1, F.lit("day"))
             .otherwise(F.lit("all")))
    return clean.rollup(day, "pickup_zone").agg(
        level.alias("level"), F.count("trip_id").alias("total_trips"), exact_sum("total_amount").alias("total_revenue"))
