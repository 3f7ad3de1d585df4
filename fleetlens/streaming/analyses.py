"""Tumbling event-time window analyses of decoded trip events.

Each function takes a batch or a streaming DataFrame of decoded events (see
:func:`fleetlens.operators.events.decode_events`).  Windows are
``[start, start + width)`` aligned to UTC; events without event time fall in
none.  Measures are not rounded.  With a ``watermark``, state of windows older
than the watermark is dropped and late events are ignored (``update`` and
``append`` output); without one, every late event still updates its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import normalized_label
from fleetlens.operators.profiling import is_anomalous

EVENT_TIME = "pickup_datetime"


def _windowed(df: DataFrame, width: str, watermark: str | None, *keys: str):
    if watermark:
        df = df.withWatermark(EVENT_TIME, watermark)
    return df.groupBy(F.window(EVENT_TIME, width).alias("window"), *keys)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replaces the ``window`` struct with ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest)


def windowed_zone_stats(df: DataFrame, width: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Per window and pickup zone: trips, mean fare and distance, revenue, mean passengers."""
    return _windowed(df, width, watermark, "pickup_zone").agg(
        F.count("trip_id").alias("total_trips"), F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"), F.sum("total_amount").alias("total_revenue"),
        F.avg("passenger_count").alias("avg_passengers"))


def windowed_demand(df: DataFrame, width: str = "1 minute", ranked: bool = True) -> DataFrame:
    """Per window and pickup zone: demand_count, sorted busiest first across all windows.

    A sort of a streaming aggregate is only possible with ``complete`` output, so
    the ranked form keeps every window's state; :func:`demand_spikes` is the
    bounded way to watch demand.
    """
    out = _windowed(df, width, None, "pickup_zone").agg(F.count("trip_id").alias("demand_count"))
    return out.orderBy(F.col("demand_count").desc()) if ranked else out


def windowed_payment_stats(df: DataFrame, width: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Per window and exact payment label: transactions, mean tip, summed amount."""
    return _windowed(df, width, watermark, "payment_type").agg(
        F.count("trip_id").alias("transaction_count"), F.avg("tip_amount").alias("avg_tip"),
        F.sum("total_amount").alias("total_amount"))


def demand_spikes(df: DataFrame, min_trips: int = 3, width: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Demand-peak alerts: (window, zone) rows whose demand_count is at least ``min_trips``."""
    counts = _windowed(df, width, watermark, "pickup_zone").agg(F.count("trip_id").alias("demand_count"))
    return counts.where(F.col("demand_count") >= min_trips)


def minute_revenue(df: DataFrame, width: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """Per window across all zones: trips, revenue and mean fare."""
    return _windowed(df, width, watermark).agg(
        F.count("trip_id").alias("total_trips"), F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"))


def approx_distinct_trips(df: DataFrame, width: str = "1 minute", log_buckets: int = 14,
                          watermark: str | None = None) -> DataFrame:
    """Per window and zone: HyperLogLog estimate of distinct trip ids.

    The sketch lists the few ids of a quiet minute and grows to at most
    ``2 ** log_buckets`` buckets, which gives an error of about 0.8%.
    """
    return _windowed(df, width, watermark, "pickup_zone").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", log_buckets)), F.lit(0)).cast("long")
        .alias("approx_distinct_trip_ids"))


def sliding_zone_stats(df: DataFrame, width: str = "5 minutes", slide: str = "1 minute",
                       watermark: str | None = None) -> DataFrame:
    """Per sliding window and pickup zone: trips and revenue (each event counts in width/slide windows)."""
    if watermark:
        df = df.withWatermark(EVENT_TIME, watermark)
    return df.groupBy(F.window(EVENT_TIME, width, slide).alias("window"), "pickup_zone").agg(
        F.count("trip_id").alias("total_trips"), F.sum("total_amount").alias("total_revenue"))


def demand_sessions(df: DataFrame, gap: str = "10 minutes", watermark: str | None = None) -> DataFrame:
    """Per pickup zone: busy periods of trips separated by quiet gaps longer than ``gap``.

    A session starts at its first event and ends ``gap`` after its last one (an
    event exactly at that end still joins it); it
    holds the trips and revenue of its events.  Sessions grow and merge in the
    state store as events arrive, late ones included.
    """
    if watermark:
        df = df.withWatermark(EVENT_TIME, watermark)
    return (df.groupBy(F.session_window(EVENT_TIME, gap).alias("session"), "pickup_zone")
            .agg(F.count("trip_id").alias("total_trips"), F.sum("total_amount").alias("total_revenue"))
            .select(F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"),
                    "pickup_zone", "total_trips", "total_revenue"))


def fares_against_usual(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Each event beside the trips and usual fare of its route (see ``operators.demand.usual_fares``).

    A join of the stream with a stored table keeps no state, so rows are appended as they arrive.
    """
    labelled = events.withColumns({"from_zone": normalized_label("pickup_zone"), "to_zone": normalized_label("dropoff_zone")})
    return labelled.join(routes, ["from_zone", "to_zone"], "left").select(
        "partition", "offset", "pickup_datetime", "pickup_zone", "dropoff_zone", "fare_amount",
        F.coalesce("route_trips", F.lit(0)).cast("bigint").alias("route_trips"), "usual_fare",
        (F.col("fare_amount") / F.col("usual_fare")).alias("fare_ratio"))


def dashboard_zones(df: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per window and pickup zone, the counts and sums that :func:`dashboard` combines."""
    return flatten_window(_windowed(df, width, None, "pickup_zone").agg(
        F.count("trip_id").alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance"), F.count("trip_distance").alias("distances"),
        F.sum("passenger_count").alias("passengers"), F.count("passenger_count").alias("passenger_counts"),
        F.count_if(is_anomalous()).alias("anomalous")))


def dashboard(zones: DataFrame, min_trips: int = 3) -> DataFrame:
    """One row per window: totals and means, the busiest zone (ties: unknown zone, then by name), peaks and anomalies."""
    busiest = F.min(F.struct((-F.col("trips")).alias("less"), F.col("pickup_zone").isNotNull().alias("known"), "pickup_zone"))
    return zones.groupBy("window_start", "window_end").agg(
        F.sum("trips").alias("total_trips"), F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("distance"), F.sum("distances")).alias("avg_distance"),
        F.try_divide(F.sum("passengers"), F.sum("passenger_counts")).alias("avg_passengers"), busiest.alias("busiest"),
        F.count_if(F.col("trips") >= min_trips).alias("spike_zones"), F.sum("anomalous").alias("anomalous_trips"),
    ).select("window_start", "window_end", "total_trips", "total_revenue", "avg_distance", "avg_passengers",
             F.col("busiest.pickup_zone").alias("busiest_zone"), (-F.col("busiest.less")).alias("busiest_zone_trips"),
             "spike_zones", "anomalous_trips")


def busiest_routes(events: DataFrame, share: float = 0.002, tracked: int = 10_000) -> DataFrame:
    """Routes that hold at least ``share`` of all events with both zones, with their approximate number of trips.

    One frequent-items sketch holds what is known between micro-batches.  It tracks at most ``tracked`` routes however
    many there are, and miscounts none by more than about 2 / ``tracked`` of all events.  No route above the share is missed.
    """
    known = events.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL")
    sketch = known.select(F.to_json(F.struct("pickup_zone", "dropoff_zone")).alias("route")).agg(
        F.count("*").alias("events"), F.expr(f"approx_top_k_accumulate(route, {tracked})").alias("sketch"))
    listed = sketch.select("events", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(2 / share)})")).alias("found"))
    route = F.from_json("found.item", "pickup_zone string, dropoff_zone string")
    return (listed.where(F.col("found.count") >= share * F.col("events"))
            .select(route.alias("route"), F.col("found.count").alias("approx_trips")).select("route.*", "approx_trips"))


def anomalies_in_peaks(anomalies: DataFrame, peaks: DataFrame, reach_minutes: int = 10) -> DataFrame:
    """Anomalous trips that start within ``reach_minutes`` of a one-minute demand peak's start in their zone.

    Each trip looks up the few minutes whose peaks would fit it, so the join is on equal keys and
    no zone's trips meet all of its peaks.  The latest fitting peak is kept.
    """
    minute = F.date_trunc("minute", "pickup_datetime")
    minutes = F.sequence(minute - F.make_dt_interval(mins=F.lit(reach_minutes - 1)), minute, F.expr("INTERVAL 1 MINUTE"))
    tried = anomalies.where("pickup_datetime IS NOT NULL").select("*", F.explode(minutes).alias("window_start"))
    fitting = tried.join(peaks.select("window_start", "pickup_zone", "demand_count"), ["window_start", "pickup_zone"])
    latest = fitting.groupBy(*anomalies.columns).agg(F.max(F.struct("window_start", "demand_count")).alias("peak"))
    return latest.select(*anomalies.columns, F.col("peak.window_start").alias("peak_start"), F.col("peak.demand_count").alias("peak_trips"))
