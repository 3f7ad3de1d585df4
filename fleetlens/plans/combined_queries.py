"""Queries that bring several sources or reports together, and those over single vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.labels import normalized_label, normalized_payment_label
from fleetlens.operators import cleaning, demand, reports
from fleetlens.operators.events import decode_events
from fleetlens.plans import trip_queries
from fleetlens.plans.csv_queries import CSV_TRIP_INGEST_SQL, csv_trip_ingest
from fleetlens.plans.message_queries import DECODED_CTE, STREAM_DISTINCT_EVENTS_SQL, _MINUTE_SQL, stream_distinct_events
from fleetlens.plans.sql_parts import CLEAN_CTE, TRIP_COLUMNS_SQL, VALID_SQL, label_sql
from fleetlens.schemas import TRIP_COLUMNS
from fleetlens.session import scratch_dir, stream_session
from fleetlens.sources.sinks import read_result, store_result, write_parquet, write_stream_batches
from fleetlens.sources.tables import read_trip_records, stream_trip_messages, table_path
from fleetlens.streaming import analyses, jobs


# --- all reports in one table -----------------------------------------------

_REPORTS = {
    "zone_report": (reports.zone_summary, ["pickup_zone"], trip_queries.ZONE_REPORT_SQL, ["total_trips", *reports.ZONE_MEASURES]),
    "payment_report": (reports.payment_summary, ["payment_type"], trip_queries.PAYMENT_REPORT_SQL,
                       ["total_trips", *reports.PAYMENT_MEASURES]),
    "passenger_report": (reports.passenger_summary, ["passenger_count"], trip_queries.PASSENGER_REPORT_SQL,
                         ["total_trips", *reports.PASSENGER_MEASURES]),
    "route_report": (reports.route_summary, ["pickup_zone", "dropoff_zone"], trip_queries.ROUTE_REPORT_SQL,
                     ["total_trips", *reports.ROUTE_MEASURES]),
    "overall_stats": (reports.overall_stats, [], trip_queries.OVERALL_STATS_SQL,
                      ["total_trips", "avg_fare", "min_fare", "max_fare", "std_dev_fare", "avg_distance", "total_revenue"]),
    "fare_distribution": (reports.fare_distribution, [], trip_queries.FARE_DISTRIBUTION_SQL, ["total", *reports.FARE_BANDS]),
}


def _long_sql(name: str, keys: list[str], sql: str, measures: list[str]) -> str:
    groups = [f"CAST({k} AS VARCHAR)" for k in keys] + ["NULL", "NULL"]
    return (f"SELECT '{name}' AS report, {groups[0]} AS group_1, {groups[1]} AS group_2, "
            f"unnest(['{"', '".join(measures)}']) AS measure, "
            f"unnest([{', '.join(f'CAST({m} AS DOUBLE)' for m in measures)}]) AS value FROM ({sql})")


TRIP_ANALYSIS_REPORT_SQL = " UNION ALL ".join(_long_sql(name, *rest) for name, (_, *rest) in _REPORTS.items())


def trip_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six reports of the clean trips, stored as one table of single figures; prints the first ten raw trips."""
    raw, root = read_trip_records(spark, data_dir), scratch_dir(spark, "trip_analysis_report")
    raw.show(10, truncate=False)
    write_parquet(cleaning.clean_trips(raw), f"{root}/clean")
    clean, table = spark.read.parquet(f"{root}/clean"), None
    for name, (build, keys, _, measures) in _REPORTS.items():
        groups = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * 2
        figures = build(clean).select(F.lit(name).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"),
                                      *(F.col(m).cast("double").alias(m) for m in measures))
        figures = figures.unpivot(["report", "group_1", "group_2"], measures, "measure", "value")
        table = figures if table is None else table.unionByName(figures)
    write_parquet(table, f"{root}/report")
    return spark.read.parquet(f"{root}/report")


# --- batch table, exports and stream together --------------------------------

BATCH_STREAM_RECONCILIATION_SQL = f"""WITH {CLEAN_CTE}, sent AS ({STREAM_DISTINCT_EVENTS_SQL}),
s AS (SELECT pickup_datetime, pickup_zone, fare_amount, 1 AS b FROM clean
      UNION ALL SELECT pickup_datetime, pickup_zone, fare_amount, 0 FROM sent WHERE {VALID_SQL})
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, {label_sql('pickup_zone')} AS pickup_zone,
       count(*) FILTER (b = 1) AS batch_trips, count(*) FILTER (b = 0) AS stream_trips,
       count(*) FILTER (b = 0) - count(*) FILTER (b = 1) AS trips_difference,
       coalesce(sum(fare_amount) FILTER (b = 1), 0) AS batch_fares, coalesce(sum(fare_amount) FILTER (b = 0), 0) AS stream_fares
FROM s GROUP BY 1, 2"""


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fares per day and pickup zone in the trips table and in the event stream, to find lost trips."""
    sides = {"batch": cleaning.clean_trips(read_trip_records(spark, data_dir)),
             "stream": cleaning.filter_valid(stream_distinct_events(spark, data_dir))}
    return demand.reconcile(sides["batch"], sides["stream"])


UNIFIED_TRIP_HISTORY_SQL = f"""WITH export AS ({CSV_TRIP_INGEST_SQL}), sent AS ({STREAM_DISTINCT_EVENTS_SQL}),
s AS (SELECT 'table' AS source, {TRIP_COLUMNS_SQL} FROM trip_records WHERE {VALID_SQL}
      UNION ALL SELECT 'export', {TRIP_COLUMNS_SQL} FROM export WHERE {VALID_SQL}
      UNION ALL SELECT 'stream', trip_id, pickup_datetime, NULL, pickup_zone, dropoff_zone, passenger_count, trip_distance,
                       fare_amount, tip_amount, NULL, total_amount + tip_amount, payment_type FROM sent WHERE {VALID_SQL})
SELECT DISTINCT * REPLACE ({label_sql('pickup_zone')} AS pickup_zone, {label_sql('dropoff_zone')} AS dropoff_zone,
                           {label_sql("replace(payment_type, '_', ' ')")} AS payment_type) FROM s"""


def unified_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid trips of the trips table, the CSV exports and the event stream in one stored table.

    Labels are unified.  The stream's totals leave out the tip, so it is added there.
    """
    sent = cleaning.filter_valid(stream_distinct_events(spark, data_dir)).withColumns({
        "dropoff_datetime": F.lit(None).cast("timestamp"), "tolls_amount": F.lit(None).cast("double"),
        "total_amount": F.col("total_amount") + F.col("tip_amount")})
    sources = {"table": cleaning.filter_valid(read_trip_records(spark, data_dir)),
               "export": cleaning.filter_valid(csv_trip_ingest(spark, data_dir)), "stream": sent}
    table, export, stream = (df.select(F.lit(name).alias("source"), *TRIP_COLUMNS) for name, df in sources.items())
    # Exact repeats go first, so fewer labels reach Python; then those that only their spelling told apart.
    trips = cleaning.deduplicate(table.unionByName(export).unionByName(stream)).withColumns({
        "pickup_zone": normalized_label("pickup_zone"), "dropoff_zone": normalized_label("dropoff_zone"),
        "payment_type": normalized_payment_label("payment_type")})
    path = f"{scratch_dir(spark, 'unified_trip_history')}/trips"
    write_parquet(cleaning.deduplicate(trips), path)
    return spark.read.parquet(path)


# --- live checks --------------------------------------------------------------

STREAM_FARE_CHECK_SQL = f"""WITH {DECODED_CTE}, {CLEAN_CTE},
r AS (SELECT {label_sql('pickup_zone')} AS a, {label_sql('dropoff_zone')} AS b, count(*) AS n, avg(fare_amount) AS usual
      FROM clean GROUP BY 1, 2)
SELECT partition, "offset", pickup_datetime, pickup_zone, dropoff_zone, fare_amount, coalesce(n, 0) AS route_trips,
       usual AS usual_fare, fare_amount / usual AS fare_ratio
FROM events LEFT JOIN r ON {label_sql('pickup_zone')} = a AND {label_sql('dropoff_zone')} = b"""


def stream_fare_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip event beside the usual fare of its route, appended as the events arrive."""
    root, child = scratch_dir(spark, "fare_check"), stream_session(spark)
    write_parquet(demand.usual_fares(cleaning.clean_trips(read_trip_records(spark, data_dir))), f"{root}/routes")
    events = decode_events(stream_trip_messages(child, data_dir))
    checked = analyses.fares_against_usual(events, child.read.parquet(f"{root}/routes"))
    jobs.await_all([jobs.start_to_parquet(checked, "fare_check", f"{root}/out", f"{root}/checkpoint", "append", jobs.AVAILABLE_NOW)])
    return spark.read.parquet(f"{root}/out")


STREAM_LIVE_DASHBOARD_SQL = f"""WITH {DECODED_CTE},
e AS (SELECT *, {_MINUTE_SQL} FROM events WHERE pickup_datetime IS NOT NULL),
z AS (SELECT window_start, pickup_zone, count(trip_id) AS n FROM e GROUP BY 1, 2),
top AS (SELECT *, count(*) FILTER (n >= 3) OVER (PARTITION BY window_start) AS spikes FROM z
        QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY n DESC, pickup_zone NULLS FIRST) = 1)
SELECT window_start, window_end, count(trip_id) AS total_trips, sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance,
       avg(passenger_count) AS avg_passengers, any_value(top.pickup_zone) AS busiest_zone, any_value(n) AS busiest_zone_trips,
       any_value(spikes) AS spike_zones,
       count(*) FILTER (fare_amount > 100 OR trip_distance > 20 OR passenger_count > 5) AS anomalous_trips
FROM e JOIN top USING (window_start) GROUP BY 1, 2"""


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute the figures, busiest zone, demand peaks and anomalies of the stream, printed after each micro-batch."""
    root = scratch_dir(spark, "live_dashboard")
    store = store_result(f"{root}/out")

    def show(batch: DataFrame, batch_id: int) -> None:
        store(analyses.dashboard(batch), batch_id)
        read_result(batch.sparkSession, f"{root}/out").orderBy(F.desc("window_start")).show(truncate=False)

    zones = analyses.dashboard_zones(decode_events(stream_trip_messages(stream_session(spark), data_dir)))
    jobs.await_all([write_stream_batches(zones, "live_dashboard", show, "complete", f"{root}/checkpoint", jobs.AVAILABLE_NOW)])
    return read_result(spark, f"{root}/out")


# --- demand and vehicles ------------------------------------------------------

def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts the trips per pickup zone and hour of the last week of September 2025 from the weeks before it."""
    hourly = f"{scratch_dir(spark, 'demand_forecast')}/hourly"
    write_parquet(demand.hourly_demand(cleaning.clean_trips(read_trip_records(spark, data_dir))), hourly)
    return demand.forecast_demand(spark.read.parquet(hourly), "2025-09-01", "2025-09-24", days=7)


ZONE_DWELL_BETWEEN_TRIPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_trips WHERE vehicle_id IS NOT NULL AND pickup_datetime IS NOT NULL),
s AS (SELECT *, lead(pickup_datetime) OVER (PARTITION BY vehicle_id ORDER BY pickup_datetime) AS next_pickup
      FROM (SELECT DISTINCT vehicle_id, pickup_datetime FROM d)),
g AS (SELECT dropoff_zone, (epoch_us(next_pickup) - epoch_us(dropoff_datetime)) / 60000000 AS gap
      FROM d JOIN s USING (vehicle_id, pickup_datetime)
      WHERE (vehicle_id, next_pickup, dropoff_zone) IN (SELECT (vehicle_id, pickup_datetime, pickup_zone) FROM d WHERE pickup_zone IS NOT NULL))
SELECT dropoff_zone, count(*) AS gaps, quantile_cont(gap, 0.5) AS median_gap_minutes FROM g WHERE gap >= 0 GROUP BY 1"""


def zone_dwell_between_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropoff zone, the median minutes until the vehicle's next pickup there."""
    return demand.dwell_times(spark.read.parquet(table_path(data_dir, "vehicle_trips")))
