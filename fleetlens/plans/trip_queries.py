"""Queries over the raw trips table (``trip_records``) and its clean form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import cleaning, profiling, reports, statistics, synth
from fleetlens.operators.dependencies import keys_and_dependencies
from fleetlens.operators.events import encode_events
from fleetlens.plans.sql_parts import (
    CLEAN_CTE, DURATION_SQL, TRIP_COLUMNS_SQL, VALID_SQL, exact_mean_sql, exact_sum_sql, ratio_sql,
)
from fleetlens.schemas import CLEAN_COLUMNS, TRIP_COLUMNS
from fleetlens.session import scratch_dir
from fleetlens.sources.sinks import read_report_csv, write_parquet, write_report_csv
from fleetlens.sources.tables import read_trip_records

ZONE_REPORT_SCHEMA = ("pickup_zone string, total_trips bigint, avg_fare double, avg_distance double, "
                      "avg_tip double, total_revenue double")
PAYMENT_REPORT_SCHEMA = "payment_type string, total_trips bigint, avg_fare double, avg_tip double, total_revenue double"
ROUTE_REPORT_SCHEMA = "pickup_zone string, dropoff_zone string, total_trips bigint, avg_fare double"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(read_trip_records(spark, data_dir))


def _stored_csv(spark: SparkSession, df: DataFrame, name: str, schema: str) -> DataFrame:
    path = f"{scratch_dir(spark, name)}/report"
    write_report_csv(df, path)
    return read_report_csv(spark, path, schema)


# --- clean table -----------------------------------------------------------

CLEAN_TRIPS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean 15-column trips table, stored as Parquet and read back."""
    path = f"{scratch_dir(spark, 'clean_trips')}/clean_data"
    write_parquet(_clean(spark, data_dir), path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


VALID_TRIPS_SQL = f"SELECT * FROM trip_records WHERE {VALID_SQL}"


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows passing the validity rule, repeats kept."""
    return cleaning.filter_valid(read_trip_records(spark, data_dir))


DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM trip_records"


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with exact repeats removed, no validity filter."""
    return cleaning.deduplicate(read_trip_records(spark, data_dir))


DROP_MISSING_TRIPS_SQL = (
    "SELECT * FROM trip_records WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in TRIP_COLUMNS)
    + " AND " + " AND ".join(f"NOT isnan({c})" for c in
                             ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]))


def drop_missing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without NULL or NaN in any column."""
    return cleaning.drop_missing(read_trip_records(spark, data_dir))


CLEANING_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM trip_records) AS original_records,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records WHERE {VALID_SQL})) AS clean_records,
       (SELECT count(*) FROM trip_records)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records WHERE {VALID_SQL})) AS removed_records
"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, rows surviving cleaning, and rows removed (invalid plus repeats)."""
    return cleaning.cleaning_summary(read_trip_records(spark, data_dir))


CONFLICTING_TRIP_IDS_SQL = """
WITH d AS (SELECT trip_id, count(*) AS copies FROM trip_records WHERE trip_id IS NOT NULL
           GROUP BY ALL_COLUMNS)
SELECT trip_id, count(*) AS distinct_rows, CAST(sum(copies) AS BIGINT) AS total_rows
FROM d GROUP BY trip_id HAVING count(*) >= 2
""".replace("ALL_COLUMNS", TRIP_COLUMNS_SQL)


def conflicting_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids carried by two or more distinct raw rows."""
    return cleaning.conflicting_trip_ids(read_trip_records(spark, data_dir))


# --- derived metrics on raw rows ------------------------------------------

TRIP_DURATION_SQL = f"SELECT *, {DURATION_SQL} AS trip_duration_minutes FROM trip_records"


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row plus its duration in minutes."""
    return cleaning.with_trip_duration(read_trip_records(spark, data_dir))


FARE_PER_MILE_SQL = f"SELECT *, {ratio_sql('fare_amount', 'trip_distance', 1)} AS fare_per_mile FROM trip_records"


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row plus fare per mile, rounded half-up to cents."""
    return cleaning.with_fare_per_mile(read_trip_records(spark, data_dir))


TIP_PERCENTAGE_SQL = f"SELECT *, {ratio_sql('tip_amount', 'fare_amount', 100)} AS tip_percentage FROM trip_records"


def tip_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row plus the tip as a percentage of the fare."""
    return cleaning.with_tip_percentage(read_trip_records(spark, data_dir))


# --- reports ---------------------------------------------------------------

def _report_sql(keys: str, measures: dict, order: str) -> str:
    cols = ", ".join(f"{exact_mean_sql(c) if k == 'mean' else exact_sum_sql(c)} AS {name}"
                     for name, (k, c) in measures.items())
    return (f"WITH {CLEAN_CTE} SELECT {keys}, count(trip_id) AS total_trips, {cols} "
            f"FROM clean GROUP BY {keys} ORDER BY {order}")


ZONE_REPORT_SQL = _report_sql("pickup_zone", reports.ZONE_MEASURES, "total_trips DESC, pickup_zone NULLS FIRST")


def zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone of the clean trips: trips, mean fare, distance and tip, revenue; stored as CSV and read back."""
    stored = _stored_csv(spark, reports.zone_summary(_clean(spark, data_dir)), "zone_report", ZONE_REPORT_SCHEMA)
    return reports.order_report(stored, ["pickup_zone"])


PAYMENT_REPORT_SQL = _report_sql("payment_type", reports.PAYMENT_MEASURES, "total_trips DESC, payment_type NULLS FIRST")


def payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact payment label of the clean trips: trips, mean fare and tip, revenue; stored as CSV and read back."""
    stored = _stored_csv(spark, reports.payment_summary(_clean(spark, data_dir)), "payment_report",
                         PAYMENT_REPORT_SCHEMA)
    return reports.order_report(stored, ["payment_type"])


PASSENGER_REPORT_SQL = _report_sql("passenger_count", reports.PASSENGER_MEASURES, "passenger_count")


def passenger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passenger count of the clean trips: trips, mean fare and mean distance."""
    return reports.passenger_summary(_clean(spark, data_dir))


ROUTE_REPORT_SQL = _report_sql("pickup_zone, dropoff_zone", reports.ROUTE_MEASURES,
                               "total_trips DESC, pickup_zone NULLS FIRST, dropoff_zone NULLS FIRST")


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed route (pickup zone to dropoff zone) of the clean trips: trips and mean fare."""
    return reports.route_summary(_clean(spark, data_dir))


POPULAR_ROUTES_SQL = ROUTE_REPORT_SQL + " LIMIT 100"


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest directed routes of the route report; stored as header CSV and read back."""
    stored = _stored_csv(spark, reports.top_routes(_clean(spark, data_dir), 100), "popular_routes", ROUTE_REPORT_SCHEMA)
    return reports.order_report(stored, ["pickup_zone", "dropoff_zone"])


TOP_ZONES_SQL = ZONE_REPORT_SQL + " LIMIT 10"


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones with their zone-report figures."""
    return reports.top_zones(_clean(spark, data_dir), 10)


OVERALL_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT count(trip_id) AS total_trips, {exact_mean_sql('fare_amount')} AS avg_fare,
       CASE WHEN bool_or(isnan(fare_amount)) THEN CAST('NaN' AS DOUBLE) ELSE min(fare_amount) END AS min_fare,
       CASE WHEN bool_or(isnan(fare_amount)) THEN CAST('NaN' AS DOUBLE) ELSE max(fare_amount) END AS max_fare,
       round(stddev_samp(fare_amount), 2) AS std_dev_fare,
       {exact_mean_sql('trip_distance')} AS avg_distance, {exact_sum_sql('total_amount')} AS total_revenue
FROM clean"""


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for the clean trips: trips, fare mean/min/max/sample stddev, mean distance, revenue."""
    return reports.overall_stats(_clean(spark, data_dir))


FARE_DISTRIBUTION_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS total,
       count(*) FILTER (WHERE fare_amount < 10) AS under_10,
       count(*) FILTER (WHERE fare_amount >= 10 AND fare_amount < 20) AS fare_10_20,
       count(*) FILTER (WHERE fare_amount >= 20 AND fare_amount < 30) AS fare_20_30,
       count(*) FILTER (WHERE fare_amount >= 30 AND fare_amount < 50) AS fare_30_50,
       count(*) FILTER (WHERE fare_amount >= 50) AS over_50
FROM clean"""


def fare_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips in five half-open fare bands (under 10, 10-20, 20-30, 30-50, 50 and over) and in total."""
    return reports.fare_distribution(_clean(spark, data_dir))


HOURLY_ZONE_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT to_timestamp(floor(epoch(pickup_datetime) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(pickup_datetime) / 3600) * 3600 + 3600) AS window_end,
       pickup_zone, count(trip_id) AS total_trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue,
       avg(passenger_count) AS avg_passengers
FROM clean WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""


def hourly_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand, fares, distance, revenue and occupancy per pickup zone."""
    return reports.hourly_zone_stats(_clean(spark, data_dir))


def _normalized_sql(key: str, measures: dict, underscores: bool) -> str:
    x = f"replace({key}, '_', ' ')" if underscores else key
    norm = f"lower(regexp_replace(regexp_replace(nfc_normalize({x}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"
    cols = ", ".join(f"{exact_mean_sql(c) if k == 'mean' else exact_sum_sql(c)} AS {name}"
                     for name, (k, c) in measures.items())
    return (f"WITH {CLEAN_CTE}, n AS (SELECT * REPLACE ({norm} AS {key}) FROM clean) "
            f"SELECT {key}, count(trip_id) AS total_trips, {cols} FROM n GROUP BY {key}")


ZONE_REPORT_NORMALIZED_SQL = _normalized_sql("pickup_zone", reports.ZONE_MEASURES, False)


def zone_report_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone report with zone names unified across case, blanks and Unicode form."""
    return reports.zone_summary_normalized(_clean(spark, data_dir))


PAYMENT_REPORT_NORMALIZED_SQL = _normalized_sql("payment_type", reports.PAYMENT_MEASURES, True)


def payment_report_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment report with labels unified across spellings."""
    return reports.payment_summary_normalized(_clean(spark, data_dir))


LABEL_VARIANTS_SQL = """
WITH s AS (
  SELECT 'pickup_zone' AS column_name, pickup_zone AS raw_value FROM trip_records
  UNION ALL SELECT 'dropoff_zone', dropoff_zone FROM trip_records
  UNION ALL SELECT 'payment_type', payment_type FROM trip_records),
c AS (SELECT column_name, raw_value, count(*) AS rows FROM s WHERE raw_value IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(raw_value), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
                AS normalized_value FROM c)
SELECT column_name, raw_value, normalized_value, rows FROM n
QUALIFY count(*) OVER (PARTITION BY column_name, normalized_value) >= 2
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone and payment labels spelled more than one way."""
    return reports.label_variants(read_trip_records(spark, data_dir))


# --- profiling -------------------------------------------------------------

TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, 12 AS column_count FROM trip_records"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw trips table."""
    return profiling.table_shape(read_trip_records(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and nullability of each raw column, as read with the declared schema."""
    return profiling.schema_report(read_trip_records(spark, data_dir))


TRIP_PREVIEW_SQL = ("SELECT * FROM trip_records ORDER BY "
                    + ", ".join(f"{c} ASC NULLS FIRST" for c in TRIP_COLUMNS) + " LIMIT 10")


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten raw rows ordered by all columns (NULL first)."""
    return profiling.preview(read_trip_records(spark, data_dir), 10)


def _describe_sql() -> str:
    numeric = ["trip_id", "passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount",
               "total_amount"]
    parts = []
    for c in TRIP_COLUMNS:
        if c in numeric:
            x = f"CAST({c} AS DOUBLE)"
            parts.append(f"SELECT '{c}' AS column_name, count({c}) AS non_null_count, avg({x}) AS mean, "
                         f"stddev_samp({x}) AS stddev, min({x}) AS min_value, max({x}) AS max_value, "
                         f"CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM trip_records")
        elif c in ("pickup_zone", "dropoff_zone", "payment_type"):
            parts.append(f"SELECT '{c}', count({c}), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
                         f"CAST(NULL AS DOUBLE), min({c}), max({c}) FROM trip_records")
    return "\nUNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each numeric and text column of the raw trips."""
    return profiling.describe_columns(read_trip_records(spark, data_dir))


def _null_profile_sql() -> str:
    doubles = {"trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"}
    parts = []
    for c in TRIP_COLUMNS:
        cond = f"{c} IS NULL OR isnan({c})" if c in doubles else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS null_count, "
                     f"count(*) AS n FROM trip_records")
    return ("WITH p AS (" + " UNION ALL ".join(parts) + ") SELECT column_name, null_count, "
            "((20000 * null_count + n) // (2 * n)) / 100::DOUBLE AS null_pct FROM p WHERE null_count > 0")


NULL_PROFILE_SQL = _null_profile_sql()


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column and their share of all rows."""
    return profiling.null_profile(read_trip_records(spark, data_dir))


ANOMALY_AUDIT_SQL = """SELECT count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE fare_amount > 200) AS high_fare
FROM trip_records"""


def anomaly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with zero passengers, zero distance, negative fare, fare above 200."""
    return profiling.anomaly_audit(read_trip_records(spark, data_dir))


BATCH_ANOMALOUS_TRIPS_SQL = """SELECT pickup_datetime, trip_id, pickup_zone, dropoff_zone, fare_amount, trip_distance,
       passenger_count FROM trip_records
WHERE fare_amount > 100 OR isnan(fare_amount) OR trip_distance > 20 OR isnan(trip_distance) OR passenger_count > 5"""


def batch_anomalous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's anomaly rule applied to the raw trips table."""
    return profiling.anomalous_trips(read_trip_records(spark, data_dir))


def approx_distinct_trip_ids_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an approximate distinct trip-id count per raw pickup zone."""
    return profiling.approx_distinct_trip_ids(read_trip_records(spark, data_dir))


# --- order statistics -----------------------------------------------------

FARE_MEDIAN_BY_ZONE_SQL = f"""WITH {CLEAN_CTE}
SELECT pickup_zone, count(*) AS trips, quantile_cont(fare_amount, 0.5) AS median_fare,
       quantile_cont(fare_amount, 0.9) AS p90_fare FROM clean GROUP BY pickup_zone"""


def fare_median_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of clean fares per pickup zone."""
    return statistics.fare_quantiles_exact(_clean(spark, data_dir))


def fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean fares per pickup zone."""
    return statistics.fare_quantiles_approx(_clean(spark, data_dir))


ZONE_FARE_OUTLIERS_SQL = f"""WITH {CLEAN_CTE},
m AS (SELECT pickup_zone, quantile_cont(fare_amount, 0.5) AS zone_median_fare FROM clean GROUP BY pickup_zone),
r AS (SELECT c.trip_id, c.pickup_datetime, c.pickup_zone, c.fare_amount, m.zone_median_fare
      FROM clean c JOIN m ON c.pickup_zone IS NOT DISTINCT FROM m.pickup_zone),
d AS (SELECT pickup_zone, quantile_cont(abs(fare_amount - zone_median_fare), 0.5) AS zone_mad FROM r GROUP BY pickup_zone)
SELECT r.trip_id, r.pickup_datetime, r.pickup_zone, r.fare_amount, r.zone_median_fare, d.zone_mad,
       (r.fare_amount - r.zone_median_fare) / d.zone_mad AS robust_score
FROM r JOIN d ON r.pickup_zone IS NOT DISTINCT FROM d.pickup_zone
WHERE d.zone_mad > 0 AND abs((r.fare_amount - r.zone_median_fare) / d.zone_mad) > 5"""


def zone_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips more than five median absolute deviations from their zone's median fare."""
    return statistics.zone_fare_outliers(_clean(spark, data_dir), k=5.0)


# --- event publishing and defect injection --------------------------------

def publish_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip as a JSON event message in the stream's format."""
    return encode_events(read_trip_records(spark, data_dir))


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with seeded defects (rate 0.05, seed 42) and the name of each change."""
    return synth.inject_defects(read_trip_records(spark, data_dir), rate=0.05, seed=42)


# --- further reports --------------------------------------------------------

ROUTE_FLOW_BALANCE_SQL = f"""WITH {CLEAN_CTE},
p AS (SELECT least(pickup_zone, dropoff_zone) AS zone_a, greatest(pickup_zone, dropoff_zone) AS zone_b,
             pickup_zone < dropoff_zone AS a_to_b
      FROM clean WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND pickup_zone <> dropoff_zone)
SELECT zone_a, zone_b, count(*) FILTER (WHERE a_to_b) AS trips_a_to_b, count(*) FILTER (WHERE NOT a_to_b) AS trips_b_to_a,
       count(*) FILTER (WHERE a_to_b) - count(*) FILTER (WHERE NOT a_to_b) AS net_flow
FROM p GROUP BY zone_a, zone_b"""


def route_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips each way between every pair of zones of the clean trips, and the net flow."""
    return reports.route_flow_balance(_clean(spark, data_dir))


PAYMENT_MIX_BY_HOUR_SQL = f"""WITH {CLEAN_CTE},
n AS (SELECT hour(timezone('UTC', pickup_datetime)) AS pickup_hour,
             lower(regexp_replace(regexp_replace(nfc_normalize(replace(payment_type, '_', ' ')), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
             AS payment_type FROM clean WHERE pickup_datetime IS NOT NULL),
c AS (SELECT pickup_hour, payment_type, count(*) AS trips FROM n GROUP BY 1, 2)
SELECT pickup_hour, payment_type, trips,
       ((20000 * trips + sum(trips) OVER (PARTITION BY pickup_hour)) // (2 * sum(trips) OVER (PARTITION BY pickup_hour)))
         / 100::DOUBLE AS share_pct
FROM c"""


def payment_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each normalized payment label among the clean trips of each UTC hour of day."""
    return reports.payment_mix_by_hour(_clean(spark, data_dir))


REVENUE_ROLLUP_BY_DAY_ZONE_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, pickup_zone,
       CASE grouping(CAST(timezone('UTC', pickup_datetime) AS DATE), pickup_zone) WHEN 0 THEN 'zone_day'
            WHEN 1 THEN 'day' ELSE 'all' END AS level,
       count(trip_id) AS total_trips, {exact_sum_sql('total_amount')} AS total_revenue
FROM clean GROUP BY ROLLUP (CAST(timezone('UTC', pickup_datetime) AS DATE), pickup_zone)"""


def revenue_rollup_by_day_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and trips per pickup zone of the clean trips, with per-day and overall subtotals."""
    return reports.revenue_rollup_by_day_zone(_clean(spark, data_dir))


def trip_keys_and_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw trip columns identify a trip, and which follow from others, with at most 1% exceptions."""
    return keys_and_dependencies(read_trip_records(spark, data_dir))
