"""Queries over the vehicles' trip logs, alone and together with the clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import cleaning, communities, fleet, summaries
from fleetlens.plans.fleet_job import run_fleet
from fleetlens.session import ensure_utc, scratch_dir
from fleetlens.sources.sinks import write_partitions
from fleetlens.sources.tables import read_trip_records, table_path


def _vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_utc(spark).read.parquet(table_path(data_dir, "vehicle_trips"))


def zone_period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores a summary of fares and vehicles per day and pickup zone, and answers every week from these alone."""
    path = scratch_dir(spark, "daily_summaries")
    clean = cleaning.clean_trips(read_trip_records(spark, data_dir))
    write_partitions(summaries.daily_summaries(clean, _vehicle_trips(spark, data_dir)), path, "pickup_date")
    return summaries.weekly_figures(spark.read.parquet(path))


FLEET_SHIFT_JOB_SQL = """
WITH t AS (SELECT vehicle_id, pickup_datetime AS s, max(dropoff_datetime) AS e FROM vehicle_trips
           WHERE vehicle_id IS NOT NULL AND dropoff_datetime >= pickup_datetime GROUP BY 1, 2),
b AS (SELECT a.vehicle_id, a.s, a.e, max(o.e) AS until FROM t a LEFT JOIN t o ON o.vehicle_id = a.vehicle_id AND o.s < a.s GROUP BY 1, 2, 3),
f AS (SELECT vehicle_id, s AS shift_start, lead(s) OVER (PARTITION BY vehicle_id ORDER BY s) AS next_start
      FROM b WHERE until IS NULL OR s >= until + INTERVAL 3 HOUR),
m AS (SELECT f.vehicle_id, shift_start, max(e) AS shift_end, count(*) AS trips,
             sum(greatest(0, epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(until), epoch_us(s))))) AS busy
      FROM f JOIN b ON b.vehicle_id = f.vehicle_id AND s >= shift_start AND (next_start IS NULL OR s < next_start) GROUP BY 1, 2)
SELECT vehicle_id, shift_start, shift_end, trips, busy / 6e7 AS occupied_minutes,
       busy / nullif(epoch_us(shift_end) - epoch_us(shift_start), 0) AS occupied_share FROM m"""


def fleet_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fleet job: sets unusable log rows aside, cuts the rest into working shifts and stores both."""
    return run_fleet(_vehicle_trips(spark, data_dir), scratch_dir(spark, "fleet_shift_job"))


VEHICLES_UNDER_WAY_SQL = """
WITH t AS (SELECT DISTINCT vehicle_id, pickup_datetime AS s, dropoff_datetime AS e FROM vehicle_trips
           WHERE vehicle_id IS NOT NULL AND dropoff_datetime > pickup_datetime),
c AS (SELECT vehicle_id, s AS moment, 1 AS d FROM t UNION ALL SELECT vehicle_id, e, -1 FROM t),
v AS (SELECT vehicle_id, moment, sum(d) AS d FROM c GROUP BY 1, 2),
n AS (SELECT vehicle_id, moment, sum(d) OVER (PARTITION BY vehicle_id ORDER BY moment) > 0 AS busy FROM v),
k AS (SELECT moment, CAST(busy AS INT) - CAST(coalesce(lag(busy) OVER (PARTITION BY vehicle_id ORDER BY moment), false) AS INT) AS d FROM n),
m AS (SELECT moment, sum(d) AS d FROM k GROUP BY 1 HAVING sum(d) <> 0)
SELECT moment, CAST(sum(d) OVER (ORDER BY moment) AS BIGINT) AS vehicles FROM m"""


def vehicles_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles carry passengers, from each moment at which the number changes."""
    return fleet.vehicles_under_way(_vehicle_trips(spark, data_dir))


def frequent_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of pickup zones that at least 5% of all vehicle days pass through."""
    return fleet.trip_chains(_vehicle_trips(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones grouped by the trips that they exchange, to draw service areas."""
    return communities.zone_communities(communities.exchanged_trips(cleaning.clean_trips(read_trip_records(spark, data_dir))))
