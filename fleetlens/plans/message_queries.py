"""Queries over the trip event topic (``trip_messages``).

Streaming queries read the stored topic records as a file stream, run to the
end of the available data (``availableNow``) with a checkpoint, and return
what their sink stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.events import decode_events, event_field_faults as field_faults
from fleetlens.operators.lateness import late_events
from fleetlens.schemas import DECODED_COLUMNS, EVENT_FIELD_KINDS, EVENT_FIELDS
from fleetlens.session import scratch_dir, stream_session
from fleetlens.sources.changes import read_latest
from fleetlens.sources.sinks import write_parquet
from fleetlens.sources.tables import read_trip_messages, stream_trip_messages
from fleetlens.streaming import analyses, jobs

# --- reference SQL fragments ------------------------------------------------

_KINDS_SQL = {
    "integer": "('BIGINT', 'UBIGINT')",
    "number": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "string": "('VARCHAR')",
}
_TYPES_SQL = {"trip_id": "BIGINT", "passenger_count": "INTEGER", "timestamp": "BIGINT"}


def _field_sql(f: str) -> str:
    kind = EVENT_FIELD_KINDS[f]
    if kind == "string":
        value = f"json_extract_string(js, '$.{f}')"
    else:
        value = f"TRY_CAST(json_extract(js, '$.{f}') AS {_TYPES_SQL.get(f, 'DOUBLE')})"
    return f"CASE WHEN json_type(js, '$.{f}') IN {_KINDS_SQL[kind]} THEN {value} END AS \"{f}\""


DECODED_CTE = f"""m AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM trip_messages),
j AS (SELECT *, CASE WHEN regexp_full_match(txt, '^\\s*\\{{[\\s\\S]*\\}}\\s*$') AND json_valid(txt)
                      AND json_type(txt) = 'OBJECT' THEN txt END AS js FROM m),
decoded AS (
  SELECT partition, "offset", "timestamp" AS record_timestamp, value, js, {", ".join(_field_sql(f) for f in EVENT_FIELDS)}
  FROM j),
events AS (SELECT *, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN to_timestamp("timestamp") END AS pickup_datetime
           FROM decoded)"""

_DECODED_COLUMNS_SQL = ", ".join(f'"{c}"' for c in DECODED_COLUMNS)
_MINUTE_SQL = ("to_timestamp(floor(epoch(pickup_datetime) / 60) * 60) AS window_start, "
               "to_timestamp(floor(epoch(pickup_datetime) / 60) * 60 + 60) AS window_end")


def _run_stream(spark: SparkSession, name: str, build, mode: str, partition_by: tuple[str, ...] = (),
                data_dir: str = "") -> DataFrame:
    root = scratch_dir(spark, name)
    out = f"{root}/out"
    q = jobs.start_to_parquet(build(stream_trip_messages(stream_session(spark), data_dir)), name, out, f"{root}/checkpoint", mode,
                              jobs.AVAILABLE_NOW, partition_by)
    jobs.await_all([q])
    return jobs.read_stored(spark, out, mode)


# --- decoding and quarantine ------------------------------------------------

DECODE_TRIP_MESSAGES_SQL = f"WITH {DECODED_CTE} SELECT {_DECODED_COLUMNS_SQL} FROM events"


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record as a typed trip event with its event time."""
    return decode_events(read_trip_messages(spark, data_dir))


def _bad_field_sql() -> str:
    parts = []
    for f in EVENT_FIELDS:
        if f == "timestamp":
            continue
        parts.append(f"(json_type(js, '$.{f}') IS NOT NULL AND json_type(js, '$.{f}') <> 'NULL' "
                     f"AND json_type(js, '$.{f}') NOT IN {_KINDS_SQL[EVENT_FIELD_KINDS[f]]})")
    return " OR ".join(parts)


UNDECODABLE_MESSAGES_SQL = f"""WITH {DECODED_CTE},
r AS (SELECT partition, "offset", value,
  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
       WHEN js IS NULL THEN 'not_json'
       WHEN json_type(js, '$.timestamp') IS NULL OR json_type(js, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_event_time'
       WHEN {_bad_field_sql()} THEN 'bad_field' END AS reason
  FROM decoded)
SELECT * FROM r WHERE reason IS NOT NULL"""


def undecodable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty records with their first reason, appended by a stream beside the analyses."""
    root = scratch_dir(spark, "undecodable_messages")
    q = jobs.start_quarantine(stream_trip_messages(stream_session(spark), data_dir), f"{root}/out", f"{root}/checkpoint",
                              jobs.AVAILABLE_NOW)
    jobs.await_all([q])
    return spark.read.parquet(f"{root}/out").select("partition", "offset", "value", "reason")


def _faults_sql() -> str:
    extra = "', '".join(EVENT_FIELDS)
    parts = []
    for f in EVENT_FIELDS:
        t = f"json_type(js, '$.{f}')"
        parts.append(
            f"SELECT '{f}' AS field, count(*) FILTER (WHERE {t} IS NULL) AS missing, "
            f"count(*) FILTER (WHERE {t} = 'NULL') AS null_value, "
            f"count(*) FILTER (WHERE {t} IS NOT NULL AND {t} <> 'NULL' AND {t} NOT IN {_KINDS_SQL[EVENT_FIELD_KINDS[f]]}) AS wrong_kind, "
            f"count(*) FILTER (WHERE len(list_filter(json_keys(js), lambda k: k NOT IN ('{extra}'))) > 0) AS extra_field_objects "
            f"FROM decoded WHERE js IS NOT NULL")
    return f"WITH {DECODED_CTE} " + " UNION ALL ".join(parts)


EVENT_FIELD_FAULTS_SQL = _faults_sql()


def event_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event field: how often it is missing, null or of the wrong JSON kind."""
    return field_faults(read_trip_messages(spark, data_dir))


LATE_EVENT_REPORT_SQL = f"""WITH {DECODED_CTE},
e AS (SELECT partition, "offset", record_timestamp, pickup_datetime FROM events
      WHERE pickup_datetime IS NOT NULL AND pickup_datetime <= record_timestamp),
w AS (SELECT *, max(pickup_datetime) OVER (ORDER BY record_timestamp, partition, "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_event_time FROM e)
SELECT partition, "offset", pickup_datetime, prior_max_event_time,
       CAST(epoch(prior_max_event_time) - epoch(pickup_datetime) AS BIGINT) AS lateness_seconds
FROM w WHERE epoch(prior_max_event_time) - epoch(pickup_datetime) > 600"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events arriving more than ten minutes behind the latest event time already seen."""
    msgs = read_trip_messages(spark, data_dir).withColumnRenamed("timestamp", "record_timestamp")
    decoded = decode_events(msgs, keep=("partition", "offset", "record_timestamp"))
    return late_events(decoded, allowed_delay_s=600)


# --- windowed analyses ------------------------------------------------------

STREAM_ZONE_STATS_SQL = f"""WITH {DECODED_CTE}
SELECT {_MINUTE_SQL}, pickup_zone, count(trip_id) AS total_trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue, avg(passenger_count) AS avg_passengers
FROM events WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""


def stream_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job: per-minute zone statistics, complete result after each micro-batch."""
    return _run_stream(spark, "zone_statistics",
                       lambda m: analyses.flatten_window(analyses.windowed_zone_stats(decode_events(m))),
                       "complete", data_dir=data_dir)


STREAM_DEMAND_RANKING_SQL = f"""WITH {DECODED_CTE}
SELECT {_MINUTE_SQL}, pickup_zone, count(trip_id) AS demand_count
FROM events WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3 ORDER BY demand_count DESC"""


def stream_demand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute demand per zone, ranked across all windows (complete output, re-sorted each batch)."""
    out = _run_stream(spark, "demand_ranking",
                      lambda m: analyses.flatten_window(analyses.windowed_demand(decode_events(m))),
                      "complete", data_dir=data_dir)
    return out.orderBy(F.col("demand_count").desc())


STREAM_PAYMENT_STATS_SQL = f"""WITH {DECODED_CTE}
SELECT {_MINUTE_SQL}, payment_type, count(trip_id) AS transaction_count, avg(tip_amount) AS avg_tip,
       sum(total_amount) AS total_amount
FROM events WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""


def stream_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute transactions, mean tip and amount per exact payment label."""
    return _run_stream(spark, "payment_statistics",
                       lambda m: analyses.flatten_window(analyses.windowed_payment_stats(decode_events(m))),
                       "complete", data_dir=data_dir)


STREAM_ANOMALOUS_TRIPS_SQL = f"""WITH {DECODED_CTE}
SELECT pickup_datetime, trip_id, pickup_zone, dropoff_zone, fare_amount, trip_distance, passenger_count
FROM events WHERE fare_amount > 100 OR trip_distance > 20 OR passenger_count > 5"""


def stream_anomalous_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events above any anomaly limit, appended after each micro-batch."""
    return _run_stream(spark, "anomalies", lambda m: jobs.ANALYSES["anomalies"][0](decode_events(m)), "append",
                       data_dir=data_dir)


STREAM_DEMAND_SPIKES_SQL = f"""WITH {DECODED_CTE}
SELECT {_MINUTE_SQL}, pickup_zone, count(trip_id) AS demand_count
FROM events WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3 HAVING count(trip_id) >= 3"""


def stream_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which a pickup zone has at least three trips."""
    return _run_stream(spark, "demand_spikes",
                       lambda m: analyses.flatten_window(analyses.demand_spikes(decode_events(m), min_trips=3)),
                       "complete", data_dir=data_dir)


STREAM_MINUTE_REVENUE_SQL = f"""WITH {DECODED_CTE}
SELECT {_MINUTE_SQL}, count(trip_id) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM events WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""


def stream_minute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, trips and mean fare per minute across all zones."""
    return _run_stream(spark, "minute_revenue",
                       lambda m: analyses.flatten_window(analyses.minute_revenue(decode_events(m))),
                       "complete", data_dir=data_dir)


def stream_zone_stats_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute zone statistics with a ten-minute watermark: closed windows only, late events dropped."""
    return _run_stream(spark, "zone_statistics_watermarked",
                       lambda m: analyses.flatten_window(analyses.windowed_zone_stats(decode_events(m),
                                                                                      watermark="10 minutes")),
                       "append", data_dir=data_dir)


def approx_distinct_trips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming estimate of distinct trip ids per minute and zone (fixed-size sketch per group)."""
    return _run_stream(spark, "approx_distinct_trips",
                       lambda m: analyses.flatten_window(analyses.approx_distinct_trips(decode_events(m))),
                       "complete", data_dir=data_dir)


# --- redelivered copies -----------------------------------------------------

STREAM_DISTINCT_EVENTS_SQL = f"""WITH {DECODED_CTE},
f AS (SELECT value, arg_min(struct_pack(p := partition, o := "offset"), struct_pack(t := record_timestamp, p := partition, o := "offset")) AS first
      FROM events WHERE value IS NOT NULL GROUP BY value)
SELECT {", ".join(f'e."{c}"' for c in DECODED_COLUMNS)} FROM events e JOIN f
  ON e.partition = f.first.p AND e."offset" = f.first.o"""


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct message value: its first delivery, decoded."""
    root = scratch_dir(spark, "distinct_events")
    q = jobs.start_distinct_events(stream_trip_messages(stream_session(spark), data_dir), f"{root}/table", f"{root}/checkpoint",
                                   jobs.AVAILABLE_NOW)
    jobs.await_all([q])
    return read_latest(spark, f"{root}/table", jobs.DISTINCT_EVENTS_SCHEMA, ["value"]).select(*DECODED_COLUMNS)


STREAM_DISTINCT_ZONE_STATS_SQL = f"""WITH {DECODED_CTE},
u AS (SELECT DISTINCT ON (value) * FROM events WHERE value IS NOT NULL)
SELECT {_MINUTE_SQL}, pickup_zone, count(trip_id) AS total_trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue, avg(passenger_count) AS avg_passengers
FROM u WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""


def stream_distinct_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute zone statistics after redelivered copies are removed."""
    return _run_stream(spark, "distinct_zone_statistics", jobs.distinct_zone_stats, "complete", data_dir=data_dir)


# --- lasting tables ---------------------------------------------------------

STREAM_ZONE_STATS_UPSERT_SQL = STREAM_ZONE_STATS_SQL


def stream_zone_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lasting per-minute zone statistics table kept up to date with the windows that change."""
    root = scratch_dir(spark, "zone_stats_upsert")
    q = jobs.start_zone_stats_upsert(stream_trip_messages(stream_session(spark), data_dir), f"{root}/table", f"{root}/checkpoint",
                                     jobs.AVAILABLE_NOW)
    jobs.await_all([q])
    return read_latest(spark, f"{root}/table", jobs.ZONE_STATS_SCHEMA, jobs.ZONE_STATS_KEYS)


STREAM_TRIP_ARCHIVE_SQL = f"""WITH {DECODED_CTE}
SELECT partition, "offset", record_timestamp, {", ".join(f'"{f}"' for f in EVENT_FIELDS)}, pickup_datetime,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS event_date FROM events"""


def stream_trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded record stored once in folders by event date; returns the stored table."""
    root = scratch_dir(spark, "trip_archive")
    q = jobs.start_archive(stream_trip_messages(stream_session(spark), data_dir), f"{root}/table", f"{root}/checkpoint",
                           jobs.AVAILABLE_NOW)
    jobs.await_all([q])
    cols = ["partition", "offset", "record_timestamp", *EVENT_FIELDS, "pickup_datetime", "event_date"]
    return spark.read.parquet(f"{root}/table").select(*cols)


TOPIC_BACKFILL_ZONE_STATS_SQL = STREAM_ZONE_STATS_SQL


def read_topic_range(messages: DataFrame, starting: dict[int, int] | str = "earliest",
                     ending: dict[int, int] | str = "latest") -> DataFrame:
    """Records of a stored topic between start (inclusive) and end (exclusive) offsets per partition.

    Mirrors the Kafka batch source's ``startingOffsets``/``endingOffsets``; the
    strings ``earliest``/``latest`` leave that side open.
    """
    cond = F.lit(True)
    for bound, op in ((starting, "ge"), (ending, "lt")):
        if isinstance(bound, dict):
            part = F.lit(True)
            for p, o in bound.items():
                test = F.col("offset") >= o if op == "ge" else F.col("offset") < o
                part = F.when(F.col("partition") == p, test).otherwise(part)
            cond = cond & part
    return messages.where(cond)


def topic_offsets(messages: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Earliest offset and the offset after the latest, per partition (one small row per partition)."""
    rows = messages.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    return {r.partition: r.first for r in rows}, {r.partition: r.last + 1 for r in rows}


def kafka_offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Offsets per partition in the JSON form of the Kafka source's starting/ending options."""
    import json
    return json.dumps({topic: {str(p): o for p, o in sorted(offsets.items())}})


def topic_backfill_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds per-minute zone statistics from the whole topic as one bounded batch; stored as Parquet.

    The batch is pinned to explicit offsets, earliest to latest per partition,
    taken when the backfill starts, so records arriving meanwhile are left to
    the live job.  With Kafka the same offsets go to ``read_kafka(streaming=False,
    startingOffsets=..., endingOffsets=...)`` via :func:`kafka_offsets_json`.
    """
    records = read_trip_messages(spark, data_dir)
    starting, ending = topic_offsets(records)
    msgs = read_topic_range(records, starting, ending)
    stats = analyses.flatten_window(analyses.windowed_zone_stats(decode_events(msgs)))
    path = f"{scratch_dir(spark, 'topic_backfill')}/zone_stats"
    write_parquet(stats, path)
    return spark.read.parquet(path)


def stream_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All analyses started at once, each to its own sink, with the quarantine beside them.

    Returns one row per sink with the number of rows it stored.
    """
    root = scratch_dir(spark, "monitor")
    modes = {name: mode for name, (_, mode) in jobs.ANALYSES.items()} | {"undecodable_messages": "append"}
    queries = jobs.run_stream(stream_trip_messages(stream_session(spark), data_dir), f"{root}/out", f"{root}/checkpoint",
                              tuple(jobs.ANALYSES), jobs.AVAILABLE_NOW, quarantine=True)
    jobs.await_all(queries)
    parts = [jobs.read_stored(spark, f"{root}/out/{n}", mode).agg(F.count(F.lit(1)).alias("stored_rows"))
             .select(F.lit(n).alias("analysis"), "stored_rows") for n, mode in modes.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STREAM_ZONE_STATS_SLIDING_SQL = f"""WITH {DECODED_CTE},
w AS (SELECT *, to_timestamp((floor(epoch(pickup_datetime) / 60) - k) * 60) AS window_start
      FROM events, range(0, 5) AS r(k) WHERE pickup_datetime IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, pickup_zone, count(trip_id) AS total_trips,
       sum(total_amount) AS total_revenue
FROM w GROUP BY 1, 2, 3"""


def stream_zone_stats_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone trips and revenue over five-minute windows sliding by one minute, from the stream."""
    return _run_stream(spark, "zone_statistics_sliding",
                       lambda m: analyses.flatten_window(analyses.sliding_zone_stats(decode_events(m))),
                       "complete", data_dir=data_dir)


STREAM_SESSION_DEMAND_SQL = f"""WITH {DECODED_CTE},
e AS (SELECT pickup_zone, pickup_datetime, trip_id, total_amount FROM events WHERE pickup_datetime IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(pickup_datetime) OVER (PARTITION BY pickup_zone ORDER BY pickup_datetime) IS NULL
                       OR epoch(pickup_datetime) - epoch(lag(pickup_datetime) OVER (PARTITION BY pickup_zone ORDER BY pickup_datetime)) > 600
                     THEN 1 ELSE 0 END AS starts FROM e),
s AS (SELECT *, sum(starts) OVER (PARTITION BY pickup_zone ORDER BY pickup_datetime, starts DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id FROM g)
SELECT min(pickup_datetime) AS session_start, max(pickup_datetime) + INTERVAL 10 MINUTE AS session_end, pickup_zone,
       count(trip_id) AS total_trips, sum(total_amount) AS total_revenue
FROM s GROUP BY pickup_zone, session_id"""


def stream_session_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, busy periods of the event stream separated by more than ten quiet minutes, with trips and revenue."""
    return _run_stream(spark, "session_demand", lambda m: analyses.demand_sessions(decode_events(m)), "complete",
                       data_dir=data_dir)
