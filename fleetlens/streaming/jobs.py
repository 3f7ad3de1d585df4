"""Streaming jobs: each analysis as its own query with a checkpoint and a legal output mode.

Sinks are chosen for exactly-once results after a restart:

* ``complete`` output: each micro-batch stores the whole result; ``sources.sinks.read_result`` reads the newest.
* ``append`` output: Spark's file sink, whose commit log makes files appear only
  when a micro-batch commits and never twice.
* ``update`` output: each micro-batch's changed rows become a partition of their own
  (see ``sources.changes``); replaying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.events import decode_events, undecodable_messages
from fleetlens.operators.profiling import anomalous_trips
from fleetlens.schemas import EVENT_SCHEMA
from fleetlens.sources.changes import store_changes
from fleetlens.sources.sinks import read_result, store_result, write_stream, write_stream_batches
from fleetlens.streaming import analyses

AVAILABLE_NOW = {"availableNow": True}

# Analyses of decoded events: name -> (builder, output mode).
ANALYSES: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "zone_statistics": (lambda e: analyses.flatten_window(analyses.windowed_zone_stats(e)), "complete"),
    "demand_ranking": (lambda e: analyses.flatten_window(analyses.windowed_demand(e)), "complete"),
    "payment_statistics": (lambda e: analyses.flatten_window(analyses.windowed_payment_stats(e)), "complete"),
    "anomalies": (anomalous_trips, "append"),
    "demand_spikes": (lambda e: analyses.flatten_window(analyses.demand_spikes(e)), "complete"),
}

# Columns of the tables that streams keep up to date.
ZONE_STATS_SCHEMA = ("window_start timestamp, window_end timestamp, pickup_zone string, total_trips bigint, avg_fare double, "
                     "avg_distance double, total_revenue double, avg_passengers double")
ZONE_STATS_KEYS = ["window_start", "window_end", "pickup_zone"]
DISTINCT_EVENTS_SCHEMA = ("value binary, partition int, offset bigint, "
                          + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
                          + ", pickup_datetime timestamp")


def start_to_parquet(df: DataFrame, name: str, path: str, checkpoint: str, mode: str,
                     trigger: dict | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Starts ``df`` into a Parquet folder with the sink that fits ``mode``."""
    if mode == "append":
        return write_stream(df, name, fmt="parquet", mode="append", checkpoint=checkpoint, trigger=trigger,
                            path=path, partition_by=partition_by)
    if mode == "complete":
        return write_stream_batches(df, name, store_result(path), "complete", checkpoint, trigger)
    raise ValueError(f"no Parquet sink for output mode {mode!r}; store changes for 'update'")


def read_stored(spark: SparkSession, path: str, mode: str) -> DataFrame:
    """What a query of output mode ``mode`` has stored through :func:`start_to_parquet`."""
    return read_result(spark, path) if mode == "complete" else spark.read.parquet(path)


def run_stream(messages: DataFrame, out_root: str, checkpoint_root: str,
               analyses_to_run: tuple[str, ...] = ("zone_statistics",), trigger: dict | None = None,
               quarantine: bool = False, sink: str = "parquet") -> list[StreamingQuery]:
    """Decodes the topic and starts each named analysis as its own query.

    Each query has its own checkpoint and output folder below the two roots.
    With ``quarantine``, faulty records are also appended to ``undecodable_messages``.
    With ``sink="console"`` the analyses are printed after each micro-batch instead of stored.
    """
    events = decode_events(messages)
    queries = []
    for name in analyses_to_run:
        build, mode = ANALYSES[name]
        if sink == "console":
            queries.append(write_stream(build(events), name, "console", mode, f"{checkpoint_root}/{name}", trigger))
            continue
        queries.append(start_to_parquet(build(events), name, f"{out_root}/{name}", f"{checkpoint_root}/{name}",
                                        mode, trigger))
    if quarantine:
        queries.append(start_quarantine(messages, f"{out_root}/undecodable_messages",
                                        f"{checkpoint_root}/undecodable_messages", trigger))
    return queries


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Waits for finite (``availableNow``) queries; re-raises the first failure."""
    for q in queries:
        if timeout_s is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()


def start_quarantine(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends each faulty record (with its reason) as it arrives."""
    return start_to_parquet(undecodable_messages(messages), "undecodable_messages", path, checkpoint, "append", trigger)


def archive_columns(messages: DataFrame) -> DataFrame:
    """Decoded record plus its record timestamp and UTC event date."""
    decoded = decode_events(messages.withColumnRenamed("timestamp", "record_timestamp"),
                            keep=("partition", "offset", "record_timestamp"))
    return decoded.withColumn("event_date", F.to_date("pickup_datetime"))


def start_archive(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stores every decoded record once, in folders by event date, committed per micro-batch."""
    return start_to_parquet(archive_columns(messages), "trip_archive", path, checkpoint, "append", trigger,
                            partition_by=("event_date",))


def start_zone_stats_upsert(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                            watermark: str | None = None) -> StreamingQuery:
    """Keeps a lasting per-minute zone statistics table up to date with the windows that each micro-batch changes."""
    stats = analyses.windowed_zone_stats(decode_events(messages), watermark=watermark)
    return write_stream_batches(stats, "zone_stats_upsert", store_changes(table, analyses.flatten_window), "update",
                                f"{checkpoint}/state", trigger)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Per distinct value: the earliest copy by (record timestamp, partition, offset).

    A streaming aggregation keyed by the value bytes, so copies are recognised
    across micro-batches and restarts (the seen values live in the checkpointed
    state store).  Copies can arrive hours apart and in any partition, so the
    earliest copy is a minimum over all copies, not the first one processed.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (messages.where(F.col("value").isNotNull()).groupBy("value").agg(first)
            .select("value", F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset")))


def start_distinct_events(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintains a table with one row per distinct message value (its first delivery)."""
    def decoded(batch: DataFrame) -> DataFrame:
        return decode_events(batch, keep=("value", "partition", "offset"))

    return write_stream_batches(first_deliveries(messages), "distinct_events", store_changes(table, decoded), "update",
                                f"{checkpoint}/state", trigger)


def distinct_zone_stats(messages: DataFrame) -> DataFrame:
    """Per-minute zone statistics with redelivered copies removed.

    Copies carry identical bytes and so identical fields: which copy is kept does
    not change any measure, so a streaming ``dropDuplicates`` on the value feeds
    the window aggregation directly.
    """
    unique = messages.where(F.col("value").isNotNull()).dropDuplicates(["value"])
    return analyses.flatten_window(analyses.windowed_zone_stats(decode_events(unique)))
