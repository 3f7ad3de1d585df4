"""Writers: Parquet and CSV tables, streaming sinks, the message topic."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import TRIP_TOPIC

# CSV options that keep text exactly as written (Spark trims blanks on write by default).  NULL has a
# marker of its own, so that it differs from an empty text, which is written as two quotes.
_CSV_TEXT_OPTIONS = {"header": "true", "nullValue": r"\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "escape": '"', "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Stores a table as Parquet, by default replacing what an earlier run left there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replaces only the partitions present in ``df``; other partitions stay.

    Spark writes the new partitions into a staging folder and swaps them in at
    job commit, so readers do not see a partition while it is half written.
    Rows are dealt by partition first, large partitions to several tasks, so
    that each gets a few files however many tasks made the rows.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def write_report_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Stores a report as header CSV, text kept exactly (no blank trimming)."""
    df.write.mode(mode).options(**_CSV_TEXT_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads a report stored by :func:`write_report_csv` with its declared schema."""
    return spark.read.schema(schema).options(**_CSV_TEXT_OPTIONS).option("multiLine", "true").csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system API (any storage)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return sorted(s.getPath().getName() for s in p.getFileSystem(conf).listStatus(p))


def write_stream(df: DataFrame, name: str, fmt: str = "console", mode: str = "complete",
                 checkpoint: str | None = None, trigger: dict | None = None, path: str | None = None,
                 partition_by: tuple[str, ...] = (), options: dict | None = None) -> StreamingQuery:
    """Starts a named streaming query; the caller decides how long to wait on it.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger``, e.g.
    ``{"availableNow": True}`` or ``{"processingTime": "10 seconds"}``.
    """
    writer = df.writeStream.queryName(name).outputMode(mode).format(fmt)
    if fmt == "console":
        writer = writer.option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path) if path else writer.start()


def write_stream_batches(df: DataFrame, name: str, handler: Callable[[DataFrame, int], None], mode: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts a query whose micro-batches go to ``handler(batch, batch_id)``."""
    writer = (df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def store_result(path: str) -> Callable[[DataFrame, int], None]:
    """Handler for ``complete`` output: each micro-batch replaces the result before the last.

    Results go to two folders in turn, so :func:`read_result` finds the last whole one while
    the next is written, and storage stays bounded.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("_written", F.lit(time.time_ns()))
        stamped.write.mode("overwrite").parquet(f"{path}/{'odd' if batch_id % 2 else 'even'}")
    return handle


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest whole result stored by :func:`store_result`."""
    whole = [f"{path}/{turn}" for turn in ("even", "odd") if path_exists(spark, f"{path}/{turn}/_SUCCESS")]
    rows = spark.read.parquet(*whole)
    newest = rows.agg(F.max("_written")).first()[0]
    return rows.where(F.col("_written") == F.lit(newest)).drop("_written")


def read_kafka(spark: SparkSession, servers: str = "localhost:9092", topic: str = TRIP_TOPIC,
               streaming: bool = True, **options) -> DataFrame:
    """Subscribes to one topic of a Kafka cluster (needs the spark-sql-kafka package).

    A bounded batch read takes ``startingOffsets``/``endingOffsets`` options,
    e.g. ``"earliest"``/``"latest"`` or a JSON object of offsets per partition.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def write_kafka(df: DataFrame, servers: str = "localhost:9092", topic: str = TRIP_TOPIC,
                checkpoint: str | None = None) -> StreamingQuery | None:
    """Publishes the ``value`` column as unkeyed messages; returns the query for streams."""
    out = df.select(F.col("value").cast("binary").alias("value"))
    if df.isStreaming:
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic))
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None

