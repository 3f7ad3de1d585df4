"""Readers of the trip tables with declared schemas (no inference pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import EXPORT_LINE_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA, TRIP_TOPIC
from fleetlens.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips table, 12 declared columns."""
    ensure_utc(spark)
    return spark.read.schema(TRIP_SCHEMA).parquet(table_path(data_dir, "trip_records"))


def read_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the trip event topic as a bounded table (Kafka source layout)."""
    ensure_utc(spark)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "trip_messages"))


def read_trip_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of exported trip CSV files: file_name, line_number, line."""
    ensure_utc(spark)
    return spark.read.schema(EXPORT_LINE_SCHEMA).parquet(table_path(data_dir, "trip_export_lines"))


def stream_trip_messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                         file_name: str | None = None, topic: str | None = TRIP_TOPIC) -> DataFrame:
    """The trip event topic as a stream from stored topic records.

    By default these are the table ``trip_messages``, which may be one file or a folder of files.
    With ``file_name``, a pattern, all files of such names in ``data_dir`` are watched instead.
    Each new file becomes part of a micro-batch.  Like a subscription,
    only records of ``topic`` are read (None reads every topic).
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_name:
        records = reader.option("pathGlobFilter", file_name).parquet(data_dir)
    else:  # a file stream takes a single file only by a pattern, here one that the braces make
        records = reader.parquet(f"{data_dir.rstrip('/')}/{{trip_messages.parquet}}")
    return records.where(F.col("topic") == topic) if topic else records


def read_trips_csv(spark: SparkSession, path: str, infer: bool = False,
                   corrupt_column: str | None = None) -> DataFrame:
    """Reads header CSV trip files.

    By default the 12 columns are declared, which saves the extra pass that type
    inference costs and keeps types stable; ``infer=True`` infers them from the
    values instead.  With ``corrupt_column``, lines that do not fit the declared
    schema keep their text in that column instead of failing the read.
    """
    ensure_utc(spark)
    reader = spark.read.option("header", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    schema = TRIP_SCHEMA
    if corrupt_column:
        schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField(corrupt_column, T.StringType(), True)])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)
