"""A lasting clean trips table, loaded from exported files as they are delivered.

All waiting files are parsed as one set.  Only rows that the table lacks are appended; then
the files are recorded.  A load that breaks off in between is simply done again and adds
what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import cleaning
from fleetlens.operators.csv_lines import accepted_trips, parse_export_lines
from fleetlens.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from fleetlens.sources.sinks import path_exists, write_parquet

_DERIVED = ("trip_duration_minutes", "fare_per_mile", "tip_percentage")
CLEAN_SCHEMA = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields] + [f"{c} double" for c in _DERIVED])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """Names of the files that the table holds."""
    return _read(spark, f"{table}/deliveries", "file_name string")


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's 15 clean columns; no rows before the first load."""
    return _read(spark, f"{table}/rows", f"{CLEAN_SCHEMA}, pickup_date date").drop("pickup_date")


def load_deliveries(spark: SparkSession, lines: DataFrame, table: str) -> int:
    """Appends the new trips of all files among ``lines`` that were not loaded before; returns how many files there were.

    The rows are stored by pickup date, and only the dates that the files touch are compared.
    """
    waiting = lines.select("file_name").distinct().join(loaded_files(spark, table), "file_name", "left_anti")
    n = waiting.count()
    if n:
        parsed = parse_export_lines(lines.join(waiting, "file_name", "left_semi"))
        found = accepted_trips(parsed).select(*TRIP_COLUMNS, F.to_date("pickup_datetime").alias("pickup_date"))
        stored = _read(spark, f"{table}/rows", f"{CLEAN_SCHEMA}, pickup_date date").select(found.columns)
        dates = found.select(F.col("pickup_date").alias("touched")).distinct()
        stored = stored.join(dates, F.col("pickup_date").eqNullSafe(F.col("touched")), "left_semi")
        new = cleaning.clean_trips(cleaning.filter_valid(found).subtract(stored).drop("pickup_date"))
        write_parquet(new.withColumn("pickup_date", F.to_date("pickup_datetime")), f"{table}/rows", "append", ("pickup_date",))
        write_parquet(waiting, f"{table}/deliveries", "append")
    return n
