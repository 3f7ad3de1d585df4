"""Validity rule, exact-repeat removal and the three derived trip metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.exact import half_up_ratio
from fleetlens.schemas import DOUBLE_TRIP_COLUMNS, TRIP_COLUMNS


def valid_trip(max_fare: float = 500.0) -> Column:
    """Passengers, distance, fare and total all > 0 and fare < ``max_fare``.

    A NULL in any of the four fails.  NaN compares greater than every number, so
    a NaN fare fails while a NaN distance or total passes.
    """
    return (
        (F.col("passenger_count") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") < max_fare)
        & (F.col("total_amount") > 0)
    )


def filter_valid(df: DataFrame, max_fare: float = 500.0) -> DataFrame:
    """Rows passing :func:`valid_trip`; a row's validity depends on no other row."""
    return df.where(valid_trip(max_fare))


def deduplicate(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """One copy of each set of rows equal in all (or ``subset``) columns.

    NULLs equal NULLs and NaNs equal NaNs.  Spark plans this as a partial
    aggregate before the shuffle, so even a copy group holding a large share of
    all rows is collapsed map-side.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any double column."""
    cols = subset or df.columns
    doubles = [c for c in cols if c in DOUBLE_TRIP_COLUMNS or dict(df.dtypes).get(c) in ("double", "float")]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    for c in doubles:
        cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def trip_duration_minutes() -> Column:
    """Whole epoch seconds of drop-off minus pickup, over 60; unrounded, may be negative."""
    return (F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")) / F.lit(60.0)


def with_trip_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_duration_minutes", trip_duration_minutes())


def with_fare_per_mile(df: DataFrame) -> DataFrame:
    """Fare over distance, exact, rounded half-up to cents (2.01 / 2 gives 1.01)."""
    return df.withColumn("fare_per_mile", half_up_ratio("fare_amount", "trip_distance", scale=1))


def with_tip_percentage(df: DataFrame) -> DataFrame:
    """Tip as a percentage of the fare (not of the total), exact, rounded half-up."""
    return df.withColumn("tip_percentage", half_up_ratio("tip_amount", "fare_amount", scale=100))


def enrich(df: DataFrame) -> DataFrame:
    """Adds trip_duration_minutes, fare_per_mile and tip_percentage in one projection."""
    return df.withColumns({
        "trip_duration_minutes": trip_duration_minutes(),
        "fare_per_mile": half_up_ratio("fare_amount", "trip_distance", scale=1),
        "tip_percentage": half_up_ratio("tip_amount", "fare_amount", scale=100),
    })


def clean_trips(trips: DataFrame, max_fare: float = 500.0) -> DataFrame:
    """Valid rows, exact repeats removed, plus the three derived columns (15 columns).

    The filter runs before the repeat removal so the only full-size shuffle
    carries valid rows only.
    """
    return enrich(deduplicate(filter_valid(trips.select(*TRIP_COLUMNS), max_fare)))


def cleaning_summary(trips: DataFrame, max_fare: float = 500.0) -> DataFrame:
    """original_records, clean_records, removed_records in one scan and one shuffle.

    Valid rows are grouped by all 12 columns; every invalid row gets the same
    NULL key, so map-side partial aggregation folds invalid rows into one row
    per task and only valid rows cross the shuffle.  The number of non-NULL
    groups is the number of distinct valid rows.
    """
    row = F.when(F.coalesce(valid_trip(max_fare), F.lit(False)), F.struct(*TRIP_COLUMNS))
    groups = trips.groupBy(row.alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        groups.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("original_records"),
            F.count("row").cast("long").alias("clean_records"),
        )
        .withColumn("removed_records", F.col("original_records") - F.col("clean_records"))
    )


def conflicting_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids carried by two or more distinct 12-column rows.

    distinct_rows counts the distinct rows of the id, total_rows all its rows.
    Both aggregations combine map-side, so a hot id costs no single task.
    """
    distinct_rows = (
        trips.where(F.col("trip_id").isNotNull())
        .groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        distinct_rows.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").cast("long").alias("total_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def not_nan_or_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond
