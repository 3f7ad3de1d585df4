"""The end-to-end batch job: profile, clean, enrich, report, store."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import cleaning, profiling, reports
from fleetlens.schemas import CLEAN_COLUMNS, TRIP_COLUMNS
from fleetlens.sources.sinks import write_parquet, write_report_csv

# Names of the stored outputs below the job's output folder.
CLEAN_DATA = "clean_data"
ZONE_ANALYSIS = "zone_analysis"
PAYMENT_ANALYSIS = "payment_analysis"
POPULAR_ROUTES = "popular_routes"
PROFILE = "profile"
PASSENGER_ANALYSIS = "passenger_analysis"
OVERALL_STATS = "overall_stats"
FARE_DISTRIBUTION = "fare_distribution"


def run_concurrently(steps: list[Callable[[], None]], workers: int = 4) -> None:
    """Runs independent Spark jobs from several threads so their small stages overlap.

    Spark's scheduler accepts jobs from many threads at once; a small job alone
    leaves most executors idle.  The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def profile(raw: DataFrame, profile_dir: str) -> dict[str, DataFrame]:
    """Shape, schema, column statistics, missing values and anomaly counts of the raw table.

    All counts come from one aggregation over one scan; its single row is stored
    and the profile tables are derived from it and stored beside it, with a preview
    of the first rows.
    """
    spark = raw.sparkSession
    aggs = (profiling.describe_aggregates(raw.schema) + profiling.null_aggregates(raw.schema)
            + profiling.audit_aggregates())
    write_parquet(raw.agg(*aggs), f"{profile_dir}/summary_row")
    wide = spark.read.parquet(f"{profile_dir}/summary_row")
    tables = {
        "table_shape": wide.select(F.col("__rows").alias("row_count"),
                                   F.lit(len(raw.columns)).cast("int").alias("column_count")),
        "schema_report": profiling.schema_report(raw),
        "describe_columns": profiling.describe_from(wide, raw.schema),
        "null_profile": profiling.nulls_from(wide, raw.schema),
        "anomaly_audit": wide.select(*profiling.AUDIT_RULES),
        "preview": profiling.preview(raw),
    }
    run_concurrently([lambda n=name, df=df: write_parquet(df, f"{profile_dir}/{n}") for name, df in tables.items()])
    return {name: spark.read.parquet(f"{profile_dir}/{name}") for name in tables}


def run_batch(trips: DataFrame, output_dir: str, max_fare: float = 500.0, route_limit: int = 100) -> DataFrame:
    """Runs the whole batch job on a raw 12-column trips table; returns the cleaning summary.

    Outputs below ``output_dir``, each replacing an earlier run's:
    ``profile/`` (Parquet), ``clean_data`` (15-column Parquet), ``zone_analysis``,
    ``payment_analysis``, ``popular_routes``, ``passenger_analysis``, ``overall_stats``
    and ``fare_distribution`` (header CSV).  The raw table is
    read twice, by the profile and the cleaning, which run side by side; the
    reports read the stored clean table, so the repeat-removal shuffle runs once.
    """
    spark = trips.sparkSession
    raw = trips.select(*TRIP_COLUMNS)
    profiles: dict[str, DataFrame] = {}
    run_concurrently([
        lambda: profiles.update(profile(raw, f"{output_dir}/{PROFILE}")),
        lambda: write_parquet(cleaning.clean_trips(raw, max_fare), f"{output_dir}/{CLEAN_DATA}"),
    ])
    clean = spark.read.parquet(f"{output_dir}/{CLEAN_DATA}").select(*CLEAN_COLUMNS)
    run_concurrently([
        lambda: write_report_csv(reports.zone_summary(clean), f"{output_dir}/{ZONE_ANALYSIS}"),
        lambda: write_report_csv(reports.payment_summary(clean), f"{output_dir}/{PAYMENT_ANALYSIS}"),
        lambda: write_report_csv(reports.top_routes(clean, route_limit), f"{output_dir}/{POPULAR_ROUTES}"),
        lambda: write_report_csv(reports.passenger_summary(clean), f"{output_dir}/{PASSENGER_ANALYSIS}"),
        lambda: write_report_csv(reports.overall_stats(clean), f"{output_dir}/{OVERALL_STATS}"),
        lambda: write_report_csv(reports.fare_distribution(clean), f"{output_dir}/{FARE_DISTRIBUTION}"),
    ])
    original = profiles["table_shape"].select(F.col("row_count").alias("original_records"),
                                              F.lit(0).cast("long").alias("clean_records"))
    kept = clean.agg(F.lit(0).cast("long").alias("original_records"),
                     F.count(F.lit(1)).alias("clean_records"))
    return (original.unionByName(kept)
            .agg(F.sum("original_records").cast("long").alias("original_records"),
                 F.sum("clean_records").cast("long").alias("clean_records"))
            .withColumn("removed_records", F.col("original_records") - F.col("clean_records")))
