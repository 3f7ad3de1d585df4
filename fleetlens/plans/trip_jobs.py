"""Jobs over the raw trips table: the batch job, date-partitioned storage, models and graphs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import cleaning, graph, learning
from fleetlens.plans.batch_job import run_batch
from fleetlens.plans.deliveries import CLEAN_SCHEMA
from fleetlens.plans.sql_parts import CLEAN_CTE, VALID_SQL
from fleetlens.session import scratch_dir
from fleetlens.sources.sinks import write_partitions
from fleetlens.sources.tables import read_trip_records

BATCH_TRIP_JOB_SQL = f"""
SELECT (SELECT count(*) FROM trip_records) AS original_records,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records WHERE {VALID_SQL})) AS clean_records,
       (SELECT count(*) FROM trip_records)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records WHERE {VALID_SQL})) AS removed_records
"""


def batch_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job on the raw trips table; returns its cleaning summary."""
    return run_batch(read_trip_records(spark, data_dir), f"{scratch_dir(spark, 'batch_trip_job')}/output")


CLEAN_TRIPS_BY_DAY_SQL = f"WITH {CLEAN_CTE} SELECT *, CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date FROM clean"


def store_clean_by_day(clean: DataFrame, path: str) -> None:
    """Stores clean trips in folders by UTC pickup date, replacing only the dates present."""
    write_partitions(clean.withColumn("pickup_date", F.to_date("pickup_datetime")), path, "pickup_date")


def clean_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trips stored split by pickup date; returns the stored table read back."""
    path = f"{scratch_dir(spark, 'clean_trips_by_day')}/table"
    store_clean_by_day(cleaning.clean_trips(read_trip_records(spark, data_dir)), path)
    return spark.read.schema(f"{CLEAN_SCHEMA}, pickup_date date").parquet(path)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the fare model on the clean trips, stores it, reloads it and scores every clean trip."""
    root = scratch_dir(spark, "fare_model")
    clean_path = f"{root}/clean"
    cleaning.clean_trips(read_trip_records(spark, data_dir)).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    learning.train_fare_model(clean).write().overwrite().save(f"{root}/model")
    return learning.score_fares(PipelineModel.load(f"{root}/model"), clean)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones over the directed route graph of the clean trips."""
    return graph.pagerank(graph.route_graph(cleaning.clean_trips(read_trip_records(spark, data_dir))))


def demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones grouped by the shape of their hourly demand over the clean trips."""
    return learning.demand_clusters(cleaning.clean_trips(read_trip_records(spark, data_dir)))
