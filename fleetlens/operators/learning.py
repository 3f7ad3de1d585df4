"""Fare model and zone demand clusters with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import normalized_label

FARE_FEATURES = ["trip_distance", "trip_duration_minutes", "pickup_zone", "pickup_hour"]


def fare_features(clean: DataFrame) -> DataFrame:
    """Adds the UTC pickup hour used by the fare model."""
    return clean.withColumn("pickup_hour", F.hour("pickup_datetime"))


def _has_features():
    return (F.col("trip_distance").isNotNull() & ~F.isnan("trip_distance")
            & F.col("trip_duration_minutes").isNotNull() & ~F.isnan("trip_duration_minutes")
            & F.col("pickup_zone").isNotNull() & F.col("pickup_hour").isNotNull())


def _complete(df: DataFrame) -> DataFrame:
    return df.where(_has_features())


def train_fare_model(clean: DataFrame, max_distance: float = 100.0, max_minutes: float = 300.0,
                     seed: int = 42) -> PipelineModel:
    """Learns fare from distance, duration, pickup zone and hour (linear meter model).

    A taxi meter charges per mile and per minute, with surcharges by place and
    time, so the model is linear in distance and duration with one-hot zone and
    hour terms.  It is fitted on plausible trips only (distance up to
    ``max_distance`` miles, duration in (0, ``max_minutes``]) so odd records do
    not bend it.  Zones and hours are hashed to 1,024 features, so the model's size
    doesn't depend on how many spellings occur, and one pass solves it by normal equations.
    """
    train = _complete(fare_features(clean)).where(
        (F.col("trip_distance") <= max_distance) & (F.col("trip_duration_minutes") > 0)
        & (F.col("trip_duration_minutes") <= max_minutes))
    place_and_time = FeatureHasher(inputCols=["pickup_zone", "pickup_hour"], outputCol="place_and_time",
                                   categoricalCols=["pickup_hour"], numFeatures=1024)
    assemble = VectorAssembler(inputCols=["trip_distance", "trip_duration_minutes", "place_and_time"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="fare_amount", predictionCol="prediction",
                                  solver="normal", regParam=1e-6)
    return Pipeline(stages=[place_and_time, assemble, regression]).fit(train)


def score_fares(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Scores every clean trip; predicted_fare is NULL when a feature is NULL or NaN."""
    feats = fare_features(clean)
    complete = _complete(feats)
    scored = model.transform(complete).select(
        "trip_id", "pickup_datetime", "pickup_zone", "trip_distance", "trip_duration_minutes", "fare_amount",
        F.col("prediction").alias("predicted_fare"))
    incomplete = feats.where(~F.coalesce(_has_features(), F.lit(False)))
    missing = incomplete.select("trip_id", "pickup_datetime", "pickup_zone", "trip_distance", "trip_duration_minutes",
                                "fare_amount", F.lit(None).cast("double").alias("predicted_fare"))
    return scored.unionByName(missing)


def hourly_demand_profiles(clean: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its trips in each UTC hour of day (24 columns)."""
    hours = list(range(24))
    counts = (clean.where(F.col("pickup_datetime").isNotNull())
              .withColumn("__hour", F.hour("pickup_datetime"))
              .groupBy("pickup_zone").pivot("__hour", hours).count())
    counts = counts.fillna(0, subset=[str(h) for h in hours])
    total = sum(F.col(str(h)) for h in hours)
    return counts.select("pickup_zone", total.alias("trips"),
                         *[(F.col(str(h)) / total).alias(f"h{h:02d}") for h in hours])


def demand_clusters(clean: DataFrame, k: int = 4, seed: int = 42, prior_trips: float = 200.0) -> DataFrame:
    """Groups pickup zones by the shape of their hourly demand (weighted k-means on hour shares).

    One row per normalized zone name: pickup_zone, cluster, trips, peak_hour.  Each zone
    counts by its trips.  Its profile is mixed with that of all trips as if it had
    ``prior_trips`` more of those, so that a zone of a few trips, whose hours are chance,
    joins the zones of ordinary demand instead of a cluster of its own.
    """
    hours = [f"h{h:02d}" for h in range(24)]
    spelled = hourly_demand_profiles(clean).where("trips > 0")
    counts = spelled.groupBy(normalized_label("pickup_zone").alias("pickup_zone")).agg(
        *(F.sum(F.col(h) * F.col("trips")).alias(h) for h in hours), F.sum("trips").alias("trips"))
    overall = counts.agg(F.sum("trips").alias("all"), *(F.sum(h).alias(h) for h in hours)).first()
    if not overall["all"]:
        return counts.selectExpr("pickup_zone", "0 AS cluster", "trips", "0 AS peak_hour")
    shares = [((F.col(h) + prior_trips * overall[h] / overall["all"]) / (F.col("trips") + prior_trips)).alias(f"s{h}") for h in hours]
    vec = VectorAssembler(inputCols=[f"s{h}" for h in hours], outputCol="features").transform(counts.select("*", *shares))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="trips").fit(vec)
    by_hour = F.array(*hours)
    return model.transform(vec).select("pickup_zone", F.col("cluster").cast("int").alias("cluster"), "trips",
                                       (F.array_position(by_hour, F.array_max(by_hour)) - 1).cast("int").alias("peak_hour"))
