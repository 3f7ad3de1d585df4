"""Order statistics per zone: exact and approximate fare quantiles, robust outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import scratch_dir


def fare_quantiles_exact(clean: DataFrame, by: str = "pickup_zone") -> DataFrame:
    """Exact median and 90th percentile of fares per group, linear interpolation.

    Spark's exact percentile keeps a value -> count map per group that is merged
    map-side, so its memory is the number of distinct fares of a group (bounded
    by the cent grid of valid fares), not the number of trips.
    """
    return clean.groupBy(by).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile("fare_amount", 0.5).alias("median_fare"),
        F.percentile("fare_amount", 0.9).alias("p90_fare"),
    )


def fare_quantiles_approx(clean: DataFrame, by: str = "pickup_zone", accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5/0.9/0.99 fare quantiles per group (rank error 1 / accuracy).

    Each returned value is a fare of the group.  The sketch per group has a fixed
    size, so a hot zone does not grow the state.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy(by).agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select(by, "trips", F.col("q")[0].alias("approx_median_fare"), F.col("q")[1].alias("approx_p90_fare"),
                    F.col("q")[2].alias("approx_p99_fare")))


def zone_fare_outliers(clean: DataFrame, k: float = 5.0, by: str = "pickup_zone") -> DataFrame:
    """Trips whose fare lies more than ``k`` median absolute deviations from the zone median.

    Trips are never shuffled by zone, as one zone may hold very many of them.  The medians, and
    then the medians of the deviations, are stored, a row per zone.  Spark knows the size of
    such a table and sends it to the trips while it is small.
    """
    path = scratch_dir(clean.sparkSession, "fare-outliers")
    clean.select("trip_id", "pickup_datetime", by, "fare_amount").write.parquet(f"{path}/trips")  # read three times
    rows = clean.sparkSession.read.parquet(f"{path}/trips")

    def with_stored(trips: DataFrame, per_zone: DataFrame, name: str) -> DataFrame:
        per_zone.withColumnRenamed(by, "_zone").write.parquet(f"{path}/{name}")
        stored = clean.sparkSession.read.parquet(f"{path}/{name}")
        return trips.join(stored, trips[by].eqNullSafe(stored["_zone"])).drop("_zone")

    with_median = with_stored(rows, rows.groupBy(by).agg(F.percentile("fare_amount", 0.5).alias("zone_median_fare")), "medians")
    away = F.col("fare_amount") - F.col("zone_median_fare")
    mads = with_median.groupBy(by).agg(F.percentile(F.abs(away), 0.5).alias("zone_mad"))
    scored = with_stored(with_median, mads, "deviations").where("zone_mad > 0").withColumn("robust_score", away / F.col("zone_mad"))
    return scored.where(F.abs("robust_score") > k).select(
        "trip_id", "pickup_datetime", by, "fare_amount", "zone_median_fare", "zone_mad", "robust_score")
