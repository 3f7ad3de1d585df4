"""Small daily summaries per pickup zone, from which any period is answered without the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.labels import normalized_label

# Sketch sizes: ranks within about 0.5%, distinct counts within about 1%.
_RANK_ITEMS, _LOG_IDS = 800, 14


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"), F.kll_merge_agg_double("fares").alias("fares"),
                                        F.theta_union_agg("vehicles", _LOG_IDS).alias("vehicles"))


def daily_summaries(clean: DataFrame, vehicle_trips: DataFrame) -> DataFrame:
    """Per UTC pickup date and unified pickup zone: trips, a quantile sketch of fares, and a set sketch of vehicles.

    Rows without pickup time or zone are left out.  Each sketch has a fixed greatest size and is built
    where the rows are read, once per spelling of a zone.
    """
    day = F.to_date("pickup_datetime").alias("pickup_date")
    known = "pickup_datetime IS NOT NULL AND pickup_zone IS NOT NULL"
    nothing = F.lit(None).cast("binary")
    fares = clean.where(known).groupBy(day, "pickup_zone").agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("fare_amount", _RANK_ITEMS).alias("fares"), nothing.alias("vehicles"))
    vehicles = vehicle_trips.where(known).groupBy(day, "pickup_zone").agg(
        F.lit(0).cast("bigint").alias("trips"), nothing.alias("fares"), F.theta_sketch_agg("vehicle_id", _LOG_IDS).alias("vehicles"))
    return _merged(fares.unionByName(vehicles).withColumn("pickup_zone", normalized_label("pickup_zone")), "pickup_date", "pickup_zone")


def weekly_figures(summaries: DataFrame) -> DataFrame:
    """Per week and zone, from the daily summaries alone: trips, fare quantiles, vehicles, and those seen the week before too."""
    weeks = _merged(summaries.withColumn("week_start", F.date_trunc("week", "pickup_date").cast("date")), "week_start", "pickup_zone")
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), "pickup_zone", F.col("vehicles").alias("earlier"))

    def fare(rank: float):
        return F.when(F.col("trips") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(rank)))

    def size(sketch):
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return weeks.join(before, ["week_start", "pickup_zone"], "left").select(
        "week_start", "pickup_zone", "trips", fare(0.5).alias("approx_median_fare"), fare(0.9).alias("approx_p90_fare"),
        size("vehicles").alias("approx_vehicles"), size(F.theta_intersection("vehicles", "earlier")).alias("approx_returning_vehicles"))
