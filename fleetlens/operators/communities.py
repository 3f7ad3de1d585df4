"""Groups of zones that exchange more trips than their size explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.labels import normalized_label
from fleetlens.session import scratch_dir


def exchanged_trips(clean: DataFrame) -> DataFrame:
    """Trips between each two different zones whichever way they go, listed from both sides: zone, other, trips."""
    spelled = clean.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL").groupBy("pickup_zone", "dropoff_zone").agg(F.count("*").alias("trips"))
    routes = spelled.select(normalized_label("pickup_zone").alias("a"), normalized_label("dropoff_zone").alias("b"), "trips").where("a <> b")
    sides = F.array(F.struct(F.col("a").alias("zone"), F.col("b").alias("other"), "trips"), F.struct(F.col("b").alias("zone"), F.col("a").alias("other"), "trips"))
    return routes.select(F.inline(sides)).groupBy("zone", "other").agg(F.sum("trips").alias("trips"))


def _met(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A join that leaves both sides on the executors: broadcasts in every round would add up on the driver."""
    return left.join(right.hint("merge"), on, how)


def zone_communities(exchanged: DataFrame, min_gain: float = 1e-9) -> DataFrame:
    """Communities such that moving no zone and merging no two of them raises modularity any more: zone, community.

    Every zone starts alone.  In each round all moves of one zone (also to a community of its own) and all mergers
    are rated, and each community takes part in at most one: the best for both sides, ties by name.
    Such changes don't affect each other, so modularity only rises, and the same trips always give the same
    communities.  A community is named after its first zone.
    """
    spark, path = exchanged.sparkSession, scratch_dir(exchanged.sparkSession, "communities")
    exchanged.write.parquet(f"{path}/trips")
    exchanged = spark.read.parquet(f"{path}/trips")
    ends = exchanged.agg(F.sum("trips")).first()[0] or 0
    sizes = exchanged.groupBy("zone").agg(F.sum("trips").alias("size"))
    sizes.select("*", F.col("zone").alias("community"), F.col("size").alias("total")).write.parquet(f"{path}/0")
    m, turn = ends / 2, 0
    while True:
        zones = spark.read.parquet(f"{path}/{turn}")
        links = _met(exchanged, zones.withColumnRenamed("total", "own"), "zone")
        links = _met(links, zones.select(F.col("zone").alias("other"), F.col("community").alias("target"), F.col("total").alias("there")), "other")
        links.groupBy("zone", "size", "community", "own", "target", "there").agg(F.sum("trips").alias("trips")).write.parquet(f"{path}/links-{turn}")
        links, none = spark.read.parquet(f"{path}/links-{turn}"), F.lit(0).cast("bigint")
        alone = zones.select("zone", "size", "community", F.col("total").alias("own"), F.concat(F.col("zone"), F.lit(f"\n{turn}")).alias("target"),
                             none.alias("there"), none.alias("trips"))
        inside = F.coalesce(F.sum(F.when(F.col("community") == F.col("target"), F.col("trips"))).over(Window.partitionBy("zone")), none)
        moves = links.unionByName(alone).withColumn("inside", inside).where("community <> target")
        moves = moves.select("zone", "community", "target", ((F.col("trips") - F.col("inside")) / m - F.col("size") * (
            F.col("there") - F.col("own") + F.col("size")) / (2 * m * m)).alias("gain"))
        mergers = (links.where("community < target").groupBy("community", "own", "target", "there").agg(F.sum("trips").alias("trips"))
                   .select(F.lit(None).cast("string").alias("zone"), "community", "target",
                           (F.col("trips") / m - F.col("own") * F.col("there") / (2 * m * m)).alias("gain")))
        moves.unionByName(mergers).where(F.col("gain") > min_gain).write.parquet(f"{path}/changes-{turn}")
        changes = spark.read.parquet(f"{path}/changes-{turn}")
        if changes.isEmpty():
            return _met(zones, zones.groupBy("community").agg(F.min("zone").alias("first")), "community").select("zone", F.col("first").alias("community"))
        change = F.struct("gain", "community", "target", "zone")
        best = (changes.select(F.explode(F.array("community", "target")).alias("side"), change.alias("change"))
                .groupBy("side").agg(F.max("change").alias("change")).groupBy("change").agg(F.count("*").alias("sides")).where("sides = 2").select("change.*"))
        moved = best.where("zone IS NOT NULL").select("zone", F.col("target").alias("moved"))
        merged = best.where("zone IS NULL").select("community", F.col("target").alias("merged"))
        (_met(_met(zones, moved, "zone", "left"), merged, "community", "left")
         .select("zone", "size", F.coalesce("moved", "merged", "community").alias("community"))
         .withColumn("total", F.sum("size").over(Window.partitionBy("community"))).write.parquet(f"{path}/{turn + 1}"))
        turn += 1
