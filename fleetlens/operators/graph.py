"""PageRank of zones over the directed route graph of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import shared_root


def route_graph(clean: DataFrame) -> DataFrame:
    """Weighted directed edges (src, dst, weight): trips between two different, known zones."""
    return (clean.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
                        & (F.col("pickup_zone") != F.col("dropoff_zone")))
            .groupBy(F.col("pickup_zone").alias("src"), F.col("dropoff_zone").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """Weighted PageRank by power iteration; one row per node (zone, rank), ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over a of rank(a) * w(a, v) / out(a)
    + sum over dangling a of rank(a) / N).  Iterates until the summed absolute
    change is below ``tol``.  Each iteration is one join and one aggregation on
    the edge table; the new ranks are checkpointed to the shared folder, which
    cuts the lineage, and one scalar pair (change, dangling mass) returns to the
    driver to decide on the next step.
    """
    spark = edges.sparkSession
    shared_root(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = (edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
             .checkpoint())
    nodes = edges.select(F.col("src").alias("zone")).union(edges.select(F.col("dst").alias("zone"))).distinct()
    nodes = (nodes.join(out_weight.select(F.col("src").alias("zone"), F.lit(False).alias("has_out")), "zone", "left")
             .select("zone", F.col("has_out").isNull().alias("is_dangling")).checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("zone", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling_mass = ranks.agg(F.sum(F.when(F.col("is_dangling"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (ranks.join(links, ranks["zone"] == links["src"])
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(contrib, ranks["zone"] == contrib["dst"], "left")
               .select("zone", "is_dangling",
                       (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("previous"))
               .checkpoint())
        change, dangling_mass = new.agg(F.sum(F.abs(F.col("rank") - F.col("previous"))),
                                        F.sum(F.when(F.col("is_dangling"), F.col("rank")))).first()
        dangling_mass = dangling_mass or 0.0
        ranks = new.select("zone", "is_dangling", "rank")
        if change < tol:
            return ranks.select("zone", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_iter} steps; the limit is {tol}")
