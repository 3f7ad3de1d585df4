"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import scratch_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Returns ``node`` and ``root``, the least node of its component, for every node but the roots.

    Alternates two steps until nothing changes: each node links its larger neighbours
    to its least neighbour, then its smaller ones.  The number of rounds grows with
    the logarithm of the component size.  Each round is stored in the shared folder,
    so lost executors cost one round at most.
    """
    spark, path, step, last = edges.sparkSession, scratch_dir(edges.sparkSession, "components"), 0, None

    def stored(pairs: DataFrame) -> DataFrame:
        pairs.where("node > root").distinct().write.parquet(f"{path}/{step}")
        return spark.read.schema("node bigint, root bigint").parquet(f"{path}/{step}")

    pairs = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")))
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == last or not state[0]:
            return pairs
        last, step = state, step + 1
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").selectExpr("root AS node", "least AS root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        pairs = stored(larger.join(least, "node").selectExpr("root AS node", "least AS root")
                       .union(least.select("node", "least")))
