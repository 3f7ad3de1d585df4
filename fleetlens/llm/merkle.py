"""Merkle manifest of a table: one root digest, and for every row the proof that it is part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ordered import numbered
from fleetlens.session import scratch_dir

FANOUT = 3


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda joined, d: F.concat(joined, d))


def _hash_up(nodes: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Joins runs of nodes level by level until each tree has one left: all runs, and the number of levels.

    Expects tree, position, size (the tree's leaves) and digest.  A run is kept with the level of
    its members and its own position, which is that of the node made of it.
    """
    largest, levels = nodes.agg(F.max("size")).first()[0] or 0, 0
    while levels == 0 or FANOUT ** levels < largest:
        (nodes.where(F.col("size") > FANOUT ** levels)
         .groupBy("tree", "size", F.floor(F.col("position") / FANOUT).alias("position"))
         .agg(F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"].alias("run"))
         .withColumn("digest", F.unhex(F.sha2(_hex(_joined(F.col("run"))), 256))).write.parquet(f"{path}/level={levels}"))
        nodes = nodes.sparkSession.read.parquet(f"{path}/level={levels}")
        levels += 1
    return nodes.sparkSession.read.parquet(path), levels


def _proofs(runs: DataFrame, levels: int, path: str) -> DataFrame:
    """The siblings of every leaf up to its tree's root, found by pointer jumping.

    At first each node knows the siblings beside it, one step of its way up.  Joining
    nodes with those where their steps end doubles the steps known, so a tree of any height
    takes a few joins.  Only nodes at which a way can end are kept.  A node ends the ways of
    at most ``FANOUT ** stride`` others; where that is many, such nodes are few and Spark broadcasts them.
    """
    digests = F.col("run")

    def beside(digest: Column, n: Column) -> Column:
        siblings = F.struct(_joined(F.slice(digests, 1, n)).alias("before"),
                            _joined(F.slice(digests, n + 2, FANOUT)).alias("after"))
        return F.struct((F.col("position") * FANOUT + n).alias("position"), F.array(siblings).alias("steps"))

    known = runs.select("tree", "level", F.explode(F.transform(digests, beside)).alias("node")).select("tree", "level", "node.*")
    stride = 1
    while stride < levels:
        ends = known.where(F.col("level") % (2 * stride) == stride).select(
            "tree", (F.col("level") - stride).alias("level"), F.col("position").alias("end"), F.col("steps").alias("further"))
        starts = known.where(F.col("level") % (2 * stride) == 0).withColumn("end", F.floor(F.col("position") / FANOUT ** stride))
        (starts.join(ends, ["tree", "level", "end"], "left")
         .select("tree", "level", "position", F.concat("steps", F.coalesce("further", F.array())).alias("steps"))
         .write.parquet(f"{path}/{stride}"))
        known = runs.sparkSession.read.parquet(f"{path}/{stride}")
        stride *= 2
    return known.where("level = 0").select("tree", "position", "steps")


def merkle_proofs(rows: DataFrame, leaf: str = "leaf", tree: str = "source", order: str = "doc_id") -> DataFrame:
    """Adds subroot, root and proof to rows that hold their digest (see ``row_digest``) as hex text in ``leaf``.

    The rows of each ``tree``, ascending by ``order``, are the leaves of a tree in which every
    three neighbours (at the end fewer, even one) are hashed into their parent, until one
    digest is left: ``subroot``.  A lone leaf is its own subroot.  The subroots in the order of
    their trees' names make one more tree, which ends in ``root``.  ``proof`` lists the digests beside a
    leaf's way to the root, each step as those before and those after it; ``fold`` applies it.

    All rows whose ``tree`` is null are one tree, the first.  Rows with a null ``order`` come first in
    theirs; rows that share one are ordered by digest, and repeated rows are leaves of their own.
    Columns of the three names are replaced, all others come back.  An empty table gives no row.
    """
    path = scratch_dir(rows.sparkSession, "merkle")
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")]
    named = rows.select(F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
                        F.col(order).alias("order"), F.unhex(leaf).alias("digest"), F.struct(*kept).alias("row"))

    def grown(leaves: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        runs, levels = _hash_up(leaves.select("tree", "position", "size", "digest"), f"{path}/{name}/runs")
        tops = runs.where((F.col("position") == 0) & (F.col("size") <= F.pow(F.lit(FANOUT), F.col("level") + 1)))
        lone = leaves.where("size = 1")
        return (lone.select("tree", "digest").unionByName(tops.select("tree", "digest")),
                _proofs(runs, levels, f"{path}/{name}/proofs"))

    leaves = numbered(named, ["tree"], ["order", "digest"], f"{path}/leaves")
    subroots, proofs = grown(leaves, "trees")
    names = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["tree"], ["name"], f"{path}/subroots")
    root, above = grown(names, "top")
    (names.join(above, ["tree", "position"], "left").join(root.select("tree", F.col("digest").alias("root")), "tree")
     .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("above"))
     .write.parquet(f"{path}/tops"))
    found = (leaves.drop("digest").join(proofs, ["tree", "position"], "left")
             .join(rows.sparkSession.read.parquet(f"{path}/tops"), "tree"))
    return found.select("row.*", _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"),
                        F.concat(F.coalesce("steps", F.array()), F.coalesce("above", F.array())).alias("proof"))


def fold(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf's digest leads to along a proof; another root than the table's means another row."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda d, step: F.sha2(F.concat(_hex(step["before"]), d, _hex(step["after"])), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all digests of a proof as hex text, from the leaf upwards and from left to right."""
    steps = F.col(proof) if isinstance(proof, str) else proof
    return F.sha2(F.array_join(F.transform(steps, lambda step: _hex(F.concat(step["before"], step["after"]))), ""), 256)
