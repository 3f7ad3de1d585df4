"""Prefix trie of conversations: what they share from the start, turn by turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ordered import numbered, with_earlier
from fleetlens.session import scratch_dir

#: Turns of one block.  Two 64-bit halves, ``a`` and ``b``, name a turn, a block or a beginning.
BLOCK_TURNS = 8


def _xor(x: Column, y: Column) -> Column:
    return x.bitwiseXOR(y)


def _blocks(turns: DataFrame, path: str) -> DataFrame:
    """Per conversation and block: its turns, its digest, and the digest of all turns before it.

    A digest is the exclusive or of its turns' hashes, which include their places.  So the beginning
    of a conversation is named by its blocks' digests, and longer ones extend it.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), F.octet_length(text).cast("bigint").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"))
    placed = numbered(hashed, ["conv_id"], ["turn", "role", "a", "b"], f"{path}/turns").select(
        "conv_id", (F.col("position") + 1).alias("depth"), "bytes", F.xxhash64("position", "a").alias("a"), F.xxhash64("position", "b").alias("b"))
    blocks = (placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"))
              .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                   F.array_sort(F.collect_list(F.struct("depth", "a", "b", "bytes"))).alias("turns")))
    with_earlier(blocks, "conv_id", "block", ["a", "b"], F.bit_xor, _xor).write.parquet(f"{path}/blocks")
    return turns.sparkSession.read.parquet(f"{path}/blocks")


def _turn_nodes(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row for each turn of each block, named by all turns up to it."""
    def node(turn: Column, n: Column) -> Column:
        def up_to(half: str, count: Column) -> Column:
            return F.aggregate(F.slice("turns", 1, count), F.col(f"earlier_{half}"), lambda k, t: _xor(k, t[half]))
        return F.struct(turn["depth"].alias("depth"), up_to("a", n + 1).alias("a"), up_to("b", n + 1).alias("b"),
                        up_to("a", n).alias("parent_a"), up_to("b", n).alias("parent_b"), turn["bytes"].alias("bytes"))
    return blocks.select(*columns, F.explode(F.transform("turns", node)).alias("node")).select(*columns, "node.*")


def _nodes(blocks: DataFrame, path: str) -> DataFrame:
    """The distinct beginnings with their number of conversations and smallest ``conv_id``.

    Conversations are first grouped by their blocks.  If all that share a beginning go on with
    the same block, they share each of its turns too.  Only blocks beside which others exist
    are compared turn by turn, each distinct one once however many conversations hold it.
    """
    spark, start, end = blocks.sparkSession, ["earlier_a", "earlier_b"], ["a", "b"]
    (blocks.groupBy(*start, *end).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns"))
     .write.parquet(f"{path}/groups"))
    groups = spark.read.parquet(f"{path}/groups")
    alone = (groups.groupBy(*start).agg(F.count("*").alias("ways"), *(F.min(c).alias(c) for c in end)).where("ways = 1")
             .select(*start, *end, F.lit(True).alias("alone")))
    found = _turn_nodes(groups.join(alone, [*start, *end], "left"), "alone", "conv_id", "n_convs")
    same = [F.any_value(c).alias(c) for c in ("depth", "parent_a", "parent_b", "bytes")]
    forks = found.where("alone IS NULL").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *same)
    return found.where("alone").drop("alone").unionByName(forks)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' beginnings, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list further ``conv_id``s,
    those without any turn.  A node stands for a distinct sequence of first turns, equal in role and
    text, and the root for the empty one.  The conversations that start with it are its members.
    As no two nodes of the same depth have the same smallest member, (conv_id, depth) identifies a node.

    Nodes: ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes from here on) and ``saved_bytes``: how much text from here on
    need not be stored or computed again, as each turn counts once instead of once per member.
    Ends: ``member``, and ``conv_id`` and ``depth`` of its last node.

    Turns are ordered by ``turn``, nulls first, and equal ones by role and text; repeated rows are turns of
    their own.  Null roles and texts are empty ones.  Rows without a ``conv_id`` belong to no conversation.
    Other columns are ignored.  Without conversations there are no nodes.
    """
    spark, path = turns.sparkSession, scratch_dir(turns.sparkSession, "trie")
    blocks = _blocks(turns, path)
    listed = turns if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    convs = listed.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()

    zero = F.lit(0).cast("bigint")
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        "*", *(zero.alias(c) for c in ("depth", "a", "b", "bytes")), *(F.lit(None).cast("bigint").alias(c) for c in ("parent_a", "parent_b")))
    _nodes(blocks, path).unionByName(root).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    children = nodes.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    (nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]).join(parents, ["parent_a", "parent_b"], "left")
     .write.parquet(f"{path}/linked"))
    linked = spark.read.parquet(f"{path}/linked")

    # Each node's own figures are counted once, at its smallest member, for every node above it on that member's way.
    ways = _turn_nodes(blocks, "conv_id").select("conv_id", "depth", "a", "b").unionByName(
        convs.select("conv_id", *(zero.alias(c) for c in ("depth", "a", "b"))))
    own = linked.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaves"),
                        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    counted = ways.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"]).withColumn("from_end", -F.col("depth"))
    with_earlier(counted, "conv_id", "from_end", ["leaves", "saved"], F.sum, lambda x, y: x + y).write.parquet(f"{path}/ways")
    below = spark.read.parquet(f"{path}/ways").groupBy("a", "b").agg(
        F.sum(F.col("leaves") + F.col("earlier_leaves")).alias("n_leaves"), F.sum(F.col("saved") + F.col("earlier_saved")).alias("saved_bytes"))

    last = ways.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("last")).select(
        F.col("conv_id").alias("member"), "last.a", "last.b")
    ends = last.join(nodes.select("a", "b", "conv_id", "depth"), ["a", "b"]).select("member", "conv_id", "depth")
    return (linked.join(below, ["a", "b"]).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
            ends)


def ends_digest(ends: DataFrame) -> DataFrame:
    """Per node at which conversations end: the SHA-256 of their ids, ascending and joined by commas.

    The ids of a node stream through the digest in order and are never held together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])],
                                              ["conv_id", "depth", "ends_sha256"])
        for batch in batches:
            for conv_id, depth, member in zip(*(column.to_pylist() for column in batch.columns)):
                if (conv_id, depth) == node:
                    state.update(b",%d" % member)
                    continue
                if node:
                    yield row()
                node, state = (conv_id, depth), hashlib.sha256(b"%d" % member)
        if node:
            yield row()

    ordered = ends.select("conv_id", "depth", "member").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return ordered.mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")
