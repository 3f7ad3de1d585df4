"""Approximate nearest neighbours by how vectors order a set of pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import scratch_dir

_FOUND = "query_id bigint, vec_id bigint, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Left out are vectors that are null, zero, hold a null or non-finite number, have no
    ``vec_id``, or differ in length from most others.
    """
    v = F.col("embedding")
    finite = vectors.where(F.col("vec_id").isNotNull() & F.exists(v, lambda x: x != 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = finite.groupBy(F.size(v)).count().orderBy(F.desc("count"), F.desc("size(embedding)")).first()
    return finite.where(F.size(v) == (length[0] if length else 0)).select("vec_id", "embedding")


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """Each distinct ``embedding`` once, with ``ids``, its ``most`` smallest ``vec_id`` in order.

    Copies are folded where they are read, so one vector that very many rows share is
    shuffled as a few short lists.
    """
    schema = T.StructType([vectors.schema["embedding"], T.StructField("ids", T.ArrayType(T.LongType()))])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, found = batch.column("vec_id").to_numpy(), _matrix(batch, "embedding") + 0.0, {}
            for i in np.argsort(ids, kind="stable").tolist():
                own = found.setdefault(rows[i].tobytes(), [])
                if len(own) < most:
                    own.append(i)
            yield pa.RecordBatch.from_arrays([batch.column("embedding").take(pa.array([own[0] for own in found.values()], pa.int64())),
                                              pa.array([ids[own].tolist() for own in found.values()], pa.list_(pa.int64()))], ["embedding", "ids"])

    folded = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(fold, schema)
    return folded.groupBy("embedding").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, most).alias("ids"))


def _matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    values = table.column(column)
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), -1)


def _ranks(unit: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Each vector's ``depth`` nearest pivots, nearest first."""
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :depth]


def _spread_out(unit: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the vectors, each the farthest from those chosen before it.

    Drawn at random, many pivots would come from one large group of near copies and tell
    other vectors apart poorly.
    """
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(n, len(unit)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = 256, depth: int = 64,
                       candidates: int = 768, shard_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """Finds about the ``k`` nearest vectors, by cosine, of every query.

    ``n_pivots`` vectors, far from each other, serve as pivots, and a vector is represented by the order of its
    ``depth`` nearest ones.  The index lies in shards of about ``shard_rows`` vectors.
    A shard posts each vector under its nearest pivots, with their ranks.  A query reads
    the postings of its own nearest pivots only, which gives the footrule distance between
    the two orders.  Vectors with the nearest orders of each shard are compared exactly.

    ``candidates`` counts places, not vectors: all orders that begin with the same two pivots
    share one place, and ties are all taken.  However many copies a vector has, it is indexed
    once and its ``vec_id`` are listed after the comparison.  So neither copies nor slightly
    different vectors push out other candidates.

    Both inputs need ``vec_id`` and ``embedding``; a query's own ``vec_id`` is never among
    its results.  See ``usable_vectors`` for what takes no part.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision; ties go
    to the smaller ``vec_id``.
    """
    spark, path = vectors.sparkSession, scratch_dir(vectors.sparkSession, "vectors")
    distinct = distinct_vectors(usable_vectors(vectors), k + 1)
    distinct.write.parquet(path)
    distinct = spark.read.schema(distinct.schema).parquet(path).withColumn("vec_id", F.col("ids")[0])
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * n_pivots).collect()
    if not sample:
        return distinct.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score").limit(0)
    pivots = np.array([row["embedding"] for row in sample], np.float64)
    pivots = _spread_out(pivots / np.linalg.norm(pivots, axis=1, keepdims=True), n_pivots)
    depth = min(depth, len(pivots))
    queries = queries.where(F.size("embedding") == pivots.shape[1]).select("vec_id", "embedding")
    queries = usable_vectors(queries)
    shards, blocks = -(-n // shard_rows), max(1, -(-queries.count() // query_rows))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if shard.num_rows and block.num_rows:
            first, asked = (t.column("vec_id").to_numpy().astype(np.int64) for t in (shard, block))
            copies = shard.column("ids").combine_chunks()
            n_ids = copies.value_lengths().to_numpy()
            ids = np.split(copies.flatten().to_numpy(), np.cumsum(n_ids)[:-1])
            x, q = _matrix(shard, "embedding"), _matrix(block, "embedding")
            x_norm, q_norm = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
            near, order_of = np.unique(_ranks(x / x_norm[:, None], pivots, depth), axis=0, return_inverse=True)
            _, start_of, alike = np.unique(np.sort(near[:, :2], axis=1), axis=0, return_inverse=True, return_counts=True)
            places = 1 / alike[start_of.ravel()]
            order = np.argsort(near, axis=None, kind="stable")
            ends = np.cumsum(np.bincount(near.ravel(), minlength=len(pivots)))
            postings = [(at // depth, at % depth) for at in np.split(order, ends[:-1])]
            for query_id, vector, norm, own in zip(asked, q, q_norm, _ranks(q / q_norm[:, None], pivots, depth)):
                # Footrule distance, absent pivots ranking last: each shared one saves twice this.
                saved = np.zeros(len(near), np.int64)
                for rank, pivot in enumerate(own):
                    posted, ranks = postings[pivot]
                    saved[posted] += depth - np.maximum(ranks, rank)
                taken = np.cumsum(np.bincount(saved, places)[::-1])  # places by falling saving
                least = len(taken) - 1 - np.searchsorted(taken, candidates + 1)  # one more, as the query itself may be among them
                best = np.flatnonzero((saved >= least)[order_of] & ((first != query_id) | (n_ids > 1)))
                score = x[best] @ vector / (x_norm[best] * norm)
                top = np.lexsort((first[best], -score))[:k + 1]
                if len(top):
                    named, scores = np.concatenate([ids[i] for i in best[top]]), np.repeat(score[top], n_ids[best[top]])
                    named, scores = named[named != query_id], scores[named != query_id]
                    top = np.lexsort((named, -scores))[:k]
                    out.append((np.full(len(top), query_id), named[top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        numbers = {"vec_id": F.col("vec_id").cast("bigint"), "embedding": F.col("embedding").cast("array<double>")}
        return rows.withColumns(numbers).select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                                                F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["shard", "block"]
    found = (dealt(distinct, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy(*keys)).applyInArrow(search, _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
