"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.session import scratch_dir

_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is in over half of the shingles' hashes."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends[: len(words) - size])]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], _SEED) for s, e in zip(starts, ends[size - 1:])), "<u8", len(starts))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<i8")[0])


def fingerprints(shingle_words: int):
    """A column function: text to SimHash, as a signed 64-bit integer."""
    @F.pandas_udf("bigint")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")
    return simhash


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two numbers within ``radius`` bits agree under at least one of them.

    Each of the 64 positions gets a non-zero vector of ``radius + 1`` bits, and mask v
    keeps the positions whose vector has an odd number of bits in common with v.
    ``radius`` differing positions give as many linear equations in ``radius + 1``
    unknowns, so some non-zero v keeps none of them.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(64) if (i % vectors + 1 & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(_signed(v)).cast("bigint") for v in values))


def _links(distinct: DataFrame, radius: int) -> DataFrame:
    """Pairs of different fingerprints that connect all those within ``radius`` bits of each other.

    Only fingerprints that meet another under some mask are compared.  Two of them are
    within the radius exactly if some number is within half the radius of both.  So
    each lists the numbers that near to it, changing bits that the mask leaves free, and
    those that list the same number are linked to one of them.  Such a group never has
    more members than a number has neighbours (65 for a radius of 2), however many near
    copies a text has, so no pairs of a large group are ever listed.
    """
    masks = covering_masks(radius)
    free = [[sum(1 << i for i in flip) for n in range(radius // 2 + 1)
             for flip in combinations([i for i in range(64) if not mask >> i & 1], n)] for mask in masks]
    keyed = distinct.select("fingerprint", F.posexplode(_longs(masks)).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("kept"))
    shared = keyed.groupBy("table", "kept").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b")
    met = keyed.join(shared.select("table", "kept"), ["table", "kept"], "left_semi")
    flips = F.element_at(F.array(*map(_longs, free)), F.col("table") + 1)
    near = met.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
    groups = near.groupBy("between").agg(F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
    return groups.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``max_distance`` differing bits.

    Words are separated by ASCII white space and compared with A-Z in lower case; the
    hashed shingles are ``shingle_words`` words long, repeats included.  A shorter text
    is one shingle; a text without words, or null, has fingerprint 0.  ``max_distance``
    must be even.  Returns ``doc_id``, ``fingerprint`` (a signed integer) and
    ``component_id``, the smallest ``doc_id`` of the group.  Every input row gives one row; a group that has no
    ``doc_id`` at all has a null ``component_id``.  Other columns are ignored.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "simhash")
    simhash = fingerprints(shingle_words)
    docs.select(F.col("doc_id").cast("bigint"), simhash(F.col("text").cast("string")).alias("fingerprint")).write.parquet(f"{path}/documents")
    marked = spark.read.schema("doc_id bigint, fingerprint bigint").parquet(f"{path}/documents")
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/distinct")
    distinct = spark.read.schema("fingerprint bigint, first bigint").parquet(f"{path}/distinct")

    roots = connected_components(_links(distinct, max_distance), "a", "b")
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Stored first: then a fingerprint that very many documents share is a skewed join that Spark splits.
    rooted.join(groups, "root").select("fingerprint", "component_id").write.parquet(f"{path}/groups")
    found = spark.read.schema("fingerprint bigint, component_id bigint").parquet(f"{path}/groups")
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
