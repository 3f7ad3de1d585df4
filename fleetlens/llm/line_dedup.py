"""Removal of lines that several documents share, found with two Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import scratch_dir

_BLANK = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SEGMENT_BITS = 19
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line the 128-bit digest of its key, or None for a key that is too short to count."""
    import xxhash

    keys = [line.strip(_BLANK) for line in (text or "").encode("utf-8", "replace").lower().split(b"\n")]
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and len(k.translate(None, _CONTINUATION)) >= min_chars
            else None for k in keys]


def _positions(digests: list[bytes], filter_bits: int) -> np.ndarray:
    """The bits of a filter that stand for each digest, one row per digest."""
    head = np.frombuffer(b"".join(digests), "<u8")[::2]
    return ((head[:, None] * _MIX) >> np.uint64(64 - filter_bits)).astype(np.int64)


def _holds(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which rows of positions are all set in a filter, eight of whose bits share a byte."""
    return ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)


def _set(bits: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bits, at.ravel() >> 3, np.uint8(128) >> (at.ravel() & 7).astype(np.uint8))


def _repeat_filter(docs: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """A Bloom filter of the keys seen in two documents or more.

    Each task fills two filters, of keys seen once and of keys seen twice.  Joining two
    tasks' filters, a bit set in both of the first kind counts as seen twice.  The
    filters travel in segments, so every one is joined where few others are.
    """
    segments = 1 << max(0, filter_bits - _SEGMENT_BITS)
    fields = ["segment", "once", "twice"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, 1 << max(0, filter_bits - 3)), np.uint8)
        for batch in batches:
            for text in batch.column(0):
                keys = list({d for d in _digests(text.as_py(), min_chars) if d})
                if keys:
                    at = _positions(keys, filter_bits)
                    _set(twice, at[_holds(once, at)])
                    _set(once, at)
        for segment, (a, b) in enumerate(zip(np.split(once, segments), np.split(twice, segments))):
            if a.any():
                yield pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([a.tobytes()]), pa.array([b.tobytes()])], fields)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, a, b in zip(*(batch.column(c) for c in range(3))):
                a, b = (np.frombuffer(x.as_py(), np.uint8) for x in (a, b))
                once, twice = joined.get(segment.as_py(), (np.zeros_like(a), np.zeros_like(b)))
                joined[segment.as_py()] = once | a, twice | b | (once & a)
        if joined:
            yield pa.RecordBatch.from_arrays([pa.array(list(joined)), pa.array([t.tobytes() for _, t in joined.values()])],
                                             ["segment", "twice"])

    found = (docs.mapInArrow(fill, "segment bigint, once binary, twice binary").repartition("segment")
             .mapInArrow(join, "segment bigint, twice binary").collect())
    bits = np.zeros((segments, (1 << filter_bits) // segments // 8), np.uint8)
    for segment, twice in found:
        bits[segment] = np.frombuffer(twice, np.uint8)
    return bits.reshape(-1)


def filter_size(texts: DataFrame, least: int = 20, most: int = 28) -> int:
    """The power of two that gives about 8 to 16 filter bits for each line of the texts, within ``least`` and ``most``."""
    lines = texts.agg(F.sum(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    return min(most, max(least, (8 * lines).bit_length()))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, filter_bits: int | None = None) -> DataFrame:
    """Drops each line that an earlier document has too; documents are ordered by ``doc_id``.

    Lines are compared without white space around them and with A-Z in lower case; keys
    shorter than ``min_chars`` never count.  A document keeps its own repeats of a line
    that it is the first to have.

    Two Bloom filters of ``2 ** filter_bits`` bits tell which keys may be in several
    documents.  Only those are shuffled, as 128-bit digests, and confirmed.  By default the
    filters grow with the number of lines up to 32 MB each, which bounds what is broadcast
    (see ``filter_size``).  With more lines than that serves, more keys are shuffled; the
    result never depends on the size.

    Returns the documents with ``text`` shortened and with ``n_lines`` (before) and
    ``n_dropped``, which replace columns of those names.  A null text is one empty line
    and comes back empty.  Rows that share a ``doc_id`` count as one document; rows
    without one are neither compared nor changed.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "lines")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("text").cast("string"), F.col("doc_id").cast("bigint"))
    filter_bits = filter_size(texts) if filter_bits is None else filter_bits
    shared = spark.sparkContext.broadcast(_repeat_filter(texts.select("text"), min_chars, filter_bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            keys, owners = [], []
            for text, doc_id in zip(batch.column(0), batch.column(1).to_pylist()):
                own = {d for d in _digests(text.as_py(), min_chars) if d}
                keys += own
                owners += [doc_id] * len(own)
            if keys:
                at = _positions(keys, filter_bits)
                seen = np.flatnonzero(_holds(bits, at))
                yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in seen], pa.binary()),
                                                  pa.array([owners[i] for i in seen], pa.int64())], ["key", "doc_id"])

    schema = "key binary, doc_id bigint"
    texts.mapInArrow(suspect, schema).write.parquet(f"{path}/suspects")
    suspects = spark.read.schema(schema).parquet(f"{path}/suspects")
    (suspects.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
     .select("key", "first").write.parquet(f"{path}/repeats"))
    # Read back from storage: a line that very many documents share is then a skewed join that Spark splits.
    repeats = spark.read.schema("key binary, first bigint").parquet(f"{path}/repeats")
    drops = (suspects.join(repeats, "key").where("doc_id > first").groupBy("doc_id")
             .agg(F.collect_set("key").alias("_keys")).withColumnRenamed("doc_id", "_owner"))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def shorten(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, dropped in zip(texts, keys):
            text = text or ""
            lines = text.split("\n")
            if dropped is not None and len(dropped):
                gone = set(dropped)
                kept = [line for line, d in zip(lines, _digests(text, min_chars)) if d not in gone]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            else:
                rows.append((text, len(lines), 0))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # Marked as not deterministic, it runs once a row also when the result is filtered.
    shorten = shorten.asNondeterministic()
    named = docs.select(F.struct("*").alias("_document"), F.col("doc_id").cast("bigint").alias("_doc_id"))
    done = named.join(drops, F.col("_doc_id") == F.col("_owner"), "left").select(
        "_document", shorten(F.col("_document.text").cast("string"), F.col("_keys")).alias("_done"))
    columns = [F.col("_done.text").alias("text") if c == "text" else F.col(f"_document.`{c}`") for c in docs.columns
               if c not in ("n_lines", "n_dropped")]
    return done.select(*columns, "_done.n_lines", "_done.n_dropped")
