"""Best-fit packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokens import encoder
from fleetlens.session import scratch_dir

_PIECE = "task int, nth bigint, doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint"
_PLACED = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
           "offset bigint")


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fills sequences with pieces by best-two-fit, given how many pieces there are of each length.

    ``counts[n]`` is the number of pieces of n tokens; the last entry is a full
    sequence's length.  Each sequence is filled greedily with the longest piece that
    fits.  Then its smallest piece gives way to two unpacked ones, as long as these
    leave a smaller gap.  Pieces of a length are alike, so each filling is used as often
    as the counts allow: the plan has a few thousand entries for a corpus of any size.
    Returns (lengths in a sequence, number of such sequences).
    """
    left, capacity = np.array(counts, np.int64), len(counts) - 1
    lengths = np.arange(capacity + 1)

    def longest() -> np.ndarray:
        """For each gap the longest unpacked length that fits, 0 if none does."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    plan = []
    left[0] = 0
    while left.any():
        filled, gap, fitting = [], capacity, longest()
        while gap and fitting[gap]:
            best = int(fitting[gap])
            filled.append(best)
            left[best] -= 1
            gap -= best
            if not left[best]:
                fitting = longest()
        while gap and len(filled) > 1:
            smallest = filled[-1]
            room = gap + smallest
            first = np.flatnonzero(left[: room + 1])
            left_twice = longest()
            second = left_twice[room - first]
            alone = (second == first) & (left[first] < 2)  # a single piece can't be both
            if alone.any():
                second[alone] = [left_twice[f - 1] for f in first[alone]]
            total = np.where(second > 0, first + second, 0)
            if not len(total) or total.max() <= smallest:
                break
            at = int(total.argmax())
            pair = sorted((int(first[at]), int(second[at])), reverse=True)
            left[smallest] += 1
            for n in pair:
                left[n] -= 1
            filled = sorted(filled[:-1] + pair, reverse=True)
            gap = room - sum(pair)
        need = Counter(filled)
        more = min(int(left[n]) // k for n, k in need.items())
        for n, k in need.items():
            left[n] -= more * k
        plan.append((filled, 1 + more))
    return plan


def _cut_pieces(docs: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """A row per piece; ``nth`` numbers the pieces of a length within the task that made them."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, task, seen = encoder(shared.value).encode, TaskContext.get().partitionId(), Counter()
        names = [field.split()[0] for field in _PIECE.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode_text(text.as_py())
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((task, seen[length], doc_id, piece, at // 4, length, zlib.crc32(part)))
                    seen[length] += 1
            if rows:
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, _PIECE)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    A document is its whole text's ids and an end id.  Only documents longer than a
    sequence are cut, into full sequences and a rest.  Returns a row per piece: its
    place in the document (``piece``, ``start``), ``length``, the checksum of its ids,
    and its place in the packed corpus (``sequence_id``, ``offset``).

    Only the number of pieces of each length, at most ``capacity`` figures, reaches the
    driver, which plans the fillings (see ``plan_sequences``).  Each piece then finds its
    place from its number among the pieces of its length: no pieces are gathered.

    A null text counts as empty and takes one token.  Repeated rows and rows without a
    ``doc_id`` are packed like any others.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "pieces")
    _cut_pieces(docs, tokenizer_json, capacity).write.parquet(path)
    pieces = spark.read.schema(_PIECE).parquet(path)

    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n

    # Runs of pieces of one length that fill the same slot of consecutive sequences.
    runs, used, sequence = [], Counter(), 0
    for lengths, times in plan_sequences(counts):
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_of, first, sequence_of, offset_of = shared.value.T
        key = length_of * (1 << 48) + first
        for batch in batches:
            nth, length = (batch.column(c).to_numpy().astype(np.int64) for c in (0, 4))
            run = np.searchsorted(key, length * (1 << 48) + nth, side="right") - 1
            columns = [*batch.columns[1:4], pa.array(length), batch.column(5),
                       pa.array(sequence_of[run] + nth - first[run]), pa.array(offset_of[run])]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _PLACED.split(", ")])

    before = by_task.selectExpr("task", "length", "sum(n) over (partition by length order by task) - n as earlier")
    numbered = pieces.join(before, ["task", "length"])
    return numbered.select((F.col("nth") + F.col("earlier")).alias("nth"), "doc_id", "piece", "start", "length",
                           "ids_crc32").mapInArrow(place, _PLACED)
