"""Token files: the corpus as packed token ids in document order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import simple8b
from fleetlens.llm.tokens import encoder

_BLOCK = "file int, start bigint, doc_ids array<bigint>, lengths array<int>, n_tokens bigint, words binary, escapes binary"
_DOCUMENT = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, block_tokens: int = 65_536) -> None:
    """Encodes every document's whole text and stores the ids in ascending ``doc_id`` order.

    The files are Parquet, one row for each block of whole documents: its offset in
    the file, the documents' ids and lengths in tokens, and their tokens packed with
    Simple-8b (see ``simple8b``).
    A block closes with the document that brings it to ``block_tokens``, so a very long
    document makes one larger block.  Every document ends with id 0.

    A null text counts as empty.  Rows without a ``doc_id`` come first; rows that share
    one are separate documents in the order of their texts.  Other columns are not stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(shared.value).encode_all
        file, start = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def close() -> pa.RecordBatch:
            words, escapes = simple8b.pack(np.frombuffer(b"".join(texts), "<u4"))
            row = [file, start, doc_ids, [len(t) // 4 for t in texts], size, words.astype("<u8").tobytes(),
                   escapes.astype("<u8").tobytes()]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary(), pa.binary()]
            names = [field.split()[0] for field in _BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_all(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= block_tokens:
                    yield close()
                    doc_ids, texts, size, start = [], [], 0, start + size
        if doc_ids:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, _BLOCK).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads token files back: a row per document with its ids and their place in the corpus.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.  Only the size of each file, one number, passes through
    the driver; blocks are decoded where they are read.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    sizes = sorted(blocks.groupBy("file").agg(F.sum("n_tokens")).collect())
    file_starts, total = {}, 0
    for file, n in sizes:
        file_starts[file] = total
        total += n
    shared = spark.sparkContext.broadcast(file_starts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file, start, doc_ids, lengths, words, escapes = (batch.column(c)[row] for c in range(6))
                ids = simple8b.unpack(np.frombuffer(words.as_py(), "<u8"), np.frombuffer(escapes.as_py(), "<u8"))
                lengths = lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i4").tobytes())
                content = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())])
                first = shared.value[file.as_py()] + start.as_py()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(first + ends - lengths), pa.array(lengths), content],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("file", "start", "doc_ids", "lengths", "words", "escapes").mapInArrow(decode, _DOCUMENT)
