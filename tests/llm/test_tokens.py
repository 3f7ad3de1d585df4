"""Token ids against the tokenizers library itself; coding and packing as round trips."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import simple8b
from fleetlens.llm.packing import pack_documents, plan_sequences
from fleetlens.llm.token_counts import TokenCounter, single_tokens, token_count
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.tokens import PieceEncoder, read_tokenizer
from tests.llm.conftest import ODD_TEXTS

SIGNS = [*"ab Zé\n\t.,'s’tr19²½α字́\x1c\xa0<|>_-!?ßİ", "'re", "'ll", "  ", "<|endoftext|>", "<|startoftext|>", "don't", "\r\n"]


def expected_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [np.array([*e.ids, 0], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(tokenizer_dir, name):
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choices(SIGNS, k=draw.randint(1, 40))) for _ in range(3000)]
    encoder = PieceEncoder(read_tokenizer(f"{tokenizer_dir}/{name}"), max_pieces=500)  # small, so that it forgets
    for text, ids in zip(texts, expected_ids(f"{tokenizer_dir}/{name}", texts)):
        assert encoder.encode(text) == ids.tobytes(), text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_at_once_have_the_ids_of_each(tokenizer_dir, name):
    draw = random.Random(7)
    texts = ["", None, *ODD_TEXTS, "", *("".join(draw.choices(SIGNS, k=draw.randint(0, 40))) for _ in range(5000)), "\n", "a", ""]
    expected = [ids.tobytes() for ids in expected_ids(f"{tokenizer_dir}/{name}", texts)]
    encoder = PieceEncoder(read_tokenizer(f"{tokenizer_dir}/{name}"))
    for part_bytes, known_bytes in ((1, 100), (3000, 20_000), (1 << 20, 1 << 20)):  # small, so that it forgets
        assert list(encoder.encode_all(pa.array(texts), part_bytes, known_bytes)) == expected
    assert list(encoder.encode_all(pa.array(texts)[3:40])) == expected[3:40]
    assert list(encoder.encode_all(pa.array([None, ""], pa.string()))) == [bytes(4)] * 2
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_repeated_pieces_are_encoded_once(tokenizer_dir, monkeypatch):
    encoder, encoded = PieceEncoder(read_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")), []
    encode_piece = encoder._encode_piece
    monkeypatch.setattr(encoder, "_encode_piece", lambda piece: encoded.append(piece) or encode_piece(piece))
    texts = pa.array(["one two, two\nTwo été."] * 50)
    assert len({*encoder.encode_all(texts, 200), *encoder.encode_all(texts)}) == 1
    assert sorted(encoded) == sorted(["one", " two", ",", "\n", "Two", " été", "."])


def test_simple8b_round_trip():
    draw = np.random.default_rng(1)
    cases = [[], [0], [2**60], [2**60 - 1, 2**64 - 1, 5], [1] * 59, [1] * 61, [0] * 500]
    cases += [draw.integers(0, 2 ** int(bits), 400, dtype=np.uint64) for bits in range(1, 64)]
    cases += [np.uint64(1) << draw.integers(0, 64, 1000, dtype=np.uint64)]
    for ids in cases:
        ids = np.array(ids, np.uint64)
        words, escapes = simple8b.pack(ids)
        assert (simple8b.unpack(words, escapes) == ids).all() and len(simple8b.unpack(words, escapes)) == len(ids)
    assert len(simple8b.pack(np.ones(600, np.uint64))[0]) == 10


def test_token_files_hold_all_documents_in_order(spark, odd_docs, no_docs, tokenizer_dir, scratch):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    write_token_files(odd_docs, f"{scratch}/t", read_tokenizer(path), block_tokens=1000)
    rows = sorted(read_token_files(spark, f"{scratch}/t").collect())
    start = 0
    for (doc_id, text, *_), row, ids in zip(sorted(odd_docs.collect()), rows, expected_ids(path, ODD_TEXTS * 2)):
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)
    write_token_files(no_docs, f"{scratch}/none", read_tokenizer(path))
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_plan_uses_each_piece_once_and_few_sequences():
    draw = np.random.default_rng(2)
    for size in (1, 50, 3000):
        lengths = np.minimum(draw.geometric(0.01, size), 256)
        counts = np.bincount(lengths, minlength=257)
        used = np.zeros(257, int)
        plan = plan_sequences(counts)
        for filled, times in plan:
            assert sum(filled) <= 256
            np.add.at(used, filled, times)
        assert (used == counts).all()
        assert sum(times for _, times in plan) <= -(-lengths.sum() // 256) * 1.01 + 1
    # 6 and 3 leave a gap of 1 in 10; the 3 gives way to two 2s.
    assert plan_sequences(np.bincount([6, 3, 2, 2], minlength=11))[0] == ([6, 2, 2], 1)


def test_packed_pieces_fill_sequences_without_gaps(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = pack_documents(odd_docs, read_tokenizer(path), capacity=512).collect()
    by_piece = {(r.doc_id, r.piece): r for r in rows}
    n = 0
    for doc_id, ids in enumerate(expected_ids(path, ODD_TEXTS * 2)):
        for piece, start in enumerate(range(0, len(ids), 512)):
            r, part = by_piece[doc_id, piece], ids[start: start + 512]
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
            n += 1
    assert n == len(rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert pack_documents(no_docs, read_tokenizer(path)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_are_those_of_whole_texts(spark, odd_docs, tokenizer_dir, name):
    draw, path = random.Random(5), f"{tokenizer_dir}/{name}"
    texts = ["".join(draw.choices(SIGNS, k=draw.randint(1, 40))) for _ in range(2000)]
    counter = TokenCounter(read_tokenizer(path), single_tokens(read_tokenizer(path)), max_pieces=200)  # small, so that it forgets
    assert [counter.count(t) for t in texts] == [len(ids) - 1 for ids in expected_ids(path, texts)]
    counted = {r.doc_id: r.n for r in odd_docs.select("doc_id", token_count(spark, "text", read_tokenizer(path)).alias("n")).collect()}
    rows = odd_docs.collect()
    assert [counted[r.doc_id] for r in rows] == [len(ids) - 1 for ids in expected_ids(path, [r.text for r in rows])]


def test_single_tokens_are_proven(tokenizer_dir):
    singles = single_tokens(read_tokenizer(f"{tokenizer_dir}/word_bpe_49k.json"))
    assert {"the", " the", "The", " The"} <= singles and "the." not in singles and len(singles) > 50_000
