"""Near duplicates, repeated lines and nearest vectors against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from fleetlens.llm.line_dedup import drop_repeated_lines, filter_size
from fleetlens.llm.permutation_index import nearest_neighbours
from fleetlens.llm.simhash import covering_masks, fingerprint, near_duplicates


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_masks_cover_every_difference_within_the_radius(radius):
    masks = covering_masks(radius)
    for flips in combinations(range(64), min(radius, 3)):
        assert any(not mask & sum(1 << i for i in flips) for mask in masks)


def components(fingerprints, radius):
    """The least index linked to each fingerprint, comparing all pairs."""
    found = list(range(len(fingerprints)))
    for _ in found:
        found = [min(found[j] for j, g in enumerate(fingerprints) if (f ^ g).bit_count() <= radius) for f in fingerprints]
    return found


def test_groups_are_the_components_of_all_near_pairs(spark):
    draw = random.Random(4)
    base = [draw.choice("red green blue white black brown".split()) + str(draw.randint(0, 30)) for _ in range(150)]
    texts = [None, "", " ", "One two", "one  TWO", "one"]
    for _ in range(60):  # near copies of each other, in steps of a word
        base[draw.randrange(len(base))] = f"new{draw.random()}"
        texts.append(" ".join(base))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    marks = [fingerprint(t, 3) for t in texts]
    expected = components([m % 2**64 for m in marks], 2)
    found = {r.doc_id: r for r in near_duplicates(rows).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == marks
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(texts) - 5


def test_near_duplicates_of_odd_tables(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    half = len(rows) // 2
    assert all(r.component_id <= r.doc_id % half for r in rows)
    assert near_duplicates(no_docs).count() == 0


def expected_lines(rows):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if c.isascii() else c for c in line)

    first, last = {}, {}
    for doc_id, text in sorted(rows):
        for k in map(key, (text or "").split("\n")):
            first.setdefault(k, doc_id)
            last[k] = doc_id
    return {i: "\n".join(line for line in (text or "").split("\n") if len(k := key(line)) < 10 or first[k] in (i, last[k])) for i, text in rows}


@pytest.mark.parametrize("filter_bits", [None, 25, 3])
def test_repeated_lines_go_whatever_the_filter(spark, odd_docs, no_docs, filter_bits):
    draw = random.Random(5)
    lines = [f"line number {n} of the test" for n in range(40)] + ["short", " Line number 3 of the TEST\r", ""]
    docs = [(i, "\n".join(draw.choices(lines, k=draw.randint(0, 6)))) for i in range(60)]
    for rows, frame in ((docs, spark.createDataFrame(docs, "doc_id bigint, text string")), ([(r[0], r[1]) for r in odd_docs.collect()], odd_docs)):
        found = drop_repeated_lines(frame, filter_bits=filter_bits)
        assert sorted(found.columns) == sorted({*frame.columns, "n_lines", "n_dropped"})
        assert {r.doc_id: r.text for r in found.collect()} == expected_lines(rows)
    assert drop_repeated_lines(no_docs, filter_bits=filter_bits).count() == 0


def test_filters_grow_with_the_lines_up_to_a_bound(spark):
    texts = spark.createDataFrame([("\n" * 99,), ("one",), ("",), (None,)], "text string")
    assert filter_size(texts, least=1) == (8 * 102).bit_length()
    assert filter_size(texts, least=12) == 12 and filter_size(texts, least=1, most=5) == 5
    assert filter_size(texts.limit(0)) == 20


def test_documents_without_an_id_keep_their_lines(spark):
    docs = spark.createDataFrame([(None, "a line in all of them"), (1, "a line in all of them"), (2, "a line in all of them")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_dropped) for r in drop_repeated_lines(docs).collect()) == [(0, 0), (1, 0), (2, 1)]


def test_neighbours_are_those_of_brute_force(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(3000, 24)).astype(np.float32)
    x[7] = x[8] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5001, [0.0] * 24), (5002, [None] + [1.0] * 23), (5003, [float("nan")] * 24), (5004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 9 OR vec_id >= 5000"), shard_rows=1000, candidates=200, query_rows=25).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    x = x.astype(float)
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    assert sorted(found) == list(range(9, 3000, 50))
    for q, ranked in found.items():
        score = unit @ unit[q]
        score[q] = -2
        assert sorted(ranked) == [1, 2, 3, 4, 5]
        assert all(abs(s - score[v]) < 1e-12 for v, s in ranked.values())
        hits += len({v for v, _ in ranked.values()} & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert [found[9][1][0], found[9][2][0]] == [7, 8]
    none = vectors.limit(0)
    assert nearest_neighbours(none, none).count() == 0


@pytest.mark.parametrize("longer", [0, 1])
def test_a_third_of_the_rows_in_one_direction_hide_no_neighbours(spark, longer):
    """Copies of one vector, or ever longer ones: more of them in each shard than candidates."""
    x = np.random.default_rng(7).normal(size=(3000, 24))
    x[::3] = x[0] * (1 + longer * np.arange(1000)[:, None])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), shard_rows=1000, candidates=200).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    assert sorted(found) == list(range(0, 3000, 50))
    for q, ranked in found.items():
        score = unit @ unit[q]
        score[q] = -2
        hits += sum(s > np.sort(score)[-5] - 1e-9 for _, s in ranked)
        assert len({v for v, _ in ranked} - {q}) == 5 and all(abs(s - score[v]) < 1e-9 for v, s in ranked)
        if q % 3 == 0 and not longer:
            assert [v for v, _ in ranked] == [v for v in range(0, 18, 3) if v != q][:5]
    assert hits >= 0.9 * 5 * len(found)


def test_half_of_the_rows_nearly_alike_hide_no_neighbours(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(4000, 24))
    x[::2] = x[0] + 0.1 * draw.normal(size=(2000, 24))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 IN (1, 2)"), shard_rows=2000, candidates=200).collect()
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), [0, 0]
    for r in found:
        score = unit @ unit[r.query_id]
        score[r.query_id] = -2
        hits[r.query_id % 2] += r.score > np.sort(score)[-5] - 1e-9
    assert min(hits) >= 0.9 * 5 * 80
