"""Merkle proofs against a plain recursive tree, on rows made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.merkle import fold, merkle_proofs, proof_digest, row_digest


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The tree's root, and for each leaf the digests beside its way up."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i:i + 3] for i in range(0, len(leaves), 3)]
    if len(runs) == 1:
        root, above = joined(*runs[0]), [[]]
    else:
        root, above = climb([joined(*run) for run in runs])
    return root, [run[:i] + run[i + 1:] + up for run, up in zip(runs, above) for i in range(len(run))]


def expected(rows):
    trees = defaultdict(list)
    for doc_id, source, text in rows:
        trees[source].append((doc_id is not None, doc_id or 0, bytes.fromhex(leaf_of(doc_id, source, text))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = [climb([leaf.hex() for *_, leaf in sorted(trees[s])]) for s in names]
    root, tops = climb([subroot for subroot, _ in built])
    return sorted((leaf.hex(), subroot, root, joined(*way, *top))
                  for s, (subroot, ways), top in zip(names, built, tops) for (*_, leaf), way in zip(sorted(trees[s]), ways))


ROWS = [[(1, "a", "only one")],
        [(i, "hot" if i % 3 else f"s{i % 7}", "x\n" * i) for i in range(130)] + [(5, None, None), (6, None, ""), (None, "é", "z"), (None, "z", "é")],
        [(1, "a", "twice"), (1, "a", "twice"), (1, "a", "another text"), (None, None, None), (None, None, None), (2, "", "no name")]]


@pytest.mark.parametrize("rows", ROWS)
def test_proofs_match_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumns(
        {"position": F.lit("mine"), "tree": F.lit("mine"), "root": F.lit("replaced"), "leaf": row_digest("doc_id", "source", "text")})
    found = merkle_proofs(docs)
    assert found.columns == ["doc_id", "source", "text", "position", "tree", "leaf", "subroot", "root", "proof"]
    got = found.select("leaf", "subroot", "root", proof_digest(), fold("leaf").alias("folded"), "position", "tree").collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r.folded == r.root and r.position == r.tree == "mine" for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame(ROWS[1], "doc_id bigint, source string, text string")
    rows = docs.withColumns({"leaf": row_digest("doc_id", "source", "text"),
                             "present": row_digest("doc_id", "source", F.replace("text", F.lit("\n"), F.lit("")))})
    for r in merkle_proofs(rows).select("text", "root", fold("present").alias("folded")).collect():
        assert (r.folded == r.root) == ("\n" not in (r.text or ""))


def test_an_empty_table_has_no_proofs(spark, no_docs):
    assert merkle_proofs(no_docs.withColumn("leaf", row_digest("doc_id"))).count() == 0
