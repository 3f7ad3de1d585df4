"""The conversation trie against all beginnings listed one by one; the chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from fleetlens.functions.ordered import with_earlier
from fleetlens.llm.conversation_trie import conversation_trie, ends_digest

TURNS = "turn int, conv_id bigint, role string, text string, depth string"


def expected(rows, extra=()):
    """Nodes and ends, from every beginning of every conversation."""
    said = defaultdict(list, {c: [] for c in extra})
    for turn, conv_id, role, text, _ in rows:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()}
    members = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
    nodes = [(min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k]) for k, m in members.items()]
    return sorted(nodes), sorted((c, min(members[tuple(t)]), len(t)) for c, t in said.items())


def chats(seed: int, longest: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for c in range(60):
        shared = draw.choice([0, 0, longest // 2, longest])
        for t in range(draw.randint(1, longest)):
            rows.append((t, c, "user" if t % 2 else None, "same words é" if t < shared else draw.choice(["yes", "no", None]), "mine"))
    return rows


ODD = [(None, 1, "user", "first", ""), (0, 1, "user", "next", ""), (0, 1, "user", "next", ""), (0, 2, None, None, ""), (0, 3, "", "", ""),
       (None, None, "user", "nowhere", ""), (4, 4, "user", "x" * 50_000, ""), (7, 5, "user", "x" * 50_000, ""), (8, 5, "bot", "x", "")]


@pytest.mark.parametrize("rows,extra", [(chats(1, 6), ()), (chats(2, 40), (-5, 900)), (ODD, (1, 9)), (ODD[:1], ()), ([], (3, 4))])
def test_trie_matches_all_beginnings(spark, rows, extra):
    convs = spark.createDataFrame([(c,) for c in extra], "conv_id bigint") if extra else None
    nodes, ends = conversation_trie(spark.createDataFrame(rows, TURNS), convs)
    assert (sorted(map(tuple, nodes.collect())), sorted(map(tuple, ends.collect()))) == expected(rows, extra)


def test_no_conversations_no_nodes(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == ends_digest(ends).count() == 0


def test_ends_digest_joins_ids_in_order(spark):
    ends = spark.createDataFrame([(10, 1, 2), (9, 1, 2), (-3, 1, 2), (7, 1, 3), (7, 4, 0)], "member bigint, conv_id bigint, depth bigint")
    want = {(1, 2): "-3,9,10", (1, 3): "7", (4, 0): "7"}
    assert {(r.conv_id, r.depth): r.ends_sha256 for r in ends_digest(ends).collect()} == {
        k: hashlib.sha256(v.encode()).hexdigest() for k, v in want.items()}


def test_running_totals_cross_stretches(spark):
    from pyspark.sql import functions as F

    rows = spark.range(100).select((F.col("id") % 3).alias("g"), (-F.col("id")).alias("at"), "id")
    found = with_earlier(rows, "g", "at", ["id"], F.sum, lambda x, y: x + y, stretch=7).collect()
    assert len(found) == 100 and all(r.earlier_id == sum(range(r.id + 3, 100, 3)) for r in found)
