"""The conversation trie against one built from Python tuples. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.llm.prefix_trie import build_prefix_trie
from orderlake.llm.turn_order import number_turns

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members[conversations[conv][:d]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in members[node] if conversations[c] == node)
    return [
        (m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, m in members.items()
    ]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    found = {}
    for conv in range(0, 12_000, 97):
        found[conv] = tuple((rng.choice(("user", "")), rng.choice(("hi", "é" * 3, ""))) for _ in range(rng.choice((1, 2, 3, 9))))
    return found


def test_order_of_turns(spark):
    """NULL turns first, equal turn numbers by role and text, NULL role and text as empty, long conversations over several tasks."""
    long_one = [(7, n // 2, "user", f"{n:04d}", "x") for n in range(900)]
    rows = [(1, 2, "b", "z", "x"), (1, 2, "a", "z", "x"), (1, None, None, None, "x"), (None, 1, "a", "a", "x"), (9, 5, "u", "u", "x")] + long_one
    random.Random(1).shuffle(rows)
    got = defaultdict(dict)
    for r in number_turns(spark.createDataFrame(rows, TURNS).repartition(4)).collect():
        got[r.conv_id][r.position] = (r.role, r.text)
    assert got[1] == {0: ("", ""), 1: ("a", "z"), 2: ("b", "z")} and got[9] == {0: ("u", "u")}
    assert got[7] == {n: ("user", f"{n:04d}") for n in range(900)} and len(got) == 3


@pytest.mark.parametrize("segment", [2, 4096])
def test_equals_plain_version(spark, conversations, segment):
    rows = [(c, p, role, text, "x") for c, turns in conversations.items() for p, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).withColumnRenamed("turn", "position")
    silent = {3: (), 12_001: ()}
    ids = spark.createDataFrame([(c,) for c in [*conversations, *silent]], "conv_id long")
    got = [tuple(r) for r in build_prefix_trie(turns, ids, segment).collect()]
    assert sorted(got, key=repr) == sorted(plain_trie(conversations | silent), key=repr)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS).withColumnRenamed("turn", "position")
    assert build_prefix_trie(none).collect() == []
    only = build_prefix_trie(none, spark.range(5, 7).select(F.col("id").alias("conv_id"))).collect()
    assert [tuple(r)[:7] for r in only] == [(5, 0, None, 2, 0, 1, 0)]
