"""The tree of conversation beginnings against every prefix listed, on conversations made up for the test."""

from collections import defaultdict

import numpy as np
import pytest

from regionspark.llm import prefix_tree
from regionspark.llm.prefix_tree import gather_turns

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def made_up_turns(seed, n):
    """Short invented chats from few turns, so that many begin alike; some repeat, some turns are null or out of order."""
    rng = np.random.default_rng(seed)
    rows = []
    for c in range(n):
        for t in range(int(rng.integers(1, 7)) if c % 3 else 3):
            text = [None, "", "hi", "Hello 😀", "How are you?", "a" * 50][rng.integers(0, 6) if c % 3 else t]
            rows.append((5 * c - 20, None if t == 0 and c % 2 else t, ["user", "assistant", None][int(rng.integers(0, 3)) if c % 3 else 0], text, "own"))
    return rows


def expected(rows):
    turns = defaultdict(list)
    for c, t, role, text, _ in rows:
        turns[c].append((t is not None, t or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(own)) for c, own in sorted(turns.items())}
    members = defaultdict(list)
    for c, own in turns.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
    nodes = {k: [m[0], len(k), members[k[:-1]][0] if k else None, len(m), 0, 0, 0] for k, m in members.items()}
    for k in nodes:
        if k:
            nodes[k[:-1]][4] += 1
    for k, own in nodes.items():
        for d in range(len(k) + 1):
            nodes[k[:d]][5] += own[4] == 0
            nodes[k[:d]][6] += (own[3] - 1) * len(k[-1][1]) if k else 0
    return nodes, turns


@pytest.mark.parametrize("shard", [2, 4096])
def test_tree_of_all_beginnings(spark, shard):
    rows = made_up_turns(shard, 150)
    tree = prefix_tree.prefix_tree(spark, gather_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)), shard)
    nodes, turns = expected(rows)
    found = {r.node: tuple(r)[1:] for r in tree.nodes.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()}
    assert sorted(found.values(), key=str) == sorted(map(tuple, nodes.values()), key=str)
    ends = defaultdict(list)
    for r in tree.endings.collect():
        assert r.conv_ids == sorted(r.conv_ids)
        ends[found[r.node][:2]] += r.conv_ids
    for place, ids in ends.items():
        assert sorted(ids) == [c for c, own in turns.items() if own == turns[place[0]][: place[1]]]
    assert sum(map(len, ends.values())) == len(turns)


def test_odd_conversations(spark):
    rows = [(None, 1, "user", "lost", ""), (1, 1, "user", "same", ""), (1, 1, "user", "same", ""), (2, 1, "us", "ersame", "")]
    tree = prefix_tree.prefix_tree(spark, gather_turns(spark.createDataFrame(rows, SCHEMA)))
    assert sorted((r.depth, r.n_convs) for r in tree.nodes.collect()) == [(0, 2), (1, 1), (1, 1), (2, 1)]
    none = prefix_tree.prefix_tree(spark, gather_turns(spark.createDataFrame([], SCHEMA)))
    assert none.nodes.count() == none.endings.count() == 0
    turnless = spark.createDataFrame([(1, []), (2, [])], "conv_id long, turns array<struct<digest: binary, chars: int>>")
    root = prefix_tree.prefix_tree(spark, turnless).nodes.collect()
    assert [(r.conv_id, r.parent_conv_id, r.n_convs, r.n_leaves) for r in root] == [(1, None, 2, 1)]


def test_very_long_conversation(spark):
    rows = [(c, t, "user", str(t), "") for c in (1, 2) for t in range(3000 + c)]
    nodes = prefix_tree.prefix_tree(spark, gather_turns(spark.createDataFrame(rows, SCHEMA))).nodes
    assert sorted((r.depth, r.n_convs) for r in nodes.collect())[-2:] == [(3001, 2), (3002, 1)]
