"""The trie of beginnings against a dictionary of all prefixes. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from vlepulse.llm.prefix_trie import DoubleArray, prefix_trie
from vlepulse.llm.queries import shared_beginnings

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), *below[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n in members)


def made_up(rng):
    talks = {}
    for c in range(300):
        talks[c] = [(rng.choice(["user", ""]), rng.choice(["hi", "é", "", "x y"])) for _ in range(rng.randint(0, 6))]
    talks |= {c: [("user", "hi"), ("assistant", "hello")] for c in range(300, 500)}  # copies
    talks |= {c: [("user", "hi"), ("assistant", str(c))] for c in range(500, 700)}  # many children
    talks[700] = [("user", "hi")] * 400
    talks[701] = [("user", "hi")] * 300 + [("user", "bye")]
    return talks


@pytest.mark.parametrize("shard_turns", [250_000, 40])
def test_nodes_equal_those_of_a_dictionary(spark, shard_turns):
    talks = made_up(random.Random(4))
    rows = [(c, i, *t) for c, turns in talks.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = shared_beginnings(turns, ids, shard_turns)
    assert got.columns == COLUMNS
    assert sorted(tuple(r) for r in got.na.fill(-1).collect()) == expected(talks)


def test_odd_rows(spark):
    rows = [(2, None, None, None), (2, 1, "user", "a"), (1, 0, "", ""), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    nodes = prefix_trie(turns).nodes
    assert sorted(tuple(r)[:2] + (r.n_convs, r.saved_tokens) for r in nodes.collect()) == [
        (1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 2, 1), (1, 3, 1, 0)]
    assert prefix_trie(turns.limit(0)).nodes.count() == 0


def test_double_array_finds_exactly_its_children():
    rng = np.random.default_rng(5)
    trie, wanted, level = DoubleArray(4), {}, np.zeros(1, np.int64)
    for _ in range(5):
        children = [(p, rng.choice(3000, rng.integers(1, 6), replace=False)) for p in level]
        parents = np.repeat(level, [len(c) for _, c in children])
        codes = np.concatenate([c for _, c in children])
        trie.add_children(parents, codes)
        level = trie.follow(parents, codes)
        assert (level > 0).all() and len(set(level.tolist())) == len(level)
        wanted |= dict(zip(zip(parents.tolist(), codes.tolist()), level.tolist()))
    nodes, codes = rng.choice([p for p, _ in wanted], 5000), rng.integers(0, 3000, 5000)
    assert trie.follow(nodes, codes).tolist() == [wanted.get(k, -1) for k in zip(nodes.tolist(), codes.tolist())]
    assert trie.end < 3000 + 6 * len(wanted)
