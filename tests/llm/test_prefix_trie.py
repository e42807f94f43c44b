"""The conversation trie against one built in memory, over blocks small enough that most nodes span several."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventide.llm.prefix_trie import prefix_trie
from eventide.session import run_folder


def plain_trie(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below[node]), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(spark, conversations):
    rows = [(c, turn, role, text, None) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, key string")


@pytest.mark.parametrize("block_turns", [1, 7, 100_000])
def test_trie_equals_plain_one(spark, block_turns):
    rng = random.Random(block_turns)
    conversations = {c: [(rng.choice("ua"), "é" * rng.randint(0, 1)) for _ in range(rng.choice([0, 1, 2, 5, 9]))]
                     for c in range(-5, 150)}
    conversations |= dict.fromkeys(range(200, 260), [("u", "same"), ("a", "same")])
    conversations[300] = [("u", "long")] * 700
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(rows_of(spark, conversations), run_folder(spark, "trie"), ids, block_turns).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "u", "b"), (2, 3, "", ""), (2, 4, "u", "b"), (None, 0, "u", "lost"), (3, 1, "u", "b"),
            (3, 1, "u", "b")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = prefix_trie(turns, run_folder(spark, "trie")).collect()
    expected = {1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b")], 3: [("u", "b"), ("u", "b")]}
    assert sorted(map(tuple, found), key=str) == plain_trie(expected)
    assert prefix_trie(turns.limit(0), run_folder(spark, "trie")).count() == 0
