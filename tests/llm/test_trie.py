"""The prefix tree of conversations against plain Python; the chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from regwatch.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def brute_force(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def total(node):
        leaves, saved = zip(*[total(n) for n in children[node]]) if children[node] else ([1], [0])
        return sum(leaves), sum(saved) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)

    return sorted((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(children[node]), *total(node), hashlib.sha256(
        ",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest()) for node, ids in members.items())


@pytest.mark.parametrize("task_rows", [15, 10_000])
def test_equals_brute_force(spark, monkeypatch, task_rows):
    monkeypatch.setattr(conversation_trie, "TASK_ROWS", task_rows)  # the small one has Spark split the tree
    rng = random.Random(task_rows)
    conversations = {c: [("user", rng.choice(["hi you", "hi", ""])) for _ in range(rng.randrange(5))] for c in range(60)}
    conversations[70] = conversations[71] = [("user", f"line {i}") for i in range(40)]
    conversations[72] = conversations[70][:25] + [("assistant", "no")]
    rows = [(c, i or None, *t, 1, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    rows += [(80, 1, None, None, 1, "x"), (80, 1, "b", "same turn", 1, "x"), (80, 1, "b", "same turn", 1, "x"), (None, 1, "a", "b", 1, "x")]
    conversations[80] = [("", ""), ("b", "same turn"), ("b", "same turn")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 80, None]], "conv_id long")
    found = conversation_trie.prefix_tree(turns, ids).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == brute_force(conversations)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_tree(empty, empty.select("conv_id")).count() == 0


def test_totals_over_random_forests():
    rng = random.Random(4)
    for size in (1, 2, 50, 300):
        parent = [rng.randrange(-1, i) if rng.random() < 0.9 else i - 1 for i in range(size)]
        values = np.array([[rng.randrange(9), 1] for _ in range(size)])
        expected = values.copy()
        for node in reversed(range(size)):
            if parent[node] >= 0:
                expected[parent[node]] += expected[node]
        found = conversation_trie.subtree_totals(parent, [rng.randrange(1, 5) for _ in range(size)], values)
        assert (found == expected).all()
