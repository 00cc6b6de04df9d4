"""The tree of conversation beginnings against one built in memory; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerflow.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def tree_in_memory(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), *totals[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def built(spark, rows, ids=()):
    conversations = spark.createDataFrame(rows, SCHEMA)
    all_ids = conversations.select("conv_id").union(spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    found = tree.conversation_tree(tree.number_turns(conversations), all_ids).collect()
    return sorted(tuple(-1 if v is None else v for v in row) for row in found)


def test_tree_equals_one_built_in_memory(spark, monkeypatch):
    monkeypatch.setattr(tree, "IDS_PER_PIECE", 3)
    monkeypatch.setattr(tree, "TURNS_PER_PART", 4)
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", ""]), "one two " * rng.randint(0, 1) + "three") for _ in range(rng.choice([1, 2, 3, 5]))] for c in range(60)}
    conversations[70] = conversations[71] = [("user", f"turn {k % 3}") for k in range(40)]  # a long chain
    conversations[99] = []
    rows = [(c, k, role or None, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert built(spark, rows, [99, None]) == tree_in_memory(conversations)


def test_turns_are_numbered_with_null_first(spark):
    rows = [(1, 5, "user", "b", None), (1, None, None, None, None), (1, 5, "user", "b", None), (1, -3, "user", "a", None), (None, 1, "user", "lost", None)]
    found = tree.number_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(1, 0, "", ""), (1, 1, "user", "a"), (1, 2, "user", "b"), (1, 3, "user", "b")]


@pytest.mark.parametrize("ids, nodes", [([], 0), ([4, 9], 1)])
def test_no_turns_leave_the_root_or_nothing(spark, ids, nodes):
    found = built(spark, [], ids)
    assert [row[:4] for row in found] == [(4, 0, -1, 2)][:nodes]
