"""The prefix tree of conversations against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from apportion.llm import prefix_tree
from apportion.llm.prefix_tree import conversation_tree

TURNS = "conv_id long, turn long, role string, text string, parent string, children int"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below, done = defaultdict(list), defaultdict(set), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    for node in sorted(members, key=len, reverse=True):
        children = [done[child] for child in below[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        done[node] = (
            min(members[node]),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            len(children),
            sum(c[5] for c in children) or 1,
            saved + sum(c[6] for c in children),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(done.values(), key=str)


def _tree(spark, conversations, more=None):
    # made-up chat turns
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in conversation_tree(spark.createDataFrame(rows, TURNS), ids).collect()), key=str)


@pytest.mark.parametrize("many_children", [1000, 1])
def test_tree_equals_a_plain_one(spark, monkeypatch, many_children):
    monkeypatch.setattr(prefix_tree, "MANY_CHILDREN", many_children)
    draw = random.Random(3)
    conversations = {c: [(draw.choice("ua"), draw.choice(["hi", "né", ""])) for _ in range(draw.randint(0, 6))] for c in range(80)}
    conversations |= {c: conversations[7] for c in range(100, 130)}
    assert _tree(spark, conversations) == plain_tree(conversations)


def test_long_chains_contract(spark):
    line = [("user", f"turn {i}") for i in range(300)]
    conversations = {1: line, 2: line[:200] + [("user", "other")], 3: line[:50]}
    assert _tree(spark, conversations) == plain_tree(conversations)


def test_nulls_ties_and_empty_tables(spark):
    # made-up chat turns: a null turn comes first, null roles and texts are empty, equal turns both count
    rows = [(1, None, None, None, "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (None, 0, "user", "b", "", 0)]
    got = {r.depth: r for r in conversation_tree(spark.createDataFrame(rows, TURNS)).where("conv_id = 1").collect()}
    assert sorted(got) == [0, 1, 2, 3] and got[0].n_convs == 2 and got[0].n_children == 2
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
