"""The tree of conversations against one built from all their beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tabgrade.llm.prefix_tree import conversation_tree, radix_tree, turn_lists

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def _expected(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[x] for x in children[path]) or 1
        saved[path] = sum(saved[x] for x in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(name) for name in sorted(members[path]) if len(conversations[name]) == len(path))
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]),
                     leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("rows_per_slice", [1, 3, 10_000])
def test_tree_is_the_same_however_it_is_sliced(spark, rows_per_slice):
    random.seed(1)
    # made-up turns, few enough that many conversations begin alike; the last ones are long, without turns, or copies
    conversations = {i - 5: tuple((random.choice("ua"), random.choice(["x", "yy", "é𝔸", ""])) for _ in range(random.randrange(7))) for i in range(80)}
    conversations |= {200: (("u", "x"),) * 300, 201: (), 202: conversations[7], 30_001: conversations[7]}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_slice)
    try:
        got = conversation_tree(spark.createDataFrame(list(conversations.items()), TURNS)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == _expected(conversations)


def test_every_layout_finds_its_children():
    keys = sorted({bytes([a, 0, b]) for a in range(0, 256, 2) for b in range(a % 60)} | {bytes([7]), bytes([7, 0])})
    root = radix_tree(keys)
    for row, key in enumerate(keys):
        node, at = root, len(root.skip)
        while at < len(key):
            node = node.child(key[at])
            at += 1 + len(node.skip)
        assert node.row == row
    assert root.child(9) is None


def test_turns_are_ordered_and_nulls_filled(spark):
    rows = [(1, 2, "a", "later"), (1, None, None, "first"), (1, 2, "a", "later"), (2, 0, "u", None), (None, 0, "u", "nobody's")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", "first"), ("a", "later"), ("a", "later")], 2: [("u", "")]}


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
