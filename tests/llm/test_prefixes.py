"""The tree of common beginnings against a brute-force version, over made-up chat turns."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from kestrel.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, up long, node string"


def expected(turns: list[tuple], conversations: list[int]) -> set[tuple]:
    built = {c: () for c in conversations}
    for conv, _, role, text, *_ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        built[conv] = (*built.get(conv, ()), (role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in built.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    found = set()
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        leaves = sum(not children[p] for p in under)
        found.add((len(path), min(convs), min(members[path[:-1]]) if path else None, len(convs), len(children[path]), leaves, saved))
    return found


@pytest.mark.parametrize("shard_turns", [1, 5, 1000])
def test_tree_equals_brute_force(spark, shard_turns):
    pick = random.Random(shard_turns)
    turns = []
    for conv in range(60):  # a third are equal, the others share beginnings; made-up turns
        length = 3 if conv % 3 == 0 else pick.randint(1, 6)
        texts = ["hello"] * 3 if conv % 3 == 0 else [pick.choice(["hello", "é", "", None, "bye " * 50]) for _ in range(length)]
        turns += [(conv, None if i == 0 else i, pick.choice(["user", "user", None]) if conv % 3 else "user", t, 0, "x") for i, t in enumerate(texts)]
    alone = spark.createDataFrame([(i,) for i in range(0, 70, 5)], "conv_id long")
    rows = spark.createDataFrame(turns, SCHEMA).repartition(5)
    tree = prefixes.prefix_tree(prefixes.sequences(rows, alone), shard_turns)
    found = [tuple(r)[1:] for r in tree.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(turns, list(range(0, 70, 5)))


def test_no_conversations(spark):
    assert prefixes.prefix_tree(prefixes.sequences(spark.createDataFrame([], SCHEMA))).count() == 0


def test_one_long_conversation(spark):
    rows = spark.range(30_000).selectExpr("1L conv_id", "id turn", "'user' role", "string(id) text")
    tree = prefixes.prefix_tree(prefixes.sequences(rows), 1000)
    assert tree.selectExpr("count(*)", "max(depth)", "sum(n_leaves)", "sum(saved_bytes)").first()[:] == (30_001, 30_000, 30_001, 0)
