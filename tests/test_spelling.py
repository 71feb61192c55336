"""The search for misspelt names finds what comparing all names finds."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from kestrel.operators import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_equals_comparing_all(spark, most):
    pick = random.Random(most)
    names = {"".join(pick.choices("abé", k=pick.randint(0, 9))) for _ in range(250)} | {"ab" * 30, "ab" * 30 + "c", "xab" * 2 + "ab" * 27}
    rows = [("x" if i % 3 else "y", n) for i, n in enumerate(sorted(names))] * 2 + [(None, "ab"), ("x", None)]
    found = spelling.similar_names(spark.createDataFrame(rows, "day string, name string"), "day", "name", most).collect()
    same_day = [(d, a, b, edits(a, b)) for d, a in set(rows) for e, b in set(rows) if d and d == e and a is not None and b is not None and a < b]
    assert sorted(tuple(r) for r in found) == sorted(p for p in same_day if p[3] <= most)


def test_crowded_groups_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CROWDED_GROUP", 50)
    pick = random.Random(7)
    rows = [(day, "".join(pick.choices("ab", k=pick.randint(1, 7)))) for day, n in (("x", 300), ("y", 30)) for _ in range(n)]
    found = spelling.similar_names(spark.createDataFrame(rows, "day string, name string"), "day", "name").collect()
    same_day = [(d, a, b, edits(a, b)) for d, a in set(rows) for e, b in set(rows) if d == e and a < b]
    assert sorted(tuple(r) for r in found) == sorted(p for p in same_day if p[3] <= 2)


def test_edits_at_every_place_are_found(spark):
    names = ["".join(letters) for n in range(9) for letters in product("ab", repeat=n)]
    found = spelling.similar_names(spark.createDataFrame([("x", n) for n in names], "day string, name string"), "day", "name").collect()
    near = [("x", a, b, edits(a, b)) for a, b in combinations(sorted(names), 2) if abs(len(a) - len(b)) <= 2]
    assert sorted(tuple(r) for r in found) == [p for p in near if p[3] <= 2]


def test_names_are_read_and_dealt_out_once(spark):
    rows = [("x", "anna berg"), ("x", "ana berg"), ("y", "anna berg")]
    plan = spelling.similar_names(spark.createDataFrame(rows, "day string, name string"), "day", "name")._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)


def test_only_whole_names_move(spark):
    rows = [("x", "anna berg"), ("x", "ana berg"), ("y", "anna berg")]
    plan = spelling.similar_names(spark.createDataFrame(rows, "day string, name string"), "day", "name")._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange" in line]
    assert moves and all("hashpartitioning(day" in line and "_part" not in line for line in moves)
