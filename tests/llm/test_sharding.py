"""Shards are nearly equal, whole and numbered without gaps, whatever the rows are like."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import sharding


@pytest.mark.parametrize("case", ["plain", "copies", "one row again and again", "sizes"])
def test_shards(spark, case):
    pick = random.Random(5)
    rows = [(i, f"text {i // 2}", pick.randint(1, 100), 0) for i in range(6000)]
    if case == "copies":
        rows += [(i, "copy", 50, 0) for i in range(6000, 9000)] + [(i, None, None, 0) for i in range(9000, 12_000)]
    elif case == "one row again and again":
        rows += [(1, "same", 50, 0)] * 3000
    elif case == "sizes":
        rows += [(i, "", 1, 0) for i in range(6000, 9000)] + [(9000 + i, f"long {i}", 900, 0) for i in range(50)]
    found = sharding.into_shards(spark.createDataFrame(rows, "doc_id long, text string, size long, extra long").repartition(3), 7).cache()
    assert found.columns == ["doc_id", "extra", "size", "shard", "slot"]
    assert sorted((r.doc_id, r.size) for r in found.collect()) == sorted((r[0], r[2] or 0) for r in rows)
    by_shard = found.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("slots")).collect()
    fair = sum(r[2] or 0 for r in rows) / 7
    assert {r.shard for r in by_shard} == set(range(7))
    assert all(abs(r["size"] - fair) <= fair * sharding.TOGETHER + max(r[2] or 0 for r in rows) for r in by_shard)
    assert all((r.low, r.high, r.slots) == (0, r.n - 1, r.n) for r in by_shard)
    if case == "plain":  # pairs of copies stay together
        assert found.groupBy(F.floor(F.col("doc_id") / 2)).agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_borders_bound_every_range(spark):
    rows = spark.range(50_000).selectExpr("id doc_id", "if(id % 3 = 0, 'copy', string(id)) text", "1L size")
    placed = rows.select("doc_id", "size", sharding.place_of(F.col("text"), F.col("doc_id")).alias("_place")).checkpoint()
    ranges = placed.groupBy(sharding.range_of(F.col("_place"), sharding.splitters(placed, "size"))).count()
    assert ranges.agg(F.max("count")).first()[0] < 50_000 / 100


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a", 3), (2, "b", 3)], "doc_id long, text string, size long")
    assert sharding.into_shards(rows, 16).select("slot").distinct().count() == 1
    assert sharding.into_shards(rows.where("doc_id < 0"), 16).count() == 0
