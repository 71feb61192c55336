"""Sketch-based answers stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kestrel.operators import approx, commerce


def test_distinct_buyers_within_bounds(spark, data_dir):
    trn = spark.read.parquet(str(data_dir / "sf0.01" / "trn_details.parquet"))
    est = {r.item_code: r.buyers for r in approx.approx_distinct_buyers_per_item(trn).collect()}
    exact = {
        r.item_code: r.n
        for r in trn.where("item_code IS NOT NULL").groupBy("item_code").agg(F.count_distinct("membership_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    close = sum(1 for k in exact if abs(est[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.15 * n
        if n <= 100:
            assert est[k] == n


def test_top_items_thresholds(spark, data_dir):
    trn = spark.read.parquet(str(data_dir / "sf0.01" / "trn_details.parquet"))
    d = trn.where("item_code IS NOT NULL").dropDuplicates(["trn_id"])
    counts = {r.item_code: r["count"] for r in d.groupBy("item_code").count().collect()}
    n = sum(counts.values())
    got = {r.item_code: r.est_purchases for r in approx.approx_top_items(trn).collect()}
    for item, c in counts.items():
        if c > 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, e in got.items():
        assert abs(e - counts[item]) <= 0.005 * n


def test_quantiles_are_values_of_the_group_within_rank_error(spark, data_dir):
    root = data_dir / "sf0.01"
    trn, items, users = (spark.read.parquet(str(root / f"{t}.parquet")) for t in ("trn_details", "item_details", "member_users"))
    got = approx.approx_spending_quantiles(trn, items, users).collect()
    spend = commerce.member_spending(trn, items).where("spending IS NOT NULL").join(
        commerce.member_directory(users).select("membership_id", "user_type"), "membership_id", "left"
    )
    for row in got:
        values = sorted(r.spending for r in spend.where(F.col("user_type").eqNullSafe(row.user_type)).collect())
        assert row.members == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values))
