"""Approximate answers that stay cheap over the whole history.

All three use mergeable sketches that Spark combines map-side, so each costs one pass over the
transactions with a fixed-size state per group, however skewed the groups are:

* distinct buyers per item: an HLL sketch per item (``hll_sketch_agg``). Its list and set modes
  are exact for small counts; above that the relative standard error at ``lg_k = 14`` is ~0.8%.
* spending quantiles: ``percentile_approx`` (a Greenwald-Khanna summary) returns actual values
  whose rank error is at most ``1 / accuracy`` of the group size.
* heavy hitters: ``approx_top_k`` (a frequent-items sketch) with a large tracked-items map, whose
  count error is far below the reporting thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.commerce import MONEY, distinct_transactions, member_directory, member_spending


def approx_distinct_buyers_per_item(trn: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct members who bought each item. Repeated rows never change a sketch."""
    return (
        trn.where(F.col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(F.hll_sketch_agg("membership_id", lg_k).alias("s"))
        .select("item_code", F.hll_sketch_estimate("s").alias("buyers"))
    )


def approx_spending_quantiles(trn: DataFrame, items: DataFrame, users: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of member spending per membership type."""
    spending = member_spending(trn, items).where(F.col("spending").isNotNull())
    typed = spending.join(member_directory(users).select("membership_id", "user_type"), "membership_id", "left")
    q = F.percentile_approx("spending", [0.5, 0.9, 0.99], accuracy)
    return typed.groupBy("user_type").agg(F.count(F.lit(1)).alias("members"), q.alias("q")).select(
        "user_type",
        "members",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def approx_top_items(trn: DataFrame, share: float = 0.0075, tracked: int = 10000) -> DataFrame:
    """Items bought in more than ``share`` of all transactions, with estimated counts.

    The sketch keeps ``tracked`` counters, so each estimate is within about 3.5/tracked of the
    total; reporting above 0.75% therefore includes every item above 1% and none below 0.5%.
    At most ``1/share`` items can pass, which bounds how many candidates the sketch must return.
    """
    k = int(1 / share) + 1
    t = distinct_transactions(trn.where(F.col("item_code").isNotNull()), "item_code")
    summary = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(item_code, {k}, {int(tracked)})").alias("top"),
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") > F.col("n") * F.lit(share))
        .select(F.col("t.item").cast("bigint").alias("item_code"), F.col("t.count").cast("bigint").alias("est_purchases"))
    )
