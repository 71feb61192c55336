"""The warehouse's sales table: transactions with the item version and the membership that held when they were made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.commerce import kilograms, scale_lookup, version_at


def item_versions(items: DataFrame, scales: DataFrame) -> DataFrame:
    """Every distinct item version with its weight in kilograms."""
    # the scale table is a fixed code list, so broadcasting it is bounded
    scaled = items.distinct().withColumn("_scale", F.lower(F.trim("weight_scale_code"))).join(F.broadcast(scale_lookup(scales)), "_scale", "left")
    return scaled.select(*items.columns, kilograms(F.col("weight"), F.col("to_kg")).alias("weight_kg"))


def member_periods(states: DataFrame) -> DataFrame:
    """For each membership ID all of time, cut into periods with the one member state that counts in each.

    Of several states with the ID the one of the smallest ``user_id`` counts, then the greatest ``change_seq``. Periods
    in which no state has the ID hold none. An open start or end is NULL.
    """
    image = ["user_id", "change_seq", "user_type"]
    known = states.where("membership_id IS NOT NULL").select("membership_id", "valid_from", "valid_to", *image)
    cuts = known.select("membership_id", F.explode(F.array("valid_from", "valid_to", F.lit(None).cast("timestamp_ntz"))).alias("_from")).distinct()
    following = Window.partitionBy("membership_id").orderBy(F.col("_from").asc_nulls_first())
    pieces = cuts.select(F.col("membership_id").alias("_member"), "_from", F.lead("_from").over(following).alias("_until"))
    # no cut lies inside a piece, so a state covers all of it or nothing
    starts = F.col("valid_from").isNull() | (F.col("_from") >= F.col("valid_from"))
    lasts = F.col("valid_to").isNull() | F.coalesce(F.col("_until") <= F.col("valid_to"), F.lit(False))
    order = F.struct(-F.col("user_id"), F.coalesce("change_seq", F.lit(-(2**63))))
    joined = pieces.join(known, (F.col("membership_id") == F.col("_member")) & starts & lasts, "left")
    return joined.groupBy("_member", "_from", "_until").agg(F.max_by(F.struct(*image), F.when(F.col("user_id").isNotNull(), order)).alias("_state"))


def sales(trn: DataFrame, versions: DataFrame, states: DataFrame) -> DataFrame:
    """One row per transaction with its price, weight and member state at the time of sale.

    ``trn`` holds transactions with their settled status, ``versions`` the ``item_versions`` and ``states`` the member
    history. ``membership`` tells whether the ID was in use then (``current``), only at ``other_time``, or is ``unknown``.
    """
    priced = version_at(trn, versions, "trn_date", ["membership_id", "status_code"], ["valid_from_date", "cost", "weight_kg"])
    periods = member_periods(states)
    holds = (
        (F.col("membership_id") == F.col("_member"))
        & (F.col("_from").isNull() | (F.col("_from") <= F.col("trn_date")))
        & (F.col("_until").isNull() | (F.col("trn_date") < F.col("_until")))
    )
    membership: Column = (
        F.when(F.col("membership_id").isNull(), None)
        .when(F.col("_member").isNull(), "unknown")
        .when(F.col("_state.user_id").isNull(), "other_time")
        .otherwise("current")
    )
    return priced.join(periods, holds, "left").select(
        "trn_id", "membership_id", "item_code", "trn_date", "status_code", "valid_from_date", "cost", "weight_kg",
        "_state.user_id", "_state.change_seq", "_state.user_type", membership.alias("membership"),
    )


def missing_references(sold: DataFrame, versions: DataFrame, states: DataFrame) -> DataFrame:
    """Item versions and member states that sales refer to but the warehouse lacks, with the number of sales."""
    version = sold.where("valid_from_date IS NOT NULL").groupBy("item_code", "valid_from_date").count().join(versions, ["item_code", "valid_from_date"], "left_anti")
    # the state before the first change has no change_seq
    state = [F.col("user_id"), F.coalesce("change_seq", F.lit(-1)).alias("change_seq")]
    member = sold.where("user_id IS NOT NULL").groupBy(*state).count().join(states.select(*state), ["user_id", "change_seq"], "left_anti")
    as_text = lambda df, table, *key: df.select(F.lit(table).alias("table"), F.concat_ws(" ", *key).alias("key"), "count")
    return as_text(version, "item_versions", "item_code", "valid_from_date").unionByName(as_text(member, "member_states", "user_id", "change_seq"))
