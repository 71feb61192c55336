"""The user table rebuilt from a starting snapshot and the database change feed.

For each ``user_id`` the change with the greatest ``change_seq`` wins over the starting row,
whatever its operation and whenever it arrived; a delete wins too, so a late, older change can
never bring a deleted user back. Repeated deliveries of a change carry the same ``change_seq``
and count once; should two deliveries of one ``change_seq`` disagree, the later-arrived one is
taken, and on a tie the greatest values (so the outcome never depends on processing order).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

IMAGE = ["user_type", "membership_id", "first_name", "last_name", "email_address"]
OPS = ["insert", "update", "delete"]
USER_COLUMNS = ["user_id"] + IMAGE + ["last_change_seq"]

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("commit_ts", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    *[T.StructField(c, T.StringType()) for c in IMAGE],
])


def change_is_valid() -> Column:
    """A change needs its sequence, key and commit time, and an operation that is known."""
    return (
        F.col("change_seq").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("commit_ts").isNotNull()
        & F.coalesce(F.col("op").isin(*OPS), F.lit(False))
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per ``user_id`` the change with the greatest ``change_seq`` (a combinable ``max_by``)."""
    return (
        changes.groupBy("user_id")
        .agg(F.max_by(F.struct("change_seq", "op", *IMAGE), F.struct("change_seq", "arrived_at", "commit_ts", "op", *IMAGE)).alias("w"))
        .select("user_id", "w.*")
    )


def apply_changes(base: DataFrame, winners: DataFrame) -> DataFrame:
    """The user table after the winning changes: deletes drop the user, other ops set the image.

    ``base`` may carry ``last_change_seq`` (a compacted table); users without a change keep it.
    """
    base_seq = F.col("last_change_seq") if "last_change_seq" in base.columns else F.lit(None).cast("bigint")
    b = base.select("user_id", *[F.col(c).alias(f"_b_{c}") for c in IMAGE], base_seq.alias("_b_seq"))
    j = b.join(winners.select("user_id", "change_seq", "op", *IMAGE), "user_id", "full_outer")
    has_change = F.col("change_seq").isNotNull()
    return j.where(~has_change | (F.col("op") != "delete")).select(
        "user_id",
        *[F.when(has_change, F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c) for c in IMAGE],
        F.when(has_change, F.col("change_seq")).otherwise(F.col("_b_seq")).alias("last_change_seq"),
    )


def user_state_as_of(base: DataFrame, changes: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The user table as it stood at ``at``: only changes committed by then apply."""
    if isinstance(at, dt.datetime):
        at = at.isoformat(sep=" ")
    committed = changes.where(change_is_valid() & (F.col("commit_ts") <= F.lit(at).cast("timestamp_ntz")))
    return apply_changes(base, winning_changes(committed))


def current_users(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The user table after every valid change (the batch equivalent of the change stream)."""
    return apply_changes(base, winning_changes(changes.where(change_is_valid())))


def member_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each user with the period in which it held.

    A user's changes follow one another by ``change_seq``. Each starting row, insert and update is a
    state that ends with the next change of any kind; a delete only ends one. The rows without an
    end are the current user table.
    """
    image = F.struct("commit_ts", "op", *IMAGE)
    valid = changes.where(change_is_valid())
    once = valid.groupBy("user_id", "change_seq").agg(F.max_by(image, F.struct("arrived_at", "commit_ts", "op", *IMAGE)).alias("c"))
    start = base.select("user_id", F.lit(None).cast("bigint").alias("change_seq"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit("start").alias("op"), *IMAGE)
    states = start.unionByName(once.select("user_id", "change_seq", F.col("c.commit_ts").alias("valid_from"), "c.op", *[f"c.{c}" for c in IMAGE]))
    following = Window.partitionBy("user_id").orderBy(F.col("change_seq").asc_nulls_first())
    return states.withColumn("valid_to", F.lead("valid_from").over(following)).where("op != 'delete'").select("user_id", "change_seq", "valid_from", "valid_to", *IMAGE)
