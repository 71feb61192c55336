"""User table reconstruction from the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import users
from kestrel.sources.tables import read_table

# The instant of the reconstructed state.
AS_OF = dt.datetime(2022, 7, 1)


def user_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The user table as of 2022-07-01, rebuilt from the change feed."""
    base = read_table(spark, root, "member_users")
    return users.user_state_as_of(base, read_table(spark, root, "user_changes"), AS_OF)


def member_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past and present state of each user with its period."""
    return users.member_history(read_table(spark, root, "member_users"), read_table(spark, root, "user_changes"))
