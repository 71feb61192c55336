"""Accepted applicants become users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.membership import has_id

#: Longest texts that the user table holds.
LENGTHS = {"membership_id": 20, "first_name": 100, "email": 100}
#: New users are numbered in this many groups at once.
NUMBER_GROUPS = 1024
REGISTERED_BY = "registration"


def fits_user_table() -> Column:
    """Whether an applicant's texts are short enough; NULL is."""
    checks = [F.coalesce(F.length(c) <= n, F.lit(True)) for c, n in LENGTHS.items()]
    return checks[0] & checks[1] & checks[2]


def new_users(users: DataFrame, rows: DataFrame) -> DataFrame:
    """One user per membership ID of the accepted ``rows`` that fit and that no user has yet.

    Names and email come from the earliest run, then the smallest email and first name, NULL last, so loading run
    by run adds the same people as loading all runs at once. New numbers lie above all given ones.
    Each group of IDs counts for itself, in steps of the number of groups, so no task numbers all users
    and a repeated load gives the same numbers.
    """
    order = F.struct("run_id", F.isnull("email"), "email", F.isnull("first_name"), "first_name", "last_name")
    first = rows.where(has_id() & fits_user_table()).groupBy("membership_id").agg(F.min_by(F.struct("first_name", "last_name", "email", "run_id"), order).alias("a"))
    added = first.join(users.select("membership_id"), "membership_id", "left_anti")
    group = F.pmod(F.xxhash64("membership_id"), F.lit(NUMBER_GROUPS))
    place = F.row_number().over(Window.partitionBy("group").orderBy("membership_id")) - 1
    numbered = added.withColumn("group", group).withColumn("place", place)
    last = users.agg(F.greatest(F.coalesce(F.max("user_id"), F.lit(0)), F.lit(0))).scalar()
    return numbered.select(
        (last + 1 + F.col("place") * NUMBER_GROUPS + F.col("group")).alias("user_id"),
        F.lit("customer").alias("user_type"), "membership_id", "a.first_name", "a.last_name", F.col("a.email").alias("email_address"),
        F.lit(REGISTERED_BY).alias("created_by"), F.try_to_timestamp("a.run_id", F.lit("yyyyMMdd_HH")).cast("timestamp_ntz").alias("created_date"),
    )


def register(users: DataFrame, rows: DataFrame) -> DataFrame:
    """The user table with the accepted applicants added; every row that it had stays as it is."""
    return users.unionByName(new_users(users, rows), allowMissingColumns=True)


def unfit_applicants(rows: DataFrame) -> DataFrame:
    """Accepted applicants whose texts are too long for the user table."""
    return rows.where(has_id() & ~fits_user_table())
