"""Registering applicants: nobody twice, run by run as all at once, everyone with a number of their own."""

from __future__ import annotations

from kestrel.operators import registration

PERSON = ["user_type", "membership_id", "first_name", "last_name", "email_address"]


def people(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*PERSON).collect()), key=repr)


def test_first_accepted_row_counts(spark):
    # made-up applicants
    rows = spark.createDataFrame(
        [("Tan_1", "B", "Tan", "b@x.com", "2022_2"), ("Tan_1", "C", "Tan", None, "2022_1"), ("Tan_1", "D", "Tan", "z@x.com", "2022_1"), ("Tan_1", "A", "Tan", "z@x.com", "2022_1"),
         ("Long" * 5 + "_", "A", "L", "a@x.com", "2022_1"), ("Ng_2", "F" * 101, "Ng", "a@x.com", "2022_1"), ("Li_3", None, "Li", "a@x.com", "2022_1"), (" ", "A", "L", "a@x.com", "2022_1")],
        "membership_id string, first_name string, last_name string, email string, run_id string",
    )
    users = spark.createDataFrame([(7, "customer", "Li_3", "X", "Li", None)], "user_id long, " + ", ".join(f"{c} string" for c in PERSON))
    assert people(registration.new_users(users, rows)) == [("customer", "Tan_1", "A", "Tan", "z@x.com")]
    assert registration.unfit_applicants(rows).count() == 2
    assert registration.new_users(users.where("false"), rows).selectExpr("min(user_id) > 0").first()[0]
