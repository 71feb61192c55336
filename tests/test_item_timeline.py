"""Item versions that overlap, end early or end in the far future."""

from datetime import datetime
from decimal import Decimal

from kestrel.operators.commerce import item_version_at
from kestrel.operators.quality import item_version_overlaps


def day(n):
    return datetime(2024, 1, n)


ITEMS = "item_code string, valid_from_date timestamp_ntz, valid_to_date timestamp_ntz, cost decimal(18,2)"


def test_each_sale_takes_the_latest_version_that_covers_it(spark):
    items = spark.createDataFrame(
        [
            ("a", day(1), None, Decimal(1)),
            ("a", day(5), day(10), Decimal(2)),
            ("a", day(5), day(8), Decimal(3)),
            ("a", None, None, Decimal(4)),
            ("b", day(3), day(4), Decimal(5)),
        ],
        ITEMS,
    )
    sales = [("1", "a", day(4)), ("2", "a", day(5)), ("3", "a", day(8)), ("4", "a", day(10)), ("5", "b", day(4)), ("6", "b", None), ("7", None, day(4))]
    trn = spark.createDataFrame(sales + sales[:2], "trn_id string, item_code string, trn_date timestamp_ntz")
    found = {r["trn_id"]: r["cost"] for r in item_version_at(trn, items).collect()}
    assert found == {"1": 1, "2": 3, "3": 2, "4": 1, "5": None, "6": None, "7": None}
    assert item_version_at(trn, items).count() == len(sales)


def test_a_version_that_ends_in_the_far_future_overlaps_later_ones(spark):
    items = spark.createDataFrame([("a", day(1), datetime(9999, 12, 31), Decimal(1)), ("a", day(5), None, Decimal(2))], ITEMS)
    assert [(r["earlier_from"], r["later_from"]) for r in item_version_overlaps(items).collect()] == [(day(1), day(5))]
