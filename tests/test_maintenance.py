"""Table maintenance laws: batch replay equals the whole log, reruns change nothing."""

from __future__ import annotations

import datetime as dt

from kestrel.operators import maintenance as m
from tests.compare import rows_of

AT = dt.datetime(2024, 1, 1)


def rows(df):
    return rows_of(df.collect())


def test_replaying_batches_in_order_equals_whole_log(spark, data_dir):
    root = data_dir / "sf0.01"
    items = spark.read.parquet(str(root / "item_details.parquet"))
    updates = spark.read.parquet(str(root / "item_updates.parquet"))
    cat = m.catalogue(items)
    for (batch,) in updates.select("batch_id").distinct().orderBy("batch_id").collect():
        cat = m.apply_item_batch(cat, updates.where(updates.batch_id == batch)).checkpoint()
    assert rows(cat) == rows(m.apply_item_updates(items, updates))


def test_reruns_are_idempotent(spark, data_dir):
    root = data_dir / "odd"
    trn = spark.read.parquet(str(root / "trn_details.parquet"))
    pay = spark.read.parquet(str(root / "payment_attempts.parquet"))
    items = spark.read.parquet(str(root / "item_details.parquet"))
    ids = m.paid_transaction_ids(pay)
    once = m.complete_transactions(trn, ids, "ops", AT)
    assert rows(m.complete_transactions(once, ids, "ops", AT)) == rows(once)
    assert once.count() == trn.count()
    expired = m.expire_items(items, AT, "expiry")
    assert rows(m.expire_items(expired, AT, "expiry")) == rows(expired)
