"""Streaming jobs over small drops of files built here: duplicates across micro-batches, late
rows and restarts give the same result as one batch over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from kestrel.operators.users import current_users
from kestrel.streaming import cdc, payments, transactions
from kestrel.streaming.common import run_until_caught_up

D = dt.datetime
TRN = transactions.TRN_SCHEMA
# transactions are made up for the test; trn 2 is delivered twice, in two drops
DROPS = [
    [(1, "m1", 10, D(2022, 1, 1, 9), "successful", "u", D(2022, 1, 1, 10), None, None),
     (2, "m1", 11, D(2022, 1, 1, 11), "failed", "u", D(2022, 1, 1, 12), None, None)],
    [(2, "m1", 11, D(2022, 1, 1, 11), "failed", "u", D(2022, 1, 1, 12), None, None),
     (3, None, 10, D(2022, 1, 2, 9), " Successful", "u", D(2022, 1, 2, 9, 30), None, None)],
    [(4, "m2", 10, D(2022, 1, 1, 8), "successful", "u", D(2022, 1, 11, 7), None, None),
     (5, "m2", None, D(2022, 1, 12, 8), None, "u", D(2022, 1, 12, 9), None, None)],
]
ITEMS = "item_code bigint, cost decimal(26,6), valid_from_date timestamp_ntz"


def stage(spark, folder, drops, schema):
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/drop_{i:03d}")


def test_dedupe_and_late_quarantine_survive_restart(spark, scratch):
    src = f"{scratch}/src"
    stage(spark, src, DROPS[:2], TRN)
    run_until_caught_up(transactions.start_dedupe(transactions.transaction_stream(spark, f"{src}/*", 1), f"{scratch}/out", f"{scratch}/ck"))
    spark.createDataFrame(DROPS[2], TRN).coalesce(1).write.parquet(f"{src}/drop_002")
    run_until_caught_up(transactions.start_dedupe(transactions.transaction_stream(spark, f"{src}/*", 1), f"{scratch}/out", f"{scratch}/ck"))
    got = sorted(r.trn_id for r in transactions.read_deduplicated(spark, f"{scratch}/out").collect())
    assert got == [1, 2, 3, 4, 5]
    run_until_caught_up(transactions.start_late_quarantine(
        transactions.transaction_stream(spark, f"{src}/*", 1), f"{scratch}/main", f"{scratch}/late", f"{scratch}/ck2"
    ))
    late = transactions.read_late(spark, f"{scratch}/late").collect()
    assert [(r.trn_id, round(r.delay_hours, 3)) for r in late] == [(4, 239.0)]


def test_daily_sales_equal_batch_totals(spark, scratch):
    src = f"{scratch}/src"
    items = spark.createDataFrame([(10, 2.5, D(2020, 1, 1)), (11, 4.0, D(2020, 1, 1))], "item_code bigint, cost double, valid_from_date timestamp_ntz").select(
        "item_code", F.col("cost").cast("decimal(26,6)").alias("cost"), "valid_from_date"
    )
    stage(spark, src, DROPS[:2], TRN)

    def start():
        stream = transactions.transaction_stream(spark, f"{src}/*", 1)
        return transactions.start_daily_sales(stream, items, f"{scratch}/out", f"{scratch}/ck")

    run_until_caught_up(start())
    spark.createDataFrame(DROPS[2], TRN).coalesce(1).write.parquet(f"{src}/drop_002")
    run_until_caught_up(start())
    got = {r.day: (r.transactions, r.successful, r.members, r.value) for r in transactions.read_daily_sales(spark, f"{scratch}/out").collect()}
    assert got == {
        dt.date(2022, 1, 1): (3, 2, 2, 5),
        dt.date(2022, 1, 2): (1, 1, 0, 2.5),
        dt.date(2022, 1, 12): (1, 0, 1, None),
    }


def test_payment_status_keeps_newest_attempt(spark, scratch):
    src = f"{scratch}/src"
    drops = [
        [(1, 7, "card", "failed", "u", D(2022, 1, 1, 10), None, None),
         (2, 7, "card", "successful", "u", D(2022, 1, 1, 12), None, None)],
        [(3, 7, "card", "cancelled", "u", D(2022, 1, 1, 11), None, None)],
    ]
    stage(spark, src, drops, payments.PAYMENT_SCHEMA)
    run_until_caught_up(payments.start_payment_status(payments.payment_stream(spark, f"{src}/*", 1), f"{scratch}/out", f"{scratch}/ck"))
    (row,) = payments.read_payment_status(spark, f"{scratch}/out").collect()
    assert (row.attempts, row.last_payment_id, row.last_payment_status) == (3, 2, "successful")


def test_cdc_delete_is_not_revived_by_older_change(spark, scratch):
    base = spark.createDataFrame(
        [(1, "customer", "A_1", "Ann", "Lee", "a@x.com"), (2, "customer", "B_2", "Bo", "Tan", "b@x.com")],
        "user_id bigint, user_type string, membership_id string, first_name string, last_name string, email_address string",
    )

    def env(seq, op, uid, name=None):
        image = {"user_type": "customer", "membership_id": f"X_{uid}", "first_name": name, "last_name": "Z",
                 "email_address": None} if op != "delete" else {}
        return json.dumps({"change_seq": seq, "op": op, "user_id": uid, "commit_ts": "2022-01-01T00:00:00",
                           "arrived_at": "2022-01-01T00:00:00", **image})

    # change envelopes are made up for the test; the last line of the second drop is malformed
    drops = [[env(3, "delete", 1), env(5, "insert", 3, "Cy")], [env(2, "update", 1, "Old"), env(4, "update", 2, "Bob"), '{"change_seq": ']]
    src = f"{scratch}/src"
    for i, lines in enumerate(drops):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{src}/drop_{i}")

    def run():
        parsed = cdc.parsed_changes(spark, f"{src}/*", 1)
        run_until_caught_up(cdc.start_rejects(parsed, f"{scratch}/rejects", f"{scratch}/ck-r"))
        run_until_caught_up(cdc.start_apply(parsed, f"{scratch}/users", f"{scratch}/ck"))

    run()
    run()
    got = {r.user_id: (r.first_name, r.last_change_seq) for r in cdc.read_users(spark, f"{scratch}/users", base).collect()}
    assert got == {2: ("Bob", 4), 3: ("Cy", 5)}
    cdc.compact(spark, f"{scratch}/users", base)
    compacted = {r.user_id: (r.first_name, r.last_change_seq) for r in cdc.read_users(spark, f"{scratch}/users", base).collect()}
    assert compacted == got
    assert spark.read.parquet(f"{scratch}/rejects").count() == 1
    changes = spark.read.text(f"{src}/*").select(F.from_json("value", cdc.CHANGE_SCHEMA).alias("c")).select("c.*")
    batch = {r.user_id: (r.first_name, r.last_change_seq) for r in current_users(base, changes).collect()}
    assert batch == got


def test_small_files_share_a_batch(spark, scratch):
    stage(spark, f"{scratch}/src", [[row] for drop in DROPS for row in drop], TRN)
    run_until_caught_up(transactions.start_item_counts(
        transactions.transaction_stream(spark, f"{scratch}/src/*", bytes_per_batch=1 << 20), f"{scratch}/out", f"{scratch}/ck"
    ))
    assert [p.name for p in Path(scratch, "out").iterdir()] == ["batch_id=0"]
    counts = {r.item_code: r.purchases for r in transactions.read_item_counts(spark, f"{scratch}/out").collect()}
    assert counts == {10: 3, 11: 1, None: 1}


def test_late_quarantine_updates_its_state_once_a_batch(spark, scratch):
    stage(spark, f"{scratch}/src", DROPS, TRN)
    query = transactions.start_late_quarantine(
        transactions.transaction_stream(spark, f"{scratch}/src/*"), f"{scratch}/main", f"{scratch}/late", f"{scratch}/ck"
    )
    run_until_caught_up(query)
    assert [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"]] == [5]


def test_growing_state_is_kept_on_disk(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    stage(spark, f"{scratch}/src", DROPS, TRN)
    items = spark.createDataFrame([], ITEMS)
    query = transactions.start_daily_sales(transactions.transaction_stream(spark, f"{scratch}/src/*"), items, f"{scratch}/out", f"{scratch}/ck")
    run_until_caught_up(query)
    states = query.recentProgress[0]["stateOperators"]
    assert len(states) == 2 and all(any(m.startswith("rocksdb") for m in s["customMetrics"]) for s in states)
    assert spark.conf.get(provider, None) == before
