"""Paid spending, unpaid transactions and shopping visits stay right after every drop of files, in any order."""

from __future__ import annotations

import datetime as dt
import random
import shutil

from pyspark.sql.classic.dataframe import DataFrame

from kestrel.streaming import outcomes, payments, sessions, transactions
from kestrel.streaming.common import run_until_caught_up

T0 = dt.datetime(2022, 1, 1)
HOUR = dt.timedelta(hours=1)
MINUTE = dt.timedelta(minutes=1)
ITEMS = [(1, 10, T0), (2, 5, T0), (2, 7, T0 + HOUR), (3, None, T0)]


def made_up(seed: int):
    """Transactions and payment attempts, shuffled into drops: copies, late rows and payments read before their transaction."""
    pick = random.Random(seed)
    trn = [(i, pick.choice(["a", "a", "b", None]), pick.choice([1, 2, 3, 9, None]), T0 + pick.randint(0, 4000) * MINUTE, "successful", "u", T0 + i * HOUR, None, None) for i in range(60)]
    pay = [(i, pick.randint(0, 65), "card", pick.choice(["successful", "failed", None]), "u", T0 + pick.randint(0, 90) * HOUR, None, None) for i in range(120)]
    trn += trn[:10]
    pick.shuffle(trn)
    return [trn[i::3] for i in range(3)], [pay[i::3] for i in range(3)]


def drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def items(spark):
    return spark.createDataFrame(ITEMS, "item_code bigint, cost int, valid_from_date timestamp_ntz").selectExpr("item_code", "cast(cost AS decimal(26,6)) cost", "valid_from_date")


def last_status(pay) -> dict:
    return {p[1]: p[3] for p in sorted(pay, key=lambda p: (p[5], p[0]))}


def test_totals_equal_a_recount_after_every_batch(spark, scratch):
    trn_drops, pay_drops = made_up(1)
    cost = {1: 10, 2: 7}
    trn, pay = [], []
    for n, (some_trn, some_pay) in enumerate(zip(trn_drops, pay_drops)):
        drop(spark, some_trn, transactions.TRN_SCHEMA, f"{scratch}/trn/{n}")
        drop(spark, some_pay, payments.PAYMENT_SCHEMA, f"{scratch}/pay/{n}")
        run_until_caught_up(outcomes.start_paid_spending(
            transactions.transaction_stream(spark, f"{scratch}/trn/*", 1), payments.payment_stream(spark, f"{scratch}/pay/*", 1),
            items(spark), f"{scratch}/sales", f"{scratch}/totals", f"{scratch}/ck",
        ))
        trn, pay = trn + some_trn, pay + some_pay
        status, expected = last_status(pay), {}
        for t in {t[0]: t for t in trn if t[1]}.values():
            paid = status.get(t[0]) == "successful"
            count, n_paid, amounts = expected.get(t[1], (0, 0, []))
            expected[t[1]] = (count + 1, n_paid + paid, amounts + ([cost[t[2]]] if paid and t[2] in cost else []))
        found = {r.membership_id: (r.transactions, r.paid, r.spending) for r in outcomes.read_paid_spending(spark, f"{scratch}/totals").collect()}
        assert found == {m: (c, p, sum(a) if a else None) for m, (c, p, a) in expected.items()}


def test_a_batch_stopped_between_its_two_writes_is_replayed(spark, scratch):
    trn_drops, pay_drops = made_up(2)

    def run():
        run_until_caught_up(outcomes.start_paid_spending(
            transactions.transaction_stream(spark, f"{scratch}/trn/*"), payments.payment_stream(spark, f"{scratch}/pay/*"),
            items(spark), f"{scratch}/sales", f"{scratch}/totals", f"{scratch}/ck",
        ))

    for n in range(2):
        drop(spark, trn_drops[n], transactions.TRN_SCHEMA, f"{scratch}/trn/{n}")
        drop(spark, pay_drops[n], payments.PAYMENT_SCHEMA, f"{scratch}/pay/{n}")
        run()
    whole = sorted(outcomes.read_paid_spending(spark, f"{scratch}/totals").collect())
    # as if the job had stopped after the first write of its last batch: totals and commit are missing
    for path in (f"{scratch}/totals/batch_id=1", f"{scratch}/ck/commits/1", f"{scratch}/ck/commits/.1.crc"):
        shutil.move(path, f"{scratch}/lost-{len(path)}")
    run()
    assert sorted(outcomes.read_paid_spending(spark, f"{scratch}/totals").collect()) == whole


def test_months_of_a_batch_need_no_query_of_their_own(spark, scratch, monkeypatch):
    trn_drops, pay_drops = made_up(4)
    collected = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: collected.append(df.columns) or collect(df))
    for n in range(2):
        undated = [(100 + n, "a", 1, None, "failed", "u", T0, None, None)]
        drop(spark, undated if n else trn_drops[n] + undated, transactions.TRN_SCHEMA, f"{scratch}/trn/{n}")
        drop(spark, pay_drops[n], payments.PAYMENT_SCHEMA, f"{scratch}/pay/{n}")
        run_until_caught_up(outcomes.start_paid_spending(
            transactions.transaction_stream(spark, f"{scratch}/trn/*"), payments.payment_stream(spark, f"{scratch}/pay/*"),
            items(spark), f"{scratch}/sales", f"{scratch}/totals", f"{scratch}/ck",
        ))
    assert collected == []
    sold = len({t[0] for t in trn_drops[0] if t[1]}) + 2
    assert sum(r.transactions for r in outcomes.read_paid_spending(spark, f"{scratch}/totals").collect()) == sold


def test_batches_without_sales_change_no_totals(spark, scratch):
    paid = lambda n, trn_id: (n, trn_id, "card", "successful", "u", T0 + n * HOUR, None, None)
    drops = [([], [paid(0, 9)]), ([(1, "a", 1, T0, "failed", "u", T0, None, None)], []), ([], [paid(1, 8)]), ([], [paid(2, 1)])]
    found = []
    for n, (some_trn, some_pay) in enumerate(drops):
        drop(spark, some_trn, transactions.TRN_SCHEMA, f"{scratch}/trn/{n}")
        drop(spark, some_pay, payments.PAYMENT_SCHEMA, f"{scratch}/pay/{n}")
        run_until_caught_up(outcomes.start_paid_spending(
            transactions.transaction_stream(spark, f"{scratch}/trn/*"), payments.payment_stream(spark, f"{scratch}/pay/*"),
            items(spark).where("item_code < 9" if n else "false"), f"{scratch}/sales", f"{scratch}/totals", f"{scratch}/ck",
        ))
        found.append([tuple(r) for r in outcomes.read_paid_spending(spark, f"{scratch}/totals").collect()])
    assert found == [[], [("a", 1, 0, None)], [("a", 1, 0, None)], [("a", 1, 1, 10)]]


def test_unpaid_transactions(spark, scratch):
    trn_drops, pay_drops = made_up(3)
    for n in range(3):
        drop(spark, trn_drops[n], transactions.TRN_SCHEMA, f"{scratch}/trn/{n}")
        drop(spark, pay_drops[2 - n], payments.PAYMENT_SCHEMA, f"{scratch}/pay/{n}")
        run_until_caught_up(outcomes.start_payments(
            transactions.transaction_stream(spark, f"{scratch}/trn/*", 1), payments.payment_stream(spark, f"{scratch}/pay/*", 1), f"{scratch}/out", f"{scratch}/ck"
        ))
    trn, pay = {t[0]: t for d in trn_drops for t in d}, [p for d in pay_drops for p in d]
    now, expected = max([t[6] for t in trn.values()] + [p[5] for p in pay]), {}
    for key, t in trn.items():
        tried = [p[3] for p in pay if p[1] == key and p[5] <= t[3] + 24 * HOUR]
        if t[3] + 24 * HOUR < now and "successful" not in tried:
            expected[key] = len(tried)
    found = outcomes.read_unpaid(spark, f"{scratch}/out").collect()
    assert {r.trn_id: r.attempts for r in found} == expected and len(found) == len(expected)


def test_unpaid_transactions_with_missing_values(spark, scratch):
    trn = [(1, None, None, T0, None, "u", T0, None, None), (2, "a", 1, None, "failed", "u", T0, None, None), (None, "b", 1, T0, "failed", "u", T0, None, None), (3, "c", 1, T0, "failed", "u", None, None, None)]
    pay = [(1, 1, "card", None, "u", T0, None, None), (2, 1, "card", "successful", "u", None, None, None), (3, 3, "card", "successful", "u", T0 + 24 * HOUR, None, None), (4, 4, "card", "failed", "u", T0 + 25 * HOUR, None, None)]
    drop(spark, trn, transactions.TRN_SCHEMA, f"{scratch}/trn/0")
    drop(spark, pay, payments.PAYMENT_SCHEMA, f"{scratch}/pay/0")
    run_until_caught_up(outcomes.start_payments(
        transactions.transaction_stream(spark, f"{scratch}/trn/*"), payments.payment_stream(spark, f"{scratch}/pay/*"), f"{scratch}/out", f"{scratch}/ck"
    ))
    found = [tuple(r) for r in outcomes.read_unpaid(spark, f"{scratch}/out").orderBy("trn_id").collect()]
    assert found == [(None, "b", 1, T0, "failed", 0), (1, None, None, T0, None, 1)]
    assert outcomes.read_unpaid(spark, f"{scratch}/none").collect() == []


def test_updates_are_brought_together_once_and_without_attempts(spark, scratch):
    spark.createDataFrame([], outcomes.PAYMENT_SCHEMA).write.parquet(f"{scratch}/out/batch_id=0")
    plan = outcomes.read_unpaid(spark, f"{scratch}/out")._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(trn_id" in line]
    assert len(moves) == 1 and "max_by(attempts" not in plan


def test_late_transactions_join_visits(spark, scratch):
    at = lambda *minutes: [(i, "a", 1 + i % 2, T0 + m * MINUTE, "failed", "u", T0, None, None) for i, m in minutes]
    drops = [at((1, 0), (2, 60), (3, 200)), at((3, 200), (4, 30), (5, 231)), at((6, 215), (7, -31))]
    found = []
    for n, rows in enumerate(drops):
        drop(spark, rows, transactions.TRN_SCHEMA, f"{scratch}/trn/{n}")
        run_until_caught_up(sessions.start_visits(transactions.transaction_stream(spark, f"{scratch}/trn/*", 1), items(spark), f"{scratch}/out", f"{scratch}/ck"))
        rows = sessions.read_visits(spark, f"{scratch}/out").orderBy("session_start").collect()
        found.append([((r.session_start - T0) // MINUTE, (r.session_end - T0) // MINUTE, r.transactions, r["items"], r.value) for r in rows])
    assert found[0] == [(0, 0, 1, 1, 7), (60, 60, 1, 1, 10), (200, 200, 1, 1, 7)]
    assert found[1] == [(0, 60, 3, 2, 27), (200, 200, 1, 1, 7), (231, 231, 1, 1, 7)]
    assert found[2] == [(-31, -31, 1, 1, 7), (0, 60, 3, 2, 27), (200, 231, 3, 2, 24)]


def test_visits_keep_no_growing_state(spark, scratch):
    rows = [(i, "a", 1, T0 + i * MINUTE, "failed", "u", T0, None, None) for i in range(3)]
    drop(spark, rows, transactions.TRN_SCHEMA, f"{scratch}/trn/0")
    query = sessions.start_visits(transactions.transaction_stream(spark, f"{scratch}/trn/*"), items(spark), f"{scratch}/out", f"{scratch}/ck")
    run_until_caught_up(query)
    assert [p["stateOperators"] for p in query.recentProgress if p["numInputRows"]] == [[]]
    assert [r.transactions for r in sessions.read_visits(spark, f"{scratch}/out").collect()] == [3]
