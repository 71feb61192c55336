"""Readers and writers: CSV scan, raw zone, routed stage outputs, publishing, CSV export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from kestrel.sources import exports, zones
from kestrel.streaming.common import run_until_caught_up


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


HEADER = "name,email,date_of_birth,mobile_no\n"


RAW = "name string, email string, date_of_birth string, mobile_no string, filename string, run_id string"


def test_publish_round_trip_keeps_empty_text_null_and_booleans(spark, scratch):
    df = spark.createDataFrame([("", None, True, "r1"), ("x", "y", False, "r2")], "a string, b string, c boolean, run_id string")
    zones.publish_parquet(df, f"{scratch}/processed", "published_for_test")
    zones.publish_parquet(df.where("run_id = 'r1'"), f"{scratch}/processed", "published_for_test")
    got = sorted(tuple(r) for r in spark.sql("SELECT a, b, c, run_id FROM published_for_test").collect())
    assert got == [("", None, True, "r1"), ("x", "y", False, "r2")]


def test_case_export_csv_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [("Côte d'Ivoire, \"Sud\"", "2022-07-01T00:00:00Z", 5, 10, 1.25, None)],
        "Country string, Date string, Cases bigint, TotalCases bigint, Location_Lat double, Location_Lon double",
    ).select(
        "Country", F.to_date(F.substring("Date", 1, 10)).alias("day"), "Date", "Cases", "TotalCases",
        "Location_Lat", "Location_Lon", F.lit("2022-07").alias("MonthPeriod"), F.lit("2022").alias("YearPeriod"),
    )
    back = exports.export_cases_csv(rows, f"{scratch}/export").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in rows.collect()]


def test_csv_sink_writes_header_csv(spark, scratch):
    df = spark.createDataFrame([(" a ", 1), ("b,c", None)], "t string, n int")
    exports.csv_sink(df, f"{scratch}/out")
    exports.csv_sink(df.limit(1), f"{scratch}/out", single_file=True)
    back = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).schema(df.schema).csv(
        f"{scratch}/out"
    )
    assert [tuple(r) for r in back.collect()] == [(" a ", 1)]
    assert len([p for p in os.listdir(f"{scratch}/out") if p.endswith(".csv")]) == 1


def test_export_keeps_empty_text(spark, scratch):
    from kestrel.sources.exports import read_csv, write_csv

    rows = spark.createDataFrame([("", 1), (None, 2), ('a "b", c', 3)], "t string, n long")
    write_csv(rows, f"{scratch}/csv")
    assert sorted(read_csv(spark, f"{scratch}/csv", rows.schema).collect(), key=lambda r: r.n) == rows.collect()


def test_json_must_be_whole(spark):
    from kestrel.operators.cases import json_records, payload_problem
    from pyspark.sql import functions as F

    bodies = ['[{"Cases": 1}]', '[{"Cases": 1}] oops', '[{"Cases": 1}][{"Ca', '[{"Cases": 1}]]', "[]", "", '1,"end of payload"']
    rows = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    assert [r.payload_id for r in json_records(rows).collect()] == [0]
    found = rows.select(payload_problem(F.col("body"), F.lit(200)).alias("p")).collect()
    assert [r.p for r in found] == [None, "bad_json", "bad_json", "bad_json", None, "bad_json", "bad_json"]


def test_weights_are_exact_at_any_size(spark):
    from decimal import Decimal

    from kestrel.operators.commerce import kilograms
    from pyspark.sql import functions as F

    cases = [("10000000000000000.5", "0.453592370"), ("1.000001", "1000000.000000001"), ("-2.5", "0.000000001"), ("12345678901234567890.123456", "1.5")]
    rows = spark.createDataFrame([(Decimal(w), Decimal(k)) for w, k in cases], "w decimal(26,6), k decimal(18,9)")
    got = [r[0] for r in rows.select(kilograms(F.col("w"), F.col("k"))).collect()]
    import decimal

    with decimal.localcontext(prec=60, rounding=decimal.ROUND_HALF_UP):
        assert got == [(Decimal(w) * Decimal(k)).quantize(Decimal("1e-9")) for w, k in cases]


def test_streams_keep_rows_in_any_file_order(spark, scratch):
    from kestrel.streaming import transactions
    from kestrel.streaming.common import run_until_caught_up

    schema = transactions.TRN_SCHEMA
    rows = spark.range(400).selectExpr(
        "id % 300 AS trn_id", "'m' AS membership_id", "id % 7 AS item_code", "timestamp_ntz'2022-01-01' + make_dt_interval(int((id % 300) * 37 % 300)) AS trn_date",
        "'successful' AS status_code", "'x' AS created_by", "timestamp_ntz'2022-01-01' + make_dt_interval(int((id % 300) * 37 % 300)) AS created_date",
        "cast(null AS string) AS updated_by", "cast(null AS timestamp_ntz) AS updated_date",
    )
    rows.to(schema).repartition(16).write.parquet(f"{scratch}/in")
    source = lambda: transactions.transaction_stream(spark, f"{scratch}/in", 4)
    run_until_caught_up(transactions.start_dedupe(source(), f"{scratch}/out", f"{scratch}/ckpt"))
    assert transactions.read_deduplicated(spark, f"{scratch}/out").count() == 300
    run_until_caught_up(transactions.start_item_counts(source(), f"{scratch}/counts", f"{scratch}/ckpt2"))
    assert sum(r.purchases for r in transactions.read_item_counts(spark, f"{scratch}/counts").collect()) == 300
