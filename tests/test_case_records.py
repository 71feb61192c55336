"""Case payloads and exports with awkward contents lose nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators import cases
from kestrel.sources import exports


def test_bodies_with_repeated_keys_give_rows(spark):
    bodies = [  # made-up payloads
        '[{"Date": "2022-01-01", "Country": "A", "Country": "B", "Cases": 5, "Cases": 6, "Location": {"Lat": 1.5, "Lon": 2, "Lon": 3}}]',
        '[{"Cases": 1, "Cases": 2}] more', '{"message": 1, "message": 2}', '[{"Cases": 1, "Cases": 2}', '[{"Cases": 1, "Cases": 2}, 3]', '[{"Cases": 1}]',
    ]
    payloads = spark.createDataFrame([(i, b, 200) for i, b in enumerate(bodies)], "payload_id long, body string, http_status int")
    found = {r.payload_id: tuple(r)[1:] for r in cases.json_records(payloads).collect()}
    assert found == {0: ("2022-01-01", "B", 6, None, 1.5, 3.0), 4: (None, None, 2, None, None, None), 5: (None, None, 1, None, None, None)}
    problems = {r.payload_id: r.p for r in payloads.select("payload_id", cases.payload_problem(F.col("body"), F.col("http_status")).alias("p")).collect()}
    assert problems == {0: None, 1: "bad_json", 2: "not_array", 3: "bad_json", 4: None, 5: None}


def test_every_text_survives_the_csv_export(spark, scratch):
    texts = ["\\N", "\\\\N", "\\\\\\N", "N", "\\", "", None, 'a"b\\', "x\ny", '"', "a,b", " padded ", "é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    exports.write_csv(rows, f"{scratch}/csv")
    assert sorted(tuple(r) for r in exports.read_csv(spark, f"{scratch}/csv", rows.schema).collect()) == list(enumerate(texts))
