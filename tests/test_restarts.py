"""Streams that stop between two writes of a batch and start again end like streams that never stopped."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from kestrel.streaming import cases
from kestrel.streaming.common import run_until_caught_up


def stops_at(function, call: int):
    """``function``, but its call of that number does its work and then fails."""
    calls = []

    def failing(*args):
        calls.append(args)
        function(*args)
        if len(calls) == call:
            raise RuntimeError("stopped for the test")

    return failing


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("step", ["write_batch", "publish_version"])
def test_case_records_after_a_stop_between_writes(spark, scratch, monkeypatch, step):
    # payloads are made up for the test; the second fetch corrects a day, and one body is cut off
    def body(*counts):
        return json.dumps([{"Date": f"2022-07-0{d}T00:00:00Z", "Country": "X", "Cases": n, "TotalCases": n, "Location": {"Lat": 1.0, "Lon": 2.0}} for d, n in counts])

    drops = [
        [(1, "X", dt.datetime(2022, 7, 3), 200, body((1, 5), (2, 6)))],
        [(2, "X", dt.datetime(2022, 7, 4), 200, body((2, 7), (3, 8))), (3, "X", dt.datetime(2022, 7, 4), 200, '[{"Date":')],
    ]
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, cases.PAYLOAD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/src/drop_{i}")

    def run(name):
        stream = cases.payload_stream(spark, f"{scratch}/src/*", 1)
        run_until_caught_up(cases.start_case_records(stream, f"{scratch}/{name}", f"{scratch}/{name}-bad", f"{scratch}/{name}-ck"))

    run("whole")
    with monkeypatch.context() as patch:
        patch.setattr(cases, step, stops_at(getattr(cases, step), 2))
        with pytest.raises(StreamingQueryException):
            run("stopped")
    run("stopped")
    whole, stopped = (rows_of(cases.read_case_table(spark, f"{scratch}/{name}")) for name in ("whole", "stopped"))
    assert stopped == whole and len(whole) == 3
    assert cases.read_quarantine(spark, f"{scratch}/stopped-bad").count() == 1
