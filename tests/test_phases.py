"""Phases of case series equal an exhaustive search."""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

import numpy as np
import pytest

from kestrel.operators import cases, phases
from kestrel.sources.tables import read_table


def error(x, y) -> float:
    return float(((y - np.polyval(np.polyfit(x - x.mean(), y, 1), x - x.mean())) ** 2).sum())


@pytest.mark.parametrize("seed", range(8))
def test_division_is_the_best(seed):
    pick = np.random.default_rng(seed)
    x = np.sort(pick.choice(60, 30, replace=False)).astype(float)
    y = np.abs(x - x[12]) * pick.uniform(0, 0.5) + pick.normal(0, 0.4, 30)

    @lru_cache(None)
    def best(end: int) -> float:
        return min([best(s) + error(x[s:end], y[s:end]) + 1 for s in range(end - 3) if s == 0 or s >= 4], default=np.inf) if end else 0.0

    cuts = phases.borders(x, y, 4, 1.0)
    assert all(b - a >= 4 for a, b in zip(cuts, cuts[1:]))
    assert sum(error(x[a:b], y[a:b]) + 1 for a, b in zip(cuts, cuts[1:])) == pytest.approx(best(30))


def test_every_row_lies_in_one_phase(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        export = cases.case_export_rows(read_table(spark, str(data_dir / folder), "case_payloads"))
        found = phases.case_phases(export).cache()
        joined = export.where("Cases >= 0").alias("e").join(found.alias("p"), (export.Country.eqNullSafe(found.Country)) & export.day.between(found.first_day, found.last_day))
        assert joined.count() == export.where("Cases >= 0").count() == found.selectExpr("sum(days)").first()[0]


def test_turn_short_series_and_single_rows(spark):
    day = lambda i: dt.date(2022, 1, 1) + dt.timedelta(i)
    rows = [("up and down", day(i), int(np.exp(0.2 * min(i, 60 - i)) * 100)) for i in range(60)]
    rows += [("short", day(i), i) for i in range(27)] + [("one", day(0), 5), ("none", day(0), None), ("none", day(1), -1), (None, day(0), 1), (None, day(1), 1)]
    found = phases.case_phases(spark.createDataFrame(rows, "Country string, day date, Cases long")).collect()
    by_country = {}
    for r in sorted(found, key=lambda r: r.first_day):
        by_country.setdefault(r.Country, []).append(r)
    assert {k: len(v) for k, v in by_country.items()} == {"up and down": 2, "short": 1, "one": 1, None: 1}
    up, down = by_country["up and down"]
    assert up.growth == pytest.approx(0.2, abs=0.01) and down.growth == pytest.approx(-0.2, abs=0.01)
    assert by_country["one"][0].growth is None and by_country[None][0].growth == pytest.approx(0)
