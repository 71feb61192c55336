"""Turning points of case series: phases in which counts grow or fall at a steady rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest rows of a phase, and what another phase must at least save in squared error.
SHORTEST, PENALTY = 14, 5.0


def line_errors(x: np.ndarray, y: np.ndarray, shortest: int) -> list[np.ndarray]:
    """For each end, the squared error of the best line over the rows from each possible start to that end."""
    x, y = x - x.mean(), y - y.mean()
    sums = [np.concatenate(([0.0], np.cumsum(v))) for v in (x, y, x * x, x * y, y * y)]
    errors = []
    for end in range(len(x) + 1):
        starts = np.arange(max(0, end - shortest + 1))
        n = end - starts
        sx, sy, sxx, sxy, syy = (s[end] - s[starts] for s in sums)
        vx, vy, vxy = sxx - sx * sx / n, syy - sy * sy / n, sxy - sx * sy / n
        errors.append(np.maximum(vy - np.divide(vxy * vxy, vx, out=np.zeros_like(vx), where=vx > 0), 0))
    return errors


def borders(x: np.ndarray, y: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where phases start, and the number of rows at the end, for the division with the smallest error plus penalties."""
    n = len(x)
    if n < 2 * shortest:
        return [0, n]
    best, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = 0
    for end, errors in enumerate(line_errors(x, y, shortest)):
        if len(errors):
            total = best[: len(errors)] + errors + penalty
            came_from[end] = total.argmin()
            best[end] = total[came_from[end]] if end else 0
    found = [n]
    while found[-1]:
        found.append(int(came_from[found[-1]]))
    return found[::-1]


def series_phases(series: pd.DataFrame) -> pd.DataFrame:
    """The phases of one country's series."""
    series = series.sort_values("day")
    days = pd.to_datetime(series["day"])
    x, y = (days - days.iloc[0]).dt.days.to_numpy(float), np.log1p(series["Cases"].to_numpy(float))
    cuts = borders(x, y)
    return pd.DataFrame([
        {"Country": series["Country"].iloc[0], "first_day": series["day"].iloc[a], "last_day": series["day"].iloc[b - 1], "days": b - a, "growth": np.polyfit(x[a:b] - x[a], y[a:b], 1)[0] if b - a > 1 else None}
        for a, b in zip(cuts, cuts[1:])
    ])


def case_phases(export: DataFrame) -> DataFrame:
    """Each country's series divided into phases, with the slope of ln(Cases + 1) per day as ``growth``.

    The division has the smallest sum of squared errors plus a penalty per phase, searched exactly. Counts below 0 and
    NULL are left out; missing days don't end a phase. A country has one row a day, so a series stays small however often it was fetched.
    """
    rows = export.where("Cases >= 0").select("Country", "day", F.col("Cases").cast("double").alias("Cases"))
    return rows.groupBy("Country").applyInPandas(series_phases, "Country string, first_day date, last_day date, days bigint, growth double")
