"""Snapshots of plain Parquet tables.

Parquet tables cannot be updated in place, so a maintenance job writes its result as a new
snapshot folder and readers switch to it once the write has committed. A snapshot folder is
written once (``errorifexists``); nothing ever overwrites the snapshot that is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import run_dir


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot at ``path`` and return the committed snapshot."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_snapshot(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a fresh snapshot of ``table`` under the shared folder."""
    return write_snapshot(df, run_dir(spark, f"snapshot-{table}"))
