"""Stage and processed zones for membership runs.

Stage layout: ``<stage_root>/route=<route>/run_id=<run>/`` Parquet, one folder per route and run.
A rerun of a run replaces that run's folder in *every* route, including routes that are now
empty, and leaves other runs untouched. (Dynamic partition overwrite alone would keep a route's
stale rows when the rerun has none for it, so empty routes are replaced explicitly.)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.membership import has_id
from kestrel.sources.applications import empty_runs

ROUTE = "route"

# Routes of the legacy job: every row, rows with an ID, and rows that failed a rule.
COMPAT_ROUTES: dict[str, Callable[[], Column]] = {
    "full_data": lambda: F.lit(True),
    "successful_applications": lambda: has_id(),
    "error_records": lambda: F.col("badRecord"),
}
# Routes of the strict profile: rows with an ID, and every other row.
STRICT_ROUTES: dict[str, Callable[[], Column]] = {
    "successful": lambda: has_id(),
    "rejected": lambda: ~has_id(),
}


def write_routes(
    rows: DataFrame,
    stage_root: str,
    routes: dict[str, Callable[[], Column]] = COMPAT_ROUTES,
    runs: list[str] | None = None,
) -> None:
    """Write each route of ``rows`` per run, replacing those runs' folders in every route.

    ``runs`` names the runs being (re)processed; by default the runs present in ``rows``. Each
    row is tagged with the routes it belongs to and one parallel job writes all routes, partitioned
    by route and run, and notes which (route, run) folders it wrote. Where an earlier attempt of
    these runs left rows in a route that has none now, an empty folder replaces them.
    """
    spark = rows.sparkSession
    tags = F.array_compact(F.array(*[F.when(cond(), F.lit(name)) for name, cond in routes.items()]))
    # rebalance by (route, run): AQE sizes the write tasks, splitting a run that holds a large
    # share of the rows and merging small ones, so files are few and written in parallel
    tagged = rows.select("*", F.explode(tags).alias(ROUTE)).hint("rebalance", ROUTE, "run_id")
    seen = Observation()
    (
        # one value per route and run, so what reaches the driver is bounded by the batch's runs
        tagged.observe(seen, F.collect_set(F.concat_ws("/", ROUTE, "run_id")).alias("folders"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ROUTE, "run_id")
        .parquet(stage_root)
    )
    written = {tuple(folder.split("/", 1)) for folder in seen.get["folders"] if "/" in folder}
    targets = sorted({run for _, run in written} if runs is None else set(runs))
    for name in routes:
        silent = [run for run in targets if (name, run) not in written]
        if silent:
            old = read_route(spark, stage_root, name, rows.schema).where(F.col("run_id").isin(silent))
            for row in old.select("run_id").distinct().collect():
                spark.createDataFrame([], rows.drop("run_id").schema).write.mode("overwrite").parquet(
                    f"{route_path(stage_root, name)}/run_id={row['run_id']}"
                )


def route_path(stage_root: str, route: str) -> str:
    """Folder of one route: ``<stage_root>/route=<name>``, with one ``run_id=`` folder per run."""
    return f"{stage_root}/{ROUTE}={route}"


def read_route(spark: SparkSession, stage_root: str, route: str, schema: T.StructType) -> DataFrame:
    """One route across all runs, ``run_id`` typed as text; empty when nothing was written."""
    try:
        return spark.read.schema(schema).parquet(route_path(stage_root, route))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def publish_parquet(rows: DataFrame, processed_root: str, table: str, runs: list[str] | None = None) -> DataFrame:
    """Promote rows to the processed zone, partitioned by run, and register ``table`` for SQL.

    The runs present and those named in ``runs`` are replaced, the latter also by nothing, and a run's new files
    become visible when the write commits. The table is a view over the zone folder, so SQL
    sees every committed run.
    """
    spark = rows.sparkSession
    schema = rows.schema
    (
        rows.hint("rebalance", "run_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(processed_root)
    )
    if runs:
        empty_runs(rows, processed_root, runs)
    spark.read.schema(schema).parquet(processed_root).createOrReplaceTempView(table)
    return spark.table(table)
