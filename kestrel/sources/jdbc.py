"""Transfer tables between a relational database and the lake over JDBC.

Extraction reads one table in ``num_partitions`` parallel range queries over a numeric key, so
no single connection or task reads the whole table; loading writes a result with a bounded
number of connections and batched inserts. The database driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key, read by the database with one aggregate query."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=properties
    ).first()
    return int(bounds["lo"]), int(bounds["hi"])


def extract_table(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
    properties: dict[str, str] | None = None, bounds: tuple[int, int] | None = None, fetch_size: int = 10000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` ranges of ``column`` (rows outside the bounds still
    land in the first and last range, so nothing is lost)."""
    props = dict(properties or {}, fetchsize=str(fetch_size))
    lo, hi = bounds or key_bounds(spark, url, table, column, props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=props
    )


def load_table(
    df: DataFrame, url: str, table: str, mode: str = "append", max_connections: int = 8,
    properties: dict[str, str] | None = None, batch_size: int = 5000,
) -> None:
    """Write ``df`` into ``table`` with at most ``max_connections`` concurrent connections."""
    props = dict(properties or {}, batchsize=str(batch_size), numPartitions=str(max_connections))
    df.write.jdbc(url, table, mode=mode, properties=props)


def transactions_for_dashboard(trn: DataFrame) -> DataFrame:
    """The processed result loaded for dashboards: daily sales counts per status."""
    return trn.dropDuplicates(["trn_id"]).groupBy(
        F.to_date("trn_date").alias("day"), F.lower(F.trim("status_code")).alias("status")
    ).agg(F.count(F.lit(1)).alias("transactions"))
