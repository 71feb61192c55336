"""Building blocks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kestrel.session import settings


def micros_between(start: str, end: str) -> Column:
    """Microseconds from column ``start`` to column ``end`` (zone-less timestamps)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def event_instant(ntz: str) -> Column:
    """A zone-less timestamp column as the instant it names in UTC, for watermarks.

    Watermarks need a TIMESTAMP; converting through microseconds since the epoch keeps the
    result independent of the session time zone.
    """
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ntz}`))")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output to ``<root>/batch_id=<n>``.

    The folder is replaced as a whole, so when Spark replays a batch after a failure the replay
    overwrites the earlier attempt instead of adding to it.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs under ``root`` with their ``batch_id``; empty when none exist."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: each key's row from the latest micro-batch that changed it."""
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    # column by column, numbers and times are aggregated without a sort, which a struct of them would need
    return updates.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                fmt: str = "parquet", bytes_per_batch: int | None = None) -> DataFrame:
    """New files under ``path`` (oldest first) as a stream with a fixed schema.

    A micro-batch has a fixed cost in every state partition. ``bytes_per_batch`` keeps the number of batches near the
    amount of data; with ``files_per_batch`` it grows with the number of files, however small they are.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.load(path)


_STORE = "spark.sql.streaming.stateStore"
#: State on disk with bounded memory. Each micro-batch stores only what it changed.
ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def start_with_state(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a query whose state grows with its input. A query keeps the settings it was started with.

    Spark's default store holds all state in memory and copies it for every micro-batch.
    A checkpoint goes on with the store that it began with.
    """
    with settings(spark, ON_DISK):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until a query started with ``trigger(availableNow=True)`` has finished."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def version_log_schema() -> T.StructType:
    return T.StructType([T.StructField("version", T.LongType())])


def publish_version(df: DataFrame, root: str, version: int) -> None:
    """Write a complete new version of a table, then record it as readable.

    A version folder is listed in ``<root>/_versions`` only after its write has committed, so
    readers never see a partial version; a replayed batch rewrites its own version folder.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{root}/v={version}")
    spark.createDataFrame([(version,)], version_log_schema()).write.mode("append").parquet(f"{root}/_versions")


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The latest published version, or the latest one ``below`` a number; None if there is none."""
    try:
        log = spark.read.schema(version_log_schema()).parquet(f"{root}/_versions")
        row = (log if below is None else log.where(F.col("version") < below)).agg(F.max("version")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    return row[0] if row else None


def read_version(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame | None:
    """The given (default: latest) published version of a table, or None before the first."""
    version = latest_version(spark, root) if version is None else version
    if version is None:
        return None
    return spark.read.schema(schema).parquet(f"{root}/v={version}")
