"""Keep the lake copy of the user table current from the database change feed.

The feed is JSON change envelopes, one per line. Envelopes that do not parse, or lack a sequence,
key, commit time or known operation, go to a reject folder. For valid changes the state store
keeps, per ``user_id``, the change with the greatest ``change_seq`` -- deletes included, as
tombstones, so a late older change cannot bring a deleted user back.

Each micro-batch writes only the winners it changed, as its own folder, and then records the
batch in a commit log; readers use committed batches only, so a batch becomes visible once its
write is complete. The current table is the latest compacted snapshot (or the starting one) with
the latest committed winner per user applied. Writing costs what the batch costs, not what the
table costs; :func:`compact` folds the deltas into a new snapshot version when they pile up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.users import CHANGE_SCHEMA, IMAGE, USER_COLUMNS, apply_changes, change_is_valid
from kestrel.streaming.common import latest_per_key, latest_version, publish_version, read_batches, read_version, write_batch

USER_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in IMAGE]
    + [T.StructField("last_change_seq", T.LongType())]
)


def parsed_changes(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Change envelopes as columns plus ``_raw`` text and a ``_valid`` flag."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.load(source)
    parsed = lines.select(F.col("value").alias("_raw"), F.from_json("value", CHANGE_SCHEMA).alias("c"))
    return parsed.select("_raw", "c.*").withColumn("_valid", F.coalesce(change_is_valid(), F.lit(False)))


def start_rejects(changes: DataFrame, rejects_out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Malformed envelopes, kept verbatim for inspection."""
    writer = (
        changes.where(~F.col("_valid")).select(F.col("_raw").alias("envelope")).writeStream.format("parquet")
        .option("path", rejects_out).option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


WINNER_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("change_seq", T.LongType()), T.StructField("op", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in IMAGE]
)
BATCH_LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


def start_apply(
    changes: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Record each micro-batch's winning changes under ``target`` and commit the batch.

    A replayed batch rewrites its own folder and logs its id again, which changes nothing.
    """
    winners = changes.where("_valid").groupBy("user_id").agg(
        F.max_by(F.struct("change_seq", "op", *IMAGE), F.struct("change_seq", "arrived_at", "commit_ts", "op", *IMAGE)).alias("w")
    ).select("user_id", "w.*")

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*[f.name for f in WINNER_SCHEMA.fields]), f"{target}/changes", batch_id)
        batch.sparkSession.createDataFrame([(batch_id,)], BATCH_LOG_SCHEMA).write.mode("append").parquet(
            f"{target}/_committed"
        )

    writer = winners.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _read_log(spark: SparkSession, target: str) -> DataFrame:
    try:
        return spark.read.schema(BATCH_LOG_SCHEMA).parquet(f"{target}/_committed").distinct()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], BATCH_LOG_SCHEMA)


def read_users(spark: SparkSession, target: str, base: DataFrame) -> DataFrame:
    """The current user table: latest compacted snapshot plus the committed winners after it."""
    compacted_through = latest_version(spark, f"{target}/snapshots")
    snapshot = base if compacted_through is None else read_version(spark, f"{target}/snapshots", USER_SCHEMA)
    deltas = read_batches(spark, f"{target}/changes", WINNER_SCHEMA).join(_read_log(spark, target), "batch_id", "left_semi")
    if compacted_through is not None:
        deltas = deltas.where(F.col("batch_id") > compacted_through)
    return apply_changes(snapshot, latest_per_key(deltas, ["user_id"])).select(*USER_COLUMNS)


def compact(spark: SparkSession, target: str, base: DataFrame) -> None:
    """Write the current table as a snapshot version covering every committed batch so far."""
    through = _read_log(spark, target).agg(F.max("batch_id")).first()[0]
    if through is not None and through != latest_version(spark, f"{target}/snapshots"):
        publish_version(read_users(spark, target, base), f"{target}/snapshots", through)
