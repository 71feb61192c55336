"""Latest payment attempt per transaction, maintained from the payment attempt feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.streaming.common import file_stream, latest_per_key, read_batches, start_with_state, write_batch

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("trn_id", T.LongType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_status_code", T.StringType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("updated_by", T.StringType()),
    T.StructField("updated_date", T.TimestampNTZType()),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("trn_id", T.LongType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("last_payment_id", T.LongType()),
    T.StructField("last_payment_status", T.StringType()),
])


def payment_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    return file_stream(spark, source, PAYMENT_SCHEMA, files_per_batch, bytes_per_batch=bytes_per_batch)


def start_payment_status(stream: DataFrame, updates_out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Attempts and the last attempt per ``trn_id``, as update rows per micro-batch.

    The last attempt is chosen by (``created_date``, ``payment_id``) inside the state, so an
    attempt that arrives late with an older time never replaces a newer one.
    """
    status = stream.groupBy("trn_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(
            F.struct(F.col("payment_id").alias("id"), F.col("payment_status_code").alias("status")),
            F.struct("created_date", "payment_id"),
        ).alias("last"),
    ).select("trn_id", "attempts", F.col("last.id").alias("last_payment_id"), F.col("last.status").alias("last_payment_status"))
    writer = (
        status.writeStream.outputMode("update")
        .foreachBatch(lambda df, n: write_batch(df, updates_out, n))
        .option("checkpointLocation", checkpoint)
    )
    return start_with_state(stream.sparkSession, writer, available_now)


def read_payment_status(spark: SparkSession, updates_out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, updates_out, STATUS_SCHEMA), ["trn_id"])
