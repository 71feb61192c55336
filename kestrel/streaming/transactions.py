"""Streaming jobs over the transaction feed (``trn_details`` rows arriving as files).

The feed arrives in ``created_date`` (arrival) order, with re-delivered copies of a transaction
that are identical, arrival time included. Deduplication keys on ``trn_id`` and by default remembers
every transaction, so results don't depend on how files are cut or in which order they are read.
That state is kept on disk. A caller whose files surely arrive in order can bound it with a
watermark; rows further behind than that are then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.commerce import MONEY, current_items, is_successful
from kestrel.streaming.common import event_instant, micros_between, file_stream, latest_per_key, read_batches, start_with_state, write_batch

TRN_SCHEMA = T.StructType([
    T.StructField("trn_id", T.LongType()),
    T.StructField("membership_id", T.StringType()),
    T.StructField("item_code", T.LongType()),
    T.StructField("trn_date", T.TimestampNTZType()),
    T.StructField("status_code", T.StringType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("updated_by", T.StringType()),
    T.StructField("updated_date", T.TimestampNTZType()),
])
TRN_COLUMNS = [f.name for f in TRN_SCHEMA.fields]


def transaction_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    return file_stream(spark, source, TRN_SCHEMA, files_per_batch, bytes_per_batch=bytes_per_batch)


def deduplicated(stream: DataFrame, dedupe_window: str | None = None) -> DataFrame:
    """Each ``trn_id`` once; copies that arrive in later micro-batches are dropped too.

    With ``dedupe_window``, transactions are forgotten once arrivals have moved that far past them,
    and rows that far out of order are lost.
    """
    if dedupe_window is None:
        return stream.dropDuplicates(["trn_id"])
    return (
        stream.withColumn("_arrival", event_instant("created_date"))
        .withWatermark("_arrival", dedupe_window)
        .dropDuplicatesWithinWatermark(["trn_id"])
    )


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each transaction once to a Parquet folder (the file sink commits exactly once)."""
    writer = (
        deduplicated(stream).select(*TRN_COLUMNS).writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return start_with_state(stream.sparkSession, writer, available_now)


def read_deduplicated(spark: SparkSession, sink: str) -> DataFrame:
    """The committed output of :func:`start_dedupe` (files of unfinished batches are ignored)."""
    return spark.read.schema(TRN_SCHEMA).parquet(sink)


LATE_SCHEMA = T.StructType([
    T.StructField("trn_id", T.LongType()),
    T.StructField("trn_date", T.TimestampNTZType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("delay_hours", T.DoubleType()),
])


def delay_hours() -> F.Column:
    return micros_between("trn_date", "created_date").cast("double") / F.lit(3_600_000_000.0)


def start_late_quarantine(
    stream: DataFrame, main_out: str, late_out: str, checkpoint: str, late_after_hours: float = 24.0,
    available_now: bool = True,
) -> StreamingQuery:
    """Deduplicated transactions to ``main_out``; those arriving more than ``late_after_hours``
    after they happened also to ``late_out``. Both outputs are written per micro-batch."""

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*TRN_COLUMNS), main_out, batch_id)
        # read back what was written: using the batch again would deduplicate it again, with its state
        rows = batch.sparkSession.read.schema(TRN_SCHEMA).parquet(f"{main_out}/batch_id={batch_id}")
        late = rows.select("trn_id", "trn_date", "created_date", delay_hours().alias("delay_hours")).where(
            F.col("delay_hours") > late_after_hours
        )
        write_batch(late, late_out, batch_id)

    writer = deduplicated(stream).writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return start_with_state(stream.sparkSession, writer, available_now)


def read_late(spark: SparkSession, late_out: str) -> DataFrame:
    return read_batches(spark, late_out, LATE_SCHEMA).drop("batch_id")


ITEM_COUNT_SCHEMA = T.StructType([
    T.StructField("item_code", T.LongType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("last_trn_date", T.TimestampNTZType()),
])


def start_item_counts(stream: DataFrame, updates_out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running purchases and last purchase time per item, emitted as updates per micro-batch.

    The per-item state is combined map-side before the state store, so the item in a tenth of
    all sales costs no more than any other.
    """
    counts = deduplicated(stream).groupBy("item_code").agg(
        F.count(F.lit(1)).alias("purchases"), F.max("trn_date").alias("last_trn_date")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, n: write_batch(df, updates_out, n))
        .option("checkpointLocation", checkpoint)
    )
    return start_with_state(stream.sparkSession, writer, available_now)


def read_item_counts(spark: SparkSession, updates_out: str) -> DataFrame:
    """The live most-bought view: each item's latest running count."""
    return latest_per_key(read_batches(spark, updates_out, ITEM_COUNT_SCHEMA), ["item_code"]).select(
        "item_code", "purchases", "last_trn_date"
    )


DAY_MEMBER_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("membership_id", T.StringType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("successful", T.LongType()),
    T.StructField("value", T.DecimalType(36, 6)),
])


def start_daily_sales(
    stream: DataFrame, items: DataFrame, updates_out: str, checkpoint: str, lateness: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running sales per day of ``trn_date``, accepting rows however late they arrive.

    State is kept per (day, member), which makes the distinct-member count exact without a
    distinct aggregate. With ``lateness``, a day's state is dropped once events have moved that far
    past it, and rows that come later still are lost.
    Each micro-batch emits the (day, member) rows it changed; :func:`read_daily_sales` rolls
    the latest of them up per day. Prices come from the item catalogue (a static join).
    """
    cost = current_items(items).select("item_code", F.col("cost").alias("_cost"))
    ev = stream.withColumn("_event", event_instant("trn_date"))
    if lateness is None:
        deduped = ev.dropDuplicates(["trn_id"])
    else:
        deduped = ev.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["trn_id"])
    priced = deduped.join(cost, "item_code", "left").withColumn("_ok", is_successful())
    per_member_day = priced.groupBy(
        F.window("_event", "1 day"), F.to_date("trn_date").alias("day"), "membership_id"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("_ok")).alias("successful"),
        F.sum(F.when(F.col("_ok"), F.col("_cost"))).cast(MONEY).alias("value"),
    ).drop("window")
    writer = (
        per_member_day.writeStream.outputMode("update")
        .foreachBatch(lambda df, n: write_batch(df, updates_out, n))
        .option("checkpointLocation", checkpoint)
    )
    return start_with_state(stream.sparkSession, writer, available_now)


def read_daily_sales(spark: SparkSession, updates_out: str) -> DataFrame:
    latest = latest_per_key(read_batches(spark, updates_out, DAY_MEMBER_SCHEMA), ["day", "membership_id"])
    return latest.groupBy("day").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("successful").cast("bigint").alias("successful"),
        F.count("membership_id").alias("members"),
        F.sum("value").cast(MONEY).alias("value"),
    )
