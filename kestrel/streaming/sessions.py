"""Shopping visits put together from single-item transactions as they stream in.

Transactions of a member that fall into the same half hour surely belong to one visit. Each micro-batch puts these
together and writes them; nothing is looked up in earlier batches, so a batch costs the same however many came before.
Visits are the chains of half hours without a longer pause. They are built when the result is read, which also drops
copies that arrived in different batches. A member's transactions of half an hour must fit into a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.commerce import MONEY, current_items
from kestrel.streaming.common import micros_between, read_batches, write_batch

PAUSE_MICROS = 30 * 60 * 1_000_000

SLOT_SCHEMA = T.StructType([
    T.StructField("membership_id", T.StringType()),
    T.StructField("slot", T.LongType()),
    T.StructField("sales", T.ArrayType(T.StructType([
        T.StructField("trn_id", T.LongType()),
        T.StructField("trn_date", T.TimestampNTZType()),
        T.StructField("item_code", T.LongType()),
        T.StructField("cost", T.DecimalType(26, 6)),
    ]))),
])


def start_visits(stream: DataFrame, items: DataFrame, slots_out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Transactions per member and half hour of each micro-batch. Prices come from the item catalogue."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', trn_date)")
    slot = ((micros - F.pmod(micros, F.lit(PAUSE_MICROS))) / PAUSE_MICROS).cast("bigint")
    sale = F.struct("trn_id", "trn_date", "item_code", F.col("cost").cast("decimal(26,6)").alias("cost"))

    def write(batch: DataFrame, batch_id: int) -> None:
        cost = current_items(items).select("item_code", "cost")
        priced = batch.where("membership_id IS NOT NULL").join(cost, "item_code", "left")
        write_batch(priced.groupBy("membership_id", slot.alias("slot")).agg(F.collect_set(sale).alias("sales")), slots_out, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_visits(spark: SparkSession, slots_out: str) -> DataFrame:
    """One row per visit: its start and end, transactions, different items and value (NULL if no item has a price)."""
    # both groupings below need only this one shuffle
    stored = read_batches(spark, slots_out, SLOT_SCHEMA).repartition("membership_id", "slot")
    sales = stored.select("membership_id", "slot", "batch_id", F.inline("sales")).groupBy("membership_id", "slot", "trn_id").agg(
        F.max("trn_date").alias("trn_date"), F.max("item_code").alias("item_code"), F.max_by("cost", "batch_id").alias("cost")
    )
    slots = sales.groupBy("membership_id", "slot").agg(
        F.min("trn_date").alias("first"), F.max("trn_date").alias("last"), F.count("*").alias("transactions"),
        F.collect_set("item_code").alias("items"), F.sum("cost").cast(MONEY).alias("value"),
    )
    member = Window.partitionBy("membership_id").orderBy("slot")
    pause = micros_between("_before", "first")
    starts = slots.withColumn("_before", F.lag("last").over(member)).withColumn("_new", F.coalesce(pause > PAUSE_MICROS, F.lit(True)).cast("int"))
    visits = starts.withColumn("_visit", F.sum("_new").over(member)).groupBy("membership_id", "_visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("transactions").alias("transactions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("bigint").alias("items"), F.sum("value").cast(MONEY).alias("value"),
    )
    return visits.drop("_visit")
