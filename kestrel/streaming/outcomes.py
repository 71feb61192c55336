"""Transactions and their payment attempts read as two streams.

Both feeds become one stream of events that is aggregated per ``trn_id``, so a payment may be read before or after
its transaction and any time later. Results never depend on how the feeds are cut into files. The state grows
with the number of transactions and is kept on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.commerce import MONEY, SUCCESSFUL, current_items, month_of
from kestrel.streaming.common import latest_per_key, read_batches, start_with_state, write_batch


TRN_FIELDS = T.StructType([
    T.StructField("membership_id", T.StringType()),
    T.StructField("item_code", T.LongType()),
    T.StructField("trn_date", T.TimestampNTZType()),
    T.StructField("status_code", T.StringType()),
])
ATTEMPT_FIELDS = T.StructType([
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("payment_id", T.LongType()),
    T.StructField("status", T.StringType()),
])


def events(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Both feeds with ``trn_id``, ``created_date`` and either ``trn`` or ``attempt``."""
    trn = F.struct("membership_id", "item_code", "trn_date", "status_code")
    attempt = F.struct("created_date", "payment_id", F.col("payment_status_code").alias("status"))
    sold = transactions.select("trn_id", "created_date", trn.alias("trn"), F.lit(None).cast(ATTEMPT_FIELDS).alias("attempt"))
    return sold.unionByName(payments.select("trn_id", "created_date", F.lit(None).cast(TRN_FIELDS).alias("trn"), attempt.alias("attempt")))


def _start(updates: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_with_state(updates.sparkSession, writer, available_now)


# ---------------------------------------------------------------------------------------------
# transactions that nobody paid in time

PAYMENT_SCHEMA = T.StructType([
    T.StructField("trn_id", T.LongType()),
    T.StructField("trn", TRN_FIELDS),
    T.StructField("attempts", T.ArrayType(ATTEMPT_FIELDS)),
    T.StructField("last_read", T.TimestampNTZType()),
])


def start_payments(transactions: DataFrame, payments: DataFrame, updates_out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each transaction with its attempts, as update rows per micro-batch. One transaction's attempts must fit into a row."""
    grouped = events(transactions, payments).groupBy("trn_id").agg(
        F.max("trn").alias("trn"), F.collect_set("attempt").alias("attempts"), F.max("created_date").alias("last_read")
    )
    return _start(grouped, lambda df, n: write_batch(df, updates_out, n), checkpoint, available_now)


def read_unpaid(spark: SparkSession, updates_out: str, hours: int = 24) -> DataFrame:
    """Transactions without a successful payment ``hours`` after they were made, and how often payment was tried until then.

    Time stands at the latest arrival of either feed. Only transactions whose time is up by then are listed.
    """
    updates = read_batches(spark, updates_out, PAYMENT_SCHEMA)
    deadline = F.col("trn.trn_date") + F.expr(f"INTERVAL '{hours}' HOUR")
    in_time = F.filter("attempts", lambda a: a["created_date"] <= deadline)
    paid = F.exists(in_time, lambda a: F.coalesce(a["status"] == SUCCESSFUL, F.lit(False)))
    due = deadline < updates.agg(F.max("last_read")).scalar()
    # judged before the latest update is chosen, so lists of attempts don't move, nor anything else of what was paid
    unpaid = F.when(due & ~paid, F.struct("trn.*", F.size(in_time).cast("bigint").alias("attempts")))
    latest = latest_per_key(updates.select("trn_id", "batch_id", unpaid.alias("unpaid")), ["trn_id"])
    return latest.where("unpaid IS NOT NULL").select("trn_id", "unpaid.*")


# ---------------------------------------------------------------------------------------------
# what each member has paid

SALE_SCHEMA = T.StructType([
    T.StructField("trn_id", T.LongType()),
    T.StructField("membership_id", T.StringType()),
    T.StructField("paid", T.BooleanType()),
    T.StructField("amount", T.DecimalType(26, 6)),
    T.StructField("month", T.StringType()),
])
CHANGE_SCHEMA = T.StructType([
    T.StructField("membership_id", T.StringType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("paid", T.LongType()),
    T.StructField("priced", T.LongType()),
    T.StructField("spending", T.DecimalType(36, 6)),
])


def start_paid_spending(
    transactions: DataFrame, payments: DataFrame, items: DataFrame, sales_out: str, totals_out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Member totals brought up to date with every micro-batch.

    Each batch writes the transactions that it changed to ``sales_out`` and what that adds to or takes from
    each member's totals to ``totals_out``. The amount taken back is the one that was added. The former state of changed
    transactions is looked up only in the months in which they were made. A replayed batch replaces its own output.
    """
    last = F.max_by("attempt.status", F.when(F.col("attempt").isNotNull(), F.struct("attempt.created_date", "attempt.payment_id")))
    grouped = events(transactions, payments).groupBy("trn_id").agg(F.max("trn").alias("trn"), last.alias("status"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cost = current_items(items).select("item_code", "cost")
        paid = F.coalesce(F.col("status") == SUCCESSFUL, F.lit(False))
        sales = batch.where("trn.membership_id IS NOT NULL").select("trn_id", "trn.*", paid.alias("paid")).join(cost, "item_code", "left")
        sales = sales.select("trn_id", "membership_id", "paid", F.when(F.col("paid"), F.col("cost")).cast("decimal(26,6)").alias("amount"), month_of("trn_date").alias("month"))
        seen = Observation()
        write_batch(sales.observe(seen, F.collect_set("month").alias("months")), sales_out, batch_id)

        new = spark.read.schema(SALE_SCHEMA).parquet(f"{sales_out}/batch_id={batch_id}")
        months = seen.get["months"]  # as many as the calendar has
        before = read_batches(spark, sales_out, SALE_SCHEMA).where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
        old = latest_per_key(before.join(new.select("trn_id"), "trn_id", "left_semi"), ["trn_id"])
        signed = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        changes = signed.groupBy("membership_id").agg(
            F.sum("sign").alias("transactions"),
            F.sum(F.when(F.col("paid"), F.col("sign")).otherwise(0)).alias("paid"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
            F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))), F.lit(0)).cast(MONEY).alias("spending"),
        )
        write_batch(changes, totals_out, batch_id)

    return _start(grouped, write, checkpoint, available_now)


def read_paid_spending(spark: SparkSession, totals_out: str) -> DataFrame:
    """Transactions, paid transactions and paid spending per member as of the last batch; NULL where nothing paid has a price."""
    totals = read_batches(spark, totals_out, CHANGE_SCHEMA).groupBy("membership_id").agg(*[F.sum(c).alias(c) for c in ("transactions", "paid", "priced", "spending")])
    return totals.select("membership_id", "transactions", "paid", F.when(F.col("priced") > 0, F.col("spending")).cast(MONEY).alias("spending"))
