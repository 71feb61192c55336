"""Maintain the deduplicated case table as payloads are fetched.

Each micro-batch of payloads is parsed on the executors; unusable payloads go to quarantine,
and the batch's records are merged into the latest published case table: per (Country, day) the
record from the latest fetch (ties: larger ``payload_id``) wins, so a record from an older fetch
arriving late never replaces a newer one. Merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.cases import EXPORT_COLUMNS, RECORD_COLUMNS, case_payload_quarantine, json_records, with_periods
from kestrel.streaming.common import file_stream, latest_version, publish_version, read_batches, read_version, write_batch

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
TABLE_SCHEMA = T.StructType([
    T.StructField("Country", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Cases", T.LongType()),
    T.StructField("TotalCases", T.LongType()),
    T.StructField("Location_Lat", T.DoubleType()),
    T.StructField("Location_Lon", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload_id", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def payload_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, source, PAYLOAD_SCHEMA, files_per_batch)


def merge_records(table: DataFrame, records: DataFrame) -> DataFrame:
    """Per (Country, day) the record of the latest fetch among the table and the new records."""
    both = table.unionByName(records.select(*[f.name for f in TABLE_SCHEMA.fields]))
    values = [c for c in RECORD_COLUMNS if c != "Country"] + ["fetched_at", "payload_id"]
    return (
        both.groupBy("Country", "day")
        .agg(F.max_by(F.struct(*values), F.struct("fetched_at", "payload_id")).alias("r"))
        .select("Country", "day", *[F.col(f"r.{c}").alias(c) for c in values])
    )


def start_case_records(
    stream: DataFrame, table_root: str, quarantine_out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(case_payload_quarantine(batch), quarantine_out, batch_id)
        records = json_records(batch, ["payload_id", "fetched_at"]).withColumn(
            "day", F.try_to_date(F.substring("Date", 1, 10), "yyyy-MM-dd")
        ).where(F.col("day").isNotNull())
        # a batch that runs again must not read the version it is about to write
        before = latest_version(spark, table_root, below=batch_id)
        current = spark.createDataFrame([], TABLE_SCHEMA) if before is None else read_version(spark, table_root, TABLE_SCHEMA, before)
        publish_version(merge_records(current, records), table_root, batch_id)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_case_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest case table with its periods, as the export shows it."""
    current = read_version(spark, table_root, TABLE_SCHEMA)
    if current is None:
        current = spark.createDataFrame([], TABLE_SCHEMA)
    return with_periods(current).select(*EXPORT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_out: str) -> DataFrame:
    return read_batches(spark, quarantine_out, QUARANTINE_SCHEMA).drop("batch_id")
