"""CSV export of case records and the quarantine of unusable payloads.

The CSV is written with header, without trimming, by parallel tasks into one folder that
replaces the previous export; it is read back with an explicit schema, so numbers and dates
keep their types and no type is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_SCHEMA = T.StructType([
    T.StructField("Country", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Cases", T.LongType()),
    T.StructField("TotalCases", T.LongType()),
    T.StructField("Location_Lat", T.DoubleType()),
    T.StructField("Location_Lon", T.DoubleType()),
    T.StructField("MonthPeriod", T.StringType()),
    T.StructField("YearPeriod", T.StringType()),
])
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\\N",  # so that an empty text stays one
}


#: A file holds at most this many rows, so that large exports are read by many tasks though texts may hold line ends.
FILE_ROWS = 1_000_000


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Texts that could be taken for NULL (backslashes and an N) get one more backslash; :func:`read_csv` takes it away."""
    marked = _texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_csv(df_or_spark, path: str, schema: T.StructType) -> DataFrame:
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    read = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return _texts(read, lambda c: F.when(c.rlike(r"^\\\\+N$"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def export_cases_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write the case export as one header-CSV folder and return it read back."""
    write_csv(rows.select(*[f.name for f in EXPORT_SCHEMA.fields]), path)
    return read_csv(rows, path, EXPORT_SCHEMA)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Keep unusable payloads (id, country, fetch time, status, reason) for a retry."""
    rows.write.mode("overwrite").parquet(path)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as one header-CSV folder, replacing what was there.

    Files are written by parallel tasks; ``single_file`` funnels everything through one task
    and is only for small results a person will open. Values are not trimmed, but note that CSV
    cannot tell an empty string from NULL in every reader, so keep Parquet for round trips.
    """
    write_csv(df.coalesce(1) if single_file else df, path)
