"""Case counts fetched from a daily JSON API: parse, deduplicate and roll up into chart series.

Payload bodies are parsed on the executors with Spark's Variant type: ``try_parse_json`` tells
broken text from valid JSON, a cast to ``array<variant>`` tells arrays from error objects, and
``try_variant_get`` reads each field with NULL for a missing or mistyped value. No payload is
ever parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_COLUMNS = ["Date", "Country", "Cases", "TotalCases", "Location_Lat", "Location_Lon"]
EXPORT_COLUMNS = [
    "Country", "day", "Date", "Cases", "TotalCases", "Location_Lat", "Location_Lon", "MonthPeriod", "YearPeriod",
]


END_OF_BODY = "end of payload"


RECORD = "Date string, Country string, Cases string, TotalCases string, Location struct<Lat: string, Lon: string>"


def parsed(body: Column) -> Column:
    """The body as a Variant, or NULL unless all of it is one JSON value.

    The parser stops after the first value. So the body is parsed as the first of two elements,
    and text after it, even a closing bracket, leaves no array of exactly these two. Where an object repeats a
    key, the last value counts.
    """
    framed = F.concat(F.lit("["), body, F.lit(f',"{END_OF_BODY}"]'))
    both = F.try_variant_get(F.try_parse_json(framed), "$", "array<variant>")
    whole = (F.size(both) == 2) & (F.try_variant_get(F.get(both, 1), "$", "string") == END_OF_BODY)
    return F.when(both.isNotNull(), F.when(whole, F.get(both, 0))).otherwise(_with_repeated_keys(framed))


def _with_repeated_keys(framed: Column) -> Column:
    """A framed body that Variants reject because an object repeats a key, reduced to the fields of records."""
    both = F.from_json(framed, "array<string>")
    whole = (F.size(both) == 2) & (F.get(both, 1) == END_OF_BODY)
    text = F.get(both, 0)
    objects = F.filter(F.from_json(text, "array<string>"), lambda r: F.ltrim(r).startswith("{"))
    records = F.to_json(F.transform(objects, lambda r: F.from_json(r, RECORD)))
    return F.when(whole, F.try_parse_json(F.when(F.ltrim(text).startswith("["), records).otherwise("{}")))


def _records_array(body: Column) -> Column:
    return F.try_variant_get(parsed(body), "$", "array<variant>")


def json_records(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per JSON object in each payload body that is a JSON array.

    NULL, truncated, non-JSON and non-array bodies give no rows and no failure; array elements
    that are not objects are skipped. The nested ``Location`` object becomes two columns.
    """
    keep = keep or ["payload_id"]
    exploded = payloads.select(*keep, F.explode(_records_array(F.col("body"))).alias("r"))
    r = F.col("r")
    objects = exploded.where(F.schema_of_variant(r).startswith("OBJECT"))
    return objects.select(
        *keep,
        F.try_variant_get(r, "$.Date", "string").alias("Date"),
        F.try_variant_get(r, "$.Country", "string").alias("Country"),
        F.try_variant_get(r, "$.Cases", "bigint").alias("Cases"),
        F.try_variant_get(r, "$.TotalCases", "bigint").alias("TotalCases"),
        F.try_variant_get(r, "$.Location.Lat", "double").alias("Location_Lat"),
        F.try_variant_get(r, "$.Location.Lon", "double").alias("Location_Lon"),
    )


def payload_problem(body: Column, status: Column) -> Column:
    """Why a payload is unusable (first that applies), or NULL when it is usable."""
    value = parsed(body)
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(value.isNull(), F.lit("bad_json"))
        .when(F.try_variant_get(value, "$", "array<variant>").isNull(), F.lit("not_array"))
        .when(F.coalesce(status != 200, F.lit(True)), F.lit("bad_status"))
    )


def case_payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Fetched payloads that cannot be used, with the reason, so the fetch can be retried."""
    return payloads.select(
        "payload_id", "country", "fetched_at", "http_status",
        payload_problem(F.col("body"), F.col("http_status")).alias("reason"),
    ).where(F.col("reason").isNotNull())


def latest_case_records(payloads: DataFrame) -> DataFrame:
    """One record per (Country, day) from the latest fetch (ties by larger ``payload_id``).

    ``day`` is the first ten characters of ``Date`` as a date; records whose day does not parse
    are dropped. The choice is a ``max_by`` aggregate, so a country fetched far more often than
    the others is combined map-side instead of collected in one task.
    """
    recs = json_records(payloads, ["payload_id", "fetched_at"]).withColumn(
        "day", F.try_to_date(F.substring("Date", 1, 10), "yyyy-MM-dd")
    ).where(F.col("day").isNotNull())
    return (
        recs.groupBy("Country", "day")
        .agg(F.max_by(F.struct(*RECORD_COLUMNS), F.struct("fetched_at", "payload_id")).alias("r"))
        .select("Country", "day", *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS if c != "Country"])
    )


def with_periods(records: DataFrame) -> DataFrame:
    """Adds ``MonthPeriod`` and ``YearPeriod``: the first 7 and 4 characters of ``Date``."""
    return records.select(
        *EXPORT_COLUMNS[:7],
        F.substring("Date", 1, 7).alias("MonthPeriod"),
        F.substring("Date", 1, 4).alias("YearPeriod"),
    )


def case_export_rows(payloads: DataFrame) -> DataFrame:
    """The export table: deduplicated records with their month and year periods."""
    return with_periods(latest_case_records(payloads)).select(*EXPORT_COLUMNS)


def filter_period(export: DataFrame, month: str) -> DataFrame:
    """Export rows of one month (``yyyy-MM``)."""
    return export.where(F.col("MonthPeriod") == month)


GRAINS = [("day", "yyyy-MM-dd"), ("month", "yyyy-MM"), ("year", "yyyy")]


def cases_over_time(export: DataFrame) -> DataFrame:
    """New cases and running total per country at day, month and year grain.

    Each record is tagged with its three periods and aggregated once; ``total_cases`` is the
    ``TotalCases`` of the period's latest day.
    """
    tagged = export.select(
        "Country", "day", "Cases", "TotalCases",
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("grain"), F.date_format("day", fmt).alias("period")) for g, fmt in GRAINS
        ])).alias("g"),
    )
    return tagged.groupBy("Country", F.col("g.grain").alias("grain"), F.col("g.period").alias("period")).agg(
        F.sum("Cases").cast("bigint").alias("new_cases"),
        F.max_by("TotalCases", "day").alias("total_cases"),
        F.count(F.lit(1)).alias("days"),
    )


def rolling_7day_cases(export: DataFrame) -> DataFrame:
    """Mean of non-NULL ``Cases`` over the seven calendar days ending at each row's day.

    The frame is a range over the day number, so missing days are absent rather than zero. A
    country's series is at most one row per day, which bounds each window partition.
    """
    w = Window.partitionBy("Country").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return export.select(
        "Country", "day",
        F.avg("Cases").over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def case_series_gaps(export: DataFrame) -> DataFrame:
    """Per country: first and last day, days present, calendar days missing between, NULL counts."""
    return export.groupBy("Country").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_present"),
        F.count_if(F.col("Cases").isNull()).alias("null_cases"),
    ).select(
        "Country", "first_day", "last_day", "days_present",
        (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("bigint").alias("days_missing"),
        "null_cases",
    )


def case_reporting_lag(payloads: DataFrame) -> DataFrame:
    """Per country: how long after a day ends its record first appears in a fetched payload.

    For each (Country, day) the first fetch holding a record for it is found (a ``min``
    aggregate, combined map-side); the lag is that fetch time minus the end of the day, in hours.
    """
    recs = json_records(payloads, ["payload_id", "fetched_at"]).withColumn(
        "day", F.try_to_date(F.substring("Date", 1, 10), "yyyy-MM-dd")
    ).where(F.col("day").isNotNull())
    first = recs.groupBy("Country", "day").agg(F.min("fetched_at").alias("first_fetch"))
    day_end = F.to_timestamp_ntz(F.date_add("day", 1))
    lag = F.expr("timestampdiff(MICROSECOND, _end, first_fetch)").cast("double") / F.lit(3_600_000_000.0)
    return (
        first.withColumn("_end", day_end)
        .withColumn("lag_hours", lag)
        .groupBy("Country")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("lag_hours").alias("avg_lag_hours"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )
