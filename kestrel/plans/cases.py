"""Case-count export jobs over the fetched ``case_payloads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import cases, phases
from kestrel.session import run_dir
from kestrel.sources import exports
from kestrel.sources.tables import read_table

# The month the legacy export job showed.
DEFAULT_PERIOD = "2022-07"


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_payloads")


def json_records_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per JSON record of each fetched case payload."""
    return cases.json_records(_payloads(spark, root))


def case_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable case payloads with the reason."""
    return cases.case_payload_quarantine(_payloads(spark, root))


def cases_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the export CSV (and the quarantine of broken payloads); return the CSV read back."""
    out = run_dir(spark, "cases-export")
    payloads = _payloads(spark, root)
    exports.write_quarantine(cases.case_payload_quarantine(payloads), f"{out}/quarantine")
    return exports.export_cases_csv(cases.case_export_rows(payloads), f"{out}/export")


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """The export's records of one month; the export itself is not written for this."""
    return cases.filter_period(cases.case_export_rows(_payloads(spark, root)), DEFAULT_PERIOD)


def cases_over_time(spark: SparkSession, root: str) -> DataFrame:
    """New cases and running totals per country by day, month and year."""
    return cases.cases_over_time(cases.case_export_rows(_payloads(spark, root)))


def rolling_7day_cases(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day average of new cases per country and day."""
    return cases.rolling_7day_cases(cases.case_export_rows(_payloads(spark, root)))


def case_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing days in each country's case series."""
    return cases.case_series_gaps(cases.case_export_rows(_payloads(spark, root)))


def case_reporting_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hours between a day's end and the first fetch holding its record, per country."""
    return cases.case_reporting_lag(_payloads(spark, root))


def case_phases(spark: SparkSession, root: str) -> DataFrame:
    """Each country's case series in phases of steady growth or decline."""
    return phases.case_phases(cases.case_export_rows(_payloads(spark, root)))
