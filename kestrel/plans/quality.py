"""Key, reference and length checks over the commerce tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import quality
from kestrel.sources.tables import read_table

COMMERCE_TABLES = [
    "trn_details", "payment_attempts", "member_users", "manufacturers", "item_details",
    "member_addresses", "code_ref", "weight_scale_ref", "item_updates",
]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in COMMERCE_TABLES}


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and NULL primary keys of the commerce tables."""
    return quality.primary_key_violations(_tables(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Child values with no parent row, per declared relationship."""
    return quality.foreign_key_violations(_tables(spark, root))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than the declared column lengths."""
    return quality.conform_schema(_tables(spark, root))


def item_version_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of overlapping versions of the same item."""
    return quality.item_version_overlaps(read_table(spark, root, "item_details"))


def primary_addresses(spark: SparkSession, root: str) -> DataFrame:
    """One address per owner, with the count of primary flags."""
    return quality.primary_addresses(read_table(spark, root, "member_addresses"))
