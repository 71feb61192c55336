"""Table maintenance jobs. Each writes a new snapshot and returns it read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import maintenance as m
from kestrel.operators import timeline
from kestrel.sources.snapshots import new_snapshot
from kestrel.sources.tables import Tables

# Stamps of the scheduled jobs: who changes the rows and the instant they take effect.
PAYMENT_SYNC_BY = "payment_sync"
LOGISTICS_BY = "logistics_ops"
EXPIRY_BY = "item_expiry"
CUTOVER = dt.datetime(2024, 1, 1)
PRICE_LIST_AT = dt.datetime(2023, 7, 1)


def sync_payment_status(spark: SparkSession, root: str) -> DataFrame:
    """Write transactions with the status of their latest payment; report each transaction."""
    t = Tables(spark, root)
    snap = new_snapshot(spark, m.sync_payment_status(t.trn_details, t.payment_attempts, PAYMENT_SYNC_BY, CUTOVER), "trn_details")
    return snap.select(
        "trn_id",
        F.col("previous_status_code").alias("status_code"),
        "attempts",
        "last_payment_id",
        "last_payment_status",
        F.col("status_code").alias("new_status_code"),
        "updated_by",
        "updated_date",
    )


def complete_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Mark paid transactions as completed and write the new transactions snapshot."""
    t = Tables(spark, root)
    ids = m.paid_transaction_ids(t.payment_attempts)
    return new_snapshot(spark, m.complete_transactions(t.trn_details, ids, LOGISTICS_BY, CUTOVER), "trn_details")


def upsert_items(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue after the upserts as a new snapshot."""
    t = Tables(spark, root)
    return new_snapshot(spark, m.upsert_items(t.item_details, t.item_updates), "item_catalogue")


def remove_items(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue without removed items as a new snapshot."""
    t = Tables(spark, root)
    return new_snapshot(spark, m.remove_items(t.item_details, t.item_updates), "item_catalogue")


def apply_item_updates(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue after replaying the whole change log as a new snapshot."""
    t = Tables(spark, root)
    return new_snapshot(spark, m.apply_item_updates(t.item_details, t.item_updates), "item_catalogue")


def removal_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that the requested removals would leave without an item."""
    t = Tables(spark, root)
    return m.removal_orphans(t.item_details, t.item_updates, t.trn_details)


def expire_items(spark: SparkSession, root: str) -> DataFrame:
    """Deactivate ended item versions; writes the whole item table as a new snapshot."""
    t = Tables(spark, root)
    snap = new_snapshot(spark, m.expire_items(t.item_details, CUTOVER, EXPIRY_BY), "item_details")
    return snap.select("item_code", "valid_from_date", "valid_to_date", "is_active", "updated_by", "updated_date")


def items_valid_at(spark: SparkSession, root: str) -> DataFrame:
    """The price list as of 2023-07-01: each item's version valid then."""
    return m.items_valid_at(Tables(spark, root).item_details, PRICE_LIST_AT)


def item_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each item version with the previous version's cost and the change."""
    return m.item_price_history(Tables(spark, root).item_details)


def stale_items(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue items unsold for six months or never sold."""
    t = Tables(spark, root)
    return m.stale_items(t.item_details, t.trn_details)


def item_timeline_merge(spark: SparkSession, root: str) -> DataFrame:
    """Write the item timeline after the sales team's changes, with past versions kept, as a new snapshot."""
    t = Tables(spark, root)
    return new_snapshot(spark, timeline.merge_item_timeline(t.item_details, t.item_updates), "item_timeline")
