"""Maintenance of the transaction and item tables.

Each job returns the *new state* of a table as a DataFrame; the plans write it as a new
snapshot (:mod:`kestrel.sources.snapshots`). Changed rows take ``updated_by``/``updated_date``
from the caller's arguments, never from the clock, so a rerun gives the same snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.commerce import current_items, distinct_transactions, payment_summary

TRN_COLUMNS = [
    "trn_id", "membership_id", "item_code", "trn_date", "status_code",
    "created_by", "created_date", "updated_by", "updated_date",
]
CATALOGUE_COLUMNS = [
    "item_code", "item_name", "manufacturer_code", "cost", "weight", "weight_scale_code",
    "updated_by", "updated_date",
]
CHANGE_FIELDS = ["item_name", "manufacturer_code", "cost", "weight", "weight_scale_code"]

# Outcome of a transaction's last payment attempt, as the transaction status it implies.
PAYMENT_TO_TRN_STATUS = {
    "successful": "successful",
    "failed": "failed",
    "cancelled": "cancelled",
    "in process": "on hold",
}


def ts_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, so stamped columns keep the table's zone-less type."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def _stamp(changed: Column, by: str, at: dt.datetime | str) -> list[Column]:
    return [
        F.when(changed, F.lit(by)).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(changed, ts_literal(at)).otherwise(F.col("updated_date")).alias("updated_date"),
    ]


def map_payment_status(col: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in PAYMENT_TO_TRN_STATUS.items() for x in kv])
    return mapping[col]


def sync_payment_status(trn: DataFrame, payments: DataFrame, by: str, at: dt.datetime | str) -> DataFrame:
    """Transactions with the status implied by their latest payment attempt.

    Returns every transaction column (with ``status_code`` replaced), the previous status as
    ``previous_status_code`` and the attempt summary. Both inputs are aggregated by ``trn_id``,
    so they meet already co-partitioned.
    """
    t = distinct_transactions(trn)
    pay = payment_summary(payments)
    j = t.join(pay, "trn_id", "left")
    mapped = map_payment_status(F.col("last.status"))
    new_status = F.coalesce(mapped, F.col("status_code"))
    # a comparison with NULL on either side counts as a change
    changed = F.coalesce(new_status != F.col("status_code"), F.lit(True))
    out = j.select(
        "trn_id", "membership_id", "item_code", "trn_date",
        new_status.alias("status_code"),
        "created_by", "created_date",
        *_stamp(changed, by, at),
        F.col("status_code").alias("previous_status_code"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("last.id").alias("last_payment_id"),
        F.col("last.status").alias("last_payment_status"),
    )
    return out


def paid_transaction_ids(payments: DataFrame) -> DataFrame:
    """Distinct ``trn_id`` with at least one successful payment attempt."""
    return payments.where(F.col("payment_status_code") == "successful").select("trn_id").distinct()


def complete_transactions(
    trn: DataFrame, ids: DataFrame, by: str, at: dt.datetime | str, status: str = "successful"
) -> DataFrame:
    """Mark the transactions in ``ids`` as ``status``; every row (repeats too) is kept.

    Rows already at ``status`` are left untouched, so running the job twice changes nothing.
    """
    flagged = trn.join(ids.select("trn_id").distinct().withColumn("_hit", F.lit(True)), "trn_id", "left")
    changed = F.coalesce(F.col("_hit"), F.lit(False)) & ~F.coalesce(F.col("status_code") == status, F.lit(False))
    return flagged.select(
        "trn_id", "membership_id", "item_code", "trn_date",
        F.when(changed, F.lit(status)).otherwise(F.col("status_code")).alias("status_code"),
        "created_by", "created_date",
        *_stamp(changed, by, at),
    )


def catalogue(items: DataFrame) -> DataFrame:
    """The item catalogue: each item's current version with the catalogue columns."""
    return current_items(items).select(*CATALOGUE_COLUMNS)


def last_change(updates: DataFrame) -> DataFrame:
    """Per ``item_code`` the deciding change: latest ``submitted_at``, ties by larger ``update_id``."""
    fields = ["update_id", "batch_id", "action", "submitted_at", "submitted_by"] + CHANGE_FIELDS
    return (
        updates.groupBy("item_code")
        .agg(F.max_by(F.struct(*fields), F.struct("submitted_at", "update_id")).alias("c"))
        .select("item_code", "c.*")
    )


def _changed_row(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{c}").alias(c) for c in CHANGE_FIELDS] + [
        F.col(f"{prefix}submitted_by").alias("updated_by"),
        F.col(f"{prefix}submitted_at").alias("updated_date"),
    ]


def _merge(cat: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one deciding change per item to the catalogue (remove deletes, upsert replaces)."""
    c = changes.select("item_code", F.col("action").alias("_action"), *[
        F.col(x).alias(f"_n_{x}") for x in CHANGE_FIELDS + ["submitted_by", "submitted_at"]
    ])
    j = cat.join(c, "item_code", "full_outer")
    upsert = F.col("_action") == "upsert"
    cols = [
        F.when(upsert, F.col(f"_n_{x}")).otherwise(F.col(x)).alias(x) for x in CHANGE_FIELDS
    ] + [
        F.when(upsert, F.col("_n_submitted_by")).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(upsert, F.col("_n_submitted_at")).otherwise(F.col("updated_date")).alias("updated_date"),
    ]
    kept = j.where(F.col("_action").isNull() | upsert)
    # a removal of an unknown code, or a change to a code absent from the catalogue, keeps
    # only upserts: a code that is neither in the catalogue nor upserted has no row
    return kept.select("item_code", *cols).select(*CATALOGUE_COLUMNS)


def upsert_items(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Catalogue after the upserts only (removals are ignored)."""
    return _merge(catalogue(items), last_change(updates.where(F.col("action") == "upsert")))


def remove_items(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Catalogue without the items named by removal requests (upserts are ignored)."""
    keys = updates.where(F.col("action") == "remove").select("item_code").distinct()
    return catalogue(items).join(keys, "item_code", "left_anti")


def apply_item_updates(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Catalogue after replaying the whole change log; each item's last change decides.

    Because only the last change per item matters, replaying batches one at a time in
    ``batch_id`` order (see :func:`apply_item_batch`) reaches the same catalogue.
    """
    return _merge(catalogue(items), last_change(updates))


def apply_item_batch(cat: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one batch of changes to a catalogue that has the catalogue columns.

    Batches are submitted in time order, so applying them one at a time in ``batch_id`` order
    reaches the same catalogue as :func:`apply_item_updates` over the whole log.
    """
    return _merge(cat, last_change(batch))


def removal_orphans(items: DataFrame, updates: DataFrame, trn: DataFrame) -> DataFrame:
    """Transactions whose item the change log removes: what the removals would orphan."""
    known = items.select("item_code").distinct()
    removed = (
        last_change(updates).where(F.col("action") == "remove").join(known, "item_code", "left_semi")
        .select("item_code", "batch_id", "submitted_at")
    )
    t = distinct_transactions(trn, "item_code")
    return t.join(removed, "item_code").select("trn_id", "item_code", "batch_id", "submitted_at")


def expire_items(items: DataFrame, as_of: dt.datetime | str, by: str) -> DataFrame:
    """Item versions with ``is_active = 'N'`` once their validity ended at or before ``as_of``."""
    ended = F.col("valid_to_date").isNotNull() & (F.col("valid_to_date") <= ts_literal(as_of))
    changed = ended & ~F.coalesce(F.col("is_active") == "N", F.lit(False))
    cols = []
    for c in items.columns:
        if c == "is_active":
            cols.append(F.when(ended, F.lit("N")).otherwise(F.col("is_active")).alias("is_active"))
        elif c in ("updated_by", "updated_date"):
            continue
        else:
            cols.append(F.col(c))
    return items.select(*cols, *_stamp(changed, by, as_of)).select(*items.columns)


def items_valid_at(items: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Each item's version valid at ``at``; with overlaps the latest start, then larger cost."""
    t = ts_literal(at)
    valid = items.where((F.col("valid_from_date") <= t) & (F.col("valid_to_date").isNull() | (t < F.col("valid_to_date"))))
    return current_items(valid).select("item_code", "item_name", "cost", "valid_from_date", "valid_to_date")


def item_price_history(items: DataFrame) -> DataFrame:
    """Each distinct item version with the cost of the version before it and the change.

    Versions are ordered by ``valid_from_date`` (then ``valid_to_date`` and cost, NULL last). The
    window is partitioned by item over the item catalogue, a dimension whose size does not
    grow with the sales history.
    """
    v = items.select("item_code", "valid_from_date", "valid_to_date", "cost").distinct()
    w = Window.partitionBy("item_code").orderBy(
        "valid_from_date", F.asc_nulls_last("valid_to_date"), F.asc_nulls_last("cost")
    )
    prev = F.lag("cost").over(w)
    return v.select(
        "item_code", "valid_from_date", "valid_to_date", "cost",
        F.row_number().over(w).cast("int").alias("version"),
        prev.alias("previous_cost"),
        (F.col("cost") - prev).cast("decimal(27,6)").alias("cost_change"),
    )


def stale_items(items: DataFrame, trn: DataFrame, quiet_months: int = 6) -> DataFrame:
    """Catalogue items never sold, or not sold within ``quiet_months`` of the latest sale: the
    candidates for removal requests.

    Sales are reduced to one row per item (distinct transactions and last sale) before meeting
    the catalogue, and the end of the history is a single global ``max`` read once.
    """
    sales = (
        distinct_transactions(trn.where(F.col("item_code").isNotNull()), "item_code", "trn_date")
        .groupBy("item_code")
        .agg(F.count(F.lit(1)).alias("sales"), F.max("trn_date").alias("last_sold"))
    )
    end = trn.agg(F.max("trn_date")).scalar()
    per_item = catalogue(items).select("item_code", "item_name").join(sales, "item_code", "left")
    out = per_item.select("item_code", "item_name", "last_sold", F.coalesce("sales", F.lit(0)).alias("sales"))
    cutoff = F.add_months(F.to_date(end), -quiet_months)
    return out.where(F.col("last_sold").isNull() | (F.to_date("last_sold") < cutoff))
