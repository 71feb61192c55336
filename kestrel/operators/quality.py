"""Checks that a relational database would enforce and plain Parquet tables do not.

Every check is an ordinary aggregate or anti-join, so it runs at the size of the tables:
duplicate keys are found with one grouped count per key, orphans by reducing the child side
to its distinct values before the anti-join (a key used by a third of the rows becomes one
row), and length checks in one projection per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Declared primary keys: (key name, table, key columns).
PRIMARY_KEYS = [
    ("trn_details.trn_id", "trn_details", ["trn_id"]),
    ("payment_attempts.payment_id", "payment_attempts", ["payment_id"]),
    ("member_users.user_id", "member_users", ["user_id"]),
    ("member_users.membership_id", "member_users", ["membership_id"]),
    ("manufacturers.manufacturer_id", "manufacturers", ["manufacturer_id"]),
    ("item_details.item_code+valid_from_date", "item_details", ["item_code", "valid_from_date"]),
    ("member_addresses.address_id", "member_addresses", ["address_id"]),
    ("code_ref.code_set+code", "code_ref", ["code_set", "code"]),
    ("weight_scale_ref.scale_code", "weight_scale_ref", ["scale_code"]),
    ("item_updates.update_id", "item_updates", ["update_id"]),
]

# Declared text lengths of the relational schema: table -> {column: max characters}.
COLUMN_LIMITS = {
    "trn_details": {"membership_id": 20, "status_code": 20},
    "member_users": {"user_type": 20, "membership_id": 20, "first_name": 100, "last_name": 100, "email_address": 100},
    "manufacturers": {"name": 100},
    "member_addresses": {
        "address_line_1": 100, "address_line_2": 100, "postal_code": 20, "address_type_code": 20, "is_primary": 1,
    },
    "item_details": {"weight_scale_code": 20, "is_active": 1},
}


def as_text(df: DataFrame, col: str) -> Column:
    """A key part rendered as text; timestamps with microseconds."""
    dtype = dict(df.dtypes)[col]
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(col), TIMESTAMP_TEXT)
    return F.col(col).cast("string")


def key_violations(df: DataFrame, key_name: str, keys: list[str]) -> DataFrame:
    """Repeated key values of one table, plus one row counting rows with a NULL key part.

    One grouped count serves both results: groups whose key has a NULL part add up to the
    NULL row, the others are reported when they occur more than once.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).withColumn("_null", any_null)
    dups = groups.where(~F.col("_null") & (F.col("rows") > 1)).select(
        F.lit(key_name).alias("key_name"),
        F.concat_ws("|", *[as_text(df, k) for k in keys]).alias("key_text"),
        "rows",
    )
    nulls = groups.where(F.col("_null")).agg(F.sum("rows").alias("rows")).select(
        F.lit(key_name).alias("key_name"),
        F.lit(None).cast("string").alias("key_text"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
    return dups.unionByName(nulls)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate and NULL primary keys over the declared keys of the commerce tables."""
    parts = [key_violations(tables[t], name, keys) for name, t, keys in PRIMARY_KEYS if t in tables]
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, child_col: Column, parent_keys: DataFrame, relation: str) -> DataFrame:
    """Distinct non-NULL child values absent from ``parent_keys`` (one column ``_k``), with row counts."""
    values = (
        child.select(child_col.alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("rows"))
    )
    missing = values.join(parent_keys.select("_k").distinct(), "_k", "left_anti")
    return missing.select(F.lit(relation).alias("relation"), F.col("_k").cast("string").alias("child_value"), "rows")


def foreign_key_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, for every declared relationship."""

    def codes(code_set: str) -> DataFrame:
        return t["code_ref"].where(F.col("code_set") == code_set).select(F.col("code").alias("_k"))

    def keys(table: str, col: str) -> DataFrame:
        return t[table].select(F.col(col).alias("_k"))

    trn, pay, items, addr = t["trn_details"], t["payment_attempts"], t["item_details"], t["member_addresses"]
    parts = [
        orphans(trn, F.col("item_code"), keys("item_details", "item_code"), "trn_item"),
        orphans(trn, F.col("membership_id"), keys("member_users", "membership_id"), "trn_member"),
        orphans(trn, F.col("status_code"), codes("trn_status"), "trn_status"),
        orphans(pay, F.col("trn_id"), keys("trn_details", "trn_id"), "payment_trn"),
        orphans(pay, F.col("payment_status_code"), codes("payment_status"), "payment_status"),
        orphans(items, F.col("manufacturer_code"), keys("manufacturers", "manufacturer_id"), "item_manufacturer"),
        orphans(items, F.col("weight_scale_code"), keys("weight_scale_ref", "scale_code"), "item_scale"),
        orphans(addr, F.col("address_type_code"), codes("address_type"), "address_type"),
    ]
    # An address owner is a user or a manufacturer depending on owner_type; tag both sides
    # with the owner type so one anti-join checks both parents, and any other type violates.
    owners = (
        keys("member_users", "user_id").select(F.struct(F.lit("user").alias("t"), F.col("_k").alias("id")).alias("_k"))
        .unionByName(
            keys("manufacturers", "manufacturer_id").select(
                F.struct(F.lit("manufacturer").alias("t"), F.col("_k").alias("id")).alias("_k")
            )
        )
    )
    owner_ref = F.when(F.col("owner_id").isNotNull(), F.struct(F.col("owner_type").alias("t"), F.col("owner_id").alias("id")))
    owner_orphans = (
        addr.select(owner_ref.alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("rows"))
        .join(owners.distinct(), "_k", "left_anti")
        .groupBy(F.col("_k.id").cast("string").alias("child_value")).agg(F.sum("rows").cast("bigint").alias("rows"))
        .select(F.lit("address_owner").alias("relation"), "child_value", "rows")
    )
    parts.append(owner_orphans)
    return reduce(DataFrame.unionByName, parts)


def length_violations(df: DataFrame, table: str, limits: dict[str, int], row_key: Column) -> DataFrame:
    """Values longer (in characters) than their declared limit, one row per (row_key, column)."""
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
        for c, n in limits.items()
    ])
    over = df.select(row_key.alias("row_key"), F.explode(checks).alias("c")).where(
        F.col("c.length") > F.col("c.limit")
    )
    return over.groupBy("row_key", F.col("c.column_name").alias("column_name")).agg(
        F.max("c.length").cast("int").alias("length")
    ).select(F.lit(table).alias("table_name"), "row_key", "column_name", "length")


def conform_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values that would not fit the declared column lengths of the relational schema."""
    parts = []
    for table, limits in COLUMN_LIMITS.items():
        df = tables[table]
        if table == "item_details":
            key = F.concat_ws("|", F.col("item_code").cast("string"), F.date_format("valid_from_date", TIMESTAMP_TEXT))
        else:
            key = F.col(df.columns[0]).cast("string")
        parts.append(length_violations(df, table, limits, key))
    return reduce(DataFrame.unionByName, parts)


def item_version_overlaps(items: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Pairs of distinct versions of one item whose half-open validity periods overlap.

    Versions are ordered by (from, to NULL last, cost NULL last, then the remaining columns); a
    pair is reported once, earlier first. Because the earlier version starts first, the two
    overlap exactly when the later one's start lies inside the earlier one's period (and both
    periods are non-empty). This is a bucketed range join: each version is listed under every
    ``bucket_days`` time bucket its period touches, and each later version probes only the
    bucket of its start. Versions therefore meet only when they share a time bucket, never all
    pairs of an item's versions, however many versions one item has.
    """
    v = items.distinct()
    tie = [c for c in v.columns if c not in ("item_code", "valid_from_date", "valid_to_date", "cost")]
    order = F.struct(
        "valid_from_date", F.col("valid_to_date").isNull(), "valid_to_date",
        F.col("cost").isNull(), "cost", *tie,
    )
    micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {})"
    width = bucket_days * 86_400_000_000

    def bucket(col: str) -> Column:
        return F.floor(F.expr(micros.format(col)) / F.lit(width)).cast("bigint")

    versions = v.select(
        "item_code", "valid_from_date", "valid_to_date", order.alias("_o"),
        bucket("valid_from_date").alias("_b0"),
        F.when(F.col("valid_to_date").isNull(), F.lit(None).cast("bigint")).otherwise(bucket("valid_to_date")).alias("_b1"),
    )
    # no version starts after the latest start, so periods are listed up to its bucket at most
    end_bucket = F.least("_b1", versions.agg(F.max("_b0")).scalar())
    earlier = versions.select(
        "item_code", F.explode(F.sequence("_b0", F.greatest("_b0", end_bucket))).alias("_b"),
        F.col("valid_from_date").alias("earlier_from"), F.col("valid_to_date").alias("earlier_to"), F.col("_o").alias("_ao"),
    )
    later = versions.select(
        F.col("item_code").alias("_item"), F.col("_b0").alias("_lb"),
        F.col("valid_from_date").alias("later_from"), F.col("valid_to_date").alias("later_to"), F.col("_o").alias("_bo"),
    )
    cond = (
        (earlier["item_code"] == later["_item"])
        & (earlier["_b"] == later["_lb"])
        & (earlier["_ao"] < later["_bo"])
        & (earlier["earlier_to"].isNull() | (later["later_from"] < earlier["earlier_to"]))
        & (later["later_to"].isNull() | (later["later_from"] < later["later_to"]))
    )
    return earlier.join(later, cond).select("item_code", "earlier_from", "earlier_to", "later_from", "later_to")


def primary_addresses(addresses: DataFrame) -> DataFrame:
    """One address per owner: the smallest-id primary, or the smallest-id address if none is primary."""
    primary = F.coalesce(F.col("is_primary") == "Y", F.lit(False))
    return addresses.groupBy("owner_type", "owner_id").agg(
        F.count_if(primary).alias("primaries"),
        F.min_by(
            F.struct("address_id", "address_line_1", "postal_code"),
            F.struct(F.when(primary, 0).otherwise(1), F.col("address_id")),
        ).alias("a"),
    ).select("owner_type", "owner_id", "primaries", "a.address_id", "a.address_line_1", "a.postal_code")
