"""Sales, payment and time-key reports over the commerce tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import approx, commerce, users, warehouse
from kestrel.plans.maintenance import sync_payment_status
from kestrel.session import run_dir
from kestrel.sources.snapshots import write_snapshot
from kestrel.sources.tables import Tables


def top_members(spark: SparkSession, root: str) -> DataFrame:
    """The ten members with the highest spending at current item prices."""
    t = Tables(spark, root)
    return commerce.top_members(t.trn_details, t.item_details)


def top_items(spark: SparkSession, root: str) -> DataFrame:
    """The three item names bought most often."""
    t = Tables(spark, root)
    return commerce.top_items(t.trn_details, t.item_details)


def member_spending(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and spending per member at current item prices."""
    t = Tables(spark, root)
    return commerce.member_spending(t.trn_details, t.item_details)


def item_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per item name and how many item codes share the name."""
    t = Tables(spark, root)
    return commerce.item_frequency(t.trn_details, t.item_details)


def transaction_items(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction joined to its item's current version."""
    t = Tables(spark, root)
    return commerce.transaction_items(t.trn_details, t.item_details)


def item_version_at(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction priced with the item version valid at its time."""
    t = Tables(spark, root)
    return commerce.item_version_at(t.trn_details, t.item_details)


def member_spending_at_version(spark: SparkSession, root: str) -> DataFrame:
    """Member spending priced at the version valid when each item was bought."""
    t = Tables(spark, root)
    return commerce.member_spending_at_version(t.trn_details, t.item_details)


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with member, item, maker, status text and primary postal code."""
    t = Tables(spark, root)
    return commerce.enrich_transactions(
        t.trn_details, t.item_details, t.member_users, t.manufacturers, t.code_ref, t.member_addresses
    )


def convert_weight(spark: SparkSession, root: str) -> DataFrame:
    """Every item version's weight in kilograms."""
    t = Tables(spark, root)
    return commerce.convert_weight(t.item_details, t.weight_scale_ref)


def shipment_weight(spark: SparkSession, root: str) -> DataFrame:
    """Kilograms bought per member and day over successful sales."""
    t = Tables(spark, root)
    return commerce.shipment_weight(t.trn_details, t.item_details, t.weight_scale_ref)


def sales_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Sales per membership type and normalised status."""
    t = Tables(spark, root)
    return commerce.sales_by_status(t.trn_details, t.item_details, t.member_users)


def monthly_sales_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    """Successful sales per month and membership type."""
    t = Tables(spark, root)
    return commerce.monthly_sales_by_user_type(t.trn_details, t.item_details, t.member_users)


def member_monthly_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-spending members of each month."""
    t = Tables(spark, root)
    return commerce.member_monthly_top10(t.trn_details, t.item_details)


def member_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Members of each first-purchase month still buying in later months."""
    return commerce.member_cohort_retention(Tables(spark, root).trn_details)


def manufacturer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and successful value per manufacturer."""
    t = Tables(spark, root)
    return commerce.manufacturer_sales(t.trn_details, t.item_details, t.manufacturers)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose status disagrees with their payments."""
    t = Tables(spark, root)
    return commerce.payment_reconciliation(t.trn_details, t.payment_attempts)


def payment_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Failed share of payment attempts per payment type and month."""
    return commerce.payment_failure_rates(Tables(spark, root).payment_attempts)


def member_churn(spark: SparkSession, root: str) -> DataFrame:
    """Members per first-purchase cohort who have gone quiet for three months."""
    return commerce.member_churn(Tables(spark, root).trn_details)


def payment_retry_success(spark: SparkSession, root: str) -> DataFrame:
    """Paid transactions per type and month, and those paid only after a failure."""
    return commerce.payment_retry_success(Tables(spark, root).payment_attempts)


def local_date(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's calendar date in Singapore time."""
    return commerce.local_date(Tables(spark, root).trn_details)


def hourly_arrival_batches(spark: SparkSession, root: str) -> DataFrame:
    """Rows, transactions and late transactions per hourly arrival batch."""
    return commerce.hourly_arrival_batches(Tables(spark, root).trn_details)


def approx_distinct_buyers_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per item (HLL sketch)."""
    return approx.approx_distinct_buyers_per_item(Tables(spark, root).trn_details)


def approx_spending_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate spending quantiles per membership type."""
    t = Tables(spark, root)
    return approx.approx_spending_quantiles(t.trn_details, t.item_details, t.member_users)


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter items and their estimated purchase counts."""
    return approx.approx_top_items(Tables(spark, root).trn_details)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items that members buy on one day, with their lift over chance."""
    return commerce.items_bought_together(Tables(spark, root).trn_details)


def transaction_load(spark: SparkSession, root: str) -> DataFrame:
    """Load transactions that fit the declared schema, quarantine the others with reasons; return both."""
    t = Tables(spark, root)
    out = run_dir(spark, "transaction-load")
    judged = commerce.judge_transactions(t.trn_details, t.item_details, t.member_users, t.code_ref)
    # one pass writes both outputs: accepted=true is the warehouse table, accepted=false the quarantine
    judged.write.mode("overwrite").partitionBy("accepted").parquet(out)
    return spark.read.schema(judged.schema).parquet(out).select(judged.columns)


def sales_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish the sales table with the item versions and member states that it refers to."""
    t = Tables(spark, root)
    zone = run_dir(spark, "warehouse")
    versions = write_snapshot(warehouse.item_versions(t.item_details, t.weight_scale_ref), f"{zone}/item_versions")
    states = write_snapshot(users.member_history(t.member_users, t.user_changes), f"{zone}/member_states")
    settled = sync_payment_status(spark, root).select("trn_id", F.col("new_status_code").alias("status_code"))
    trn = commerce.distinct_transactions(t.trn_details, "membership_id", "item_code", "trn_date").join(settled, "trn_id")
    sold = write_snapshot(warehouse.sales(trn, versions, states), f"{zone}/sales")
    missing = warehouse.missing_references(sold, versions, states).take(5)
    if missing:
        raise ValueError(f"sales refer to rows that the warehouse lacks: {missing}")
    return sold
