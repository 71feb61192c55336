"""Sales analytics over transactions, the item timeline and members.

Conventions shared by every job here:

* A transaction is one ``trn_details`` row per ``trn_id``. Re-delivered rows are identical copies,
  so :func:`distinct_transactions` keeps one of them.
* An item's *current version* is its ``item_details`` row with the latest ``valid_from_date``;
  on a tie the larger cost wins (see :func:`current_items`).
* Each transaction is one unit of one item; ``membership_id`` is compared as exact text.

Scale notes. Every "latest per key" choice is an aggregate (``max_by``/``min_by``), not a window,
so Spark combines rows map-side before the shuffle and a hot key (one item is in ~10% of sales,
one member may hold a third) never lands whole in one task. Aggregates that end in a small
dimension are pre-aggregated on the fact side before joining. Joins to the item timeline and the
code lists are left to Spark's size-checked broadcast (``autoBroadcastJoinThreshold`` at plan
time, AQE at run time); beyond that size they fall back to sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import local_date_of, run_key

MONEY = "decimal(36,6)"
SUCCESSFUL = "successful"


# ---------------------------------------------------------------------------------------------
# shared building blocks


def distinct_transactions(trn: DataFrame, *cols: str) -> DataFrame:
    """One row per ``trn_id``; repeated ``trn_id`` rows are identical copies.

    Because copies are identical, a hash ``distinct`` over the needed columns removes them. It
    is combined map-side: each task drops its own copies before the shuffle, so even a group of
    copies holding a third of the table leaves each task as at most one row. (``dropDuplicates``
    would plan a sort-based aggregate for text columns.)
    """
    if cols:
        trn = trn.select(*dict.fromkeys(("trn_id",) + cols))
    return trn.distinct()


def normalized_status(col: str = "status_code") -> Column:
    """Status text as compared by the reports: trimmed and lower-cased, NULL stays NULL."""
    return F.lower(F.trim(F.col(col)))


def is_successful(col: str = "status_code") -> Column:
    return F.coalesce(normalized_status(col) == F.lit(SUCCESSFUL), F.lit(False))


def month_of(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def current_items(items: DataFrame) -> DataFrame:
    """Each item's current version: latest ``valid_from_date``, then larger cost (NULL last).

    The remaining columns only break exact ties deterministically; identical rows collapse.
    """
    cols = items.columns
    order = ["valid_from_date", "cost"] + [c for c in cols if c not in ("valid_from_date", "cost", "item_code")]
    return (
        items.groupBy("item_code")
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("v"))
        .select("v.*")
    )


def member_directory(users: DataFrame) -> DataFrame:
    """One row per non-NULL ``membership_id``: the user with the smallest ``user_id``.

    ``membership_id`` is not unique in the user table, so joining the raw table would multiply
    transactions; this reduction makes every join to it many-to-one.
    """
    return (
        users.where(F.col("membership_id").isNotNull())
        .groupBy("membership_id")
        .agg(F.min_by(F.struct("user_id", "user_type"), F.col("user_id")).alias("u"))
        .select("membership_id", "u.user_id", "u.user_type")
    )


def with_rank(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` plans as a top-k (TakeOrderedAndProject), so only ``k`` rows per
    partition reach the single task that numbers them.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def item_periods(versions: DataFrame, pick: list[str]) -> DataFrame:
    """The item timeline without overlaps: ``_item``, ``_from``, ``_until`` and the version in force then.

    Every start and end of a version cuts its item's timeline. Among versions that cover a piece, the
    latest ``valid_from_date`` wins, then the larger cost; the other picked columns only make exact
    ties deterministic. Pieces that no version covers are left out.
    """
    v = versions.where(F.col("valid_from_date").isNotNull()).select("item_code", "valid_to_date", *pick)
    cuts = v.select("item_code", F.explode(F.array("valid_from_date", "valid_to_date")).alias("_from"))
    pieces = cuts.where(F.col("_from").isNotNull()).distinct().select(
        F.col("item_code").alias("_item"), "_from",
        F.lead("_from").over(Window.partitionBy("item_code").orderBy("_from")).alias("_until"),
    )
    covers = (
        (F.col("item_code") == F.col("_item"))
        & (F.col("valid_from_date") <= F.col("_from"))
        & (F.col("valid_to_date").isNull() | (F.col("_from") < F.col("valid_to_date")))
    )
    order = dict.fromkeys(["valid_from_date"] + [c for c in ("cost",) if c in pick] + pick)
    best = F.max_by(F.struct(*pick), F.struct(*order))
    return pieces.join(v, covers).groupBy("_item", "_from", "_until").agg(best.alias("_ver"))


def version_at(events: DataFrame, versions: DataFrame, at: str, keep: list[str], pick: list[str]) -> DataFrame:
    """Interval join: for each distinct event, the item version valid at ``events[at]``.

    A version is valid when ``valid_from_date <= at`` and (``valid_to_date`` is NULL or
    ``at < valid_to_date``): half-open, so an event on a boundary takes the newer version. With
    overlapping versions the latest ``valid_from_date`` wins, then the larger cost. Events without a
    valid version keep NULL version columns.

    The small item timeline is made free of overlaps first, so an event meets one version at most
    and needs no aggregate afterwards. The join is an equi-join on ``item_code`` with a range
    filter, never a nested loop.
    """
    e = distinct_transactions(events, "item_code", at, *keep)
    p = item_periods(versions, pick)
    inside = (e["item_code"] == p["_item"]) & (p["_from"] <= e[at]) & (p["_until"].isNull() | (e[at] < p["_until"]))
    return e.join(p, inside, "left").select(*e.columns, *[F.col(f"_ver.{c}").alias(c) for c in pick])


# ---------------------------------------------------------------------------------------------
# the two headline questions and the aggregates behind them


def member_spending(trn: DataFrame, items: DataFrame) -> DataFrame:
    """Per member: matched purchases and the sum of their current-version cost."""
    t = distinct_transactions(trn.where(F.col("membership_id").isNotNull()), "membership_id", "item_code")
    priced = t.join(current_items(items).select("item_code", "cost"), "item_code")
    return priced.groupBy("membership_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("cost").cast(MONEY).alias("spending"),
    )


def top_members(trn: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with the highest spending; NULL spending last, ties by id."""
    ranked = with_rank(
        member_spending(trn, items), k, F.desc_nulls_last("spending"), F.asc("membership_id")
    )
    return ranked.select("rank", "membership_id", "spending")


def item_frequency(trn: DataFrame, items: DataFrame) -> DataFrame:
    """Purchases per item name (exact text, NULL a group) and how many item codes share it.

    Transactions are counted per ``item_code`` first, so the join to the catalogue and the
    regrouping by name handle one row per item instead of one per sale.
    """
    per_item = distinct_transactions(trn, "item_code").groupBy("item_code").agg(F.count(F.lit(1)).alias("n"))
    named = per_item.join(current_items(items).select("item_code", "item_name"), "item_code")
    return named.groupBy("item_name").agg(
        F.sum("n").cast("bigint").alias("frequent_buy"),
        F.count("item_code").alias("items"),
    )


def top_items(trn: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` item names bought most often; ties by name, NULL name last."""
    ranked = with_rank(item_frequency(trn, items), k, F.desc("frequent_buy"), F.asc_nulls_last("item_name"))
    return ranked.select("rank", "item_name", "frequent_buy")


def transaction_items(trn: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join of transactions to their item's current version."""
    t = distinct_transactions(trn, "membership_id", "item_code", "trn_date", "status_code")
    cur = current_items(items).select("item_code", "item_name", "cost", "manufacturer_code")
    return t.join(cur, "item_code").select(
        "trn_id", "membership_id", "item_code", "trn_date", "status_code", "item_name", "cost", "manufacturer_code"
    )


def item_version_at(trn: DataFrame, items: DataFrame) -> DataFrame:
    """Each transaction priced with the item version valid at its ``trn_date``."""
    return version_at(trn, items, "trn_date", [], ["valid_from_date", "cost"]).select(
        "trn_id", "item_code", "trn_date", "valid_from_date", "cost"
    )


def member_spending_at_version(trn: DataFrame, items: DataFrame) -> DataFrame:
    """Member spending with each purchase priced at the version valid when it was bought."""
    t = trn.where(F.col("membership_id").isNotNull())
    priced = version_at(t, items, "trn_date", ["membership_id"], ["valid_from_date", "cost"])
    return priced.groupBy("membership_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("cost").alias("priced"),
        F.sum("cost").cast(MONEY).alias("spending"),
    )


# ---------------------------------------------------------------------------------------------
# enrichment and unit conversion


def primary_address_of_users(addresses: DataFrame) -> DataFrame:
    """Per user: the primary (``is_primary = 'Y'``) address with the smallest ``address_id``."""
    return (
        addresses.where((F.col("owner_type") == "user") & (F.col("is_primary") == "Y"))
        .groupBy("owner_id")
        .agg(F.min_by("postal_code", "address_id").alias("postal_code"))
        .withColumnRenamed("owner_id", "user_id")
    )


def enrich_transactions(
    trn: DataFrame,
    items: DataFrame,
    users: DataFrame,
    manufacturers: DataFrame,
    codes: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """Every transaction with its member, item, manufacturer, status text and primary postal code.

    All joins are left joins against lookups reduced to one row per key, so the row count is the
    number of distinct transactions. Dimensions are joined to each other first, so the fact
    side meets one member lookup and one item lookup.
    """
    t = distinct_transactions(trn, "membership_id", "item_code", "trn_date", "status_code")
    members = member_directory(users).join(primary_address_of_users(addresses), "user_id", "left")
    makers = manufacturers.select(
        F.col("manufacturer_id").alias("manufacturer_code"), F.col("name").alias("manufacturer_name")
    ).dropDuplicates(["manufacturer_code"])
    item_lookup = (
        current_items(items)
        .select("item_code", "item_name", "manufacturer_code")
        .join(makers, "manufacturer_code", "left")
    )
    status = (
        codes.where(F.col("code_set") == "trn_status")
        .select(F.col("code").alias("status_code"), F.col("description").alias("status_desc"))
        .dropDuplicates(["status_code"])
    )
    return (
        t.join(item_lookup, "item_code", "left")
        .join(F.broadcast(status), "status_code", "left")
        .join(members, "membership_id", "left")
        .select(
            "trn_id", "membership_id", "item_code", "trn_date", "status_code", "user_id", "user_type",
            "item_name", "manufacturer_code", "manufacturer_name", "status_desc", "postal_code",
        )
    )


def scale_lookup(scales: DataFrame) -> DataFrame:
    """Weight scales keyed by trimmed, lower-cased code (one row per normalised code)."""
    return (
        scales.select(F.lower(F.trim("scale_code")).alias("_scale"), "to_kg", "scale_code")
        .groupBy("_scale")
        .agg(F.min_by("to_kg", "scale_code").alias("to_kg"))
    )


def kilograms(weight: Column, to_kg: Column) -> Column:
    """``weight x to_kg`` computed exactly and rounded half up to 9 decimals.

    Whole and fractional parts are multiplied separately, so that no product needs more than 38
    digits. Only the product of both fractions has more than 9 decimals. Exact below 10^28 kg.
    """
    whole, factor = weight.cast("decimal(26,6)"), to_kg.cast("decimal(18,9)")
    w, k = F.signum(whole).cast("int") * F.floor(F.abs(whole)), F.signum(factor).cast("int") * F.floor(F.abs(factor))
    w, k = w.cast("decimal(20,0)"), k.cast("decimal(9,0)")
    w_rest, k_rest = (whole - w).cast("decimal(6,6)"), (factor - k).cast("decimal(9,9)")
    small = (w_rest * k).cast("decimal(16,6)") + F.round(w_rest * k_rest, 9).cast("decimal(10,9)") + w * k_rest
    return (small + (w * k).cast("decimal(28,0)")).cast("decimal(38,9)")


def convert_weight(items: DataFrame, scales: DataFrame) -> DataFrame:
    """Every distinct item version with its weight in kilograms (NULL for unknown scales)."""
    versions = items.distinct().withColumn("_scale", F.lower(F.trim("weight_scale_code")))
    # the scale table is a fixed code list, so broadcasting it is bounded by construction
    joined = versions.join(F.broadcast(scale_lookup(scales)), "_scale", "left")
    return joined.select(
        "item_code", "valid_from_date", "weight", "weight_scale_code",
        kilograms(F.col("weight"), F.col("to_kg")).alias("weight_kg"),
    )


def shipment_weight(trn: DataFrame, items: DataFrame, scales: DataFrame) -> DataFrame:
    """Kilograms bought per member and day over successful sales, weighed at the valid version."""
    t = trn.where(F.col("membership_id").isNotNull() & is_successful())
    scaled = items.withColumn("_scale", F.lower(F.trim("weight_scale_code"))).join(F.broadcast(scale_lookup(scales)), "_scale", "left")
    scaled = scaled.withColumn("weight_kg", kilograms(F.col("weight"), F.col("to_kg")))
    # of versions that start at once and cost the same, the heavier one counts
    kg = version_at(t, scaled, "trn_date", ["membership_id"], ["valid_from_date", "cost", "weight_kg"])
    return kg.groupBy("membership_id", F.to_date("trn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("weight_kg").cast("decimal(38,9)").alias("weight_kg"),
        F.count_if(F.col("weight_kg").isNull()).alias("unknown_weight"),
    )


# ---------------------------------------------------------------------------------------------
# reporting by membership type, month and manufacturer


def _priced(trn: DataFrame, items: DataFrame, *cols: str) -> DataFrame:
    """Distinct transactions left-joined to the current cost of their item."""
    t = distinct_transactions(trn, *cols)
    return t.join(current_items(items).select("item_code", "cost"), "item_code", "left")


def sales_by_status(trn: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Counts, distinct members and value per (membership type, normalised status).

    Sales are first reduced to one row per (member, status), so the join to the member
    directory handles members rather than sales and a very active member is a single row.
    """
    priced = _priced(trn, items, "membership_id", "item_code", "status_code")
    per_member = priced.groupBy("membership_id", normalized_status().alias("status")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("v")
    )
    typed = per_member.join(member_directory(users).select("membership_id", "user_type"), "membership_id", "left")
    return typed.groupBy("user_type", "status").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.count("membership_id").alias("members"),
        F.sum("v").cast(MONEY).alias("value"),
    )


def monthly_sales_by_user_type(trn: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Successful sales per month and membership type: count, distinct members, value."""
    priced = _priced(trn.where(is_successful()), items, "membership_id", "item_code", "trn_date")
    per_member = priced.groupBy("membership_id", month_of("trn_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("v")
    )
    typed = per_member.join(member_directory(users).select("membership_id", "user_type"), "membership_id", "left")
    return typed.groupBy("month", "user_type").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.count("membership_id").alias("members"),
        F.sum("v").cast(MONEY).alias("value"),
    )


def member_monthly_top10(trn: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending members of each month.

    ``row_number() <= k`` lets Spark insert a partial per-month limit before the shuffle
    (WindowGroupLimit), so a month's full member list never has to meet in one task.
    """
    t = distinct_transactions(trn.where(F.col("membership_id").isNotNull()), "membership_id", "item_code", "trn_date")
    priced = t.join(current_items(items).select("item_code", "cost"), "item_code")
    monthly = priced.groupBy(month_of("trn_date").alias("month"), "membership_id").agg(
        F.sum("cost").cast(MONEY).alias("spending")
    )
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("spending"), F.asc("membership_id"))
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "membership_id", "spending")
    )


def member_cohort_retention(trn: DataFrame) -> DataFrame:
    """Members of each first-purchase month still buying ``months_since`` months later.

    Each member's set of active months is bounded by the span of the history (a few hundred
    months at most), so it is gathered per member with a combinable ``collect_set``.
    """
    t = distinct_transactions(
        trn.where(F.col("membership_id").isNotNull() & is_successful()), "membership_id", "trn_date"
    )
    month_index = (F.year("trn_date") * 12 + F.month("trn_date") - 1).alias("m")
    active = t.groupBy("membership_id").agg(F.collect_set(month_index).alias("months"))
    exploded = active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("m"))
    counts = exploded.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = counts.where(F.col("months_since") == 0).select("cohort", F.col("active").alias("cohort_size"))
    cohort_month = F.format_string("%04d-%02d", (F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1)
    return counts.join(sizes, "cohort").select(
        cohort_month.alias("cohort_month"),
        F.col("months_since").cast("int"),
        "active",
        "cohort_size",
    )


def manufacturer_sales(trn: DataFrame, items: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Per manufacturer of the sold items' current version: all sales and successful value.

    Sales whose item is unknown fall in the NULL manufacturer group.
    """
    t = distinct_transactions(trn, "item_code", "status_code")
    per_item = t.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_successful()).alias("ok")
    )
    cur = current_items(items).select("item_code", "manufacturer_code", "cost")
    valued = per_item.join(cur, "item_code", "left").withColumn(
        "v", F.when(F.col("ok") > 0, F.col("cost") * F.col("ok").cast("decimal(20,0)"))
    )
    grouped = valued.groupBy("manufacturer_code").agg(
        F.sum("n").cast("bigint").alias("transactions"), F.sum("v").cast(MONEY).alias("value")
    )
    names = manufacturers.select(F.col("manufacturer_id").alias("manufacturer_code"), "name").dropDuplicates(
        ["manufacturer_code"]
    )
    return grouped.join(names, "manufacturer_code", "left").select("manufacturer_code", "name", "transactions", "value")


# ---------------------------------------------------------------------------------------------
# payments


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per ``trn_id``: attempts, successful attempts and the last attempt.

    The last attempt is the latest ``created_date``, ties broken by the larger ``payment_id``.
    """
    return payments.groupBy("trn_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("payment_status_code") == SUCCESSFUL).alias("paid_attempts"),
        F.max_by(
            F.struct(F.col("payment_id").alias("id"), F.col("payment_status_code").alias("status")),
            F.struct("created_date", "payment_id"),
        ).alias("last"),
    )


def payment_reconciliation(trn: DataFrame, payments: DataFrame) -> DataFrame:
    """Transactions whose status disagrees with their payments.

    Both sides are aggregated by ``trn_id``, so they arrive hash-partitioned on the join key
    and the join adds no shuffle of its own.
    """
    t = distinct_transactions(trn, "status_code")
    pay = payment_summary(payments).select("trn_id", "attempts", "paid_attempts")
    j = t.join(pay, "trn_id", "left").select(
        "trn_id",
        "status_code",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("paid_attempts", F.lit(0)).alias("paid_attempts"),
    )
    ok = is_successful()
    issue = (
        F.when(ok & (F.col("paid_attempts") == 0), F.lit("unpaid_success"))
        .when(~ok & (F.col("paid_attempts") >= 1), F.lit("paid_not_success"))
    )
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull())


def payment_failure_rates(payments: DataFrame) -> DataFrame:
    """Failed share of payment attempts per payment type and month."""
    return (
        payments.groupBy("payment_type", month_of("created_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("payment_status_code") == "failed").alias("failed"))
        .withColumn("failure_rate", F.col("failed").cast("double") / F.col("attempts").cast("double"))
    )


# ---------------------------------------------------------------------------------------------
# time keys


def local_date(trn: DataFrame, zone: str = "Asia/Singapore") -> DataFrame:
    """Calendar date of each transaction in ``zone``, reading ``trn_date`` as UTC.

    ``trn_date`` has no zone (TIMESTAMP_NTZ); ``convert_timezone`` shifts the wall-clock value
    explicitly, so the session time zone plays no part.
    """
    t = distinct_transactions(trn, "trn_date")
    return t.select("trn_id", "trn_date", local_date_of(F.col("trn_date"), zone).alias("local_date"))


def hourly_arrival_batches(trn: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Rows, distinct transactions and late transactions per hourly arrival batch."""
    late = F.col("trn_date") < F.col("created_date") - F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    per_trn = trn.groupBy(run_key(F.col("created_date")).alias("run_id"), "trn_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(late.cast("int")).alias("late")
    )
    return per_trn.groupBy("run_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("late").cast("bigint").alias("late"),
    )


def payment_retry_success(payments: DataFrame) -> DataFrame:
    """Per payment type and month of the first successful attempt: paid transactions, and how
    many of them succeeded only after a failed attempt.

    Per transaction one aggregate finds the first successful and the first failed attempt,
    ordered by (``created_date``, ``payment_id``), combined map-side; a transaction retried
    when its first failure comes before its first success.
    """
    order = F.struct("created_date", "payment_id")
    status = F.col("payment_status_code")
    per_trn = payments.groupBy("trn_id").agg(
        F.min(F.when(status == SUCCESSFUL, F.struct("created_date", "payment_id", "payment_type"))).alias("ok"),
        F.min(F.when(status == "failed", order)).alias("fail"),
    ).where(F.col("ok").isNotNull())
    retried = F.col("fail").isNotNull() & (
        F.col("fail") < F.struct(F.col("ok.created_date"), F.col("ok.payment_id"))
    )
    return (
        per_trn.groupBy(F.col("ok.payment_type").alias("payment_type"), month_of("ok.created_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("paid"), F.count_if(retried).alias("after_failure"))
        .withColumn("share", F.col("after_failure").cast("double") / F.col("paid").cast("double"))
    )


def member_churn(trn: DataFrame, quiet_months: int = 3) -> DataFrame:
    """Per first-purchase cohort: members, and those whose last successful purchase lies more
    than ``quiet_months`` months before the latest successful purchase of the whole history.

    Each member's first and last purchase come from one grouped aggregate; the end of the
    history is a single global ``max`` (a scalar subquery).
    """
    t = trn.where(F.col("membership_id").isNotNull() & is_successful()).select("membership_id", "trn_date")
    members = t.groupBy("membership_id").agg(F.min("trn_date").alias("first"), F.max("trn_date").alias("last"))
    end = t.agg(F.max("trn_date")).scalar()
    cutoff = F.add_months(F.to_date(end), -quiet_months)
    flagged = members.withColumn("churned", F.coalesce(F.to_date("last") < cutoff, F.lit(False)))
    return flagged.groupBy(month_of("first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("members"), F.count_if("churned").alias("churned")
    ).withColumn("churn_rate", F.col("churned").cast("double") / F.col("members").cast("double"))


def items_bought_together(trn: DataFrame) -> DataFrame:
    """Pairs of items in a member's purchases of one day, and how much more often than by chance.

    Baskets are sets, so buying an item twice on one day changes nothing. A basket lies with its member and
    day, so no member's history is gathered in one place, and pairs are counted before they move.
    """
    bought = trn.where("membership_id IS NOT NULL AND item_code IS NOT NULL")
    baskets = bought.select("membership_id", F.to_date("trn_date").alias("day"), "item_code").distinct()
    baskets = baskets.groupBy("membership_id", "day").agg(F.sort_array(F.collect_set("item_code")).alias("items"))
    total = baskets.agg(F.count(F.lit(1)).alias("_all"))
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = baskets.select(F.posexplode("items").alias("at", "item_a"), "items").select(
        "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b")
    ).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
    found = pairs.join(single.select(F.col("item").alias("item_a"), F.col("baskets").alias("baskets_a")), "item_a")
    found = found.join(single.select(F.col("item").alias("item_b"), F.col("baskets").alias("baskets_b")), "item_b")
    lift = F.col("together") * F.col("_all").cast("double") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return found.join(F.broadcast(total)).select("item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift"))


def judge_transactions(trn: DataFrame, items: DataFrame, users: DataFrame, codes: DataFrame) -> DataFrame:
    """Each delivered transaction once, with the reasons why it doesn't fit the declared schema.

    NULL values never give a reason. The known keys are reduced to distinct values before the join,
    which Spark broadcasts while they are small.
    """
    known = {
        "item_code": items.select("item_code"),
        "membership_id": users.select("membership_id"),
        "status_code": codes.where("code_set = 'trn_status'").select(F.col("code").alias("status_code")),
    }
    rows = distinct_transactions(trn)
    for column, table in known.items():
        rows = rows.join(table.where(F.col(column).isNotNull()).distinct().withColumn(f"_known_{column}", F.lit(True)), column, "left")
    unknown = lambda c: F.col(c).isNotNull() & F.col(f"_known_{c}").isNull()
    too_long = F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in ("membership_id", "status_code", "created_by", "updated_by")]) > 20
    reasons = F.array_compact(
        F.array(
            F.when(too_long, "too_long"),
            F.when(unknown("item_code"), "unknown_item"),
            F.when(unknown("membership_id"), "unknown_member"),
            F.when(unknown("status_code"), "unknown_status"),
        )
    )
    columns = ["trn_id", "membership_id", "item_code", "trn_date", "status_code", "created_by", "created_date", "updated_by", "updated_date"]
    return rows.select(*columns, reasons.alias("reasons")).select(*columns, (F.size("reasons") == 0).alias("accepted"), "reasons")
