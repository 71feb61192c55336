"""Shards of nearly equal size from sampled splitters.

Rows get a place in a fixed order in which equal texts lie side by side. A sample of places, drawn by size, gives
the borders of many small ranges. The first borders never part equal texts. Ranges that turn out overfull
are subdivided by samples of their own, between documents and at last between repeated rows, so that
no task orders much more than its share. Running totals over the ranges then give each row its shard and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir
from kestrel.sources.snapshots import new_snapshot

#: Ranges aimed at, and sampled rows for each. Both bound what the driver sees: at most twice as many borders.
RANGES, SAMPLES = 1000, 20
#: Bits of a place that tell documents with one text apart, and repeated rows of one document.
DOCUMENT_BITS, ROW_BITS = 24, 12
#: Equal texts stay in one shard if together they fill at most this share of it.
TOGETHER = 0.01


def place_of(text: Column, key: Column) -> Column:
    """Where a row lies in the order: by text, then key, then row."""
    low = F.shiftleft(F.pmod(F.xxhash64(key), F.lit(2 ** (DOCUMENT_BITS - ROW_BITS))), ROW_BITS)
    row = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2**ROW_BITS))
    return F.shiftleft(F.shiftright(F.xxhash64(text), DOCUMENT_BITS), DOCUMENT_BITS).bitwiseOR(low).bitwiseOR(row)


def range_of(place: Column, borders: list[int]) -> Column:
    """How many of the ascending ``borders`` are not above ``place``, by binary search."""
    bits = len(borders).bit_length()
    padded = F.lit(borders + [2**63 - 1] * (2**bits - 1 - len(borders))).cast("array<bigint>")
    step = lambda at, width: F.when(F.element_at(padded, at + width) <= place, at + width).otherwise(at)
    return F.aggregate(F.lit([2**b for b in reversed(range(bits))]), F.lit(0), step) if bits else F.lit(0)


def splitters(rows: DataFrame, size: str) -> list[int]:
    """Borders of ranges of about equal weight; a row weighs its share of all rows and of all bytes."""
    n, total = rows.agg(F.count("*"), F.sum(size)).first()
    if not n:
        return []
    weight = 1 + F.col(size) * (n / max(total, 1))
    fair = 2 * n / RANGES
    sampled = F.greatest(weight, F.lit(fair / SAMPLES))  # what a sampled row stands for
    chance = F.shiftrightunsigned(F.xxhash64("_place", F.lit("sample")), 11) / F.lit(2.0**53)
    borders: list[int] = []
    for bits in (DOCUMENT_BITS, ROW_BITS, 0):
        ranged = rows.withColumn("_range", range_of(F.col("_place"), borders))
        if borders:
            full = [r[0] for r in ranged.groupBy("_range").agg(F.sum(weight).alias("_full")).where(F.col("_full") > 2 * fair).collect()]
            ranged = ranged.where(F.col("_range").isin(full))
        drawn = ranged.where(chance * sampled < weight).select("_range", "_place", sampled.alias("_weight"))
        # the sample is bounded, so a window over one range or even all of it is small
        passed = F.sum("_weight").over(Window.partitionBy("_range").orderBy("_place"))
        steps = drawn.select("_range", F.shiftleft(F.shiftright("_place", bits), bits).alias("_border"), F.floor(passed / fair).alias("_step"))
        found = steps.groupBy("_range", "_step").agg(F.min("_border").alias("_border")).where("_step > 0").select("_border").distinct().collect()
        borders = sorted({*borders, *(r[0] for r in found)})
    return borders


def into_shards(rows: DataFrame, shards: int, size: str = "size", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``rows`` without ``text``, each with its ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    The sums of ``size`` differ between shards by about a row, or by TOGETHER of a shard, which lets few equal texts
    stay together; more copies than that are spread. NULL texts are equal to each other, a NULL size is 0, and repeated rows
    are rows of their own. A shard may stay empty if there are few rows. Only keys, sizes and other
    columns of ``rows`` are shuffled, no texts.
    """
    shared_dir(rows.sparkSession)
    columns = [c for c in rows.columns if c not in (text, size)]
    placed = rows.select(*columns, F.coalesce(F.col(size), F.lit(0)).cast("long").alias(size), place_of(F.col(text), F.col(key)).alias("_place")).checkpoint()
    # read back from files, the range is a plain column: the optimizer can't repeat the search in the joins below
    ranged = new_snapshot(rows.sparkSession, placed.withColumn("_range", range_of(F.col("_place"), splitters(placed, size))), "ranges")

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    totals = ranged.groupBy("_range").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    offsets = totals.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_bytes", "_rows")], F.sum("_bytes").over(Window.partitionBy()).alias("_all"))
    group = F.shiftright("_place", DOCUMENT_BITS)
    order = [F.col("_group"), F.shiftright("_place", ROW_BITS), F.col(key), F.col("_place")]
    inside = Window.partitionBy("_range")
    rows_in = ranged.withColumn("_group", group).join(F.broadcast(offsets), "_range").select(
        *columns, size, "_all", "_bytes", "_rows",
        F.sum(size).over(Window.partitionBy("_range", "_group")).alias("_copies"),
        F.sum(size).over(inside.orderBy("_group")).alias("_group_end"),
        F.sum(size).over(inside.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
        F.row_number().over(inside.orderBy(*order)).alias("_row"),
    )
    whole = F.col("_copies") * shards <= F.col("_all") * TOGETHER
    middle = F.when(whole, 2 * F.col("_group_end") - F.col("_copies")).otherwise(2 * F.col("_end") - F.col(size)) + 2 * F.col("_bytes")
    shard = F.least(F.lit(shards - 1), F.floor(middle.cast("decimal(38,0)") * shards / F.greatest(2 * F.col("_all"), F.lit(1)))).cast("int")
    found = rows_in.select(*columns, size, shard.alias("shard"), (F.col("_rows") + F.col("_row")).alias("_row")).checkpoint()
    starts = found.groupBy("shard").agg(F.min("_row").alias("_start"))
    return found.join(F.broadcast(starts), "shard").select(*columns, size, "shard", (F.col("_row") - F.col("_start")).alias("slot"))
