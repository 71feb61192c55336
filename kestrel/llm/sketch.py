"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``k`` smallest hashes of a text's distinct five-word shingles. Two
fingerprints estimate how much their texts resemble or contain each other and how many shingles
each has. Fingerprints of parts merge into the fingerprint of the whole, so a source or a crawl can
be compared like a document. Everything is a column expression or a grouping that Spark combines
before its shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SHINGLE = 5
K = 128
#: Hashes keep this many bits, which are twelve hexadecimal digits and enough for 10**12 shingles.
HASH_BITS = 48
#: Quantiles of the keys between which rows are dealt to blocks evenly.
QUANTILES = 1000


def shingle_hashes(text: Column, width: int = SHINGLE) -> Column:
    """Hashes of all runs of ``width`` words; a text with fewer words is one run. NULL and blank texts have none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(1)))
        return F.transform(at, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(h, i, width)), 64 - HASH_BITS))

    # a one-element array makes the word hashes a lambda variable, computed once and not once a shingle
    every = F.flatten(F.transform(F.array(hashed), runs))
    return F.when(F.size(hashed) > 0, every).otherwise(F.array().cast("array<bigint>"))


def sketch(text: Column, k: int = K, width: int = SHINGLE) -> Column:
    """The fingerprint as an ascending array of at most ``k`` hashes; equal texts have equal ones."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, width))), 1, k)


def as_text(sketch: Column) -> Column:
    """The fingerprint as hexadecimal digits, twelve a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all shingles of both texts; 1 for two empty ones."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.greatest(F.size(both), F.lit(1)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles, exact below ``k``."""
    estimate = F.lit((k - 1) * 2.0**HASH_BITS) / F.greatest(F.element_at(a, -1), F.lit(1))
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(estimate)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first."""
    j = resemblance(a, b, k)
    n, m = distinct_shingles(a, k), distinct_shingles(b, k)
    share = j * (n + m) / ((1 + j) * F.greatest(n, F.lit(1.0)))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def merged(parts: DataFrame, group: list[str], column: str = "sketch", k: int = K) -> DataFrame:
    """One fingerprint per group: that of all its texts together.

    Repeated hashes are dropped before the shuffle, and each task passes on at most ``k`` hashes a
    group, so one group may hold most of the rows. Returns the ``group`` columns and ``column``.
    """
    hashes = parts.select(*group, F.explode_outer(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("_hash").asc_nulls_last()))
    least = hashes.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return least.groupBy(*group).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def _spread(key: Column, borders: list[int], rows: int, block: int) -> Column:
    """Ascending numbers of blocks of about ``block`` of ``rows`` rows. Each two ``borders`` enclose as many rows."""
    width = math.isqrt(len(borders)) + 1
    pages = [borders[i : i + width + 1] for i in range(0, len(borders), width)]  # with the next page's first border
    upto = lambda numbers: F.greatest(F.size(F.filter(numbers, lambda b: b <= key)), F.lit(1))
    page = upto(F.lit([p[0] for p in pages]))
    inside = F.element_at(F.array(*[F.lit(p) for p in pages]), page)
    at = upto(F.slice(inside, 1, width))
    low = F.element_at(inside, at).cast("double")
    wide = F.greatest(F.coalesce(F.try_element_at(inside, at + 1).cast("double") - low, F.lit(1.0)), F.lit(1.0))
    parts = max(1, rows // len(borders) // block)
    part = F.least(F.floor((key.cast("double") - low) / wide * parts), F.lit(parts - 1))
    return (((page - 1) * width + at).cast("long") * parts + part).cast("long")


def with_next(docs: DataFrame, key: str, columns: list[str], derived: dict[str, Column], block: int = 512) -> DataFrame:
    """Each row with ``next_<name>`` of the row that follows in ascending ``key`` order, the first after the last.

    ``key`` is a unique whole number, never NULL. ``derived`` names further columns made from
    ``columns``. The keys are cut into blocks of about ``block`` rows, and the first row of each
    block is copied to the end of the block before it. So every row meets its follower within one
    block, and the rows move once. Cuts follow about a thousand quantiles of the keys and are
    even between them, so far outliers and crowded stretches of keys leave no block with more than
    about a thousandth of all rows.
    """
    shares = [i / QUANTILES for i in range(QUANTILES)]
    ids = docs.agg(F.percentile_approx(key, shares, 10 * QUANTILES).alias("borders"), F.max(key).alias("hi"), F.count(key).alias("n")).first()
    borders = sorted({*(ids["borders"] or [0]), ids["hi"] or 0})
    number = _spread(F.col(key), borders, ids["n"], block)
    firsts = docs.groupBy(number.alias("_block")).agg(F.min(key).alias("_first"))
    before = F.lag("_block").over(Window.orderBy("_block"))
    last = _spread(F.lit(ids["hi"] or 0), borders, ids["n"], block)
    firsts = firsts.select("_first", F.coalesce(before, last).alias("_before"), F.when(before.isNull(), 2).otherwise(1).alias("_copy"))
    if ids["n"] // block < 1_000_000:  # rows of 20 bytes, one a block
        firsts = F.broadcast(firsts)
    own = F.struct(number.alias("block"), F.lit(0).alias("copy"))
    copy = F.struct(F.col("_before").alias("block"), F.col("_copy").alias("copy"))
    placed = (
        docs.select(key, *columns)
        .join(firsts, F.col(key) == F.col("_first"), "left")
        .withColumn("_at", F.explode(F.when(F.col("_first").isNull(), F.array(own)).otherwise(F.array(own, copy))))
        .select(key, *columns, F.col("_at.block").alias("_block"), F.col("_at.copy").alias("_copy"))
    )
    order = Window.partitionBy("_block").orderBy("_copy", key)
    follow = lambda names: {f"next_{c}": F.lead(c).over(order) for c in names}
    rows = placed.withColumns(follow(columns)).withColumns(derived).withColumns(follow(derived))
    return rows.where("_copy = 0").drop("_block", "_copy")
