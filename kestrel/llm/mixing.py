"""Mix documents of several sources to target amounts of words, by Pareto order sampling.

A source that must give ``r`` times its words first gives every document ``floor(r)`` certain
whole copies. The rest comes from a sample without replacement with unequal inclusion
probabilities: each document draws a random number, its odds are divided by the odds of its
inclusion probability, and documents are taken in ascending order of that quotient until the
target is reached (Rosén's Pareto sampling, with the size fixed in words instead of documents).
The random number is a hash of the document's key, so reruns agree and any task can recompute it.

No source is ever gathered in one task. A histogram of ranks per source, combined before its
shuffle, finds how far down the order the target reaches. Further histograms, finest where the last one
ended, go on with the documents that still fit, until the target is met or none is left that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
RANK_BITS, BIN_BITS = 50, 12
#: A table of one row per source is sent to every task up to this many rows (about 8 KB each at most).
BROADCAST_SOURCES = 2000


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order,
    NULL last, take the ``weights`` in turn and together get ``share`` times all words. A target
    stops at ``most`` times its source's size, and what is over goes to the others by weight until
    none is above. That end state gives every source ``min(most * size, level * weight)`` for one
    level, which is found in order of ``most * size / weight``.

    Both windows run over sources, not documents. Adds ``target`` (double).
    """
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy("_fills_at", "source")
    ranked = sizes.withColumn("_weight", weight).withColumn("_fills_at", full / F.col("_weight"))
    ranked = ranked.withColumn("_goal", F.sum("source_size").over(every) * F.lit(float(share))).withColumns(
        {
            "_filled": F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "_open": F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        }
    )
    level = (F.col("_goal") - F.col("_filled")) / F.col("_open")
    ranked = ranked.withColumn("_level", F.min(F.when(level <= F.col("_fills_at"), F.struct("_fills_at", level.alias("v")))).over(every)["v"])
    target = F.least(full, F.coalesce(F.col("_level") * F.col("_weight"), full))
    return ranked.select("source", "source_size", target.alias("target"))


def longer_first(size: Column) -> Column:
    """A preference for long documents, which teach long-range context: it grows with the logarithm of the size."""
    return F.log2(size + 2)


def _random(key: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(2**52))


def _rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, squeezed from [0, inf) to a whole number of RANK_BITS bits."""
    u, p = _random(key, seed), F.greatest(F.least(chance, F.lit(1.0)), F.lit(1e-12))
    quotient = (u / (1 - u)) * ((1 - p) / p)
    return F.floor(quotient / (1 + quotient) * F.lit(float(2**RANK_BITS - 1))).cast("long")


def mix(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    size: Column,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    preference: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    ``size`` is a document's size in words. ``preference`` (positive; default: all alike) scales
    its inclusion probability against others of its source. Returns every row of ``docs`` with its
    columns and ``size``, ``source_size``, ``target`` and ``copies``, which replace columns of
    these names. ``copies`` is 0 for documents that are left out.

    NULL sources form a source of their own. Documents without words are never taken. Rows that
    repeat a key are taken or left together. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    outputs = {"size", "source_size", "target", "copies"}
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in outputs]).alias("_row"),
        F.col(key).alias("_key"),
        F.col(source).alias("_source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("_size"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("_preference"),
    )
    slim = rows.select("_key", "_source", "_size", "_preference").checkpoint()
    sizes = slim.groupBy(F.col("_source").alias("source")).agg(
        F.sum("_size").alias("source_size"), F.sum(F.col("_size") * F.col("_preference")).alias("_preferred")
    )
    sizes = sizes.checkpoint()
    rates = (
        source_targets(sizes.select("source", "source_size"), weights, share, most)
        .join(sizes.select(F.col("source").alias("_s"), "_preferred"), F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("_rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("_whole", F.floor("_rate"))
        .withColumn("_scale", F.coalesce((F.col("_rate") - F.col("_whole")) * F.try_divide("source_size", "_preferred"), F.lit(0.0)))
        .withColumn("_left", F.col("target") - F.col("_whole") * F.col("source_size"))
        .drop("_s", "_preferred")
        .checkpoint()
    )
    fits = rates.count() <= BROADCAST_SOURCES
    send = F.broadcast if fits else (lambda x: x)
    rank = _rank(F.col("_key"), F.col("_scale") * F.col("_preference"), seed)

    def ranked(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(send(table), F.col("_source").eqNullSafe(F.col("source")), "left").withColumn("_rank", rank)

    # The last histogram bin that still fits as a whole ends the part that is taken without a closer look.
    shift = RANK_BITS - BIN_BITS
    bins = (
        ranked(slim, rates)
        .where((F.col("_size") > 0) & (F.col("_left") > 0))
        .groupBy("source", "_left", F.shiftright("_rank", shift).alias("_bin"))
        .agg(F.sum("_size").alias("_words"))
    )
    upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin"))
    cut = (
        bins.withColumn("_upto", upto)
        .where(F.col("_upto") <= F.col("_left"))
        .groupBy(F.col("source").alias("_s"))
        .agg((F.max("_bin") + 1).alias("_bins"), F.max("_upto").alias("_taken"))
    )
    cuts = (
        rates.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left")
        .withColumn("_cut", F.shiftleft(F.coalesce("_bins", F.lit(0)).cast("long"), shift))
        .withColumn("_left", F.col("_left") - F.coalesce("_taken", F.lit(0)))
        .drop("_s", "_bins", "_taken")
        .checkpoint()
    )
    # Then documents are taken in order wherever they still fit. Bins grow with their distance from where the last
    # histogram ended, so each one finds the next place to stop more closely. Equal ranks (repeated keys) count as one.
    span = "array<struct<start:bigint,stop:bigint,most:bigint>>"
    final = cuts.withColumns({"_left": F.floor("_left").cast("long"), "_from": F.col("_cut"), "_spans": F.array().cast(span)}).checkpoint()
    far = F.col("_rank") - F.col("_from")
    bits = F.greatest(F.length(F.bin(far)) - 7, F.lit(0))
    start = F.col("_from") + F.call_function("shiftleft", F.call_function("shiftright", far, bits), bits)
    while True:
        fitting = ranked(slim, final).where((F.col("_size") > 0) & (F.col("_size") <= F.col("_left")) & (F.col("_rank") >= F.col("_from")))
        bins = fitting.groupBy("source", "_left", start.alias("_start"), bits.alias("_bits")).agg(F.sum("_size").alias("_words"))
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_start"))
        fits_whole = F.col("_upto") <= F.col("_left")
        ends = (
            bins.withColumn("_upto", upto)
            .groupBy(F.col("source").alias("_s"))
            .agg(F.max(F.when(fits_whole, F.col("_upto"))).alias("_taken"), F.min(F.when(~fits_whole, F.struct("_start", "_bits"))).alias("_over"))
            .checkpoint()
        )
        if ends.isEmpty():
            break
        stop = F.coalesce("_over._start", F.lit(2**RANK_BITS))
        taken = F.array(F.struct(F.col("_from").alias("start"), stop.alias("stop"), F.col("_left").alias("most"))).cast(span)
        final = (
            final.join(ends.withColumn("_found", F.lit(True)), F.col("source").eqNullSafe(F.col("_s")), "left")
            .withColumn("_spans", F.when(F.col("_taken") > 0, F.concat("_spans", taken)).otherwise(F.col("_spans")))
            # a single rank that doesn't fit is passed over
            .withColumn("_from", F.when(F.col("_found"), stop + F.coalesce((F.col("_over._bits") == 0).cast("long"), F.lit(0))).otherwise(F.lit(2**RANK_BITS)))
            .withColumn("_left", F.col("_left") - F.coalesce("_taken", F.lit(0)))
            .drop("_s", "_taken", "_over", "_found")
            .checkpoint()
        )
    filled = F.exists("_spans", lambda x: (F.col("_rank") >= x["start"]) & (F.col("_rank") < x["stop"]) & (F.col("_size") <= x["most"]))
    sampled = (F.col("_size") > 0) & ((F.col("_rank") < F.col("_cut")) | F.coalesce(filled, F.lit(False)))
    copies = F.when(F.col("_size") > 0, F.col("_whole") + sampled.cast("long")).otherwise(F.lit(0))
    return ranked(rows, final).select("_row.*", F.col("_size").alias("size"), "source_size", "target", copies.cast("long").alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix` as often as it is taken, without the added columns."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_time")
    return mixed.select("*", times).drop("_time", "size", "source_size", "target", "copies")
