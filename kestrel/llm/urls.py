"""URL rules through a cascade of Bloom filters.

A rule names a host and a path, like ``example.net/en/``, and fits all pages of that host and its
subdomains whose path starts so. A page therefore asks whether any of its few host endings joined
to a path beginning is listed. A cascade answers that exactly and without a join: the first Bloom
filter holds the listed keys, the second the unlisted keys of the corpus that the first lets pass
by mistake, the third the listed keys that the second catches by mistake, and so on until no
mistake is left. Its answers are exact for every key of the corpus it was built over.

The filters' size follows the number of listed keys and the logarithm of the corpus's, because the
first filter's error rate is set to the listed keys' share.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter: its 64-bit words, number of hashes and hash seed."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def has(self, key: Column) -> Column:
        """Whether the filter lets ``key`` pass."""
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # becomes one constant
        found = F.lit(True)
        for at in positions(key, len(self.words), self.hashes, self.seed):
            found = found & (F.getbit(F.get(bits, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1)
        return found


def positions(key: Column, words: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(words * 64)) for i in range(hashes)]


def bloom(keys: DataFrame, count: int, error: float, seed: int) -> Bloom:
    """A filter of ``count`` keys (column ``key``). Tasks combine their bits before sending them."""
    hashes = max(1, round(-math.log2(error)))
    size = max(1, math.ceil(count * -math.log2(error) / math.log(2) / 64))
    at = keys.select(F.explode(F.array(*positions(F.col("key"), size, hashes, seed))).alias("at"))
    bits = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("bits"))
    words = [0] * size
    for row in bits.collect():
        words[row["word"]] = row["bits"]
    return Bloom(tuple(words), hashes, seed)


@dataclass(frozen=True)
class Cascade:
    """Filters of listed and unlisted keys in turn."""

    levels: tuple[Bloom, ...]

    def has(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for all keys of the universe that the cascade was built over."""
        found = F.lit(False)
        for i, level in reversed(list(enumerate(self.levels))):
            last = i == len(self.levels) - 1
            found = level.has(key) if last else level.has(key) & ~found
        return found


def text_table(spark: SparkSession, values: list[str]) -> DataFrame:
    """A table of one column ``key`` from a list in the driver's hands."""
    if not values:
        return spark.range(0).select(F.lit("").alias("key"))
    return spark.range(1).select(F.explode(F.split(F.lit("\n".join(values)), "\n")).alias("key")).distinct()


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade that tells ``listed`` keys from all other keys of ``universe`` (both: column ``key``).

    The driver only sees filters, which are about ``1.5 * log2(universe / listed)`` bits a listed
    key. Repeated keys count once, NULL keys not at all, and no listed key gives an empty cascade
    that lists nothing.
    """
    inside = listed.where("key IS NOT NULL").distinct().checkpoint()
    count = inside.count()
    if not count:
        return Cascade(())
    every = universe.where("key IS NOT NULL")
    total = max(count, every.agg(F.approx_count_distinct("key")).first()[0])
    levels = [bloom(inside, count, min(0.5, count / total / 2**0.5), 1)]
    outside = every.where(levels[0].has(F.col("key"))).distinct().join(inside, "key", "left_anti").checkpoint()
    holds, tests = outside, inside
    while n := holds.count():
        levels.append(bloom(holds, n, 0.5, len(levels) + 1))
        holds, tests = tests.where(levels[-1].has(F.col("key"))).checkpoint(), holds
    return Cascade(tuple(levels))


def page_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All host endings joined to the path's beginnings of the given lengths: the rules that could fit."""
    parts = F.split(host, r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    starts = F.filter(F.array(*[F.struct(F.lit(n).alias("n"), F.substring(path, 1, n).alias("start")) for n in lengths]), lambda s: F.length(s["start"]) == s["n"])
    return F.flatten(F.transform(endings, lambda e: F.transform(starts, lambda s: F.concat(e, s["start"]))))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """Allow or block every page by the longest rule that fits its url.

    ``rules`` holds (``allow`` or ``block``, host, path). Adds ``host``, ``path``, ``rule`` (host
    and path together; NULL if none fits) and ``verdict``, replacing columns of these names. A url
    that no rule fits is not listed, so it is allowed. That includes NULL and urls without ``://``.
    """
    added = {"host", "path", "rule", "verdict"}
    spark = pages.sparkSession
    lengths = sorted({len(path) for _, _, path in rules}) or [1]
    keys = page_keys(F.col("_host"), F.col("_path"), lengths)
    split = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in added]).alias("_row"), host_of(F.col(url)).alias("_host"), path_of(F.col(url)).alias("_path"))
    universe = split.select("_host", "_path").distinct().select(F.explode(keys).alias("key")).distinct().checkpoint()
    listed = {v: build_cascade(text_table(spark, [h + p for verdict, h, p in rules if verdict == v]), universe) for v in ("allow", "block")}
    known = F.filter(
        F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"), listed["block"].has(k).alias("block"), listed["allow"].has(k).alias("allow"))),
        lambda s: s["block"] | s["allow"],
    )
    best = F.array_max(known)
    return split.withColumn("_best", best).select(
        "_row.*",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.when(F.col("_best.block"), "block").otherwise("allow").alias("verdict"),
    )
