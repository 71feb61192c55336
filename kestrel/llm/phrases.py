"""Phrases that occur together more often than their parts suggest.

Every word of a corpus is a pointer to the phrase that starts there. Pointers go to tasks by their leading
words: sampled borders cut the order of leading words into equal ranges, so a very common word is spread over
several tasks by the words that follow it. Each task sorts its pointers by multikey three-way quicksort to the longest phrase
wanted. The pointers equal to the pivot are one phrase, their number is its count, and parts with too few
pointers are abandoned unsorted. Only phrases that a border cuts have counts to add up afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.words import TextSlice, text_slices
from kestrel.session import shared_dir

#: Words of the longest phrase.
DEPTH = 4
#: Bits that each leading word has in the order of pointers.
KEY_BITS = (20, 16, 14, 13)
#: Text bytes per group of pointers, the most groups, and the text bytes read to place their borders.
ROUTE_BYTES, ROUTES, SAMPLE_BYTES = 8_000_000, 2**16, 16_000_000

_BLANK, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[list(b" \t")] = True
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def pointers(texts: TextSlice) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the distinct phrases that start anywhere (word numbers from 1, 0 after the end), and how often each does."""
    data = _LOWER[texts.data]
    breaks = _BREAK[data]
    gap = breaks | _BLANK[data]
    starts, ends, bounds = texts.spans(gap)
    if not len(starts):
        return pa.array([], pa.large_string()), np.zeros((0, DEPTH), np.int32), np.zeros(0, np.int64)
    # grows with every break and every text, so equal numbers lie in one piece
    piece = np.cumsum(breaks, dtype=np.int32)[starts] + np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~gap])).dictionary_encode()
    word = coded.indices.to_numpy().astype(np.int64) + 1
    columns = [word]
    for k in range(1, DEPTH):
        inside = np.zeros(len(word), bool)
        inside[:-k] = piece[k:] == piece[:-k]
        columns.append(np.where(inside, np.roll(word, -k), 0))
    base = len(coded.dictionary) + 1
    head, tail = (np.unique(columns[k] * base + columns[k + 1], return_inverse=True)[1] for k in (0, 2))
    _, first, counts = np.unique(head * len(word) + tail, return_index=True, return_counts=True)
    return coded.dictionary, np.stack([c[first] for c in columns], axis=1).astype(np.int32), counts


def keys_of(words: pa.Array, phrases: np.ndarray) -> np.ndarray:
    """Where phrases lie in the order of leading words; equal words give equal bits everywhere."""
    hashes = np.concatenate([np.zeros(1, np.uint64), *(s.hashes(s.bounds[:-1], s.bounds[1:]) for s in text_slices(words))])
    key = np.zeros(len(phrases), np.int64)
    for k, bits in enumerate(KEY_BITS):
        key = (key << bits) | (hashes >> np.uint64(64 - bits)).astype(np.int64)[phrases[:, k]]
    return key


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, TextSlice]]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in text_slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                yield lang, texts


def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in by_language(batches):
        words, phrases, counts = pointers(texts)
        yield pa.RecordBatch.from_pydict({"key": np.repeat(keys_of(words, phrases), counts)})


def route(batches: Iterator[pa.RecordBatch], borders: list[int]) -> Iterator[pa.RecordBatch]:
    """Blocks of phrases for each route, with their words; phrases that repeat within a block are counted first."""
    for lang, texts in by_language(batches):
        words, phrases, counts = pointers(texts)
        to = np.searchsorted(np.array(borders, np.int64), keys_of(words, phrases), "right")
        order = np.argsort(to, kind="stable")
        cuts = np.flatnonzero(np.diff(to[order], prepend=-1))
        # each block numbers the words that it uses itself
        used, codes, number = [], [], np.zeros(len(words) + 1, np.int32)
        parts = np.split(order, cuts[1:]) if len(order) else []
        for part in parts:
            of_part = phrases[part]
            number[:] = 0
            number[of_part.ravel()] = 1
            number[0] = 0
            used.append(np.flatnonzero(number))
            number[used[-1]] = np.arange(1, len(used[-1]) + 1)
            codes.append(number[of_part].astype("<i4").tobytes())
        if parts:
            lists = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, used)]), words.take(pa.array(np.concatenate(used) - 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(parts)), pa.array(to[order[cuts]]), pc.binary_join(lists, pa.scalar("\n", pa.large_string())).cast(pa.string()), pa.array(codes), pa.array([counts[p].astype("<i4").tobytes() for p in parts])],
                names=["lang", "route", "words", "phrases", "counts"],
            )


def quicksort(columns: list[np.ndarray], counts: np.ndarray, cut: list[np.ndarray], least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort: a pointer to each phrase, its words and its count.

    Phrases that occur fewer than ``least`` times are left out, unless a border cuts them.
    """
    parts = [(np.arange(len(counts)), 0)]
    while parts:
        part, depth = parts.pop()
        words = columns[depth][part]
        a, b, c = words[0], words[len(words) // 2], words[-1]
        pivot = max(min(a, b), min(max(a, b), c))
        same = part[words == pivot]
        if pivot:
            count, whole = int(counts[same].sum()), not cut[depth][same[0]]
            if count >= least or not whole:
                yield int(same[0]), depth + 1, count
                if depth + 1 < len(columns):
                    parts.append((same, depth + 1))
        if len(same) < len(part):
            for side in (part[words < pivot], part[words > pivot]):
                if len(side) and (counts[side].sum() >= least or cut[depth][side].any()):
                    parts.append((side, depth))


def count_phrases(blocks: pa.Table, borders: list[int], least: int) -> pa.Table:
    """Counts of the phrases on one route, and of all its words as the phrase NULL."""
    lang, at = blocks["lang"][0].as_py(), blocks["route"][0].as_py()
    lists = pc.split_pattern(blocks["words"].combine_chunks().cast(pa.large_string()), "\n")
    coded = lists.flatten().dictionary_encode()
    numbers = np.append(coded.indices.to_numpy() + 1, 0)
    shift = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    found = []
    for data, first in zip(blocks["phrases"].to_pylist(), shift, strict=False):
        codes = np.frombuffer(data, "<i4")
        found.append(numbers[np.where(codes > 0, codes - 1 + first, -1)])
    phrases = np.concatenate(found).reshape(-1, DEPTH)
    counts = np.concatenate([np.frombuffer(c, "<i4") for c in blocks["counts"].to_pylist()]).astype(np.int64)
    key = keys_of(coded.dictionary, phrases)
    low, high = borders[at - 1] if at else 0, borders[at] if at < len(borders) else 2**63 - 1
    cut = []
    for depth in range(1, DEPTH + 1):  # does the range of all phrases with these first words reach beyond the route?
        rest = (1 << sum(KEY_BITS[depth:])) - 1
        cut.append(((key & ~rest) < low) | ((key | rest) >= high) if rest else np.zeros(len(key), bool))
    rows = list(quicksort([np.ascontiguousarray(c) for c in phrases.T], counts, cut, least))
    words = coded.dictionary.to_pylist()
    texts = [" ".join(words[w - 1] for w in phrases[i, :depth]) for i, depth, _ in rows]
    return pa.table({
        "lang": pa.array([lang] * (len(rows) + 1), pa.string()),
        "phrase": pa.array([None, *texts], pa.string()),
        "count": pa.array([int(counts.sum()), *(r[2] for r in rows)], pa.int64()),
    })


def phrase_counts(docs: DataFrame, least: int, route_bytes: int = ROUTE_BYTES) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of up to DEPTH words that occur ``least`` times; phrase NULL counts all words.

    ``docs`` holds ``lang`` (NULL: ``und``) and ``text`` (NULL: empty). A to Z are lower-cased; phrases don't
    reach over ``.,;:!?`` and line ends. Repeated rows count again. A language without words has no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routes, borders = min(ROUTES, math.ceil(size / route_bytes)), []
    if routes > 1:
        keys = texts.sample(min(1.0, SAMPLE_BYTES / size), seed=1).mapInArrow(sample_keys, "key long")
        found = keys.agg(F.percentile_approx("key", [i / routes for i in range(1, routes)], 20 * routes)).first()[0]
        borders = sorted(set(found or []))
    routed = texts.mapInArrow(partial(route, borders=borders), "lang string, route long, words string, phrases binary, counts binary")
    counted = routed.groupBy("lang", "route").applyInArrow(lambda blocks: count_phrases(blocks, borders, least), "lang string, phrase string, count long")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | F.col("phrase").isNull())


def _words(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("_words", first, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, contained: int = 80, route_bytes: int = ROUTE_BYTES) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, with ``rank`` from 1.

    A phrase that occurs ``a`` times scores 2,000,000 a / (l + r), rounded down, where it is cut into parts that occur
    ``l`` and ``r`` times; the cut with the lowest score counts, the first of several. Phrases of which
    ``contained`` per cent or more lie in one longer phrase are left out. ``n`` is the number of words in the language.
    Equal scores are ranked by ``a``, then by phrase. Other rules are those of ``phrase_counts``.
    """
    shared_dir(docs.sparkSession)
    counted = phrase_counts(docs, least, route_bytes).checkpoint()
    every = counted.where("phrase IS NOT NULL")
    candidates = every.withColumnRenamed("count", "a").withColumn("_words", F.split("phrase", " ")).withColumn("_n", F.size("_words")).where("_n > 1")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("_n") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("_n") - n + 1), lambda i: _words(i, n))))
    longer = candidates.where("_n > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    own = candidates.join(longer, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (F.col("_longer") * F.lit(100).cast("decimal(5,0)") < F.col("a") * F.lit(contained).cast("decimal(5,0)")))

    cuts = own.select("lang", "phrase", "a", "_words", "_n", F.explode(F.sequence(F.lit(1), F.col("_n") - 1)).alias("_cut"))
    cuts = cuts.select("lang", "phrase", "a", "_cut", _words(1, F.col("_cut")).alias("_first"), _words(F.col("_cut") + 1, F.col("_n")).alias("_rest"))
    for part, name in (("_first", "l"), ("_rest", "r")):
        cuts = cuts.join(every.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    scored = cuts.withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(7,0)) * a) div (CAST(l AS DECIMAL(20,0)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "_cut", "l", "r")).alias("_best")).select("lang", "phrase", "a", "_best.l", "_best.r", "_best.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    totals = counted.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
