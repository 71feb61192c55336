"""Near-duplicate documents, by order min-hashing and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it occurred before,
so that repeats count. For each of twelve random orders, a sketch keeps a text's three smallest
labelled shingles *in the order in which they stand in the text*. Texts share a sketch with a
probability that follows their edit similarity: moved passages count as changes, which plain
min-hashing doesn't see.

Texts that share a sketch are candidates. An alignment of both shingle sequences within a band
decides: the longest common subsequence over all shingles of both must reach the threshold. The
band is as wide as texts that reach it can be shifted, so it loses none.

Copies of a text are merged first and take no part in the search. Among sharers of a sketch, all are
compared with a few of them, not each with each; later rounds take others wherever sharers are
not linked yet, until a round links few. So a sketch that a third of all documents share
costs a few comparisons a document and round.

Where sharers of a sketch are still apart then, a last pass finds every pair that may yet reach the
threshold. With the shingles of all texts in one order, rare ones first, the first shingle that two
texts share bounds how many they can share: those from there on. Near copies must meet at a shingle
whose bound is high enough, so no pair is lost, while texts around one long common passage, whose
own parts come first, don't meet.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import TextSlice, mix, text_slices, windows
from kestrel.session import FREE_SHUFFLES, settings, shared_dir

SHINGLE, ORDERS, KEPT = 5, 12, 3
SIMILARITY = 0.8
#: Sharers of a sketch that all its other sharers are compared with in one round.
CHOSEN = 4
#: Rounds go on while they link more than this share of the texts; the last pass finds the other links.
FEW = 0.01

_LAST = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, ORDERS), np.uint64) | np.uint64(1)


def labelled_shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles with their occurrence numbers, their bounds per text, and two hashes of each text's words."""
    starts, ends, bounds = part.words()
    words = part.hashes(starts, ends)
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(part)), count)
    place = np.arange(len(words)) - bounds[:-1][text]
    whole = []
    for seed in (1, 2):  # sums over words that depend on their places
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words + mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(seed))))))
        whole.append(mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.uint64(seed)))
    shingles, at = windows(words, bounds, SHINGLE)
    owner = text[at]
    short = np.flatnonzero((count > 0) & (count < SHINGLE))  # one shingle: all its words
    shingles, owner = np.concatenate((shingles, whole[0][short])), np.concatenate((owner, short))
    if len(short):
        order = np.argsort(owner, kind="stable")
        shingles, owner = shingles[order], owner[order]
    keys = shingles ^ mix(owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    new = np.concatenate(([True], keys[order][1:] != keys[order][:-1])) if len(keys) else np.zeros(0, bool)
    runs = np.flatnonzero(new)
    repeat = np.zeros(len(keys), np.uint64)
    repeat[order] = np.arange(len(keys)) - np.repeat(runs, np.diff(np.append(runs, len(keys))))
    return mix(shingles + repeat * _STEP), np.searchsorted(owner, np.arange(len(part) + 1)), np.stack(whole, 1)


def order_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """ORDERS sketches of each text that has shingles, one row a text."""
    count = np.diff(bounds)
    filled = np.flatnonzero(count)
    first = bounds[:-1][filled]
    text = np.repeat(np.arange(len(filled)), count[filled])
    out = np.empty((len(filled), ORDERS), np.uint64)
    for k, (seed, odd) in enumerate(_SEEDS.T):
        value = (shingles ^ seed) * odd
        value ^= value >> np.uint64(32)
        least, place = np.empty((2, KEPT, len(filled)), np.uint64)
        for j in range(KEPT):
            least[j] = np.minimum.reduceat(value, first)
            hit = np.flatnonzero(value == least[j][text])
            hit = hit[np.concatenate(([True], text[hit][1:] != text[hit][:-1]))]
            place[j] = np.where(least[j] == _LAST, _LAST, hit.astype(np.uint64))
            value[hit] = _LAST
        ordered = np.take_along_axis(least, np.argsort(place, axis=0, kind="stable"), 0)
        sketch = np.full(len(filled), k + 1, np.uint64)
        for row in ordered:
            sketch = mix(sketch * _STEP + row)
        out[:, k] = sketch
    return out


def similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Shingles that the two texts share in the same order, over all shingles of both; 0 if surely below ``threshold``."""
    n, m = len(a), len(b)
    if not n or not m or min(n, m) < threshold * max(n, m):
        return float(n == m)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (n + m) * (1 - threshold) / (1 + threshold)
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    common = len(j)
    if (j[1:] < j[:-1]).any():  # longest increasing subsequence
        ends: list[int] = []
        for x in j.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        common = len(ends)
    return common / (n + m - common)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            shingles, bounds, whole = labelled_shingles(part)
            count = np.diff(bounds)
            sketches = order_sketches(shingles, bounds).view(np.int64)
            ends = np.concatenate(([0], np.cumsum(np.where(count > 0, ORDERS, 0)))).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column(0).slice(part.first, len(part)),
                    *[pa.array(np.ascontiguousarray(w).view(np.int64)) for w in whole.T],
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(sketches.ravel())),
                ],
                ["id", "same", "same2", "sketches"],
            )


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            shingles, bounds, _ = labelled_shingles(part)
            low = shingles.astype(np.uint32)
            rows = [low[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([batch.column(0).slice(part.first, len(part)), pa.array(rows, pa.binary())], ["id", "shingles"])


def _token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a batch's ``id``, ``class``, ``size`` and ``shingles``."""
    for batch in batches:
        for row in range(0, len(batch), 256):
            part = batch.slice(row, 256)
            texts = [np.frombuffer(x.as_buffer(), np.uint32) for x in part.column(3)]
            count = np.array([len(t) for t in texts])
            at = pa.array(np.repeat(np.arange(len(part)), count))
            tokens = pa.array(np.concatenate(texts).astype(np.int64))
            yield pa.record_batch(
                [part.column(0).take(at), part.column(1).take(at), part.column(2).take(at), pa.array(np.repeat(count, count).astype(np.int32)), tokens],
                ["id", "class", "size", "n", "token"],
            )


def possible_pairs(members: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """``other`` and ``id`` of all ``members`` of different classes whose texts may align to ``threshold``.

    ``members`` has ``id`` and ``class``, ``bodies`` the ``shingles`` of each id. Shingles that one
    class alone has can't join two classes; they count as the rarest and get no rows.
    """
    kind = members.schema["id"].dataType.simpleString()
    sizes = members.groupBy("class").agg(F.count(F.lit(1)).alias("size"))
    texts = members.join(sizes, "class").join(bodies, "id").select("id", "class", "size", "shingles")
    tokens = texts.mapInArrow(_token_rows, f"id {kind}, class {kind}, size long, n int, token long")
    found = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("often"), F.min("class").alias("_a"), F.max("class").alias("_b"), F.max(F.struct("size", "class"))["class"].alias("largest")
    )
    found = found.where("_a < _b").select("token", "often", "largest").checkpoint()
    ordered = tokens.join(found, "token").groupBy("id", "class", "n").agg(F.sort_array(F.collect_list(F.struct("often", "token", "largest"))).alias("order"))
    placed = ordered.select("id", "class", "n", F.size("order").alias("_all"), F.posexplode("order").alias("_at", "_one"))
    # shingles from this one on, itself included: the most that a text can share with one it first meets here
    placed = placed.select("id", "class", "n", (F.col("_all") - F.col("_at")).alias("rest"), "_one.token", "_one.largest")
    placed = placed.where(F.col("rest") >= threshold * F.col("n") - 1e-6).checkpoint()
    # of two classes, one isn't the largest at the shingle, so the largest needn't meet itself
    a, b = placed.where("class != largest").alias("a"), placed.alias("b")
    enough = F.least("a.rest", "b.rest") * (1 + threshold) >= threshold * (F.col("a.n") + F.col("b.n")) - 1e-6
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.class") != F.col("b.class")) & enough)
    return pairs.select(F.least("a.id", "b.id").alias("other"), F.greatest("a.id", "b.id").alias("id")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that links (``id``, ``other``) connect it with; roots have no row.

    Each round hangs every node's larger neighbours, then its smaller ones, on its smallest neighbour,
    until only stars are left. That takes about as many rounds as the longest chain has binary digits.
    """
    pairs = links.select(F.greatest("id", "other").alias("u"), F.least("id", "other").alias("v")).where("u != v").distinct()
    last = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("p"))
        pairs = smaller.select("p.u", "p.v").where("u != v").distinct().checkpoint()
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == last:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("root"))
        last = state


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``key`` and ``class_id``, the smallest key among documents linked with this one.

    Two texts are linked if they have the same words or align to ``threshold`` or more; links of links
    count. One row for each key. Texts without words, NULL included, are copies of each other. Rows
    that repeat a key are one document; if their texts differ, one of them speaks for it.
    """
    shared_dir(docs.sparkSession)
    with settings(docs.sparkSession, FREE_SHUFFLES):
        rows, merged, labels = _linked_texts(docs, key, text, threshold)
    classes = merged.select("same", "same2", "first").join(labels, F.col("first") == F.col("id"), "left")
    classes = classes.select("same", "same2", F.coalesce("class", "first").alias("class_id"))
    found = rows.select("id", "same", "same2").join(classes, ["same", "same2"])
    return found.groupBy(F.col("id").alias(key)).agg(F.min("class_id").alias("class_id"))


def _linked_texts(docs: DataFrame, key: str, text: str, threshold: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows with the hashes of their words, one row for each different text, and the classes of texts that may be linked."""
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = texts.mapInArrow(_sketch_rows, f"id {kind}, same long, same2 long, sketches array<long>")
    rows = rows.checkpoint()
    merged = rows.groupBy("same", "same2").agg(F.min("id").alias("first"), F.min("sketches").alias("sketches"))
    merged = merged.select("same", "same2", "first", "sketches").checkpoint()
    sharers = merged.select(F.col("first").alias("id"), F.explode("sketches").alias("sketch"))
    # this and what is found per sketch below is stored, so that Spark can split joins at a sketch that very many share
    shared = sharers.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sketch").checkpoint()
    sharers = sharers.join(shared, "sketch").distinct().checkpoint()
    bodies = texts.join(sharers.select("id").distinct(), "id", "left_semi").mapInArrow(_shingle_rows, f"id {kind}, shingles binary").dropDuplicates(["id"]).checkpoint()
    nodes = bodies.select("id", (F.octet_length("shingles") / 4).cast("int").alias("n")).checkpoint()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(2), batch.column(3)
            near = [similarity(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32), threshold) >= threshold for x, y in zip(a, b, strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(near, pa.bool_())], ["id", "other", "near"])

    def compare(pairs: DataFrame) -> DataFrame:
        other = bodies.select(F.col("id").alias("other"), F.col("shingles").alias("others"))
        both = pairs.join(bodies, "id").join(other, "other").select("id", "other", "shingles", "others")
        return both.mapInArrow(align, f"id {kind}, other {kind}, near boolean")

    def joined(labels: DataFrame, found: DataFrame) -> DataFrame:
        """``labels`` with the classes joined that ``found`` links."""
        links = labels.where("id != class").select("id", F.col("class").alias("other")).unionByName(found.where("near").select("id", "other"))
        return nodes.join(components(links), "id", "left").select("id", "n", F.coalesce("root", "id").alias("class")).checkpoint()

    labels = nodes.select("id", "n", F.col("id").alias("class"))
    few = FEW * nodes.count()
    tested = None
    turn = 0
    while True:
        # each sketch's sharers meet the first of them and some that hashes pick
        orders = [F.col("id") if turn + i == 0 else F.xxhash64("id", "sketch", F.lit(turn * CHOSEN + i)) for i in range(CHOSEN)]
        placed = sharers.join(labels, "id")
        ones = F.array_distinct(F.array(*[F.min_by(F.struct("id", "class", "n"), F.struct(order, "id")) for order in orders]))
        chosen = placed.groupBy("sketch").agg(ones.alias("_ones"), F.min("class").alias("_a"), F.max("class").alias("_b"))
        chosen = chosen.where("_a < _b").select("sketch", "_ones").checkpoint()
        pairs = placed.join(chosen, "sketch").withColumn("_one", F.explode("_ones")).where(F.col("class") != F.col("_one.class"))
        # texts of too different lengths can't reach the threshold, so their shingles needn't move
        pairs = pairs.where(F.least("n", "_one.n") >= threshold * F.greatest("n", "_one.n"))
        pairs = pairs.select(F.least("id", "_one.id").alias("other"), F.greatest("id", "_one.id").alias("id")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["id", "other"], "left_anti")
        found = compare(pairs).checkpoint()
        tested = found if tested is None else tested.unionByName(found)  # each round is stored once
        linked = found.where("near").count()
        if linked == 0:
            break
        labels = joined(labels, found)
        if linked <= few:
            break
        turn += 1
    placed = sharers.join(labels, "id")
    apart = placed.groupBy("sketch").agg(F.min("class").alias("_a"), F.max("class").alias("_b")).where("_a < _b").select("sketch").checkpoint()
    members = placed.join(apart, "sketch").select("id", "class").distinct().checkpoint()
    found = compare(possible_pairs(members, bodies, threshold).join(tested, ["id", "other"], "left_anti")).where("near").checkpoint()
    if not found.isEmpty():
        labels = joined(labels, found)
    return rows, merged, labels


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest key."""
    first = near_duplicates(docs, key, text).where(F.col(key) == F.col("class_id")).select(key)
    return docs.join(first, key, "left_semi").dropDuplicates([key])
