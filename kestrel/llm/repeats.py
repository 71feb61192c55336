"""Passages that occur more than once in a corpus, found with suffix arrays and cut out.

A string of 200 bytes that starts at two places, in one text or two, is a repeat, and every byte it
covers goes. A suffix array over a whole corpus doesn't fit one machine, so texts are first cut
where any two equal 200-byte strings are cut alike: each such string is filed under its *anchor*, the
smallest hash among its 64-byte parts. Neighbouring strings with one anchor form a block.

* An anchor that occurs once has no repeats. That settles nearly all text.
* A block whose whole content occurs again is a repeat as a whole.
* What is left, blocks that share an anchor but differ at their edges, is brought together by anchor.
  A suffix array over their bytes puts equal strings side by side and shows which are repeats.

Very many different blocks can share an anchor, such as the edges of a passage that a third of all
texts quote. They don't go to one task. Each is split into runs of neighbouring strings, filed under a
longer part that these have in common. The same three rules settle the runs, and whatever is still
crowded is split again by an even longer part, at last by whole strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.suffixes import suffix_array
from kestrel.llm.words import TextSlice, text_slices
from kestrel.session import run_dir, shared_dir

LENGTH, PART = 200, 64
#: Different blocks under one anchor that still go to one task, and bytes that one suffix array takes.
MANY, SUFFIXES = 2000, 100_000
#: Before suffixes are sorted, strings this much shorter are compared at every such distance from the anchor.
STEP = 17
#: How many neighbouring strings the runs of a crowded anchor hold, then those of what is still crowded.
FINER = (17, 4, 1)
#: A run or block on its way to a suffix array: where its strings start, the anchor they share, and their bytes.
PIECE = "k1 long, k2 long, anchor long, start int, n int, once boolean, crowded boolean, data binary"


def _parts(part: TextSlice) -> np.ndarray:
    """Hashes of all strings of PART bytes."""
    at = np.arange(max(0, len(part.data) - PART + 1))
    return part.hashes(at, at + PART)


def blocks_of(part: TextSlice) -> tuple[np.ndarray, ...]:
    """Runs of LENGTH-byte strings with one anchor: text, first start in it, number of starts, anchor, content hash."""
    n = len(part.data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    parts, have, wide = _parts(part), 1, LENGTH - PART + 1
    # equal strings must agree on one of several equal parts, so a hash's low bits give way to its place
    low = np.uint64(2 ** max(24, len(parts).bit_length()) - 1)
    least = parts & ~low | np.arange(len(parts), dtype=np.uint64)
    while have < wide:
        step = min(have, wide - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    place = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(part)), np.diff(part.bounds))
    inside = text[:n] == text[LENGTH - 1 :]
    change = np.ones(n, bool)
    change[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (text[1:n] != text[: n - 1])
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], n)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    return text[starts], starts - part.bounds[text[starts]], ends - starts, parts[place[starts]], part.hashes(starts, ends + LENGTH - 1)


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [batch.column(i).to_numpy() for i in (0, 1)]
        for part in text_slices(batch.column(2)):
            text, start, count, anchor, content = blocks_of(part)
            own = [k[part.first + text] for k in keys]
            columns = [*own, start.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], ["k1", "k2", "start", "n", "anchor", "content"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of listed blocks."""
    for batch in batches:
        for row in range(len(batch)):
            text = (batch.column(2)[row].as_py() or "").encode()
            found = batch.column(3)[row].as_py()
            kinds = {"anchor": pa.int64(), "start": pa.int32(), "n": pa.int32(), "once": pa.bool_(), "crowded": pa.bool_()}
            columns = [pa.array([x[c] for x in found], kind) for c, kind in kinds.items()]
            data = pa.array([text[x["start"] : x["start"] + x["n"] + LENGTH - 1] for x in found], pa.binary())
            own = [pa.array([batch.column(i)[row].as_py()] * len(found), pa.int64()) for i in (0, 1)]
            yield pa.record_batch([*own, *columns, data], ["k1", "k2", *kinds, "data"])


def promising(part: TextSlice, anchors: np.ndarray) -> np.ndarray:
    """Flags of string starts that may be repeats, among blocks given with their anchors.

    Equal strings have their anchor at the same place. So they also agree in the slightly shorter
    string at the next multiple of STEP before the anchor, and there are few of those to compare.
    """
    size = len(part.data)
    text = np.repeat(np.arange(len(part)), np.diff(part.bounds))
    parts = _parts(part)
    at = np.flatnonzero(parts == anchors[text[: len(parts)]])
    at = at[text[at] == text[np.minimum(at + PART - 1, size - 1)]]
    flags = np.zeros(size + 1, np.int64)
    found = []
    for back in range(0, LENGTH - PART + 1, STEP):
        first, last = at - back, at - back + LENGTH - STEP
        fits = (first >= part.bounds[text[at]]) & (last <= part.bounds[text[at] + 1])
        first, last = first[fits], last[fits]
        found.append((part.hashes(first, last) + np.uint64(back), first))
    hashes, first = (np.concatenate(x) for x in zip(*found, strict=True))
    _, inverse, count = np.unique(hashes, return_inverse=True, return_counts=True)
    first = first[count[inverse] > 1]
    np.add.at(flags, np.maximum(first - STEP + 1, part.bounds[text[first]]), 1)
    np.add.at(flags, first + 1, -1)
    return np.cumsum(flags[:-1]) > 0


def repeated_starts(part: TextSlice, anchors: np.ndarray) -> np.ndarray:
    """Flags of bytes of ``part`` where a LENGTH-byte string starts that also starts elsewhere in ``part``."""
    maybe = promising(part, anchors)
    starts = np.flatnonzero(maybe)
    text = np.searchsorted(part.bounds, starts, "right") - 1
    starts = starts[starts + LENGTH <= part.bounds[text + 1]]
    flags = np.zeros(len(part.data), bool)
    if len(starts) < 2:
        return flags
    # only bytes under such strings are sorted; a gap or a text's end becomes a separator
    used = np.zeros(len(part.data) + 1, np.int64)
    np.add.at(used, starts, 1)
    np.add.at(used, starts + LENGTH, -1)
    kept = np.flatnonzero(np.cumsum(used[:-1]) > 0)
    cuts = np.flatnonzero((np.diff(kept) > 1) | np.isin(kept[1:], part.bounds)) + 1
    letters = np.append(np.insert(part.data[kept].astype(np.int64) + 2, cuts, 1), 0)
    origin = np.append(np.insert(kept, cuts, -1), -1)
    is_start = np.zeros(len(part.data) + 1, bool)
    is_start[starts] = True
    order = origin[np.array(suffix_array(letters))]
    order = order[is_start[order]]
    strings = part.hashes(order, order + LENGTH)
    same = np.flatnonzero(strings[1:] == strings[:-1])
    flags[order[same]] = flags[order[same + 1]] = True
    return flags


def runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set flags within each text: text, start in it, length."""
    starts, ends, _ = TextSlice(0, flags, bounds).spans(~flags)
    text = np.searchsorted(bounds, starts, "right") - 1
    return text, starts - bounds[text], ends - starts


def _sorted_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among blocks that arrive in order of their groups. A group's blocks stay together."""
    held: list[pa.RecordBatch] = []

    def solve(rows: pa.Table) -> pa.RecordBatch:
        data = rows.column("data").combine_chunks().cast(pa.large_binary())
        bounds = np.concatenate(([0], np.cumsum(pa.compute.binary_length(data).to_numpy())))
        part = TextSlice(0, np.frombuffer(b"".join(data.to_pylist()), np.uint8), bounds)
        text, start, count = runs(repeated_starts(part, rows.column("anchor").to_numpy().view(np.uint64)), bounds)
        once = rows.column("once").to_numpy()[text]  # blocks that occur again are repeats anyway
        text, start, count = text[once], start[once], count[once]
        first = rows.column("start").to_numpy()[text]
        columns = [rows.column("k1").to_numpy()[text], rows.column("k2").to_numpy()[text], (first + start).astype(np.int32), count.astype(np.int32)]
        return pa.record_batch([pa.array(c) for c in columns], ["k1", "k2", "start", "n"])

    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        if rows.nbytes < SUFFIXES:
            continue
        groups = rows.column("group").to_numpy()
        size = np.cumsum(pa.compute.binary_length(rows.column("data")).to_numpy())
        cuts = np.flatnonzero(groups[1:] != groups[:-1]) + 1  # where one group's blocks end
        done = 0
        for cut in cuts:
            if size[cut - 1] - (size[done - 1] if done else 0) >= SUFFIXES or cut == cuts[-1]:
                yield solve(rows.slice(done, cut - done))
                done = int(cut)
        held = rows.slice(done).to_batches()
    if held and sum(map(len, held)):
        yield solve(pa.Table.from_batches(held))


def finer_runs(part: TextSlice, anchors: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Split blocks, given with their anchors, into runs of at most ``width`` strings: block, first start, number of
    starts, hash of what the run's strings have in common, content hash.

    Runs are cut by the distance to the anchor, so equal strings of two blocks come under equal common parts.
    """
    text = np.repeat(np.arange(len(part)), np.diff(part.bounds))
    parts = _parts(part)
    at = np.flatnonzero(parts == anchors[text[: len(parts)]])
    at = at[text[at] == text[at + PART - 1]]
    block, first = np.unique(text[at], return_index=True)
    at, low, high = at[first], part.bounds[block], part.bounds[block + 1] - LENGTH
    for back in range(0, LENGTH - PART + width, width):
        last = at - back
        start, end = np.maximum(last - width + 1, low), np.minimum(last, high)
        some = start <= end
        common = part.hashes(last[some], last[some] + LENGTH - width + 1) + anchors[block[some]] + np.uint64(back)
        start, end = start[some], end[some]
        yield block[some], start - low[some], end - start + 1, common, part.hashes(start, end + LENGTH)


def _finer_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [x.as_buffer() for x in batch.column("data")]
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in data]))).astype(np.int64)
            part = TextSlice(0, np.frombuffer(b"".join(data), np.uint8), bounds)
            first = batch.column("start").to_numpy()
            for block, start, n, common, content in finer_runs(part, batch.column("anchor").to_numpy().view(np.uint64), width):
                own = [batch.column(c).take(pa.array(block)) for c in ("k1", "k2", "anchor", "once", "crowded")]
                strings = [part.data[a:b].tobytes() for a, b in zip(bounds[block] + start, bounds[block] + start + n + LENGTH - 1, strict=True)]
                columns = [*own[:3], pa.array((first[block] + start).astype(np.int32)), pa.array(n.astype(np.int32)), *own[3:], pa.array(strings, pa.binary())]
                hashes = [pa.array(h.view(np.int64)) for h in (common, content)]
                yield pa.record_batch([*columns, *hashes], ["k1", "k2", "anchor", "start", "n", "once", "crowded", "data", "group", "content"])

    return rows


def with_crowds(blocks: DataFrame, group: str) -> DataFrame:
    """``blocks`` that have others in their ``group``, and whether there are too many for one task (``crowded``)."""
    sizes = blocks.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    # stored, so that Spark can split the join at a group that very many blocks share
    sizes = sizes.where((F.col("size") == 1) | (F.col("size") > MANY)).checkpoint()
    sized = blocks.join(sizes, group, "left").where("size IS NULL OR size > 1")
    return sized.withColumn("crowded", F.col("size").isNotNull()).drop("size")


def repeats_in_groups(blocks: DataFrame) -> DataFrame:
    """Repeats (``k1, k2, start, n``) among different blocks that share an anchor, whatever their number."""
    place = ["k1", "k2", "start", "n"]
    found = []
    left = blocks.withColumn("group", F.col("anchor")).checkpoint()
    for width in FINER:
        few = left.where("NOT crowded").repartition("group").sortWithinPartitions("group")
        found.append(few.mapInArrow(_sorted_repeats, "k1 long, k2 long, start int, n int"))
        crowded = left.where("crowded").drop("group")
        if crowded.isEmpty():
            break
        runs = crowded.mapInArrow(_finer_rows(width), f"{PIECE}, group long, content long").checkpoint()
        contents = runs.groupBy("group", "content").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*place, "anchor", "once", "data")).alias("one")).checkpoint()
        again = contents.where("times > 1").select("group", "content").checkpoint()
        found.append(runs.where("once").join(again, ["group", "content"], "left_semi").select(*place))
        rest = contents.select("group", *[f"one.{c}" for c in (*place, "anchor", "data")], (F.col("one.once") & (F.col("times") == 1)).alias("once"))
        left = with_crowds(rest, "group").select("k1", "k2", "anchor", "start", "n", "once", "crowded", "data", "group").checkpoint()
    return reduce(DataFrame.union, found)


def find_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``k1, k2`` (hashes of a document's key and text) and ``found``, its starts of repeats as (start, n) runs."""
    spark = docs.sparkSession
    folder = run_dir(spark, "repeats")
    texts = docs.select(F.xxhash64(key).alias("k1"), F.xxhash64(text).alias("k2"), F.col(text).alias("text"))
    texts.mapInArrow(_block_rows, "k1 long, k2 long, start int, n int, anchor long, content long").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    anchors = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("blocks"), (F.min("content") != F.max("content")).alias("differ"))
    # stored, so that Spark can split the join at an anchor that very many blocks share
    anchors = anchors.where("blocks > 1").select("anchor", "differ").checkpoint()
    shared = blocks.join(anchors, "anchor").checkpoint()
    whole = shared.where("NOT differ").select("k1", "k2", "start", "n")

    place = F.struct("k1", "k2", "start", "n")
    contents = shared.where("differ").groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("at")).checkpoint()
    again = contents.where("times > 1").select("anchor", "content")
    whole = whole.union(shared.where("differ").join(again, ["anchor", "content"], "left_semi").select("k1", "k2", "start", "n"))

    listed = with_crowds(contents.select("at.*", "anchor", (F.col("times") == 1).alias("once")), "anchor")
    listed = listed.groupBy("k1", "k2").agg(F.collect_list(F.struct("anchor", "start", "n", "once", "crowded")).alias("listed"))
    contexts = texts.join(listed, ["k1", "k2"]).select("k1", "k2", "text", "listed")
    spans = whole.union(repeats_in_groups(contexts.mapInArrow(_context_rows, PIECE)))
    return spans.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "n")).alias("found"))


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, found in zip(batch.column(1), batch.column(2), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                start, count = (found.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                np.add.at(change, start, 1)
                np.add.at(change, start + count + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        if rows:
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.record_batch([batch.column(0), *columns], ["_row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary).

    These replace columns of the same names. All occurrences of a repeat go, none stays. A text of
    under 200 bytes, an empty one and NULL (as empty) lose nothing; rows that occur twice lose all of a
    longer text. Bytes are cut without regard to characters, so ``kept`` can start or end within one.
    """
    shared_dir(docs.sparkSession)
    found = find_repeats(docs, key, text)
    added = {"n_bytes", "n_removed", "n_spans", "kept"}
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in {*added, text}]).alias("_row")
    rows = docs.select(row, F.col(text).alias("_text"), F.xxhash64(key).alias("k1"), F.xxhash64(text).alias("k2"))
    both = rows.join(found, ["k1", "k2"], "left").select("_row", "_text", "found")
    kind = both.schema["_row"].dataType.simpleString()
    cut = both.mapInArrow(_cut_rows, f"_row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select("_row.*", "n_bytes", "n_removed", "n_spans", "kept")


def as_text(cut: DataFrame) -> DataFrame:
    """``kept`` of :func:`remove_repeats` as a column ``text``, without characters that a cut went through."""
    kept = F.col("kept").cast("string")
    whole = F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))
    return cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(kept)).drop("kept")
