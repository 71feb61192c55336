"""The tree of everything that conversations start with.

Training on conversations that begin alike repeats their common turns. In the tree each distinct
sequence of first turns is one node, so it shows which conversations share how much, and how many bytes
are saved if each node is read only once.

Conversations are range-partitioned by their turns, so those that begin alike lie together. Each shard of a
range builds a ternary search tree: its turns are numbered by a dictionary, and sequences are inserted by
medians, which keeps the tree balanced. Only the nodes on a shard's first and last sequence can continue in other
shards; those are merged afterwards.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

#: A shard is closed once it holds this many turns, which take about 100 MB; one longer conversation is a shard of its own.
SHARD_TURNS = 200_000

ROOT = b""
NODES = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved long, chain string, size long"
)


def sequences(turns: DataFrame, conversations: DataFrame | None = None, order: str = "turn") -> DataFrame:
    """One row per conversation: ``conv_id``, ``node`` (the tree's node at its end), ``path`` (a digest per turn) and ``sizes``.

    ``turns`` holds ``conv_id``, ``order``, ``role`` and ``text``; turns go by ``order`` (NULL first), then digest.
    NULL roles and texts are empty. Conversations listed in ``conversations`` count even without turns.
    Texts stay where they are read: only their digests and sizes in bytes move. One conversation's digests,
    16 bytes a turn, must fit into a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    steps = turns.select("conv_id", F.struct(F.col(order).alias("at"), digest.alias("turn"), F.octet_length(text).cast("long").alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id", F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    found = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return found.select("conv_id", node_of(F.col("steps.turn")).alias("node"), F.col("steps.turn").alias("path"), F.col("steps.size").alias("sizes"))


def node_of(path: Column) -> Column:
    """The name of the node that a sequence of digests leads to."""
    return F.aggregate(path, F.unhex(F.lit("")), lambda node, turn: F.unhex(F.md5(F.concat(node, turn))))


class Tree:
    """A ternary search tree over the sequences of one shard. Node 0 is the root; parents come before their children."""

    def __init__(self):
        self.turn, self.low, self.high, self.down, self.up, self.size = ([-1] for _ in range(6))

    def _add(self, turn: int, size: int, up: int) -> int:
        for column, value in zip((self.turn, self.low, self.high, self.down, self.up, self.size), (turn, -1, -1, -1, up, size), strict=True):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, path: list[int], sizes: list[int]) -> int:
        """The node at the end of ``path``."""
        turns, low, high, down = self.turn, self.low, self.high, self.down
        up = 0
        for turn, size in zip(path, sizes, strict=True):
            at = down[up]
            if at < 0:
                at = down[up] = self._add(turn, size, up)
            while turns[at] != turn:
                side = low if turn < turns[at] else high
                if side[at] < 0:
                    side[at] = self._add(turn, size, up)
                at = side[at]
            up = at
        return up


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each range before the rest of it."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def shard_nodes(shard: pa.Table) -> pa.RecordBatch:
    """All nodes of a shard of distinct sequences in ascending order.

    Nodes that other shards may share come once for the shard's first and once for its last sequence (``chain``),
    with sums over the unshared nodes below them.
    """
    paths = shard["path"].combine_chunks()
    coded = paths.flatten().dictionary_encode()
    ranks = np.empty(len(coded.dictionary), np.int64)
    ranks[pc.sort_indices(coded.dictionary)] = np.arange(len(ranks))
    codes = ranks[coded.indices].tolist() if len(ranks) else []
    digests = coded.dictionary.take(pc.sort_indices(coded.dictionary)).to_pylist()
    sizes = shard["sizes"].combine_chunks().flatten().to_pylist()
    bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(paths)))).tolist()

    tree, ends = Tree(), [0] * len(paths)
    for i in medians(len(paths)):
        ends[i] = tree.insert(codes[bounds[i] : bounds[i + 1]], sizes[bounds[i] : bounds[i + 1]])
    n = len(tree.turn)
    members, first, children, leaves, saved = [0] * n, [2**63] * n, [0] * n, [0] * n, [0] * n
    for end, count, conv in zip(ends, shard["n"].to_pylist(), shard["first"].to_pylist(), strict=True):
        members[end], first[end] = count, conv

    chains = []
    for end in (ends[0], ends[-1]):
        chain = [end]
        while chain[-1]:
            chain.append(tree.up[chain[-1]])
        chains.append(chain)
    shared = set(chains[0]) | set(chains[1])
    names, depth = [ROOT] * n, [0] * n
    for i in range(1, n):
        names[i], depth[i] = hashlib.md5(names[tree.up[i]] + digests[tree.turn[i]]).digest(), depth[tree.up[i]] + 1
    for i in range(n - 1, 0, -1):
        up = tree.up[i]
        if i not in shared:
            leaves[i] += not children[i]
            saved[i] += (members[i] - 1) * tree.size[i]
            children[up] += 1
        leaves[up] += leaves[i]
        saved[up] += saved[i]
        members[up] += members[i]
        first[up] = min(first[up], first[i])

    rows = [
        (names[i], names[up] if up in shared else None, depth[i], first[i], None if up in shared else first[up], members[i], children[i], leaves[i], saved[i], None, None)
        for i, up in enumerate(tree.up)
        if i not in shared
    ]
    told = set()
    for chain in chains:
        name = uuid.uuid4().hex
        for i in chain:
            sums = (0, 0, 0, 0) if i in told else (members[i], children[i], leaves[i], saved[i])
            rows.append((names[i], None, depth[i], first[i], None, *sums, name, max(tree.size[i], 0)))
        told.update(chain)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), OUT.types, strict=True)], schema=OUT)


OUT = pa.schema([(c.split()[0], {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[c.split()[1]]) for c in NODES.split(", ")])


def shard_trees(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of sequences, shard by shard."""
    held, turns = [], 0
    for batch in batches:
        lengths = np.cumsum(pc.list_value_length(batch["path"]).to_numpy(zero_copy_only=False) + 1)
        start = 0
        while start < len(batch):
            done = lengths[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(lengths, done + shard_turns - turns, "right")))
            held.append(batch.slice(start, stop - start))
            turns += lengths[min(stop, len(batch)) - 1] - done
            start = stop
            if turns >= shard_turns or start < len(batch):
                yield shard_nodes(pa.Table.from_batches(held))
                held, turns = [], 0
    if held:
        yield shard_nodes(pa.Table.from_batches(held))


def merge_shared(edges: DataFrame) -> DataFrame:
    """Whole nodes from the chains of all shards; their number grows with the shards, not with the conversations.

    Each node belongs to one of its chains, which adds what the node itself counts to all nodes above it.
    """
    below = Window.partitionBy("chain").orderBy(F.desc("depth"))
    deeper = F.row_number().over(below) > 1
    nodes = edges.withColumn("inner", deeper).groupBy("node").agg(
        F.min("chain").alias("owner"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"), (F.max("inner") | (F.sum("n_children") > 0)).alias("inner"),
    ).checkpoint()
    own = F.col("owner") == F.col("chain")
    links = edges.select("chain", "depth", "size", "node").join(nodes.select("node", "owner", "conv_id", "n_convs", "inner"), "node")
    links = links.select(
        "node", "depth",
        F.lead("conv_id").over(below).alias("parent_conv_id"),
        F.lag(own.cast("long"), 1, 0).over(below).alias("children"),
        F.sum((own & ~F.col("inner")).cast("long")).over(below).alias("leaves"),
        F.sum(F.when(own, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)).over(below).alias("bytes"),
    )
    sums = links.groupBy("node").agg(F.first("depth").alias("depth"), F.first("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("children", "leaves", "bytes")])
    return nodes.join(sums, "node").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs",
        (F.col("n_children") + F.col("children")).alias("n_children"),
        (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"),
        (F.col("saved") + F.col("bytes")).alias("saved_bytes"),
    )


def prefix_tree(found: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the tree over ``sequences``.

    ``node`` names it; ``depth`` is its number of turns (the root: 0); ``conv_id`` is the smallest of its ``n_convs``
    conversations that start with it, and ``parent_conv_id`` that of the node above (the root: NULL). ``n_children`` lie
    right below it, ``n_leaves`` is the number of nodes without children in its subtree, itself included, and
    ``saved_bytes`` what the subtree saves if each node's last text is kept once instead of once per conversation.
    Equal conversations share all nodes. Without conversations there is no node.
    """
    shared_dir(found.sparkSession)
    # equal conversations are one row from here on, so no range holds more than its share
    distinct = found.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("first"))
    shards = distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(partial(shard_trees, shard_turns=shard_turns), NODES).checkpoint()
    merged = merge_shared(shards.where("chain IS NOT NULL")).checkpoint()
    inner = shards.where("chain IS NULL").withColumnRenamed("saved", "saved_bytes")
    # nodes under a merged one take its conversation; the others look for their own name, which finds nothing and spreads them
    above = merged.select(F.col("node").alias("_above"), F.col("conv_id").alias("_conv_id"))
    inner = inner.join(above, F.coalesce("parent", "node") == F.col("_above"), "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv_id"))
    return merged.unionByName(inner.select(merged.columns))
