"""Pack documents into training sequences of fixed capacity, by harmonic classes.

A piece of ``n`` tokens belongs to class ``k = capacity // n``: ``k`` such pieces fill one sequence,
whatever their exact lengths. So sequences need no search: each worker counts off ``k`` pieces of
class ``k`` at a time, independently of all others. Plain harmonic packing wastes much on lengths just
above ``capacity / (k + 1)``. Documents may be cut, so a document is cut where a piece fills its
class's share almost fully, and only short tails stay as they are.

Pieces that a worker can't complete to a sequence meet once more by class, and what is left then is
fewer pieces than the classes have room for, whatever the corpus's size. These few are packed first
fit, longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tokens import END, encoder
from kestrel.session import shared_dir

#: A piece may leave this share of a sequence empty, over all pieces of its class together.
WASTE = 1 / 64
#: Pieces that one worker counts off at a time.
BLOCK = 500_000


def cut_lengths(length: int, capacity: int, waste: float = WASTE) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then pieces that fill ``1 / k`` of one, then the tail."""
    out = [capacity] * (length // capacity)
    left = length % capacity
    while left:
        k = capacity // left
        piece = left if k * left >= capacity * (1 - waste) else min(left, capacity // (k + 1))
        out.append(piece)
        left -= piece
    return out


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts, append id 0 and cut. One row a piece, with the CRC-32 of its ids and, if asked for, the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            keys, texts = batch.columns
            rows = []
            for k, ids in zip(keys.to_pylist(), encode(x.as_py() for x in texts), strict=True):
                ids, start = ids + END, 0
                total = len(ids) // 4
                for n in cut_lengths(total, capacity):
                    own = ids[4 * start : 4 * (start + n)]
                    rows.append((k, start, n, zlib.crc32(own), total, own)[: 6 if keep_ids else 5])
                    start += n
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: 6 if keep_ids else 5]
    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(cut, schema)


def first_fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Put each piece, longest first, into the first sequence with room."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
    filled: list[int] = []
    numbers, offsets = [], []
    for n in pieces["length"]:
        at = next((i for i, used in enumerate(filled) if used + n <= capacity), len(filled))
        if at == len(filled):
            filled.append(0)
        numbers.append(at)
        offsets.append(filled[at])
        filled[at] += n
    return pieces.assign(sequence_id=numbers, offset=offsets)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, keep_ids: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document goes.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, with
    ``keep_ids``, the piece's ids as little-endian 32-bit numbers. Every id lies in one piece, and
    a sequence's pieces follow each other from offset 0 without a gap. NULL and empty texts are one
    end token. Repeated rows are packed as often as they occur; other columns play no part.
    """
    shared_dir(docs.sparkSession)
    pieces = document_pieces(docs, tokenizer, capacity, keep_ids, key, text).checkpoint()
    columns = pieces.columns
    kind = F.floor(F.lit(capacity) / F.col("length"))
    blocks = max(1, pieces.count() // BLOCK)
    rows = pieces.withColumns({"_class": kind, "_block": F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks))})

    def count_off(rows: DataFrame, group: list[str]) -> DataFrame:
        """Number the pieces of each group; ``_whole`` marks those that complete a sequence."""
        together, order = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("doc_id", "start")
        rows = rows.withColumns({"_n": F.row_number().over(order) - 1, "_all": F.count(F.lit(1)).over(together)})
        return rows.withColumn("_bin", F.floor(F.col("_n") / F.col("_class"))).withColumn("_whole", (F.col("_bin") + 1) * F.col("_class") <= F.col("_all"))

    # sequence numbers: class, block and bin side by side; block number ``blocks`` is the second meeting
    number = (F.col("_class") * (blocks + 1) + F.col("_block")) * 2**31 + F.col("_bin")
    first = count_off(rows, ["_class", "_block"]).checkpoint()
    rest = first.where("NOT _whole").withColumn("_block", F.lit(blocks).cast("long"))
    second = count_off(rest, ["_class"]).checkpoint()
    done = first.where("_whole").unionByName(second.where("_whole")).withColumn("sequence_id", number)
    before = Window.partitionBy("sequence_id").orderBy("_n").rowsBetween(Window.unboundedPreceding, -1)
    done = done.select(*columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    # fewer than k pieces of each class k are left, however large the corpus
    schema = ", ".join(f"{n} {t}" for n, t in done.dtypes)
    last = second.where("NOT _whole").select(*columns).groupBy().applyInPandas(lambda p: first_fit(p, capacity), schema)
    return done.unionByName(last)


def sequences(packed: DataFrame, capacity: int = 1024, padding: int = 0) -> DataFrame:
    """The sequences themselves, ``sequence_id, n_tokens, ids``, from :func:`pack` with ``keep_ids``.

    A sequence whose length is no power of two is filled up to ``capacity`` with ``padding``.
    """
    joined = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_parts"))
    ids = F.aggregate("_parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    missing = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(F.lit(capacity) - F.col("n_tokens")).cast("int")
    fill = F.unhex(F.repeat(F.lit(padding.to_bytes(4, "little").hex()), missing))
    return joined.select("sequence_id", "n_tokens", F.concat(ids, fill).alias("ids"))
