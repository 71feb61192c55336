"""Token ids of a corpus as length-delimited binary records, with an offset index for shuffled reads.

A data file holds one record a document, in ascending key order::

    length of payload    unsigned 64-bit
    checksum of length   unsigned 32-bit, masked
    payload              key (signed 64-bit), bytes per id (1 byte: 2 or 4), the ids
    checksum of payload  unsigned 32-bit, masked

All numbers are little-endian. A checksum is the CRC-32 rotated right by 15 bits plus a constant,
so that a file of records stored inside a record doesn't carry checksums of its own checksums. The index file beside it
holds each record's offset as an unsigned 64-bit number, so a training job can read records in any
order. Files are written by the tasks themselves, each under a name of its own attempt; only files
listed in the manifest, which Spark commits once, belong to the data set. A task that is lost and run
again leaves an unlisted file, never a damaged or doubled one.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tokens import END, encoder

MANIFEST = "shard int, path string, documents long, tokens long"
HEAD, FOOT, KEY = struct.Struct("<QI"), struct.Struct("<I"), struct.Struct("<qB")
READ_BYTES = 8_000_000


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, FOOT.pack(masked_crc(length)), payload, FOOT.pack(masked_crc(payload))))


def serialize(key: int, ids: bytes) -> bytes:
    """A document's payload; ids (32-bit) that all fit 16 bits are stored so."""
    wide = np.frombuffer(ids, "<u4")
    if wide.max(initial=0) < 2**16:
        return KEY.pack(key, 2) + wide.astype("<u2").tobytes()
    return KEY.pack(key, 4) + ids


def deserialize(payload: bytes) -> tuple[int, bytes]:
    key, width = KEY.unpack_from(payload)
    ids = np.frombuffer(payload, "<u2" if width == 2 else "<u4", offset=KEY.size)
    return key, ids.astype("<u4").tobytes()


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path`` and the path there. Hadoop writes local paths with one slash."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(path)


def read_frames(stream) -> Iterator[bytes]:
    """Payloads of a data file, each checked against its checksums."""
    while head := stream.read(HEAD.size):
        if len(head) < HEAD.size:
            raise ValueError("a record is cut short")
        length, check = HEAD.unpack(head)
        if masked_crc(head[:8]) != check:
            raise ValueError("a record's length is damaged")
        payload, foot = stream.read(length), stream.read(FOOT.size)
        if len(payload) < length or len(foot) < FOOT.size or FOOT.unpack(foot)[0] != masked_crc(payload):
            raise ValueError("a record is damaged")
        yield payload


def read_record(path: str, number: int) -> tuple[int, bytes]:
    """Key and ids of one record, found through the offset index."""
    store, at = file_system(path)
    with store.open_input_file(at + ".index") as index:
        (offset,) = struct.unpack("<Q", index.read_at(8, 8 * number))
    with store.open_input_file(at) as data:
        data.seek(offset)
        return deserialize(next(read_frames(data)))


def write_records(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts and write them to ``folder``, a new one that all executors can reach.

    Each document ends with id 0. Documents are dealt to tasks by ranges of ``key``, so file after
    file they ascend. Returns the manifest with each file's number, path, documents and tokens,
    stored as Parquet in ``folder``. NULL texts are empty. Rows that repeat a key stay as they are,
    in any order among themselves; a NULL key is an error. No rows give no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex[:8]}.records"
        store, at = file_system(path)
        data = index = None
        offset = documents = tokens = 0
        for batch in batches:
            if not len(batch):
                continue
            if data is None:
                store.create_dir(at.rpartition("/")[0], recursive=True)
                data, index = store.open_output_stream(at), store.open_output_stream(at + ".index")
            keys, texts = batch.columns
            for k, ids in zip(keys.to_pylist(), encoder_texts(encode, texts), strict=True):
                record = frame(serialize(k, ids + END))
                data.write(record)
                index.write(struct.pack("<Q", offset))
                offset += len(record)
                documents += 1
                tokens += len(ids) // 4 + 1
        if data is not None:
            data.close()
            index.close()
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([path]), pa.array([documents]), pa.array([tokens])], ["shard", "path", "documents", "tokens"])

    spark = docs.sparkSession
    manifest = docs.select(F.col(key).cast("long"), F.col(text)).repartitionByRange(key).sortWithinPartitions(key).mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def encoder_texts(encode, texts: pa.Array) -> Iterator[bytes]:
    """Encode an Arrow column without turning all of it into Python strings at once."""
    return encode(x.as_py() for x in texts)


def read_records(manifest: DataFrame) -> DataFrame:
    """Read all files back: ``key``, ``start`` (ids of all records before), ``n_tokens`` and ``ids`` (binary).

    Files are read in parallel, one a task. ``start`` needs only the manifest's counts before each file.
    """
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.withColumn("first", before.cast("long")).select("path", "first").checkpoint()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, at = file_system(row["path"])
                rows, size, start = [], 0, row["first"]
                with store.open_input_stream(at, buffer_size=1 << 20) as data:
                    for payload in read_frames(data):
                        key, ids = deserialize(payload)
                        rows.append((key, start, len(ids) // 4, ids))
                        start += len(ids) // 4
                        size += len(ids)
                        if size > READ_BYTES:
                            yield as_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    return files.repartition(max(1, files.count())).mapInArrow(read, "key long, start long, n_tokens long, ids binary")


def as_batch(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["key", "start", "n_tokens", "ids"])
