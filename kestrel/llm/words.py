"""Words of Arrow text columns, found and hashed with array operations instead of per-word loops.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Texts are handled in slices of about two megabytes, so memory follows the slice (or the
one text that is longer), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
BLANKS = b" \t\n\v\f\r"

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_BYTE_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                x = np.full(size, base, np.uint64)
                x[0] = 1
                setattr(self, name, np.multiply.accumulate(x))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class TextSlice:
    """Consecutive texts of a column as bytes. ``bounds[i]:bounds[i + 1]`` is text ``i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def total(self, flags: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``flags`` (one entry a byte, or an entry for each item that ``bounds`` delimit) per text."""
        bounds = self.bounds if bounds is None else bounds
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes where ``gap`` is false: starts, ends, and the bounds of each text's runs."""
        edge = np.zeros(len(gap) + 1, bool)
        edge[self.bounds] = True
        inside = ~gap
        before = np.concatenate(([True], gap[:-1])) | edge[:-1] if len(gap) else inside
        after = np.concatenate((gap[1:], [True])) | edge[1:] if len(gap) else inside
        starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the bounds of each text's words."""
        return self.spans(_IS_BLANK[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes in every process."""
        up, down = _POWERS.get(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * up[:-1], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array) -> Iterator[TextSlice]:
    """The texts of a string column, NULL as empty, in slices of about ``SLICE_BYTES``."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield TextSlice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and the index of each run's first word."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = (out + hashes[k : k + n]) * np.uint64(_BASE)
    whole = np.ones(n, bool)
    for k in range(1, width):  # a run that reaches the next text is none
        inner = bounds[1:-1] - k
        whole[inner[(inner >= 0) & (inner < n)]] = False
    at = np.flatnonzero(whole)
    return mix(out[at]), at
