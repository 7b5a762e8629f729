"""Whole Arrow batches of texts as flat NumPy arrays of words and word hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  In UTF-8 these six bytes never occur inside another
character, so texts are cut and hashed as bytes, without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
# ASCII bytes that aren't letters; bytes of other characters count as letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd, so that every power has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of some texts.  ``first[i]:first[i + 1]`` are those of text i;
    ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    def hashes(self, *lengths: int) -> np.ndarray | list[np.ndarray]:
        """A 64-bit hash of every word; equal words have equal hashes.

        With ``lengths``, the hashes of every word's first bytes, an array per length.
        """
        sums = running_hash(_BYTE_VALUES[self.data])
        if not lengths:
            return range_hash(sums, self.start, self.end)
        return [range_hash(sums, self.start, np.minimum(self.end, self.start + k)) for k in lengths]


def running_hash(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``range_hash`` needs to hash any run of the unsigned 64-bit ``values``."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums, _powers(_INVERSE, len(values) + 1)


def range_hash(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values from start to end, which doesn't depend on where they stand."""
    total, scale = sums
    return mix((total[end] - total[start]) * scale[start])


def byte_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``running_hash``, for bytes."""
    return running_hash(_BYTE_VALUES[data])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; a null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """Cut every text of a string column into words, with A-Z lowered if asked.

    ``breaks`` tells for each byte value whether it separates words.
    """
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text each, so that
    the arrays made from a run stay small.  A longer text is a run of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto
