"""Words of many texts at once, as NumPy arrays over an Arrow column's bytes.

The Python stages of this package see texts as Arrow batches.  Splitting and
hashing each text in a Python loop would cost more than the work itself, so
these helpers treat the bytes of a run of whole texts as one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes, so that the temporary
# arrays stay small; a longer text makes a run of its own.
RUN_BYTES = 1 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table saying for each byte value whether it lies in one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_set((0x09, 0x0D), (0x20, 0x20))
# Everything but ASCII letters and digits; bytes of non-ASCII characters belong to words.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 4096


def _table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOW, _LOW_INVERSE = _table(_BASE, _STEP), _table(_BASE_INVERSE, _STEP)


class SpanHashes:
    """64-bit hashes of any spans of a sequence, each in constant time.

    Equal sequences hash alike wherever they stand.  The hash is a polynomial
    modulo 2 ** 64 over random values, so two different spans of n compared
    ones collide with a chance of about n * n / 2 ** 65.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        high = _table(pow(_BASE, _STEP, 1 << 64), n // _STEP + 1)
        self._high_inverse = _table(pow(_BASE_INVERSE, _STEP, 1 << 64), n // _STEP + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * np.multiply.outer(high, _LOW).ravel()[:n], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = self._high_inverse[starts // _STEP] * _LOW_INVERSE[starts % _STEP]
        return mix((self._sums[ends] - self._sums[starts]) * shift)


def byte_spans(data: np.ndarray) -> SpanHashes:
    """Hashes of spans of bytes."""
    return SpanHashes(_BYTE_VALUES[data])


@dataclass
class Run:
    """A run of whole texts: their bytes, and where texts and words begin and end.

    ``begin`` is the position of the run's first text in its column.  Text i of
    the run has the bytes ``offsets[i]:offsets[i + 1]`` and the words
    ``first[i]:first[i + 1]``.
    """

    begin: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        """For each word, the position of its text in the run."""
        return np.repeat(np.arange(len(self)), self.counts)

    def byte_hashes(self) -> SpanHashes:
        return byte_spans(self.data)

    def word_hashes(self) -> np.ndarray:
        return self.byte_hashes()(self.starts, self.ends)


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset of each value; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), at.astype(np.int64)


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``text`` takes about ``size`` bytes; a longer text makes a part of its own."""
    _, at = buffers(batch["text"])
    begin = 0
    while begin < len(batch):
        end = min(len(batch), max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1))
        yield batch.slice(begin, end - begin)
        begin = end


def runs(
    column: pa.Array | pa.ChunkedArray, separators: np.ndarray, lower: bool = False, size: int = RUN_BYTES
) -> Iterator[Run]:
    """Split the texts of a column into words, run by run; ``lower`` folds A-Z first."""
    data, at = buffers(column)
    begin, n = 0, len(at) - 1
    while begin < n:
        end = min(n, max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1))
        part, offsets = data[at[begin] : at[end]], at[begin : end + 1] - at[begin]
        if lower:
            part = LOWER[part]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~separators[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[offsets] = True  # a word ends where its text does
        before, after = inside[:-1], inside[1:]
        starts, ends = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
        yield Run(begin, part, offsets, starts, ends, np.searchsorted(starts, offsets))
        begin = end
