"""Vectorised access to the words of many texts at once.

Spark hands a task its rows as Arrow batches.  The helpers here work on the bytes of a
whole batch with numpy, so a word costs nanoseconds instead of a Python call.  A word is a
maximal run of bytes other than space and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one function."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``count`` of them."""
    if base not in _POWERS or len(_POWERS[base]) < count:
        factors = np.full(max(count, 1 << 12), base, dtype=np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[base]


@dataclass
class TextBytes:
    """The bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        """The UTF-8 bytes of a string column; a null counts as an empty text."""
        if texts.null_count:
            texts = texts.fill_null("")
        wide = pa.types.is_large_string(texts.type)
        if len(texts) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        raw = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
        offsets = raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        body = texts.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])


class SpanHasher:
    """64-bit hashes of any spans of one sequence of 64-bit values, from running sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values))[:len(values)], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray, lower: bool = False) -> SpanHasher:
        """Hashes of byte spans; ``lower`` folds A-Z."""
        return cls((_LOWER_VALUES if lower else _BYTE_VALUES)[data])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        spans = self._sums[end] - self._sums[start]
        spans *= powers(_BASE_INVERSE, len(self._sums))[start]
        return np.maximum(mix(spans), np.uint64(1))


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and the first word of each text."""

    text: TextBytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = BLANKS) -> Words:
    """Find and hash all words; ``lower`` folds A-Z before hashing.

    ``separators`` marks the byte values that words don't hold.
    """
    text = TextBytes.of(texts)
    inside = np.zeros(len(text.data) + 2, dtype=bool)
    np.logical_not(separators[text.data], out=inside[1:-1])
    breaks = np.zeros(len(text.data) + 1, dtype=bool)
    breaks[text.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    first = np.searchsorted(start, text.offsets)
    return Words(text, start, end, first, SpanHasher.of_bytes(text.data, lower)(start, end))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = TextBytes.of(batch[column]).offsets[1:]
        row = 0
        while row < batch.num_rows:
            base = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def ragged(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate the slices values[start[i]:start[i] + length[i]]."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    index = np.repeat(start - (ends - length), length)
    index += np.arange(total)
    return values[index]


class HashIndex:
    """Maps 64-bit hashes to 0, 1, 2, ... in order of insertion, for whole arrays at once."""

    def __init__(self, capacity: int = 1 << 12):
        self.size = 0
        self._keys = np.zeros(capacity, np.uint64)
        self._values = np.zeros(capacity, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        mask = len(self._keys) - 1
        found = np.full(len(keys), -1, np.int32)
        slot = (keys & np.uint64(mask)).astype(np.int64)
        there = self._keys[slot]
        hit = there == keys
        found[hit] = self._values[slot[hit]]
        live = np.flatnonzero(~hit & (there != 0))
        slot = slot[live]
        while len(live):
            slot = (slot + 1) & mask
            there = self._keys[slot]
            hit = there == keys[live]
            found[live[hit]] = self._values[slot[hit]]
            more = ~hit & (there != 0)
            live, slot = live[more], slot[more]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number new keys, which must be distinct, not 0 and not present."""
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        if self.size * 2 > len(self._keys):
            old = np.flatnonzero(self._keys)
            keys = np.concatenate([self._keys[old], keys])
            numbers = np.concatenate([self._values[old], numbers])
            capacity = 1 << int(self.size * 3).bit_length()
            self._keys = np.zeros(capacity, np.uint64)
            self._values = np.zeros(capacity, np.int32)
        mask = len(self._keys) - 1
        slot = (keys & np.uint64(mask)).astype(np.int64)
        while len(keys):
            free = self._keys[slot] == 0
            self._keys[slot[free]] = keys[free]
            placed = free & (self._keys[slot] == keys)
            self._values[slot[placed]] = numbers[placed]
            keys, numbers, slot = keys[~placed], numbers[~placed], (slot[~placed] + 1) & mask


def distinct_new(index: HashIndex, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first occurrence of each key that ``index`` lacks, and those keys."""
    missing = np.flatnonzero(index.find(keys) < 0)
    new, at = np.unique(keys[missing], return_index=True)
    return missing[at], new
