"""Shingle sets and one-permutation MinHash sketches of texts.

A text's set holds its distinct runs of ``SHINGLE_WORDS`` words, with A-Z lower-cased.  A
text with fewer words has one shingle, its whole word sequence; one without words has none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridlens.llm.textbatch import mix, split_words

SHINGLE_WORDS = 5
BINS = 128
BAND_ROWS = 4
BANDS = BINS // BAND_ROWS
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_STEP = np.uint64(0xD1342543DE82EF95)


@dataclass
class ShingleSets:
    """Sorted distinct shingle hashes per text; set i is items[first[i]:first[i + 1]]."""

    items: np.ndarray
    first: np.ndarray
    n_words: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> ShingleSets:
    words = split_words(texts, lower=True)
    counts = words.counts
    # A short text's missing words count as zeros, which leaves it exactly one shingle.
    padded = np.where(counts > 0, np.maximum(counts, width), 0)
    first = np.concatenate([[0], np.cumsum(padded)])
    sequence = np.zeros(first[-1] + width, np.uint64)
    shift = np.repeat(first[:-1] - words.first[:-1], counts)
    sequence[np.arange(len(words.hashes)) + shift] = words.hashes
    total = np.zeros(first[-1], np.uint64)
    for i in range(width):
        total = total * _STEP + sequence[i:i + len(total)]
    doc = np.repeat(np.arange(len(counts)), padded)
    inside = np.arange(len(total)) <= first[1:][doc] - width
    items, doc = mix(total[inside]), doc[inside]
    bounds = np.searchsorted(doc, np.arange(len(counts) + 1))
    parts, sizes = [], np.zeros(len(counts), np.int64)
    for i in np.flatnonzero(np.diff(bounds)):
        own = np.unique(items[bounds[i]:bounds[i + 1]])
        parts.append(own)
        sizes[i] = len(own)
    return ShingleSets(np.concatenate(parts) if parts else items[:0],
                       np.concatenate([[0], np.cumsum(sizes)]), counts)


def sketches(sets: ShingleSets) -> np.ndarray:
    """One row of ``BINS`` minima for each set that isn't empty.

    The top bits of a hash choose its bin, so one pass over the set fills all bins.  An
    empty bin copies a filled one that a hash of (bin, attempt) chooses: every text draws
    in the same order, which keeps the chance of agreement equal to the similarity.
    """
    full = np.flatnonzero(sets.sizes)
    row = np.repeat(np.arange(len(full)), sets.sizes[full])
    cell = row * BINS + (sets.items >> _BIN_SHIFT).astype(np.int64)
    lead = np.flatnonzero(np.diff(cell, prepend=-1))
    minima = np.zeros(len(full) * BINS, np.uint64)
    minima[cell[lead]] = sets.items[lead]
    empty = np.flatnonzero(minima == 0)
    source = minima.copy()
    attempt = 0
    while len(empty):
        attempt += 1
        donor = mix((empty % BINS + (attempt << 20)).astype(np.uint64)) % np.uint64(BINS)
        taken = source[empty // BINS * BINS + donor.astype(np.int64)]
        minima[empty] = taken
        empty = empty[taken == 0]
    return minima.reshape(-1, BINS)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One bucket key for each band of ``BAND_ROWS`` minima."""
    cells = minima.reshape(len(minima), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(minima), BANDS)).copy()
    for i in range(BAND_ROWS):
        keys = keys * _STEP + cells[:, :, i]
    return mix(keys).view(np.int64)
