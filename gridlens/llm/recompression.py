"""Recompression of word sequences: equal substrings get equal symbols inside.

Runs of one symbol become one symbol, then pairs of neighbours do, round after round.  A new
symbol's name is a hash of what it replaces, so all tasks give equal content equal names.  A
hash bit calls each symbol left or right, and a pair merges if a left one stands before a right
one.  That decision needs nothing but the pair, so a text's surroundings can only change
the symbols at its edges.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridlens.llm.textbatch import mix

ROUNDS = 6
#: Pairs of more words than this don't merge, so that windows hold several whole symbols.
MAX_WORDS = 12
_STEP = np.uint64(0xD1342543DE82EF95)


@dataclass
class Anchors:
    """For each window: the chosen symbol's first word (-1: none is sure) and its name."""

    start: np.ndarray
    anchor: np.ndarray
    name: np.ndarray


def anchors(words: np.ndarray, first: np.ndarray, width: int) -> Anchors:
    """Choose a symbol for every window of ``width`` words inside one text.

    ``words`` holds the hashes of all texts' words, text i from first[i] to first[i + 1].  Only
    symbols count that the window's own words determine, and of those the one with the
    smallest name; so equal windows choose equal symbols at equal places.
    """
    counts = np.diff(first)
    windows = np.maximum(counts - width + 1, 0)
    start = np.arange(windows.sum()) + np.repeat(first[:-1] - np.cumsum(windows) + windows, windows)
    symbols = words
    at = np.arange(len(words))
    edge = np.zeros(len(words) + 1, bool)
    edge[first] = True

    # Runs: a window can't know whether its outermost runs go on outside.
    lead = np.ones(len(words), bool)
    lead[1:] = (words[1:] != words[:-1]) | edge[1:-1]
    number = np.cumsum(lead) - 1
    at = np.flatnonzero(lead)
    sizes = np.diff(np.append(at, len(words)))
    symbols = np.where(sizes > 1, mix(symbols[at] * _STEP + sizes.astype(np.uint64)), symbols[at])
    low, high = (number[start] + 1, number[start + width - 1]) if len(start) else (start, start)

    for turn in range(ROUNDS):
        right = (mix(symbols + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(symbols) + 1, bool)
        joins[1:-1] = (~right[:-1] & right[1:] & (sizes[:-1] + sizes[1:] <= MAX_WORDS) & ~edge[at[1:]])
        # An outermost symbol that might merge with one outside the window isn't sure.
        sure = low < high
        low = low + (sure & right[np.minimum(low, len(right) - 1)])
        high = high - (sure & ~right[high - 1])
        kept = np.flatnonzero(~joins[:-1])
        place = np.concatenate([[0], np.cumsum(~joins[:-1])])
        low, high = place[low], place[np.maximum(high, 0)]
        merged = joins[1:][kept]
        following = np.minimum(kept + 1, len(symbols) - 1)
        symbols = np.where(merged, mix(symbols[kept] * _STEP + symbols[following]), symbols[kept])
        sizes = np.where(merged, sizes[kept] + sizes[following], sizes[kept])
        at = at[kept]

    sure = np.flatnonzero(low < high)
    chosen = np.full(len(start), -1)
    names = np.zeros(len(start), np.uint64)
    best = _lowest(symbols, low[sure], high[sure])
    chosen[sure], names[sure] = at[best], symbols[best]
    return Anchors(start, chosen, names)


def _lowest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The first position of the smallest value in each range, from ranges of doubling size."""
    out = np.zeros(len(low), np.int64)
    level = np.frexp((high - low).astype(np.float64))[1] - 1
    lowest = np.arange(len(values))
    for k in range(int(level.max(initial=-1)) + 1):
        own = np.flatnonzero(level == k)
        a, b = lowest[low[own]], lowest[high[own] - (1 << k)]
        out[own] = np.where(values[b] < values[a], b, a)
        later = lowest[1 << k:]
        ahead = lowest[:len(later)]
        lowest = np.where(values[later] < values[ahead], later, ahead)
    return out
