"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many equally wide values share the other 60.  Values
come in blocks, each starting a new word, so any block can be read alone and all blocks are
packed and unpacked side by side.  A value of more than 60 bits follows an escape word.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values per word for selectors 0 to 13; each is 60 // count bits wide.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS)


def _bits(values: np.ndarray) -> np.ndarray:
    """The number of bits of each value, from its exponent as a float."""
    bits = np.maximum((values.astype(np.float64).view(np.int64) >> 52) - 1022, 0)
    # Values that a float rounds may have come out one bit too wide.
    rounded = np.flatnonzero(bits > 53)
    bits[rounded] -= values[rounded] >> (bits[rounded] - 1).astype(np.uint64) == 0
    return bits.astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """The selector that takes the most values at each position of each block.

    ``bits`` has a row for each block.  Values after a block's end count as zeros.
    """
    reach = int(COUNTS[0])
    padded = np.pad(bits, ((0, 0), (0, reach)))
    selector = np.full(bits.shape, ESCAPE, np.uint8)
    # The widest value among the next ``span`` ones; spans double as counts grow.
    widest, span = padded, 1
    for s in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[s])
        while span * 2 <= count:
            widest = np.maximum(widest[:, :-span], widest[:, span:])
            span *= 2
        last = count - span
        fits = np.maximum(widest[:, :BLOCK], widest[:, last:last + BLOCK]) <= WIDTHS[s]
        if not fits.any():
            break
        selector[fits] = s
    return selector


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all values, and where each block's words start (and the last one's end)."""
    values = values.astype(np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK)
    bits = np.zeros(blocks * BLOCK, np.uint8)
    bits[:n] = _bits(values)
    padded = np.concatenate([values, np.zeros(blocks * BLOCK - n + 60, np.uint64)])
    selector = _selectors(bits.reshape(blocks, BLOCK)).ravel()
    taken = np.append(COUNTS, 1)[selector]
    at = np.arange(blocks) * BLOCK
    ends = at + BLOCK
    starts = []
    while len(at):
        starts.append(at)
        at = at + taken[at]
        at, ends = at[at < ends], ends[at < ends]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(len(COUNTS)):
        own = np.flatnonzero(chosen == s)
        room = BLOCK - start[own] % BLOCK
        for i in range(COUNTS[s]):
            inside = own[i < room]
            words[inside] |= padded[start[inside] + i] << np.uint64(i * WIDTHS[s])
    size = 1 + (chosen == ESCAPE)
    place = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint64)
    out[place] = words
    escaped = chosen == ESCAPE
    out[place[escaped] + 1] = padded[start[escaped]]
    first = np.searchsorted(start, np.arange(blocks) * BLOCK)
    return out, np.append(place[first] if blocks else place[:0], len(out))


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` stored."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    candidates = np.flatnonzero(selector == ESCAPE)
    literal = np.zeros(len(words), bool)
    for i in candidates:
        # A literal may look like an escape, but never right after the word that isn't one.
        literal[i + 1:i + 2] = not literal[i]
    real = np.flatnonzero(~literal)
    selector = selector[real]
    count = np.append(COUNTS, 1)[selector]
    block = np.searchsorted(offsets, real, side="right") - 1
    before = np.cumsum(count) - count
    lead = before[np.searchsorted(real, offsets[:-1])]
    within = before - lead[block]
    count = np.minimum(count, BLOCK - within)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    width = np.append(WIDTHS, 0)[selector]
    values = np.repeat(words[real], count) >> (step * np.repeat(width, count)).astype(np.uint64)
    values &= np.repeat((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1), count)
    escaped = selector == ESCAPE
    values[(np.cumsum(count) - count)[escaped]] = words[real[escaped] + 1]
    return values[:n]
