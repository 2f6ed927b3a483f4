"""Token ids of text units, encoded once per task and unit and then looked up by hash."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from gridlens.llm.textbatch import HashIndex, distinct_new, ragged

#: The running-sum hashes of two different spans can be made equal from 1,024 bytes up.  Spans of
#: at least this length therefore get a cryptographic hash.
LONG_SPAN = 256
#: Ids held before a task starts its table anew, which bounds its memory.
MAX_IDS = 6_000_000


class TokenCache:
    """Looks up the ids of byte spans; ``encode`` gets the spans not seen before.

    ``encode`` takes a list of byte strings and returns all their ids and each one's count.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._index = HashIndex(1 << 16)
        self._ids = np.zeros(0, np.uint32)
        self._start = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)

    def lookup(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
               hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans in a row, and the number of ids of each span."""
        long = np.flatnonzero(end - start >= LONG_SPAN)
        if len(long):
            hashes = hashes.copy()
            hashes[long] = [_digest(data[a:b]) for a, b in zip(start[long].tolist(), end[long].tolist())]
        if len(self._ids) > MAX_IDS:
            self._clear()
        at, new = distinct_new(self._index, hashes)
        if len(new):
            raw = data.tobytes()
            ids, counts = self._encode([raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
            self._index.add(new)
            self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(counts) - counts])
            self._count = np.concatenate([self._count, counts])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
        found = self._index.find(hashes)
        return ragged(self._ids, self._start[found], self._count[found]), self._count[found]


def _digest(span: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little") or 1


def per_text(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bounds of each text's ids, from the id counts of its units."""
    return np.concatenate([[0], np.cumsum(counts)])[first]
