"""Spans with equal running-sum hashes still get their own ids."""

import numpy as np

from gridlens.llm.textbatch import SpanHasher
from gridlens.llm.token_cache import TokenCache


def test_long_words_built_to_collide():
    # Made up: letters by the parity of their position's bits, and the same with letters swapped.
    word = bytes(97 + i.bit_count() % 2 for i in range(2048))
    data = np.frombuffer(word + word.translate(bytes.maketrans(b"ab", b"ba")) + b"short", np.uint8)
    start, end = np.array([0, 2048, 4096, 0]), np.array([2048, 4096, 4101, 2048])
    hashes = SpanHasher.of_bytes(data)(start, end)
    assert hashes[0] == hashes[1]
    seen = []

    def encode(spans):
        seen.extend(spans)
        return np.array([len(seen) - len(spans) + i for i in range(len(spans))], np.uint32), np.ones(len(spans), np.int64)

    ids, counts = TokenCache(encode).lookup(data, start, end, hashes)
    assert len(set(ids[:3].tolist())) == 3 and ids[3] == ids[0] and counts.tolist() == [1] * 4
    assert [seen[i] for i in ids] == [data[a:b].tobytes() for a, b in zip(start, end)]
