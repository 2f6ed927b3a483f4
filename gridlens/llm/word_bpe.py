"""Byte-pair encoding of lower-cased words with end-of-word marks, and its decoding.

The vocabulary and merges come from a tokenizer file in the JSON format of the tokenizers
library.  Its normaliser (NFC, blanks squeezed, lower case), split pattern and byte alphabet
are applied here, so the ids equal that library's.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.textbatch import HashIndex, chunks, mix, ragged, split_words
from gridlens.llm.token_cache import TokenCache, per_text
from gridlens.sources.tables import read_table

#: Longer pieces are merged with a heap, whose cost doesn't grow with the square of the length.
SHORT = 64
_NONE = np.int32(2**31 - 1)
_DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encodes words and decodes ids with the vocabulary of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_alphabet()
        self._inner = np.array([vocab[c] for c in letters], np.int32)
        self._final = np.array([vocab[c + suffix] for c in letters], np.int32)
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        left, right, self._merged = np.array(merges, np.int64).T
        self._pairs = HashIndex()
        self._pairs.add(self._key(left, right))
        tokens = [b""] * (1 + max([*vocab.values(), *self._special.values()]))
        for token, i in [*vocab.items(), *self._special.items()]:
            tokens[i] = token.encode() + b" "
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_sizes = np.array([len(t) for t in tokens])
        self._token_starts = np.cumsum(self._token_sizes) - self._token_sizes

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix(((left.astype(np.int64) << 20) + right + 1).astype(np.uint64))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of neighbouring parts; a part of -1 lies beyond a word's end."""
        ranks = np.full(left.shape, _NONE)
        real = (left >= 0) & (right >= 0)
        found = self._pairs.find(self._key(left[real], right[real]))
        ranks[real] = np.where(found < 0, _NONE, found)
        return ranks

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and the number of ids of each."""
        pieces, owner, fixed = [], [], {}
        for n, word in enumerate(words):
            text = word.decode()
            parts = self._cut_special.split(text) if "<|" in text else (text,)
            for part in parts:
                if part in self._special:
                    fixed[len(pieces)] = self._special[part]
                    pieces.append(b" ")
                    owner.append(n)
                    continue
                if not part.isascii():
                    # Letter by letter: str.lower() treats a sigma at a word's end differently.
                    part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                else:
                    part = part.lower()
                if part.isalpha():
                    pieces.append(part.encode())
                    owner.append(n)
                    continue
                for piece in self._pattern.findall(part):
                    pieces.append(piece.encode())
                    owner.append(n)
        ids, counts = self._merge(pieces)
        for at, special in fixed.items():
            ids[(np.cumsum(counts) - counts)[at]] = special
        return ids, np.bincount(np.array(owner, np.int64), counts, len(words)).astype(np.int64)

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for p in pieces], np.int64)
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        parts = self._inner[data]
        parts[starts + sizes - 1] = self._final[data[starts + sizes - 1]]
        counts = np.zeros(len(pieces), np.int64)
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.searchsorted(sizes[order], [5, 9, 13, 17, 25, 33, SHORT + 1])):
            if not len(group):
                continue
            if sizes[group[-1]] > SHORT:
                for i in group:
                    merged = self._merge_long(parts[starts[i]:starts[i] + sizes[i]])
                    counts[i] = len(merged)
                    parts[starts[i]:starts[i] + len(merged)] = merged
                continue
            width = sizes[group[-1]]
            column = np.arange(width)
            inside = column < sizes[group, None]
            table = np.full((len(group), width + 1), -1, np.int32)
            table[:, :-1][inside] = parts[(starts[group, None] + column)[inside]]
            self._merge_short(table)
            left = table[:, :-1] >= 0
            counts[group] = left.sum(1)
            parts[(starts[group, None] + column)[left]] = table[:, :-1][left]
        return ragged(parts, starts, counts), counts

    def _merge_short(self, table: np.ndarray) -> None:
        """Merge all rows side by side, each at its lowest rank, until none can merge.

        A row holds a word's parts without gaps, and beside it the ranks of neighbours.  A
        merge deletes one boundary and looks up only the two ranks next to it.
        """
        ranks = self._ranks(table[:, :-1], table[:, 1:])
        rows = np.arange(len(table))
        column = np.arange(ranks.shape[1])
        while True:
            at = ranks[rows].argmin(1)
            best = ranks[rows, at]
            rows, at, best = (x[best < _NONE] for x in (rows, at, best))
            if not len(rows):
                return
            own, near = table[rows], ranks[rows]
            own[np.arange(len(rows)), at] = self._merged[best]
            later = column > at[:, None]
            own[:, :-1] = np.where(later, own[:, 1:], own[:, :-1])
            own[:, -1] = -1
            near[:, :-1] = np.where(later[:, :-1] | (column[:-1] == at[:, None]), near[:, 1:], near[:, :-1])
            near[:, -1] = _NONE
            each = np.arange(len(rows))
            near[each, at] = self._ranks(own[each, at], own[each, at + 1])
            inner = np.flatnonzero(at > 0)
            near[inner, at[inner] - 1] = self._ranks(own[inner, at[inner] - 1], own[inner, at[inner]])
            table[rows], ranks[rows] = own, near

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """The same merges for one long piece, with a heap of ranks and linked parts."""
        n = len(parts)
        part, following, before = parts.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._ranks(parts[:-1], parts[1:])
        heap = [(int(ranks[i]), i, part[i], part[i + 1]) for i in np.flatnonzero(ranks < _NONE)]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = following[i]
            if part[i] != a or j >= n or part[j] != b:
                continue
            part[i], part[j] = int(self._merged[rank]), -1
            following[i] = following[j]
            if following[j] < n:
                before[following[j]] = i
            for k in (before[i], i):
                if k >= 0 and following[k] < n:
                    pair = part[k], part[following[k]]
                    new = int(self._ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if new < _NONE:
                        heapq.heappush(heap, (new, k, *pair))
        return np.array([p for p in part if p >= 0], np.int32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, a space after each, and each token's size with it."""
        sizes = self._token_sizes[ids]
        return ragged(self._token_bytes, self._token_starts[ids], sizes), sizes


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every executor must be
    able to read ``tokenizer_file``.  Returns one row per input row: doc_id, n_tokens,
    ids_sha256 (ids as little-endian unsigned 32-bit integers) and decoded_sha256.  A null
    text counts as empty and has no ids.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(tokenizer_file)
        cache = TokenCache(bpe.encode)
        for batch in chunks(batches):
            words = split_words(batch["text"])
            ids, counts = cache.lookup(words.text.data, words.start, words.end, words.hashes)
            bounds = per_text(counts, words.first)
            text, sizes = bpe.decode(ids)
            ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
            raw, decoded = memoryview(ids.astype("<u4").tobytes()), memoryview(text)
            n = range(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.diff(bounds)),
                 pa.array([hashlib.sha256(raw[4 * bounds[i]:4 * bounds[i + 1]]).hexdigest() for i in n], pa.string()),
                 pa.array([hashlib.sha256(decoded[ends[i]:max(ends[i], ends[i + 1] - 1)]).hexdigest() for i in n],
                          pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digests, _DIGESTS)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the encoded ``documents`` table; TOKENIZER_DIR holds the tokenizer file."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(read_table(spark, data_dir, "documents"), path)
