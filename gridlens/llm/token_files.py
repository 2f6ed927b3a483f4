"""Token ids of a corpus in document order, stored as compressed binary blocks."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from gridlens.llm import simple8b
from gridlens.llm.textbatch import SpanHasher, TextBytes, chunks, ragged
from gridlens.llm.token_cache import TokenCache, per_text
from gridlens.session import run_dir
from gridlens.sources.tables import read_table

END_ID = 0
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
FILE_SCHEMA = "shard int, part int, n_ids long, doc_ids binary, lengths binary, missing_ids binary, blocks binary, words binary"
_DOCS = "shard int, part int, place int, doc_id long, n_tokens long, ids_crc32 long"

_BLANK_OR_WIDE = np.zeros(256, bool)
_BLANK_OR_WIDE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True


_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def marks_to_cut(tokenizer: Tokenizer) -> np.ndarray:
    """The punctuation bytes that never continue an added token after a letter or digit."""
    marks = _MARKS.copy()
    for token in tokenizer.get_added_tokens_decoder().values():
        data = np.frombuffer(token.content.encode(), np.uint8)
        marks[data[1:][_ALNUM[data[:-1]]]] = False
    return marks


def split_units(text: TextBytes, marks: np.ndarray = _MARKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where a byte-level tokenizer always starts a new piece.

    That is before a single space, with a visible byte before it and after it a character that
    can't be a blank, and between an ASCII letter or digit and one of ``marks``, so that a word
    is the same unit whatever punctuation follows.  Returns the units' start and end bytes and
    each text's first unit.
    """
    data, n = text.data, len(text.data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        visible = ~_BLANK_OR_WIDE[data]
        cut[1:n - 1] = (data[1:-1] == 32) & (visible[:-2] | (data[:-2] > 127)) & visible[2:]
    if n > 1:
        cut[1:n] |= _ALNUM[data[:-1]] & marks[data[1:]]
    cut[text.offsets] = True
    start = np.flatnonzero(cut[:n])
    return start, np.append(start[1:], n), np.searchsorted(start, text.offsets)


def _unit_encoder(tokenizer: Tokenizer) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """A function that returns the ids of all units in a row and the number of each unit's ids.

    Most units are a space and a word.  Joined, they stay apart, and only their first ids
    start with a space; so many of them go through one call.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    leads = np.zeros(max(vocabulary.values()) + 1, bool)
    leads[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def encoded(texts: list[bytes]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def encode(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.array([u[:1] == b" " and u.count(b" ") == 1 for u in units], bool)
        words = [u for u, joined in zip(units, plain) if joined]
        others = encoded([u for u, joined in zip(units, plain) if not joined])
        joined = encoded([b"".join(words[i:i + 2000]) for i in range(0, len(words), 2000)])
        ids = np.concatenate([np.zeros(0, np.uint32), *joined])
        first = np.flatnonzero(leads[ids])
        counts = np.zeros(len(units), np.int64)
        counts[plain] = np.diff(np.append(first, len(ids)))
        counts[~plain] = [len(x) for x in others]
        start = np.zeros(len(units), np.int64)
        start[plain] = first
        start[~plain] = len(ids) + np.cumsum(counts[~plain]) - counts[~plain]
        return ragged(np.concatenate([ids, *others]), start, counts), counts

    return encode


@lru_cache(maxsize=1)
def _units_of(tokenizer_file: str, _changed: int) -> tuple[TokenCache, np.ndarray]:
    """Ids of the units met so far, and where to cut, for all tasks that one process runs."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenCache(_unit_encoder(tokenizer)), marks_to_cut(tokenizer)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text of ``docs`` and write all ids to ``path`` in ascending doc_id order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each document's ids are
    followed by ``END_ID``; a null text counts as empty.  Rows with equal doc_ids are ordered
    by text, rows without one come first.  Each row of the Parquet files at ``path`` holds the
    ids of consecutive documents as Simple-8b words, the blocks' offsets, and the documents'
    ids and lengths; ``shard`` and ``part`` number the rows in order, and ``n_ids``
    counts a row's ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache, marks = _units_of(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
        shard = TaskContext.get().partitionId()
        for part, batch in enumerate(chunks(batches)):
            text = TextBytes.of(batch["text"])
            start, end, first = split_units(text, marks)
            ids, counts = cache.lookup(text.data, start, end, SpanHasher.of_bytes(text.data)(start, end))
            bounds = per_text(counts, first)
            ids = np.insert(ids, bounds[1:], END_ID)
            words, blocks = simple8b.pack(ids)
            doc_ids = batch["doc_id"].cast(pa.int64())
            columns = [doc_ids.fill_null(0).to_numpy(), np.diff(bounds) + 1,
                       doc_ids.is_null().to_numpy(zero_copy_only=False), blocks, words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([part], pa.int32()), pa.array([len(ids)], pa.int64()),
                 *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                ["shard", "part", "n_ids", "doc_ids", "lengths", "missing_ids", "blocks", "words"])

    (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the ids of all documents before it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int64)
                ids = simple8b.unpack(np.frombuffer(row["words"], np.uint64),
                                      np.frombuffer(row["blocks"], np.int64), int(lengths.sum()))
                raw = memoryview(ids.astype("<u4").tobytes())
                ends = np.cumsum(lengths) * 4
                n = len(lengths)
                doc_ids = pa.array(np.frombuffer(row["doc_ids"], np.int64),
                                   mask=np.frombuffer(row["missing_ids"], bool))
                crc = [zlib.crc32(raw[e - 4 * k:e]) for e, k in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["shard"], np.int32)), pa.array(np.full(n, row["part"], np.int32)),
                     pa.array(np.arange(n, dtype=np.int32)), doc_ids, pa.array(lengths), pa.array(crc, pa.int64())],
                    ["shard", "part", "place", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    docs = files.mapInArrow(read, _DOCS)
    within = Window.partitionBy("shard").orderBy("part", "place")
    docs = docs.withColumn("before", F.sum("n_tokens").over(within) - F.col("n_tokens"))
    # One row per shard, so this window without a partition stays small.
    shards = (files.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .withColumn("base", F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).drop("ids"))
    return docs.join(shards, "shard").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files of the ``documents`` table to the shared folder and read them back.

    TOKENIZER_DIR names the folder with the tokenizer file.
    """
    path = run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_files(spark, path)
