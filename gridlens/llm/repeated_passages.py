"""Removal of long passages that an earlier document already holds.

A passage is repeated if a window of ``WINDOW_WORDS`` words also stands in a document with a
smaller id.  Recompression gives every window an anchor symbol that equal windows share.
Neighbouring windows with one anchor form a stretch.  Spark groups stretches by anchor: only
anchors of several documents matter, and there whole stretches are compared first and
single windows only where stretches differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.recompression import anchors
from gridlens.llm.tables import stored
from gridlens.llm.textbatch import SpanHasher, chunks, ragged, split_words
from gridlens.sources.tables import read_table

WINDOW_WORDS = 50

_STRETCHES = "anchor long, body long, doc_id long, text_hash long, first int, windows int"
_WINDOWS = "anchor long, body long, doc_id long, text_hash long, first int"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = split_words(batch["text"])
        found = anchors(words.hashes, words.first, WINDOW_WORDS)
        n = len(found.start)
        if not n:
            continue
        new = np.ones(n, bool)
        # Windows without a sure symbol stand alone and are their own anchors.
        new[1:] = ((found.anchor[1:] != found.anchor[:-1]) | (found.anchor[1:] < 0)
                   | (np.diff(found.start) != 1))
        at = np.flatnonzero(new)
        windows = np.diff(np.append(at, n))
        start = found.start[at]
        body = SpanHasher(words.hashes)(start, start + windows + WINDOW_WORDS - 1)
        name = np.where(found.anchor[at] < 0, body, found.name[at])
        doc = np.searchsorted(words.first, start, side="right") - 1
        rows = pa.array(doc)
        yield pa.RecordBatch.from_arrays(
            [pa.array(name.view(np.int64)), pa.array(body.view(np.int64)),
             batch["doc_id"].cast(pa.int64()).take(rows), batch["text_hash"].take(rows),
             pa.array((start - words.first[doc]).astype(np.int32)), pa.array(windows.astype(np.int32))],
            ["anchor", "body", "doc_id", "text_hash", "first", "windows"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the listed stretches, hashed on its own."""
    for batch in chunks(batches):
        words = split_words(batch["text"])
        listed = batch["stretches"]
        row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
        flat = listed.flatten()
        first, windows, name = (flat.field(i).to_numpy() for i in range(3))
        each = np.repeat(np.arange(len(row)), windows)
        start = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = start + words.first[row[each]]
        rows = pa.array(row[each])
        yield pa.RecordBatch.from_arrays(
            [pa.array(name[each]), pa.array(SpanHasher(words.hashes)(at, at + WINDOW_WORDS).view(np.int64)),
             batch["doc_id"].cast(pa.int64()).take(rows), batch["text_hash"].take(rows),
             pa.array(start.astype(np.int32))],
            ["anchor", "body", "doc_id", "text_hash", "first"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans): the repeated word ranges of each document that has any.

    ``docs`` needs doc_id, text and text_hash.  Text joins never broadcast: both sides grow
    with the corpus.
    """
    document = ["doc_id", "text_hash"]
    stretches = stored(docs.where("doc_id is not null").mapInArrow(_stretches, _STRETCHES), "stretches")
    bodies = stretches.groupBy("anchor", "body").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    shared = (bodies.groupBy("anchor").agg(F.min("owner").alias("low"), F.max("last").alias("high"),
                                           F.count("*").alias("bodies"))
              .where("high > low").select("anchor", "bodies"))
    owned = stored(stretches.join(bodies.drop("last").join(shared, "anchor"), ["anchor", "body"]), "shared")
    whole = owned.where("doc_id > owner").select(
        *document, F.struct("first", (F.col("first") + F.col("windows") + (WINDOW_WORDS - 1)).alias("end")).alias("span"))

    # One document stands for each stretch; its windows may still repeat part of another.
    differing = (owned.where("doc_id = owner and bodies > 1").groupBy(*document)
                 .agg(F.collect_list(F.struct("first", "windows", "anchor")).alias("stretches")))
    windows = stored(docs.join(differing.hint("merge"), document)
                     .select(*document, "text", "stretches").mapInArrow(_single_windows, _WINDOWS), "windows")
    earlier = (windows.groupBy("anchor", "body").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
               .where("last > owner").drop("last"))
    single = windows.join(earlier, ["anchor", "body"]).where("doc_id > owner").select(
        *document, F.struct("first", (F.col("first") + WINDOW_WORDS).alias("end")).alias("span"))
    spans = whole.unionByName(single).groupBy(*document).agg(F.collect_set("span").alias("spans"))
    # Stored, so that the windows' shuffles are gone before the texts are shuffled.
    return stored(spans, "spans")


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``row`` of all its columns, its text and its spans."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        "text", F.xxhash64("text").alias("text_hash"))
    spans = repeated_spans(keyed.select("doc_id", "text", "text_hash"))
    return keyed.join(spans.hint("merge"), ["doc_id", "text_hash"], "left")


def _kept_words(batch: pa.RecordBatch) -> tuple:
    """All words, which of them stay, and how many of each text stay."""
    words = split_words(batch["text"])
    listed = batch["spans"]
    row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().fill_null(0).to_numpy())
    flat = listed.flatten()
    depth = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(depth, flat.field(0).to_numpy() + words.first[row], 1)
    np.add.at(depth, flat.field(1).to_numpy() + words.first[row], -1)
    kept = np.cumsum(depth)[:-1] == 0
    return words, kept, np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])


def _joined_words(words, kept: np.ndarray) -> np.ndarray:
    """The kept words' bytes, a space after each."""
    data = np.append(words.text.data, np.uint8(32))
    size = words.end[kept] - words.start[kept] + 1
    out = ragged(data, words.start[kept], size)
    out[np.cumsum(size) - 1] = 32
    return out


def _texts(words, kept: np.ndarray, counts: np.ndarray) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """Bytes of all kept words, and each text's first byte and end in them."""
    joined = _joined_words(words, kept)
    ends = np.concatenate([[0], np.cumsum(words.end[kept] - words.start[kept] + 1)])[np.cumsum(counts)]
    first = np.concatenate([[0], ends[:-1]])
    return memoryview(joined), first, np.maximum(ends - 1, first)


def removal_digests(docs: DataFrame) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: doc_id, n_words, n_removed and kept_sha256 (of the words that stay, joined by
    single spaces).  A null text has no words.  Rows with equal ids never count as earlier
    than one another.  Rows without an id lose nothing and remove nothing.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, kept, counts = _kept_words(batch)
            joined, first, end = _texts(words, kept, counts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts), pa.array(words.counts - counts),
                 pa.array([hashlib.sha256(joined[a:b]).hexdigest() for a, b in zip(first, end)], pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return (_with_spans(docs.select("doc_id", "text")).select("doc_id", "text", "spans")
            .mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; documents of which nothing is left go.

    A text that loses words comes back with single spaces between the rest; others stay as
    they are.  All columns keep their names and order.
    """

    names = docs.columns

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, kept, counts = _kept_words(batch)
            joined, first, end = _texts(words, kept, counts)
            texts = [bytes(joined[a:b]).decode() if n < all_ else None
                     for a, b, n, all_ in zip(first, end, counts, words.counts)]
            changed = pa.array(counts < words.counts)
            row = batch["row"]
            columns = [row.field(i) for i in range(row.type.num_fields)]
            at = row.type.get_field_index("text")
            columns[at] = pc.if_else(changed, pa.array(texts, columns[at].type), columns[at])
            yield pa.RecordBatch.from_arrays(columns, names).filter(
                pa.array((counts > 0) | (words.counts == 0)))

    return _with_spans(docs).select("row", "text", "spans").mapInArrow(shorten, docs.schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table of a data folder."""
    return removal_digests(read_table(spark, data_dir, "documents"))
