"""Best-fit packing of documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.near_duplicates import near_duplicates
from gridlens.llm.tables import stored
from gridlens.llm.textbatch import chunks, mix, split_words
from gridlens.sources.tables import read_table

CAPACITY = 2048
#: Pieces that one task packs; more documents make more tasks, not larger ones.
SHARD_PIECES = 16_000

_PIECES = "doc_id long, first_word long, n_words long, source string, copy long, shard_key long"
_PLACES = "bin_id long, position int, doc_id long, first_word long, n_words long"


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, clusters: DataFrame | None = None) -> DataFrame:
    """Place every document in a bin of at most ``capacity`` words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  A document
    longer than a bin is cut into full pieces and a rest.  Pieces go, longest first, into the
    tightest bin that has room and no conflict: a bin never holds two documents with the same
    words or of the same cluster.  Nor does a source take more of a bin than its share: where k
    pieces of a length fill a bin, a source with a fifth of all pieces has at most k / 5 places,
    rounded up.  ``clusters`` (doc_id, cluster) names the documents that are copies of
    each other in other words; those it leaves out are in no cluster.  Random shards are packed
    side by side.

    Returns one row per piece: bin_id, position (the words before it in the bin), doc_id,
    first_word and n_words.  A text that is null or has no word takes no place and gives one
    row with n_words 0 and a null bin_id.  Repeated rows are placed like any others; rows
    without source share one source; a null doc_id stays null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cut(batches, capacity)

    def pack(table: pa.Table) -> pa.Table:
        return _pack(table, capacity)

    pieces = stored(docs.select("doc_id", "text", "source").mapInArrow(cut, _PIECES), "pieces")
    shards = pieces.count() // SHARD_PIECES + 1
    full = pieces.where("n_words > 0")
    # Clusters grow with the corpus, so the join may not broadcast them.
    full = (full.withColumn("cluster", F.lit(None).cast("long")) if clusters is None else
            full.join(clusters.select("doc_id", "cluster").hint("merge"), "doc_id", "left"))
    placed = (full
              .withColumn("shard", F.pmod("shard_key", F.lit(shards)))
              .groupBy("shard").applyInArrow(pack, _PLACES))
    empty = pieces.where("n_words = 0").select(
        F.lit(None).cast("long").alias("bin_id"), F.lit(0).alias("position"), "doc_id",
        "first_word", "n_words")
    return placed.unionByName(empty)


def _cut(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = split_words(batch["text"], lower=True)
        counts = words.counts
        n = np.maximum(-(-counts // capacity), 1)
        row = np.repeat(np.arange(len(n)), n)
        first = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * capacity
        # Places count from 1, as 0 would take the word's hash out of the sum.
        order = mix(np.arange(1, len(words.hashes) + 1, dtype=np.uint64) - np.repeat(
            words.first[:-1], counts).astype(np.uint64)) * words.hashes
        sums = np.concatenate([[np.uint64(0)], np.cumsum(order, dtype=np.uint64)])
        copy = (sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64)
        ids = batch["doc_id"].cast(pa.int64())
        keys = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row)), pa.array(first), pa.array(np.minimum(counts[row] - first, capacity)),
             batch["source"].take(pa.array(row)), pa.array(copy[row]),
             pa.array(mix(keys[row] * np.uint64(64) + first.astype(np.uint64)).view(np.int64))],
            ["doc_id", "first_word", "n_words", "source", "copy", "shard_key"])


def _pack(table: pa.Table, capacity: int) -> pa.Table:
    shard = table["shard"][0].as_py()
    table = table.sort_by([("n_words", "descending"), ("shard_key", "ascending"), ("doc_id", "ascending")])
    sources, lengths = table["source"].to_pylist(), table["n_words"].to_pylist()
    copies = [a | b for a, b in zip(*_group_bits(table["copy"], table["cluster"]))]
    # A source's bits in a bin's bitmap stand for its places there, as many as it may ever take.
    share = Counter(sources)
    places = {s: _places(n, len(sources), capacity, lengths[-1]) for s, n in share.items()}
    first = dict(zip(share, np.cumsum([0, *places.values()]).tolist()))
    room: list[tuple[int, int]] = []
    taken: list[tuple[int, int]] = []
    bins, positions = [], []
    for source, length, copy in zip(sources, lengths, copies):
        allowed = ((1 << _places(share[source], len(sources), capacity, length)) - 1) << first[source]
        at = bisect_left(room, (length, -1))
        while at < len(room):
            held, held_copies = taken[room[at][1]]
            if allowed & ~held and not held_copies & copy:
                break
            at += 1
        if at < len(room):
            left, number = room.pop(at)
            held, held_copies = taken[number]
        else:
            left, number, held, held_copies = capacity, len(taken), 0, 0
            taken.append((0, 0))
        free = allowed & ~held
        taken[number] = held | free & -free, held_copies | copy
        if left > length:
            insort(room, (left - length, number))
        bins.append((shard << 32) + number)
        positions.append(capacity - left)
    return pa.table({"bin_id": pa.array(bins, pa.int64()), "position": pa.array(positions, pa.int32()),
                     "doc_id": table["doc_id"], "first_word": table["first_word"],
                     "n_words": table["n_words"]})


def _places(pieces: int, all_pieces: int, capacity: int, length: int) -> int:
    """How many pieces a bin may hold of a source with so many of ``all_pieces``.

    That is the source's share, rounded up, of as many pieces of ``length`` as fill a bin.
    Pieces come longest first, so a bin gets more places as they get shorter.
    """
    return -(-capacity * pieces // (all_pieces * length))


def _group_bits(*columns: pa.ChunkedArray) -> list[list[int]]:
    """For each column a bitmap per row: one bit per value that several rows share, else 0.

    All columns have bits of their own, so two rows conflict exactly if they share a value.
    """
    bitmaps, used = [], 0
    for column in columns:
        values = column.to_pylist()
        shared = [v for v, n in Counter(values).items() if n > 1 and v is not None]
        bits = {v: 1 << (used + i) for i, v in enumerate(shared)}
        used += len(shared)
        bitmaps.append([bits.get(v, 0) for v in values])
    return bitmaps


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins for the ``documents`` table of a data folder, with near duplicates kept apart."""
    docs = read_table(spark, data_dir, "documents")
    # A group's smallest document names it, so the others tell which groups have several.
    others = stored(near_duplicates(docs).where("doc_id <> component_id")
                    .select("doc_id", F.col("component_id").alias("cluster")).distinct(), "copies")
    first = others.select(F.col("cluster").alias("doc_id"), "cluster").distinct()
    return pack_documents(docs, clusters=others.unionByName(first))
