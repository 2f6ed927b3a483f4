"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.groups import join_groups
from gridlens.llm.integer_products import exact_products
from gridlens.llm.tables import stored
from gridlens.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components beyond this could give squared distances that don't fit 64 bits.
LARGEST = float(1 << 14)


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``usable_vectors``, as integers by part, entry and position.

    They start as the parts of the 16 smallest vec_ids.  Each round assigns every part of
    every vector to the nearest entry and moves the entry to the mean, rounded down.  Tasks
    return one sum per part and entry, so the driver sees one row for each.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(ENTRIES).toArrow()
    books = _parts(first["embedding"]).copy()
    width = books.shape[2]
    sums = ", ".join(f"s{i} long" for i in range(width))
    for _ in range(rounds):
        moved = vectors.select("embedding").mapInArrow(
            lambda batches, books=books: _sums(batches, books), f"part int, entry int, n long, {sums}")
        totals = moved.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), *(F.sum(F.col(f"s{i}").cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)))
        books = books.copy()
        for row in totals.collect():
            books[row.part, row.entry] = [int(row[f"s{i}"]) // row.n for i in range(width)]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``code`` (two hex digits per part) and ``error`` (squared distance) to each vector."""
    kept = [f for f in vectors.schema.fields if f.name != "embedding"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "code string", "error long"])
    return vectors.mapInArrow(lambda batches: _codes(batches, books), schema)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that can be encoded, with their labels.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.  Vectors that
    are null or hold null or non-finite components take no part, nor do rows without vec_id.
    All other vectors must have one length, divisible by 8, and components of at most 16,384
    in size; anything else raises an error.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & fits).select("vec_id", "embedding", "label")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Learn codebooks from all vectors and encode them.

    See ``usable_vectors`` for the input.  Repeated rows count, and come back, each time.
    Returns vec_id, code, error, label_error (the errors of all vectors with the same label;
    null is a label) and codebooks_sha256 (the digest of the codebooks' numbers, joined by
    commas).
    """
    known = stored(usable_vectors(vectors), "vectors")
    if known.isEmpty():
        return known.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    books = learn_codebooks(known)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = stored(encode_vectors(known.select("vec_id", "label", "embedding"), books), "codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("size"))
    return (join_groups(codes, labels, "label", "size", codes.count())
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def _parts(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as integers, by part, vector and position."""
    rows = len(column)
    flat = pa.chunked_array(column).combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = values.size // (rows * PARTS)
    if width * rows * PARTS != values.size or not width or len(set(np.diff(flat.offsets.to_numpy()))) > 1:
        raise ValueError(f"vectors must have one length, divisible by {PARTS}")
    if np.abs(values).max() > LARGEST:
        raise ValueError(f"components must not exceed {LARGEST:.0f}")
    return np.floor(values * SCALE).astype(np.int64).reshape(rows, PARTS, width).transpose(1, 0, 2)


def _nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equals) and the squared distance to it."""
    far = (books * books).sum(axis=2)[:, None, :] - 2 * exact_products(parts, books.transpose(0, 2, 1))
    entry = far.argmin(axis=2)
    return entry, np.take_along_axis(far, entry[:, :, None], 2)[:, :, 0] + (parts * parts).sum(axis=2)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per part and entry: how many vectors of this task are nearest to it, and their sum."""
    count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for batch in batches:
        if batch.num_rows:
            parts = _parts(batch["embedding"])
            entries, _ = _nearest(parts, books)
            for part, entry in enumerate(entries):
                count[part] += np.bincount(entry, minlength=books.shape[1])
                np.add.at(total[part], entry, parts[part])
    part, entry = np.nonzero(count)
    columns = [part.astype(np.int32), entry.astype(np.int32), count[part, entry], *total[part, entry].T]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                     ["part", "entry", "n", *(f"s{i}" for i in range(books.shape[2]))])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            entry, far = _nearest(_parts(batch["embedding"]), books)
            codes = [row.tobytes().hex() for row in entry.T.astype(np.uint8)]
            rest = batch.drop_columns(["embedding"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(codes, pa.string()), pa.array(far.sum(axis=0))],
                                             [*rest.schema.names, "code", "error"])


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table of a data folder."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
