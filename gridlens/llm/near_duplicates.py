"""Near-duplicate documents: groups that share most of their five-word shingles.

One-permutation MinHash sketches put similar texts into common buckets.  Each bucket links its
members to its smallest one only, so the number of candidate links never exceeds the number
of bucket entries.  Members of one star are then compared on their full shingle sets, star by
star: two texts that share a bucket share its centre, so no link between them is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm import shingles
from gridlens.llm.components import connected_components
from gridlens.llm.tables import stored
from gridlens.llm.textbatch import chunks, mix
from gridlens.sources.tables import read_table

SIMILARITY_PERCENT = 85
#: A corpus loses copies from this similarity up.
KEEP_ONE_PERCENT = 80
#: Shingles that one side of a comparison holds in memory; larger stars are dealt into parts.
PART_SHINGLES = 400_000

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_LINKS = "a long, b long"


def near_duplicates(docs: DataFrame, similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that near-duplicate links connect, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Two documents
    are linked if 100 * intersection >= ``similarity_percent`` * union of their shingle sets.
    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id of
    the group) and kept (true for that document).  Texts that are null or hold no word have
    no shingles and link with nothing.  Rows with the same doc_id count as one document.  A
    row without doc_id has no component and is kept.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(_sketch, _SKETCH), "sketches")
    # Texts with equal sets form a class; only the class's smallest document is compared.
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketches.where("doc_id is not null and n_shingles > 0").groupBy(*same)
                     .agg(F.min("doc_id").alias("member"), F.any_value("bands").alias("bands")),
                     "classes")
    links = _links(docs, _stars(classes), similarity_percent)
    copies = (sketches.where("doc_id is not null").join(classes.drop("bands"), same)
              .select(F.col("doc_id").alias("a"), F.col("member").alias("b")).where("a <> b"))
    groups = connected_components(links.unionByName(copies))
    component = F.coalesce("component", "doc_id")
    return (sketches.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = shingles.shingle_sets(batch["text"])
        full = np.flatnonzero(sets.sizes)
        keys = np.zeros((batch.num_rows, shingles.BANDS), np.int64)
        keys[full] = shingles.band_keys(shingles.sketches(sets))
        sums = []
        for items in (sets.items, mix(sets.items)):
            total = np.concatenate([[np.uint64(0)], np.cumsum(items, dtype=np.uint64)])
            sums.append((total[sets.first[1:]] - total[sets.first[:-1]]).view(np.int64))
        bands = pa.ListArray.from_arrays(
            np.arange(batch.num_rows + 1, dtype=np.int32) * shingles.BANDS, keys.ravel())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(sets.sizes), *map(pa.array, sums), bands],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _stars(classes: DataFrame) -> DataFrame:
    """(centre, member, n_shingles): the members of each bucket under its smallest one."""
    entries = classes.select("member", "n_shingles", F.explode("bands").alias("bucket"))
    centres = (entries.groupBy("bucket").agg(F.min("member").alias("centre"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    return entries.join(centres, "bucket").select("centre", "member", "n_shingles").distinct()


def _links(docs: DataFrame, stars: DataFrame, similarity_percent: int) -> DataFrame:
    """Compare the members of each star on their full shingle sets."""
    stars = stored(stars, "stars")
    parts = stars.groupBy("centre").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    # A star of several parts is compared part against part, each pair in a task of its own.
    dealt = (stars.drop("n_shingles").join(parts, "centre")
             .withColumn("own", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("centre", "member", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    members = stars.select(F.col("member").alias("doc_id")).distinct()
    # Members grow with the corpus, so neither join may broadcast them.
    sets = (docs.select("doc_id", "text").join(members.hint("merge"), "doc_id")
            .mapInArrow(_full_sets, "member long, items binary"))

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, similarity_percent)

    return (dealt.hint("merge").join(sets, "member").groupBy("centre", "low", "high")
            .applyInArrow(compare, _LINKS))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = shingles.shingle_sets(batch["text"])
        items = pa.Array.from_buffers(
            pa.binary(), batch.num_rows,
            [None, pa.py_buffer((sets.first * 8).astype(np.int32)), pa.py_buffer(sets.items)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), items],
                                         ["member", "items"])


def _compare(table: pa.Table, similarity_percent: int) -> pa.Table:
    """Links that connect all similar members; members already connected aren't compared."""
    nodes = table["member"].to_numpy()
    own, low, high = (table[c].to_numpy() for c in ("own", "low", "high"))
    raw = table["items"].to_pylist()
    sizes = np.array([len(x) // 8 for x in raw])
    order = np.argsort(sizes, kind="stable")
    nodes, own, sizes = nodes[order], own[order], sizes[order]
    values, items = np.unique(np.frombuffer(b"".join(raw[i] for i in order), np.uint64),
                              return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(nodes))
    marked = np.zeros(len(values), bool)
    a, b = [], []
    for i in range(len(nodes) - 1):
        # Sizes ascend, so partners large enough to exclude a link end the range.
        stop = np.searchsorted(sizes, sizes[i] * 100 // similarity_percent, side="right")
        rest = np.arange(i + 1, stop)
        rest = rest[(group[rest] != group[i]) & ((own[rest] != own[i]) | (low[0] == high[0]))]
        if not len(rest):
            continue
        mine = items[first[i]:first[i + 1]]
        marked[mine] = True
        span = slice(first[rest[0]], first[rest[-1] + 1])
        common = np.add.reduceat(marked[items[span]], first[rest[0]:rest[-1] + 1] - first[rest[0]],
                                 dtype=np.int64)[rest - rest[0]]
        marked[mine] = False
        union = sizes[i] + sizes[rest] - common
        for j in rest[100 * common >= similarity_percent * union]:
            if group[j] != group[i]:
                a.append(nodes[i])
                b.append(nodes[j])
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def keep_one_per_group(docs: DataFrame, similarity_percent: int = KEEP_ONE_PERCENT) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near duplicates, with all columns.

    Of rows that share the kept doc_id all stay.
    """
    dropped = near_duplicates(docs, similarity_percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table of a data folder."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
