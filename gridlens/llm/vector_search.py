"""Exact search for the vectors with the highest inner products, in blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridlens.llm.cover_tree import TopK
from gridlens.llm.tables import stored
from gridlens.sources.tables import read_table

TOP = 5
QUERY_STEP = 50
SCALE = 256
#: Vectors and queries that one task compares.
DATA_BLOCK, QUERY_BLOCK = 8192, 8192

_FOUND = "query_id long, vec_id long, score long"


def top_products(vectors: DataFrame, query_step: int = QUERY_STEP, top: int = TOP) -> DataFrame:
    """The ``top`` best partners of every vector whose id is divisible by ``query_step``.

    ``vectors`` needs ``vec_id`` (long) and ``embedding``; other columns are ignored.  A
    component x counts as floor(256 * x), so scores are exact integers.  Partners are all
    other vectors of the same length; ties go to the smaller id.  Vectors that are null or
    hold null or non-finite components take no part, nor do rows without an id.  Rows with the
    same id count once, with the smallest vector.

    Returns query_id, rank (from 1), vec_id and score.  Every block of queries meets every
    block of vectors in a task of its own, with a cover tree over each.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = stored(vectors.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id")
                   .agg(F.min("embedding").alias("embedding")), "vectors")
    n, queries = known.agg(F.count("*"), F.count_if(F.col("vec_id") % query_step == 0)).first()
    data_blocks, query_blocks = n // DATA_BLOCK + 1, queries // QUERY_BLOCK + 1
    key = F.xxhash64("vec_id")
    data = known.select(
        "vec_id", "embedding", F.lit(False).alias("query"), F.pmod(key, F.lit(data_blocks)).alias("data_block"),
        F.explode(_numbers(query_blocks)).alias("query_block"))
    asked = known.where(F.col("vec_id") % query_step == 0).select(
        "vec_id", "embedding", F.lit(True).alias("query"),
        F.explode(_numbers(data_blocks)).alias("data_block"),
        F.pmod(key, F.lit(query_blocks)).alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        return _search(table, top)

    found = (data.unionByName(asked).withColumn("size", F.size("embedding"))
             .groupBy("data_block", "query_block", "size").applyInArrow(search, _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _search(table: pa.Table, top: int) -> pa.Table:
    size = table["size"][0].as_py()
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.floor(flat * SCALE).reshape(-1, size)
    query = table["query"].to_numpy()
    ids = table["vec_id"].to_numpy()
    search = TopK(values[query], ids[query], values[~query], ids[~query], top)
    search.search()
    row, column = np.nonzero(search.scores > -np.inf)
    return pa.table({"query_id": search.query_ids[row], "vec_id": search.found[row, column],
                     "score": search.scores[row, column].astype(np.int64)})


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best partners in the ``embeddings`` table of a data folder."""
    return top_products(read_table(spark, data_dir, "embeddings"))
