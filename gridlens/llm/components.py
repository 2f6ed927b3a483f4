"""Connected components of a link table, in Spark rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node it can reach.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest neighbour, then its smaller neighbours and itself to the smallest of them.  The
    number of rounds grows with the logarithm of the longest chain.  Minima are grouped
    before the join, so a node with very many links never gathers them in one task.
    Returns (node, component).
    """
    edges = stored(_ordered(links), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
        large = _ordered(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_ordered(small.unionByName(lowest.withColumnRenamed("low", "b"))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, without links of a node to itself."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
