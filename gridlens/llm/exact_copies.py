"""Exact duplicates, found through a stored index of text digests.

The index outlives a run: each load of documents is checked against all earlier ones by one
merge join of short digests, and the texts that are new to it are added.  Everything here is
built-in column expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.groups import join_groups
from gridlens.llm.tables import stored
from gridlens.session import run_dir
from gridlens.sources.tables import read_table


class DigestIndex:
    """One row per distinct text seen so far: its SHA-256 digest and the document that stays.

    The rows lie at ``path``, in ``buckets`` buckets by digest, each file sorted by digest,
    so a join never moves what is stored.  Choose the number of buckets for the size the
    index will reach; it can't change later.  Opening the same path with the same number
    of buckets continues the index.  One load at a time may add to it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.name = f"digests_{uuid.uuid4().hex}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame) -> DataFrame:
        """Say of each document in a load whether it stays, and remember the new texts.

        ``docs`` needs doc_id and text; other columns are ignored.  Null texts count as empty,
        and the empty text is a text like any other.  Rows without doc_id take no part.  Of
        equal texts within the load the largest doc_id stays, unless an earlier load had the
        text: then what stayed at that time does.  Rows with equal doc_id and text all get the
        same answer.  Repeating a load, also one that stopped half-way, gives its first answer.

        Returns doc_id, keep_id (the document that stays), group_size (rows of this load with
        the text), kept and text_sha256.
        """
        digests = stored(docs.where(F.col("doc_id").isNotNull()).select(
            "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "digests")
        groups = stored(digests.groupBy("digest").agg(
            F.max("doc_id").cast("long").alias("newest"), F.count("*").alias("group_size")), "digest-groups")
        new = groups.join(self.read().hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("newest").alias("keep_id")).repartition(self.buckets, "digest")
         .write.insertInto(self.name))
        settled = groups.join(self.read().hint("merge"), "digest").select("digest", "keep_id", "group_size")
        return join_groups(digests, settled, "digest", "group_size", digests.count()).select(
            "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table of a data folder, with a new index."""
    return DigestIndex(spark, run_dir(spark, "digest-index")).add(read_table(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""
