"""From raw documents to packed training sequences, one stage after the other.

Each stage gets what the one before it kept, written as Parquet and read again.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.near_duplicates import keep_one_per_group
from gridlens.llm.packing import pack_documents
from gridlens.llm.quality_rules import keep_good
from gridlens.llm.repeated_passages import remove_repeats
from gridlens.llm.tables import stored
from gridlens.llm.toxicity import keep_civil, train_model
from gridlens.sources.tables import read_table


def civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents.  The stored documents and labels train the model."""
    model = train_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return keep_civil(docs, model)


def good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly their host's stock lines."""
    return keep_good(docs)


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def unrepeated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document already holds."""
    return remove_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", civil),
    ("quality rules", good),
    ("near duplicates", distinct),
    ("repeated passages", unrepeated),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
