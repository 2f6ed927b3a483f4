"""Upkeep of the stored raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import run_dir
from gridlens.sources.raw_table import RawTable
from gridlens.sources.tables import read_observations


def raw_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored observations into a raw table, compact it and return what it holds."""
    table = RawTable(spark, run_dir(spark, "raw-compaction"))
    table.append(read_observations(spark, data_dir))
    table.compact()
    return table.read()


RAW_COMPACTION_SQL = "SELECT DISTINCT * FROM observations"
