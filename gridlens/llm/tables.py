"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gridlens.session import run_dir

#: Makes Spark delete a query's shuffle files when the query ends, not when their plan is collected.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result has no lineage to recompute, so several readers share one computation and a
    lost executor costs only its running tasks.  Nothing reads the write's shuffle files
    again, so they go at once and executors hold those of one step at a time.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/{uuid.uuid4().hex[:8]}"
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
