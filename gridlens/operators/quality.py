"""Declarative data checks that return storable result rows instead of raising.

Every check yields ``(table_name, column_name, check_name, failures)`` rows, so the
results of many checks union into one table.  Each table is scanned once per check
kind: all of its not-null counts come from a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.schemas import CHECK_RESULT_SCHEMA


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: the number of rows in which it is null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "failures")
    return stacked.select(F.lit(table).alias("table_name"), "column_name",
                          F.lit("not_null").alias("check_name"), "failures")


def duplicated_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null key values that occur in more than one row, with their counts."""
    cols = list(columns)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(present).groupBy(*cols).count().where(F.col("count") > 1)


def check_unique(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row: the number of distinct non-null key values occurring more than once.

    Null keys are left to the not-null check.
    """
    dups = duplicated_keys(df, columns)
    return dups.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("column_name"),
        F.lit("unique").alias("check_name"), "failures")


def union_checks(checks: Sequence[DataFrame]) -> DataFrame:
    out = reduce(DataFrame.unionByName, checks)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CHECK_RESULT_SCHEMA.fields])


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the query at run time when a required field is null.

    Usable in streams, where nothing can be counted up front: the first offending
    row raises and the micro-batch is not committed.
    """
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    guard = F.when(bad, F.raise_error(F.lit("required field is null"))).otherwise(F.lit(True))
    return df.where(guard)
