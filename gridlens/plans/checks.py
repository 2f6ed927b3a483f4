"""Checks and audits of the raw table: nulls, duplicate keys, load counts, sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.quality import check_not_null
from gridlens.sources.tables import read_catalog, read_observations

FETCH_KEY = ["filter_id", "region", "resolution", "timestamp_ms", "fetched_at"]
AUDIT_KEY = ["ingestion_date", "filter_id", "region", "resolution"]


def not_null_check(raw: DataFrame, table: str = "observations") -> DataFrame:
    """Null count of every column, as storable check rows (one scan)."""
    return check_not_null(raw, table, raw.columns)


def key_duplication(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Duplicated key values and surplus rows; keys with a null part are left out."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    counts = df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("extra_rows"))


def unique_check(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    return key_duplication(catalog, "series_catalog", ["filter_id"]).unionByName(
        key_duplication(raw, "observations", FETCH_KEY))


def load_audit(raw: DataFrame) -> DataFrame:
    """Rows, null values and distinct points per load date and series, plus day totals.

    The day totals are summed from the per-series rows: the series of one day are
    disjoint, so their distinct points add up exactly.
    """
    detail = (raw.groupBy(*AUDIT_KEY)
              .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                   F.count_if(F.col("value").isNull()).cast("long").alias("null_values"),
                   F.count_distinct("timestamp_ms").cast("long").alias("points")))
    totals = (detail.groupBy("ingestion_date")
              .agg(*[F.sum(c).cast("long").alias(c) for c in ["rows", "null_values", "points"]])
              .select("ingestion_date", F.lit(None).cast("long").alias("filter_id"),
                      F.lit(None).cast("string").alias("region"),
                      F.lit(None).cast("string").alias("resolution"),
                      "rows", "null_values", "points"))
    return detail.unionByName(totals)


def distinct_points_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct valued points per code, with exact row counts.

    ``rsd`` 0.01 keeps the estimate within a few percent; the sketch is merged
    map-side, so memory per code is fixed however many points it has.
    """
    point = F.struct("region", "resolution", "timestamp_ms")
    return (raw.where(F.col("value").isNotNull()).groupBy("filter_id")
            .agg(F.approx_count_distinct(point, rsd).cast("long").alias("approx_points"),
                 F.count(F.lit(1)).cast("long").alias("rows")))


# Jobs over a folder of stored tables.

def not_null_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return not_null_check(read_observations(spark, data_dir))


def unique_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_check(read_observations(spark, data_dir), read_catalog(spark, data_dir))


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_audit(read_observations(spark, data_dir))


def distinct_points_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_points_approx(read_observations(spark, data_dir))


NOT_NULL_CHECK_SQL = """
SELECT 'observations' AS table_name, column_name, 'not_null' AS check_name, CAST(failures AS BIGINT) AS failures
FROM (SELECT count(*) FILTER (WHERE filter_id IS NULL) AS filter_id, count(*) FILTER (WHERE region IS NULL) AS region,
             count(*) FILTER (WHERE resolution IS NULL) AS resolution, count(*) FILTER (WHERE timestamp_ms IS NULL) AS timestamp_ms,
             count(*) FILTER (WHERE value IS NULL) AS value, count(*) FILTER (WHERE ingestion_date IS NULL) AS ingestion_date,
             count(*) FILTER (WHERE fetched_at IS NULL) AS fetched_at FROM observations)
UNPIVOT (failures FOR column_name IN (filter_id, region, resolution, timestamp_ms, value, ingestion_date, fetched_at))
"""

UNIQUE_CHECK_SQL = """
WITH c AS (SELECT filter_id, count(*) AS n FROM series_catalog WHERE filter_id IS NOT NULL GROUP BY ALL),
o AS (SELECT filter_id, region, resolution, timestamp_ms, fetched_at, count(*) AS n FROM observations
      WHERE filter_id IS NOT NULL AND region IS NOT NULL AND resolution IS NOT NULL
        AND timestamp_ms IS NOT NULL AND fetched_at IS NOT NULL GROUP BY ALL)
SELECT 'series_catalog' AS table_name, 'filter_id' AS key_columns,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM c
UNION ALL
SELECT 'observations', 'filter_id,region,resolution,timestamp_ms,fetched_at',
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT), CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM o
"""

LOAD_AUDIT_SQL = """
SELECT ingestion_date, filter_id, region, resolution, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(count(DISTINCT timestamp_ms) AS BIGINT) AS points
FROM observations GROUP BY ALL
UNION ALL
SELECT ingestion_date, NULL, NULL, NULL, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT),
       CAST(count(DISTINCT (filter_id, region, resolution, timestamp_ms)) AS BIGINT)
FROM observations GROUP BY ingestion_date
"""

DISTINCT_POINTS_APPROX_SQL = """
SELECT filter_id, CAST(count(DISTINCT (region, resolution, timestamp_ms)) AS BIGINT) AS approx_points,
       CAST(count(*) AS BIGINT) AS rows
FROM observations WHERE value IS NOT NULL GROUP BY filter_id
"""
