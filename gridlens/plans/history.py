"""What the revision log says over time: periods of validity and the size of revisions."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators.medians import exact_medians
from gridlens.session import run_dir
from gridlens.sources.tables import read_observations

POINT = ["filter_id", "region", "resolution", "timestamp_ms"]
DAY_MS = 86_400_000
#: Rows that one task puts in order.
TASK_ROWS = 1_000_000
HISTORY_COLUMNS = [*POINT, "known_from", "known_until", "value"]


def value_changes(raw: DataFrame) -> DataFrame:
    """The fetches that gave a point a value other than the fetch before it.

    Returns the point, ``fetched_at``, ``value`` and ``previous`` (null for a point's first
    value).  Nulls don't count as values.  Rows of one fetch that disagree count as their
    largest value, as in the clean series.

    The rows are dealt once, in ranges of points.  That one shuffle places each point in one
    task, and a table written from the result is clustered by point.
    """
    in_order = Window.partitionBy(*POINT).orderBy("fetched_at", "value")
    parts = max(math.ceil(raw.count() / TASK_ROWS), raw.sparkSession.sparkContext.defaultParallelism)
    valued = (raw.where(F.col("value").isNotNull()).select(*POINT, "fetched_at", "value")
              .repartitionByRange(parts, *POINT))
    fetches = (valued.withColumn("_next", F.lead("fetched_at").over(in_order))
               .where(F.col("_next").isNull() | (F.col("_next") > F.col("fetched_at"))))
    return (fetches.withColumn("previous", F.lag("value").over(in_order))
            .where(F.col("previous").isNull() | (F.col("previous") != F.col("value")))
            .select(*POINT, "fetched_at", "value", "previous"))


def value_history(raw: DataFrame) -> DataFrame:
    """Periods in which each point had one value, as far as anyone had fetched it.

    A period runs from ``known_from`` up to, but not including, ``known_until``, which is
    null for the value that still holds.  Neighbouring fetches with equal values share a
    period; a value that comes back later starts a new one.
    """
    in_order = Window.partitionBy(*POINT).orderBy("fetched_at", "value")
    return (value_changes(raw).withColumn("known_until", F.lead("fetched_at").over(in_order))
            .withColumnRenamed("fetched_at", "known_from").select(*HISTORY_COLUMNS))


def known_at(history: DataFrame, instant: datetime) -> DataFrame:
    """The value of every point as it was known at ``instant``; at most one row per point."""
    at = F.lit(instant)
    return history.where((F.col("known_from") <= at)
                         & (F.col("known_until").isNull() | (F.col("known_until") > at)))


def revision_size_by_lag(changes: DataFrame, band_days: int = 30) -> DataFrame:
    """How far revisions moved the values of each series, by how late they came.

    ``changes`` comes from ``value_changes`` and is read three times, so pass a stored table.
    ``lag_band`` counts whole stretches of ``band_days`` between the point's instant and the
    fetch; it is negative for fetches before the instant.
    """
    group = ["filter_id", "region", "resolution", "lag_band"]
    lag_us = F.unix_micros("fetched_at") - F.col("timestamp_ms") * 1000
    revisions = changes.where(F.col("previous").isNotNull()).select(
        *POINT, (F.col("value") - F.col("previous")).alias("change"),
        F.floor(lag_us / F.lit(band_days * DAY_MS * 1000)).alias("lag_band"))
    # One row per revised point and band first: points are then counted without gathering them.
    sizes = (revisions.groupBy(*group, "timestamp_ms")
             .agg(F.count("*").alias("n"), F.min("change").alias("lo"), F.max("change").alias("hi"),
                  F.sum(F.abs("change")).alias("total"))
             .groupBy(*group)
             .agg(F.sum("n").alias("revisions"), F.count("*").alias("points"),
                  F.min("lo").alias("min_change"), F.max("hi").alias("max_change"),
                  (F.sum("total") / F.sum("n")).alias("mean_abs_change")))
    medians = exact_medians(revisions, group, "change").withColumnRenamed("median", "median_change")
    return sizes.join(medians, group).select(
        *group, "revisions", "points", "min_change", "median_change", "max_change", "mean_abs_change")


# Jobs over a folder of stored tables.

def value_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the periods of validity of all observations and return the stored table."""
    path = run_dir(spark, "value-history")
    value_history(read_observations(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def revision_size_by_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "value-changes")
    value_changes(read_observations(spark, data_dir)).write.parquet(path)
    return revision_size_by_lag(spark.read.parquet(path))


_FETCHES_CTE = """
fetches AS (
  SELECT filter_id, region, resolution, timestamp_ms, fetched_at, max(value) AS value
  FROM observations WHERE value IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT *, lag(value) OVER (PARTITION BY filter_id, region, resolution, timestamp_ms
                             ORDER BY fetched_at) AS previous
  FROM fetches),
changes AS (SELECT * FROM compared WHERE previous IS NULL OR previous <> value)"""

VALUE_HISTORY_SQL = f"""
WITH {_FETCHES_CTE}
SELECT filter_id, region, resolution, timestamp_ms, fetched_at AS known_from,
       lead(fetched_at) OVER (PARTITION BY filter_id, region, resolution, timestamp_ms
                              ORDER BY fetched_at) AS known_until, value
FROM changes"""

REVISION_SIZE_BY_LAG_SQL = f"""
WITH {_FETCHES_CTE},
revisions AS (
  SELECT *, value - previous AS change,
         CAST(floor((epoch_us(fetched_at) - timestamp_ms * 1000) / (30 * 86400000000.0)) AS BIGINT) AS lag_band
  FROM changes WHERE previous IS NOT NULL)
SELECT filter_id, region, resolution, lag_band, count(*) AS revisions,
       count(DISTINCT timestamp_ms) AS points, min(change) AS min_change,
       median(change) AS median_change, max(change) AS max_change, avg(abs(change)) AS mean_abs_change
FROM revisions GROUP BY ALL"""
