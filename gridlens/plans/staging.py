"""Staging: the clean series (latest non-null revision of every point) and its calendar."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.time import (
    epoch_ms_to_instant, local_date, local_hour, utc_offset_minutes,
)
from gridlens.operators.dedup import keep_latest
from gridlens.plans.sql_parts import CLEAN_SERIES_CTE, clean_series_cte, local_day, local_ts
from gridlens.sources.tables import read_observations

POINT_KEY = ["filter_id", "region", "timestamp_ms"]

CLEAN_COLUMNS = ["filter_id", "region", "resolution", "timestamp_ms", "ts_utc", "date",
                 "year", "month", "mwh", "ingestion_date", "fetched_at"]


def with_calendar(df: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG,
                  ms: str = "timestamp_ms", date_col: str = "date") -> DataFrame:
    """Add the instant, local date and its year and month."""
    return (df.withColumn("ts_utc", epoch_ms_to_instant(ms))
              .withColumn(date_col, local_date(ms, cfg.timezone))
              .withColumn("year", F.year(date_col).cast("long"))
              .withColumn("month", F.month(date_col).cast("long")))


def clean_series(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest non-null revision of every (filter_id, region, timestamp_ms).

    Nulls are dropped before the latest fetch is chosen, so a later null never
    retracts a published value.  Resolution is not part of the key: a daily and an
    hourly point at the same instant compete for one clean value.  Region codes are
    compared as stored.
    """
    latest = keep_latest(raw.where(F.col("value").isNotNull()), POINT_KEY)
    return (with_calendar(latest, cfg)
            .withColumnRenamed("value", "mwh")
            .select(*CLEAN_COLUMNS))


def clean_series_as_of(raw: DataFrame, as_of: datetime,
                       cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The clean series as it stood at ``as_of``: only fetches made by then count."""
    return clean_series(raw.where(F.col("fetched_at") <= F.lit(as_of)), cfg)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def local_calendar(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct raw point on the local calendar, with hour and UTC offset."""
    pts = raw.select("filter_id", "region", "resolution", "timestamp_ms").distinct()
    ms = "timestamp_ms"
    return (pts.withColumn("ts_utc", epoch_ms_to_instant(ms))
               .withColumn("local_date", local_date(ms, cfg.timezone))
               .withColumn("local_hour", local_hour(ms, cfg.timezone))
               .withColumn("utc_offset_minutes", utc_offset_minutes(ms, cfg.timezone))
               .withColumn("year", F.year("local_date").cast("long"))
               .withColumn("month", F.month("local_date").cast("long")))


# Jobs over a folder of stored tables.

def clean_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean series of the stored observations as the view ``clean_series``."""
    return publish_view(clean_series(read_observations(spark, data_dir)), "clean_series")


def local_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_calendar(read_observations(spark, data_dir))


AS_OF_DEFAULT = datetime(2024, 1, 1, tzinfo=timezone.utc)


def clean_series_as_of_job(spark: SparkSession, data_dir: str,
                           as_of: datetime = AS_OF_DEFAULT) -> DataFrame:
    return clean_series_as_of(read_observations(spark, data_dir), as_of)


CLEAN_SERIES_SQL = f"WITH {CLEAN_SERIES_CTE} SELECT * FROM clean_series"

CLEAN_SERIES_AS_OF_SQL = (
    f"WITH {clean_series_cte('2024-01-01 00:00:00+00')} SELECT * FROM clean_series"
)

LOCAL_CALENDAR_SQL = f"""
SELECT filter_id, region, resolution, timestamp_ms,
       epoch_ms(timestamp_ms) AT TIME ZONE 'UTC' AS ts_utc,
       {local_day('timestamp_ms')} AS local_date,
       CAST(hour({local_ts('timestamp_ms')}) AS INTEGER) AS local_hour,
       CAST(date_diff('minute', epoch_ms(timestamp_ms), {local_ts('timestamp_ms')}) AS INTEGER) AS utc_offset_minutes,
       CAST(year({local_day('timestamp_ms')}) AS BIGINT) AS year,
       CAST(month({local_day('timestamp_ms')}) AS BIGINT) AS month
FROM (SELECT DISTINCT filter_id, region, resolution, timestamp_ms FROM observations) p
"""
