"""Forecasts of daily values from what was known before each day began."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.time import local_date
from gridlens.operators.asof import asof_join
from gridlens.session import run_dir
from gridlens.sources.tables import read_observations

SERIES = ["filter_id", "region"]
DAYS_PER_YEAR = 365.2425
#: Pulls the seasonal weights towards zero, as strongly as this many days of data push them away.
PENALTY = 3.0

_FORECASTS = "filter_id long, region string, timestamp_ms long, actual double, last_ms long, forecast double"


def seasonal_forecasts(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast every daily point of every series with a model of its own.

    For each point, a ridge regression learns the series' level, its yearly wave and its
    weekends from the first published values of earlier days that had been fetched before the
    point's instant.  Later fetches, revisions included, never change a forecast.

    Returns the point, ``actual`` (its last known value), ``last_ms`` (the latest earlier point
    known at its instant, null if there was none) and ``forecast`` (null without a finite value to
    learn from).  A series is reduced to one row per date before one task gets it.
    """
    fetch = F.struct("fetched_at", "value")
    points = (_daily(raw).groupBy(*SERIES, "timestamp_ms")
              .agg(F.min(fetch).alias("first"), F.max(fetch).alias("last"))
              .select(*SERIES, "timestamp_ms", F.col("first.value").alias("published"),
                      F.col("last.value").alias("actual"),
                      F.greatest(F.unix_micros("first.fetched_at"), F.col("timestamp_ms") * 1000).alias("known_us"),
                      F.unix_date(local_date("timestamp_ms", cfg.timezone)).alias("day")))
    return points.groupBy(*SERIES).applyInArrow(_forecast_series, _FORECASTS)


def _daily(raw: DataFrame) -> DataFrame:
    return (raw.where((F.col("resolution") == "day") & F.col("value").isNotNull())
            .select(*SERIES, "timestamp_ms", "fetched_at", "value"))


def _forecast_series(points: pa.Table) -> pa.Table:
    points = points.sort_by([("known_us", "ascending"), ("timestamp_ms", "ascending")])
    instant, published, known_us, day = (
        points[c].to_numpy() for c in ("timestamp_ms", "published", "known_us", "day"))
    # Rows are in the order in which they became known, so each forecast learns from a prefix.
    n_known = np.searchsorted(known_us, instant * 1000, side="left")
    upto = np.maximum(n_known - 1, 0)
    last_ms = np.maximum.accumulate(instant)[upto]

    season = _season(day)
    usable = np.isfinite(published)
    inputs = season * usable[:, None]
    squares = np.cumsum(inputs[:, :, None] * inputs[:, None, :], axis=0)[upto]
    products = np.cumsum(inputs * np.where(usable, published, 0)[:, None], axis=0)[upto]
    # The level is free; its tiny penalty only keeps the equations solvable without any data.
    penalty = np.diag([1e-9] + [PENALTY] * (season.shape[1] - 1))
    weights = np.linalg.solve(squares + penalty, products[:, :, None])[:, :, 0]
    forecast = (season * weights).sum(axis=1)
    learned = (n_known > 0) & (np.cumsum(usable)[upto] > 0)
    return pa.table({
        "filter_id": points["filter_id"], "region": points["region"], "timestamp_ms": points["timestamp_ms"],
        "actual": points["actual"], "last_ms": pa.array(last_ms, pa.int64(), mask=n_known == 0),
        "forecast": pa.array(forecast, pa.float64(), mask=~learned)})


def _season(day: np.ndarray) -> np.ndarray:
    """Inputs of the model by days since 1970-01-01, a Thursday: level, year, Saturday, Sunday."""
    year = 2 * np.pi * day / DAYS_PER_YEAR
    weekday = (day + 3) % 7
    return np.stack([np.ones(len(day)), np.sin(year), np.cos(year), weekday == 5, weekday == 6], axis=1)


def with_last_known(forecasts: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``naive``: the value of point ``last_ms`` as it was known at each forecast's instant.

    It is the yardstick a forecast has to beat, and stands in where no model could be fitted.
    ``forecasts`` is read twice, so pass a stored table.
    """
    # The join accepts fetches at its instant, but only earlier ones were known.
    asked = forecasts.withColumn("before", F.timestamp_micros(F.col("timestamp_ms") * 1000 - 1))
    fetches = _daily(raw).withColumnRenamed("timestamp_ms", "last_ms")
    found = asof_join(asked, fetches, [*SERIES, "last_ms"], "before", "fetched_at", ["value"])
    naive = F.col("match.value")
    return found.select(*SERIES, "timestamp_ms", "actual", naive.alias("naive"),
                        F.coalesce("forecast", naive).alias("forecast"))


def day_ahead_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of all daily values of a folder's observations, beside the last known values."""
    raw = read_observations(spark, data_dir)
    path = run_dir(spark, "forecasts")
    seasonal_forecasts(raw).write.parquet(path)
    return with_last_known(spark.read.parquet(path), raw)


#: All columns but the forecast itself.
LAST_KNOWN_VALUES_SQL = """
WITH daily AS (
  SELECT filter_id, region, timestamp_ms, fetched_at, max(value) AS value
  FROM observations WHERE resolution = 'day' AND value IS NOT NULL GROUP BY ALL),
points AS (
  SELECT filter_id, region, timestamp_ms, arg_max(value, fetched_at) AS actual FROM daily GROUP BY ALL),
known AS (
  SELECT p.filter_id, p.region, p.timestamp_ms,
         arg_max(d.value, (d.timestamp_ms, epoch_us(d.fetched_at))) AS naive
  FROM points p JOIN daily d ON d.filter_id = p.filter_id AND d.region = p.region
    AND d.timestamp_ms < p.timestamp_ms AND epoch_us(d.fetched_at) < p.timestamp_ms * 1000
  GROUP BY ALL)
SELECT filter_id, region, timestamp_ms, actual, naive
FROM points LEFT JOIN known USING (filter_id, region, timestamp_ms)"""
