"""Unusual stretches and points in sub-daily prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.time import epoch_ms_to_instant
from gridlens.operators.dedup import latest_values
from gridlens.operators.runs import SLICE_MS, find_runs
from gridlens.sources.tables import read_observations

SERIES = ["filter_id", "region", "resolution"]
STEP_MS = {"hour": 3_600_000, "quarterhour": 900_000}


def subdaily_prices(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest hourly and quarter-hourly prices of both markets, in every region."""
    prices = raw.where(F.col("filter_id").isin(list(cfg.price_codes)) & F.col("resolution").isin(list(STEP_MS)))
    return latest_values(prices, [*SERIES, "timestamp_ms"])


def negative_price_episodes(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unbroken stretches of prices below zero, with their length and depth.

    A price of zero or more ends an episode, and so does a missing interval.  Midnight and
    clock changes don't, since intervals follow each other in universal time.
    """
    step = F.when(F.col("resolution") == "hour", STEP_MS["hour"]).otherwise(STEP_MS["quarterhour"])
    runs = find_runs(subdaily_prices(raw, cfg), SERIES, F.col("value") < 0, step)
    end = F.col("last_ms") + step
    return runs.select(
        *SERIES, epoch_ms_to_instant("first_ms").alias("start_utc"), epoch_ms_to_instant(end).alias("end_utc"),
        ((end - F.col("first_ms")) / STEP_MS["hour"]).alias("hours"),
        F.col("lowest").alias("min_price"), (F.col("total") / F.col("points")).alias("mean_price"))


def price_spikes(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG, hours: int = 168,
                 fewest: int = 24, limit: float = 3.0) -> DataFrame:
    """Prices far outside the usual range of the week before.

    The usual price is the median of the preceding ``hours``, and the usual spread 1.4826
    times the median distance from it, which for normally distributed prices is the standard
    deviation.  Unlike a mean and its deviation, one extreme price moves neither, so it can't
    hide the next.  Points with fewer than ``fewest`` prices before them are left out.

    Each series is cut into slices, and a slice also gets the hours before it, so that a long
    series is spread over many tasks.
    """
    reach = hours * STEP_MS["hour"]
    own = F.floor(F.col("timestamp_ms") / SLICE_MS)
    # The last hours of a slice also serve the next one.
    sliced = subdaily_prices(raw, cfg).select(
        *SERIES, "timestamp_ms", F.col("value").alias("price"), own.alias("own"),
        F.explode(F.sequence(own, F.floor((F.col("timestamp_ms") + reach) / SLICE_MS))).alias("slice"))
    before = Window.partitionBy(*SERIES, "slice").orderBy("timestamp_ms").rangeBetween(-reach, -1)
    based = (sliced.withColumn("baseline", F.collect_list("price").over(before))
             .where((F.col("slice") == F.col("own")) & (F.size("baseline") >= fewest)))
    # Emitting a median as a row of its own keeps the optimizer from repeating it for each use.
    middle = based.select("*", F.explode(F.array(_median("baseline"))).alias("baseline_median"))
    distances = F.transform("baseline", lambda p: F.abs(p - F.col("baseline_median")))
    spread = middle.select("*", F.explode(F.array(1.4826 * _median(distances))).alias("baseline_spread"))
    away = F.col("price") - F.col("baseline_median")
    return (spread.where((F.col("baseline_spread") > 0) & (F.abs(away) > limit * F.col("baseline_spread")))
            .select(*SERIES, "timestamp_ms", "price", "baseline_median", "baseline_spread",
                    (away / F.col("baseline_spread")).alias("score")))


def _median(values: Column | str) -> Column:
    """The median of an array, which is sorted once."""
    def middle(v: Column) -> Column:
        n = F.size(v)
        return (F.get(v, F.floor((n - 1) / 2).cast("int")) + F.get(v, F.floor(n / 2).cast("int"))) / 2

    return F.get(F.transform(F.array(F.sort_array(values)), middle), F.lit(0))


# Jobs over a folder of stored tables.

def negative_price_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_price_episodes(read_observations(spark, data_dir))


def price_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_spikes(read_observations(spark, data_dir))


_SUBDAILY_PRICES_CTE = """
prices AS (
  SELECT filter_id, region, resolution, timestamp_ms, arg_max(value, fetched_at) AS price,
         CASE resolution WHEN 'hour' THEN 3600000 ELSE 900000 END AS step
  FROM observations
  WHERE value IS NOT NULL AND filter_id IN (7710, 318) AND resolution IN ('hour', 'quarterhour')
  GROUP BY ALL)"""

NEGATIVE_PRICE_EPISODES_SQL = f"""
WITH {_SUBDAILY_PRICES_CTE},
marked AS (
  SELECT *, CASE WHEN lag(price) OVER s < 0 AND timestamp_ms - lag(timestamp_ms) OVER s = step
                 THEN 0 ELSE 1 END AS starts
  FROM prices WINDOW s AS (PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms) AS run
  FROM marked)
SELECT filter_id, region, resolution, epoch_ms(min(timestamp_ms)) AS start_utc,
       epoch_ms(max(timestamp_ms) + any_value(step)) AS end_utc,
       (max(timestamp_ms) + any_value(step) - min(timestamp_ms)) / 3600000 AS hours,
       min(price) AS min_price, avg(price) AS mean_price
FROM numbered WHERE price < 0 GROUP BY filter_id, region, resolution, run"""

PRICE_SPIKES_SQL = f"""
WITH {_SUBDAILY_PRICES_CTE},
based AS (
  SELECT *, list(price) OVER (PARTITION BY filter_id, region, resolution ORDER BY timestamp_ms
                              RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING) AS baseline
  FROM prices),
centred AS (SELECT *, list_median(baseline) AS m FROM based WHERE len(baseline) >= 24),
spread AS (
  SELECT *, 1.4826 * list_median(list_transform(baseline, lambda p: abs(p - m))) AS s FROM centred)
SELECT filter_id, region, resolution, timestamp_ms, price, m AS baseline_median, s AS baseline_spread,
       (price - m) / s AS score
FROM spread WHERE s > 0 AND abs(price - m) > 3 * s"""
