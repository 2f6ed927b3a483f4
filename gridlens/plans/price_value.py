"""What output earned at the market, and what prices would have been without the cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.numeric import zero_safe_divide
from gridlens.functions.time import local_date
from gridlens.operators.dedup import latest_values
from gridlens.plans.marts import daily_markets, price_facts_from
from gridlens.plans.sql_parts import CLEAN_SERIES_CTE, DAILY_MARKETS_CTE, PRICE_FACTS_CTE, local_day
from gridlens.sources.tables import read_catalog, read_observations


def counterfactual_prices(prices: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Home prices after the cutoff against what the neighbour's price had suggested before.

    ``prices`` are price facts.  A line fitted to the daily means of the year before the
    cutoff turns each later neighbour price into an expected home price; ``premium`` is the
    actual price minus that.  Both are null when the year before can't fix a line.
    """
    both = (daily_markets(prices, cfg).where(F.col("de_avg").isNotNull() & F.col("fr_avg").isNotNull())
            .select("date", F.col("de_avg").alias("home"), F.col("fr_avg").alias("neighbour")))
    before = F.col("date").between(F.lit(cfg.before_start), F.lit(cfg.before_end))
    x, y = F.when(before, F.col("neighbour")), F.when(before, F.col("home"))
    # One row per calendar date reaches this window.
    dates = Window.partitionBy(F.lit(1))
    varies = F.min(x).over(dates) < F.max(x).over(dates)
    expected = F.when(varies, F.regr_intercept(y, x).over(dates)
                      + F.regr_slope(y, x).over(dates) * F.col("neighbour"))
    return (both.withColumn("expected_price", expected)
            .where(F.col("date").between(F.lit(cfg.after_start), F.lit(cfg.after_end)))
            .select("date", F.col("home").alias("actual_price"), F.col("neighbour").alias("neighbour_price"),
                    "expected_price", (F.col("home") - F.col("expected_price")).alias("premium")))


def capture_prices(raw: DataFrame, catalog: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly price that each generation source earned, weighted by its output.

    Output and home price meet at equal instants and resolutions, and what has no partner is
    left out.  One grouping by instant brings them together: it holds a price and one value
    per source of the catalog, so no large table is joined with itself.
    """
    sources = catalog.where(F.col("category").startswith("generation")).select(
        "filter_id", F.lit(True).alias("generates"))
    is_price = F.col("filter_id") == cfg.home_price_code
    home = raw.where(F.col("region") == cfg.home_region).join(sources, "filter_id", "left")
    latest = latest_values(home.where(F.col("generates") | is_price),
                           ["filter_id", "generates", "resolution", "timestamp_ms"])
    paired = (latest.groupBy("resolution", "timestamp_ms")
              .agg(F.max(F.when(is_price, F.col("value"))).alias("price"),
                   F.collect_list(F.when(F.col("generates"), F.struct("filter_id", F.col("value").alias("mwh"))))
                   .alias("outputs"))
              .where(F.col("price").isNotNull())
              .select("resolution", "timestamp_ms", "price", F.inline("outputs")))
    day = local_date("timestamp_ms", cfg.timezone)
    return (paired.groupBy("filter_id", "resolution", F.year(day).cast("long").alias("year"),
                           F.month(day).cast("long").alias("month"))
            .agg(F.count("*").alias("intervals"), F.sum("mwh").alias("total_mwh"),
                 F.sum(F.col("price") * F.col("mwh")).alias("earned"), F.avg("price").alias("base_price"))
            .withColumn("capture_price", zero_safe_divide(F.col("earned"), F.col("total_mwh")))
            .withColumn("capture_rate", zero_safe_divide(F.col("capture_price"), F.col("base_price")))
            .select("filter_id", "resolution", "year", "month", "intervals", "total_mwh",
                    "capture_price", "base_price", "capture_rate"))


# Jobs over a folder of stored tables.

def counterfactual_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = DEFAULT_CONFIG
    return counterfactual_prices(price_facts_from(spark, data_dir, cfg, cfg.before_start, cfg.after_end))


def capture_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture_prices(read_observations(spark, data_dir), read_catalog(spark, data_dir))


COUNTERFACTUAL_PRICES_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {PRICE_FACTS_CTE}, {DAILY_MARKETS_CTE},
both_markets AS (SELECT date, de_avg, fr_avg FROM daily_markets WHERE de_avg IS NOT NULL AND fr_avg IS NOT NULL),
line AS (
  SELECT CASE WHEN min(fr_avg) < max(fr_avg) THEN regr_slope(de_avg, fr_avg) END AS b,
         regr_intercept(de_avg, fr_avg) AS a
  FROM both_markets WHERE date BETWEEN DATE '2022-04-15' AND DATE '2023-04-14')
SELECT date, de_avg AS actual_price, fr_avg AS neighbour_price, a + b * fr_avg AS expected_price,
       de_avg - (a + b * fr_avg) AS premium
FROM both_markets, line WHERE date BETWEEN DATE '2023-04-15' AND DATE '2024-04-13'"""

CAPTURE_PRICES_SQL = f"""
WITH latest AS (
  SELECT filter_id, resolution, timestamp_ms, arg_max(value, fetched_at) AS value
  FROM observations WHERE region = 'DE' AND value IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT g.filter_id, g.resolution, g.value AS mwh, p.value AS price, {local_day('g.timestamp_ms')} AS d
  FROM latest g JOIN latest p ON p.filter_id = 7710 AND p.resolution = g.resolution
                             AND p.timestamp_ms = g.timestamp_ms
  WHERE g.filter_id IN (SELECT filter_id FROM series_catalog WHERE starts_with(category, 'generation')))
SELECT filter_id, resolution, year(d) AS year, month(d) AS month, count(*) AS intervals,
       sum(mwh) AS total_mwh, sum(price * mwh) / nullif(sum(mwh), 0) AS capture_price,
       avg(price) AS base_price, sum(price * mwh) / nullif(sum(mwh), 0) / nullif(avg(price), 0) AS capture_rate
FROM pairs GROUP BY ALL"""
