"""Where the data itself breaks, whatever cutoff is assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.time import local_date
from gridlens.operators.dedup import latest_values
from gridlens.plans.sql_parts import local_day
from gridlens.sources.tables import read_observations

SERIES = ["filter_id", "region"]


def cutoff_search(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG, fewest: int = 30) -> DataFrame:
    """The date at which each daily series changes most between one year and the next.

    For every date, the days of the year before it are paired with the same days a year
    later, so that seasons cancel out.  ``share_explained`` is the part of the paired values'
    variance that lies between the two years: 0 for years with equal means, 1 for two
    different constants.  A date needs both ends of its year and ``fewest`` pairs.  Of equally
    clear dates the earliest counts.
    """
    year = cfg.window_days
    latest = latest_values(raw.where(F.col("resolution") == "day"), [*SERIES, "timestamp_ms"])
    daily = (latest.groupBy(*SERIES, F.unix_date(local_date("timestamp_ms", cfg.timezone)).alias("day"))
             .agg(F.avg("value").alias("before")))
    # One row per calendar date of a series reaches these windows.
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    pairs = (daily.withColumn("after", F.max("before").over(by_day.rangeBetween(year, year)))
             .where(F.col("after").isNotNull()))
    past = by_day.rangeBetween(1 - year, 0)
    between = F.col("pairs") / 2 * (F.col("mean_after") - F.col("mean_before")) ** 2
    within = F.col("pairs") * (F.col("spread_before") + F.col("spread_after"))
    differ = (F.least(F.min("before").over(past), F.min("after").over(past))
              < F.greatest(F.max("before").over(past), F.max("after").over(past)))
    dates = (pairs.select(*SERIES, F.date_from_unix_date(F.col("day") + 1).alias("cutoff_date"),
                          F.count("*").over(past).alias("pairs"),
                          (F.min("day").over(past) == F.col("day") + 1 - year).alias("whole_year"), differ.alias("differ"),
                          *(F.avg(c).over(past).alias(f"mean_{c}") for c in ("before", "after")),
                          *(F.var_pop(c).over(past).alias(f"spread_{c}") for c in ("before", "after")))
             .where(F.col("whole_year") & F.col("differ") & (F.col("pairs") >= fewest))
             .withColumn("share_explained", between / (between + within)))
    clearest = F.struct("share_explained", -F.unix_date("cutoff_date"))
    found = ["cutoff_date", "pairs", "mean_before", "mean_after", "share_explained"]
    return (dates.groupBy(*SERIES).agg(F.max_by(F.struct(*found), clearest).alias("best"))
            .select(*SERIES, "best.*"))


def cutoff_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cutoff_search(read_observations(spark, data_dir))


CUTOFF_SEARCH_SQL = f"""
WITH latest AS (
  SELECT filter_id, region, timestamp_ms, arg_max(value, fetched_at) AS value
  FROM observations WHERE resolution = 'day' AND value IS NOT NULL GROUP BY ALL),
daily AS (
  SELECT filter_id, region, {local_day('timestamp_ms')} AS d, avg(value) AS v FROM latest GROUP BY ALL),
pairs AS (
  SELECT a.filter_id, a.region, a.d, a.v AS x, b.v AS y FROM daily a
  JOIN daily b ON a.filter_id = b.filter_id AND a.region = b.region AND b.d = a.d + 365),
candidates AS (
  SELECT c.filter_id, c.region, c.d + 1 AS cutoff_date, count(*) AS pairs, avg(p.x) AS mean_before,
         avg(p.y) AS mean_after, count(*) * (var_pop(p.x) + var_pop(p.y)) AS s,
         count(*) / 2.0 * (avg(p.x) - avg(p.y)) ** 2 AS b
  FROM pairs c JOIN pairs p ON p.filter_id = c.filter_id AND p.region = c.region
                           AND p.d BETWEEN c.d - 364 AND c.d
  GROUP BY c.filter_id, c.region, c.d
  HAVING count(*) >= 30 AND min(p.d) = c.d - 364 AND least(min(p.x), min(p.y)) < greatest(max(p.x), max(p.y)))
SELECT filter_id, region, cutoff_date, pairs, mean_before, mean_after, b / (s + b) AS share_explained
FROM candidates
QUALIFY row_number() OVER (PARTITION BY filter_id, region ORDER BY b / (s + b) DESC, cutoff_date) = 1"""
