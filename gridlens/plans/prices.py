"""Price analyses: daily statistics, negative prices, spreads and hourly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.time import local_hour
from gridlens.operators.labels import (
    COMPARISON_WINDOWS, in_analysis_range, in_comparison_windows, period_label, window_label,
)
from gridlens.plans.generation import renewable_share_daily
from gridlens.plans.marts import clean_for, daily_markets, price_facts, price_facts_from
from gridlens.plans.sql_parts import (
    CLEAN_SERIES_CTE, DAILY_MARKETS_CTE, PRICE_FACTS_CTE, local_ts,
)
from gridlens.sources.tables import read_catalog

def _neg():
    return F.col("mwh") < 0


def price_rows(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean rows of the catalog's price series."""
    codes = catalog.where(F.col("category") == "price").select("filter_id")
    return clean.join(codes, "filter_id", "left_semi")


def daily_price_stats(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily mean, minimum, maximum, count and negatives per price series and region."""
    return (price_rows(clean, catalog).groupBy("filter_id", "region", "date")
            .agg(F.avg("mwh").alias("avg_price"), F.min("mwh").alias("min_price"),
                 F.max("mwh").alias("max_price"), F.count(F.lit(1)).cast("long").alias("n"),
                 F.count_if(_neg()).cast("long").alias("negative")))


def negative_price_counts(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly negative intervals and negative dates per price series and region."""
    return (price_rows(clean, catalog).groupBy("filter_id", "region", "year", "month")
            .agg(F.count_if(_neg()).cast("long").alias("negative_intervals"),
                 F.count_distinct(F.when(_neg(), F.col("date"))).cast("long").alias("negative_dates"),
                 F.count_distinct("date").cast("long").alias("dates"),
                 F.count(F.lit(1)).cast("long").alias("rows")))


def regional_rolling_prices(daily: DataFrame, rows: int = 30) -> DataFrame:
    """Trailing ``rows``-row mean of the daily price per series and region.

    Partitioned by series and region; each partition holds one row per date.
    """
    frame = Window.partitionBy("filter_id", "region").orderBy("date").rowsBetween(-(rows - 1), 0)
    return daily.select("filter_id", "region", "date", "avg_price",
                        F.avg("avg_price").over(frame).alias("rolling_30"))


def price_spread_monthly(daily: DataFrame) -> DataFrame:
    """Monthly spread summary of the two markets' daily means."""
    both = F.col("de_avg").isNotNull() & F.col("fr_avg").isNotNull()
    spread = F.when(both, F.col("de_avg") - F.col("fr_avg"))
    return (daily.withColumn("year", F.year("date").cast("long"))
            .withColumn("month", F.month("date").cast("long"))
            .groupBy("year", "month")
            .agg(F.count_if(both).cast("long").alias("days_both"),
                 F.avg(spread).alias("mean_spread"), F.min(spread).alias("min_spread"),
                 F.max(spread).alias("max_spread"),
                 F.count_if(F.col("de_neg") >= 1).cast("long").alias("de_negative_dates"),
                 F.count_if(F.col("fr_neg") >= 1).cast("long").alias("fr_negative_dates")))


def hourly_price_profile(clean: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean price by local hour of day per market, before and after the cutoff."""
    rows = clean.where(F.col("filter_id").isin(list(cfg.price_codes))
                       & (F.col("resolution") == "hour") & in_analysis_range(F.col("date"), cfg))
    return (rows.withColumn("phaseout_period", period_label(F.col("date"), cfg))
            .withColumn("local_hour", local_hour("timestamp_ms", cfg.timezone))
            .groupBy("filter_id", "phaseout_period", "local_hour")
            .agg(F.avg("mwh").alias("avg_price"),
                 F.avg(F.when(_neg(), 1.0).otherwise(0.0)).alias("negative_share"),
                 F.count(F.lit(1)).cast("long").alias("rows")))


def peak_offpeak_prices(clean: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG,
                        first_hour: int = 8, last_hour: int = 19) -> DataFrame:
    """Daily peak (weekday 08-19 local) and off-peak mean prices per market."""
    rows = clean.where(F.col("filter_id").isin(list(cfg.price_codes))
                       & F.col("resolution").isin("hour", "quarterhour"))
    hour = local_hour("timestamp_ms", cfg.timezone)
    weekday = F.dayofweek("date").between(2, 6)
    peak = weekday & hour.between(first_hour, last_hour)
    return (rows.withColumn("peak", peak).groupBy("filter_id", "date")
            .agg(F.avg(F.when(F.col("peak"), F.col("mwh"))).alias("peak_avg"),
                 F.avg(F.when(~F.col("peak"), F.col("mwh"))).alias("offpeak_avg"),
                 F.count_if(F.col("peak")).cast("long").alias("peak_rows"),
                 F.count_if(~F.col("peak")).cast("long").alias("offpeak_rows")))


def before_after_price_summary(prices: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each market's daily prices in the year before against the year after."""
    daily = (prices.where(in_comparison_windows(F.col("date"), cfg))
             .groupBy("country", "date")
             .agg(F.avg("eur_per_mwh").alias("p"),
                  F.count_if(F.col("eur_per_mwh") < 0).alias("neg")))
    return (daily.withColumn("comparison_window", window_label(F.col("date"), cfg))
            .where(F.col("comparison_window").isin(list(COMPARISON_WINDOWS)))
            .groupBy("country", "comparison_window")
            .agg(F.count(F.lit(1)).cast("long").alias("days"), F.avg("p").alias("avg_daily_price"),
                 F.min("p").alias("min_daily_price"), F.max("p").alias("max_daily_price"),
                 F.count_if(F.col("neg") >= 1).cast("long").alias("negative_dates")))


def top_negative_price_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dates with the lowest home-market mean, ties at the k-th place included.

    ``rank() <= k`` over an unpartitioned window is planned as a per-task top-k
    (``WindowGroupLimit``) before the single final partition, so only about k rows
    per task are shuffled.
    """
    ranked = (daily.where(F.col("de_avg").isNotNull())
              .withColumn("rank", F.rank().over(Window.orderBy("de_avg")).cast("long")))
    return ranked.where(F.col("rank") <= k).select(
        "date", "rank", F.col("de_avg").alias("de_avg_price"), F.col("fr_avg").alias("fr_avg_price"))


def price_quantiles_approx(daily: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily home-region prices.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy), so no group's values are gathered in one place.
    """
    rows = daily.where((F.col("region") == F.lit(cfg.home_region))
                       & F.col("filter_id").isin(list(cfg.price_codes))
                       & in_analysis_range(F.col("date"), cfg))
    q = F.percentile_approx("avg_price", [0.1, 0.5, 0.9], accuracy)
    return (rows.withColumn("phaseout_period", period_label(F.col("date"), cfg))
            .groupBy("filter_id", "phaseout_period")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
            .select("filter_id", "phaseout_period", "n", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def price_generation_correlation(daily: DataFrame, shares: DataFrame,
                                 cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pearson correlation of the home daily price with the daily renewable share."""
    both = (daily.select("date", "de_avg").join(shares.select("date", "renewable_share"), "date")
            .where(F.col("de_avg").isNotNull() & F.col("renewable_share").isNotNull()
                   & in_comparison_windows(F.col("date"), cfg))
            .withColumn("comparison_window", window_label(F.col("date"), cfg)))
    # covariance over the product of deviations; a zero variance gives null
    spread = F.stddev_samp("de_avg") * F.stddev_samp("renewable_share")
    pearson = F.try_divide(F.covar_samp("de_avg", "renewable_share"), spread)
    return (both.groupBy("comparison_window")
            .agg(F.count(F.lit(1)).cast("long").alias("days"),
                 F.when(F.count(F.lit(1)) >= 2, pearson).alias("pearson")))


# Jobs over a folder of stored tables.

def _daily_price_stats_from(spark, data_dir):
    return daily_price_stats(clean_for(spark, data_dir), read_catalog(spark, data_dir))


def daily_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily_price_stats_from(spark, data_dir)


def negative_price_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_price_counts(clean_for(spark, data_dir), read_catalog(spark, data_dir))


def regional_rolling_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regional_rolling_prices(_daily_price_stats_from(spark, data_dir))


def price_spread_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_spread_monthly(daily_markets(price_facts_from(spark, data_dir)))


def hourly_price_profile_job(spark: SparkSession, data_dir: str,
                             cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    return hourly_price_profile(clean_for(spark, data_dir, cfg, cfg.analysis_start, cfg.analysis_end), cfg)


def peak_offpeak_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_offpeak_prices(clean_for(spark, data_dir))


def before_after_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = DEFAULT_CONFIG
    return before_after_price_summary(price_facts_from(spark, data_dir, cfg, cfg.before_start, cfg.after_end))


def top_negative_price_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_negative_price_days(daily_markets(price_facts_from(spark, data_dir)))


def price_quantiles_approx_job(spark: SparkSession, data_dir: str,
                               cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    clean = clean_for(spark, data_dir, cfg, cfg.analysis_start, cfg.analysis_end)
    return price_quantiles_approx(daily_price_stats(clean, read_catalog(spark, data_dir)), cfg)


def price_generation_correlation_job(spark: SparkSession, data_dir: str,
                                     cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    clean = clean_for(spark, data_dir, cfg, cfg.analysis_start, cfg.analysis_end)
    catalog = read_catalog(spark, data_dir)
    daily = daily_markets(price_facts(clean, catalog, cfg), cfg)
    return price_generation_correlation(daily, renewable_share_daily(clean, catalog, cfg), cfg)


_PRICE_ROWS = f"""
{CLEAN_SERIES_CTE},
pr AS (SELECT * FROM clean_series WHERE filter_id IN (SELECT filter_id FROM series_catalog WHERE category = 'price'))"""

DAILY_PRICE_STATS_SQL = f"""
WITH {_PRICE_ROWS}
SELECT filter_id, region, date, avg(mwh) AS avg_price, min(mwh) AS min_price, max(mwh) AS max_price,
       CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE mwh < 0) AS BIGINT) AS negative
FROM pr GROUP BY ALL
"""

NEGATIVE_PRICE_COUNTS_SQL = f"""
WITH {_PRICE_ROWS}
SELECT filter_id, region, year, month,
       CAST(count(*) FILTER (WHERE mwh < 0) AS BIGINT) AS negative_intervals,
       CAST(count(DISTINCT date) FILTER (WHERE mwh < 0) AS BIGINT) AS negative_dates,
       CAST(count(DISTINCT date) AS BIGINT) AS dates, CAST(count(*) AS BIGINT) AS rows
FROM pr GROUP BY ALL
"""

REGIONAL_ROLLING_PRICES_SQL = f"""
WITH {_PRICE_ROWS},
d AS (SELECT filter_id, region, date, avg(mwh) AS avg_price FROM pr GROUP BY ALL)
SELECT filter_id, region, date, avg_price,
       avg(avg_price) OVER (PARTITION BY filter_id, region ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30
FROM d
"""

PRICE_SPREAD_MONTHLY_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {PRICE_FACTS_CTE}, {DAILY_MARKETS_CTE}
SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       CAST(count(*) FILTER (WHERE de_avg IS NOT NULL AND fr_avg IS NOT NULL) AS BIGINT) AS days_both,
       avg(de_avg - fr_avg) AS mean_spread, min(de_avg - fr_avg) AS min_spread, max(de_avg - fr_avg) AS max_spread,
       CAST(count(*) FILTER (WHERE de_neg >= 1) AS BIGINT) AS de_negative_dates,
       CAST(count(*) FILTER (WHERE fr_neg >= 1) AS BIGINT) AS fr_negative_dates
FROM daily_markets GROUP BY ALL
"""

HOURLY_PRICE_PROFILE_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT filter_id, CASE WHEN date < DATE '2023-04-15' THEN 'before' ELSE 'after' END AS phaseout_period,
       CAST(hour({local_ts('timestamp_ms')}) AS INTEGER) AS local_hour,
       avg(mwh) AS avg_price, avg(CASE WHEN mwh < 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS negative_share,
       CAST(count(*) AS BIGINT) AS rows
FROM clean_series
WHERE filter_id IN (7710, 318) AND resolution = 'hour' AND date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
GROUP BY ALL
"""

PEAK_OFFPEAK_PRICES_SQL = f"""
WITH {CLEAN_SERIES_CTE},
r AS (SELECT filter_id, date, mwh,
             isodow(date) <= 5 AND hour({local_ts('timestamp_ms')}) BETWEEN 8 AND 19 AS peak
      FROM clean_series WHERE filter_id IN (7710, 318) AND resolution IN ('hour', 'quarterhour'))
SELECT filter_id, date, avg(mwh) FILTER (WHERE peak) AS peak_avg, avg(mwh) FILTER (WHERE NOT peak) AS offpeak_avg,
       CAST(count(*) FILTER (WHERE peak) AS BIGINT) AS peak_rows,
       CAST(count(*) FILTER (WHERE NOT peak) AS BIGINT) AS offpeak_rows
FROM r GROUP BY ALL
"""

BEFORE_AFTER_PRICE_SUMMARY_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {PRICE_FACTS_CTE},
d AS (SELECT country, date, avg(eur_per_mwh) AS p, count(*) FILTER (WHERE eur_per_mwh < 0) AS neg,
             CASE WHEN date BETWEEN DATE '2022-04-15' AND DATE '2023-04-14' THEN 'year_before' ELSE 'year_after' END AS comparison_window
      FROM price_facts WHERE date BETWEEN DATE '2022-04-15' AND DATE '2024-04-13' GROUP BY country, date)
SELECT country, comparison_window, CAST(count(*) AS BIGINT) AS days, avg(p) AS avg_daily_price,
       min(p) AS min_daily_price, max(p) AS max_daily_price,
       CAST(count(*) FILTER (WHERE neg >= 1) AS BIGINT) AS negative_dates
FROM d GROUP BY ALL
"""

TOP_NEGATIVE_PRICE_DAYS_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {PRICE_FACTS_CTE}, {DAILY_MARKETS_CTE},
r AS (SELECT date, CAST(rank() OVER (ORDER BY de_avg) AS BIGINT) AS rank, de_avg AS de_avg_price, fr_avg AS fr_avg_price
      FROM daily_markets WHERE de_avg IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

PRICE_QUANTILES_APPROX_SQL = f"""
WITH {_PRICE_ROWS},
d AS (SELECT filter_id, date, avg(mwh) AS avg_price FROM pr
      WHERE region = 'DE' AND filter_id IN (7710, 318) AND date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
      GROUP BY ALL)
SELECT filter_id, CASE WHEN date < DATE '2023-04-15' THEN 'before' ELSE 'after' END AS phaseout_period,
       CAST(count(*) AS BIGINT) AS n, quantile_disc(avg_price, 0.1) AS p10,
       quantile_disc(avg_price, 0.5) AS p50, quantile_disc(avg_price, 0.9) AS p90
FROM d GROUP BY ALL
"""

PRICE_GENERATION_CORRELATION_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {PRICE_FACTS_CTE}, {DAILY_MARKETS_CTE},
g AS (SELECT c.date, sum(c.mwh) AS gen, coalesce(sum(c.mwh) FILTER (WHERE d.category = 'generation_renewable'), 0.0) AS ren
      FROM clean_series c JOIN series_catalog d USING (filter_id)
      WHERE c.resolution = 'day' AND c.region = 'DE' AND c.date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
        AND d.category LIKE 'generation%' GROUP BY c.date),
j AS (SELECT m.date, m.de_avg, 100.0 * g.ren / nullif(g.gen, 0) AS share,
             CASE WHEN m.date BETWEEN DATE '2022-04-15' AND DATE '2023-04-14' THEN 'year_before' ELSE 'year_after' END AS comparison_window
      FROM daily_markets m JOIN g USING (date)
      WHERE m.de_avg IS NOT NULL AND g.gen <> 0 AND m.date BETWEEN DATE '2022-04-15' AND DATE '2024-04-13')
SELECT comparison_window, CAST(count(*) AS BIGINT) AS days,
       CASE WHEN count(*) >= 2 AND var_samp(de_avg) > 0 AND var_samp(share) > 0 THEN corr(de_avg, share) END AS pearson
FROM j GROUP BY ALL
"""
