"""Generation analyses of the home region: monthly, yearly, daily and seasonal views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.numeric import zero_safe_divide
from gridlens.operators.joins import enrich
from gridlens.operators.labels import COMPARISON_WINDOWS, in_analysis_range, window_label
from gridlens.plans.marts import clean_for, compared_generation_from, generation_facts_from
from gridlens.plans.sql_parts import CLEAN_SERIES_CTE, GENERATION_FACTS_CTE
from gridlens.sources.tables import read_catalog

def _gwh():
    return F.col("mwh") / F.lit(1000.0)


def _is_generation(category: str = "category"):
    return F.col(category).startswith("generation")


def monthly_generation(facts: DataFrame) -> DataFrame:
    """Monthly totals, means, dates and rows per source."""
    return (facts.groupBy("filter_id", "year", "month", "energy_source")
            .agg(F.sum(_gwh()).alias("total_gwh"), F.avg(_gwh()).alias("avg_gwh"),
                 F.count_distinct("date").cast("long").alias("days"),
                 F.count(F.lit(1)).cast("long").alias("rows")))


def yearly_mix(facts: DataFrame) -> DataFrame:
    """Each generation source's share of the mean-based mix per calendar year."""
    per_code = (facts.where(_is_generation())
                .groupBy("year", "filter_id").agg(F.avg(_gwh()).alias("avg_gwh")))
    # One row per (year, code) reaches the window.
    total = F.sum("avg_gwh").over(Window.partitionBy("year"))
    return per_code.withColumn("share_pct", F.lit(100.0) * zero_safe_divide(F.col("avg_gwh"), total))


def home_daily(clean: DataFrame, cfg: MarketConfig) -> DataFrame:
    """Clean daily-resolution rows of the home region."""
    return clean.where((F.col("resolution") == "day") & (F.col("region") == F.lit(cfg.home_region)))


def renewable_share_daily(clean: DataFrame, catalog: DataFrame,
                          cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily renewable share of home-region generation, from daily-resolution data."""
    gen_codes = catalog.where(_is_generation()).select("filter_id", "category")
    rows = (home_daily(clean, cfg).where(in_analysis_range(F.col("date"), cfg))
            .join(gen_codes, "filter_id", "inner"))
    renewable = F.col("category") == "generation_renewable"
    return (rows.groupBy("date")
            .agg(F.sum("mwh").alias("generation_mwh"),
                 F.coalesce(F.sum(F.when(renewable, F.col("mwh"))), F.lit(0.0)).alias("renewable_mwh"),
                 F.count_distinct("filter_id").cast("long").alias("codes"))
            .withColumn("renewable_share",
                        F.lit(100.0) * zero_safe_divide(F.col("renewable_mwh"), F.col("generation_mwh")))
            .select("date", "generation_mwh", "renewable_mwh", "renewable_share", "codes"))


def residual_load_daily(clean: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily load minus offshore wind, onshore wind and solar output."""
    is_load = F.col("filter_id") == F.lit(cfg.load_code)
    is_var = F.col("filter_id").isin(list(cfg.variable_codes))
    return (home_daily(clean, cfg).where(is_load | is_var).groupBy("date")
            .agg(F.sum(F.when(is_load, F.col("mwh"))).alias("load_mwh"),
                 F.count(F.when(is_load, 1)).alias("load_rows"),
                 F.coalesce(F.sum(F.when(is_var, F.col("mwh"))), F.lit(0.0)).alias("variable_mwh"),
                 F.count_distinct(F.when(is_var, F.col("filter_id"))).cast("long").alias("variable_codes"))
            .where(F.col("load_rows") > 0)
            .select("date", "load_mwh", "variable_mwh",
                    (F.col("load_mwh") - F.col("variable_mwh")).alias("residual_mwh"),
                    "variable_codes"))


def seasonal_profile(facts: DataFrame) -> DataFrame:
    """Mean generation per source by calendar month within the comparison windows."""
    return (facts.where(F.col("comparison_window").isin(list(COMPARISON_WINDOWS)))
            .groupBy("filter_id", "comparison_window", "month")
            .agg(F.avg(_gwh()).alias("avg_gwh"), F.count(F.lit(1)).cast("long").alias("rows")))


def generation_anomalies(clean: DataFrame, catalog: DataFrame, lookback: int = 30,
                         threshold: float = 3.0, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days more than ``threshold`` standard deviations from the preceding rows.

    The baseline is the ``lookback`` preceding rows of the same code (rows, not
    days; the current row excluded).  One partition per code holds one row per date.
    """
    codes = catalog.where(F.col("category") != "price").select("filter_id")
    rows = home_daily(clean, cfg).join(codes, "filter_id", "left_semi")
    frame = Window.partitionBy("filter_id").orderBy("date", "timestamp_ms").rowsBetween(-lookback, -1)
    base = (rows.withColumn("baseline_mean", F.avg("mwh").over(frame))
            .withColumn("baseline_sd", F.stddev_samp("mwh").over(frame))
            .withColumn("baseline_n", F.count("mwh").over(frame)))
    dev = F.col("mwh") - F.col("baseline_mean")
    return (base.where((F.col("baseline_n") == lookback) & (F.col("baseline_sd") > 0)
                       & (F.abs(dev) > F.lit(threshold) * F.col("baseline_sd")))
            .select("filter_id", "date", "mwh", "baseline_mean", "baseline_sd",
                    (dev / F.col("baseline_sd")).alias("z")))


def regional_period_stats(clean: DataFrame, catalog: DataFrame,
                          cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Before/after statistics of every non-price series in every region, with shares."""
    window = window_label(F.col("date"), cfg)
    rows = (enrich(clean.where(F.col("date").between(F.lit(cfg.before_start), F.lit(cfg.after_end))),
                   catalog.select("filter_id", "category"), "filter_id")
            .where(F.col("category").isNull() | (F.col("category") != "price"))
            .withColumn("comparison_window", window))
    stats = (rows.groupBy("filter_id", "region", "comparison_window")
             .agg(F.avg(_gwh()).alias("avg_gwh"), F.sum(_gwh()).alias("total_gwh"),
                  F.count_distinct("date").cast("long").alias("days"),
                  F.count(F.lit(1)).cast("long").alias("rows"),
                  F.max(F.coalesce(_is_generation(), F.lit(False))).alias("is_gen")))
    # At most (codes) rows per region and window reach the window.
    total = F.sum(F.when(F.col("is_gen"), F.col("avg_gwh"))).over(
        Window.partitionBy("region", "comparison_window"))
    return (stats.withColumn("share_pct", F.lit(100.0) * zero_safe_divide(F.col("avg_gwh"), total))
            .drop("is_gen"))


# Jobs over a folder of stored tables.

def monthly_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_generation(generation_facts_from(spark, data_dir))


def yearly_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_mix(generation_facts_from(spark, data_dir))


def renewable_share_daily_job(spark: SparkSession, data_dir: str,
                              cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    clean = clean_for(spark, data_dir, cfg, cfg.analysis_start, cfg.analysis_end)
    return renewable_share_daily(clean, read_catalog(spark, data_dir), cfg)


def residual_load_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_load_daily(clean_for(spark, data_dir))


def seasonal_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_profile(compared_generation_from(spark, data_dir))


def generation_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_anomalies(clean_for(spark, data_dir), read_catalog(spark, data_dir))


def regional_period_stats_job(spark: SparkSession, data_dir: str,
                              cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    clean = clean_for(spark, data_dir, cfg, cfg.before_start, cfg.after_end)
    return regional_period_stats(clean, read_catalog(spark, data_dir), cfg)


MONTHLY_GENERATION_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {GENERATION_FACTS_CTE}
SELECT filter_id, year, month, energy_source, sum(mwh / 1000.0::DOUBLE) AS total_gwh,
       avg(mwh / 1000.0::DOUBLE) AS avg_gwh, CAST(count(DISTINCT date) AS BIGINT) AS days,
       CAST(count(*) AS BIGINT) AS rows
FROM generation_facts GROUP BY ALL
"""

YEARLY_MIX_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {GENERATION_FACTS_CTE},
y AS (SELECT year, filter_id, avg(mwh / 1000.0::DOUBLE) AS avg_gwh FROM generation_facts
      WHERE category LIKE 'generation%' GROUP BY ALL)
SELECT year, filter_id, avg_gwh, 100.0 * avg_gwh / nullif(sum(avg_gwh) OVER (PARTITION BY year), 0) AS share_pct
FROM y
"""

RENEWABLE_SHARE_DAILY_SQL = f"""
WITH {CLEAN_SERIES_CTE},
r AS (SELECT c.date, c.mwh, c.filter_id, d.category FROM clean_series c JOIN series_catalog d USING (filter_id)
      WHERE c.resolution = 'day' AND c.region = 'DE' AND c.date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
        AND d.category LIKE 'generation%')
SELECT date, sum(mwh) AS generation_mwh,
       coalesce(sum(mwh) FILTER (WHERE category = 'generation_renewable'), 0.0) AS renewable_mwh,
       100.0 * coalesce(sum(mwh) FILTER (WHERE category = 'generation_renewable'), 0.0) / nullif(sum(mwh), 0) AS renewable_share,
       CAST(count(DISTINCT filter_id) AS BIGINT) AS codes
FROM r GROUP BY date
"""

RESIDUAL_LOAD_DAILY_SQL = f"""
WITH {CLEAN_SERIES_CTE},
r AS (SELECT * FROM clean_series WHERE resolution = 'day' AND region = 'DE')
SELECT date, sum(mwh) FILTER (WHERE filter_id = 520) AS load_mwh,
       coalesce(sum(mwh) FILTER (WHERE filter_id IN (2103, 3302, 3303)), 0.0) AS variable_mwh,
       sum(mwh) FILTER (WHERE filter_id = 520) - coalesce(sum(mwh) FILTER (WHERE filter_id IN (2103, 3302, 3303)), 0.0) AS residual_mwh,
       CAST(count(DISTINCT filter_id) FILTER (WHERE filter_id IN (2103, 3302, 3303)) AS BIGINT) AS variable_codes
FROM r GROUP BY date HAVING count(*) FILTER (WHERE filter_id = 520) > 0
"""

SEASONAL_PROFILE_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {GENERATION_FACTS_CTE}
SELECT filter_id, comparison_window, month, avg(mwh / 1000.0::DOUBLE) AS avg_gwh, CAST(count(*) AS BIGINT) AS rows
FROM generation_facts WHERE comparison_window IN ('year_before', 'year_after') GROUP BY ALL
"""

GENERATION_ANOMALIES_SQL = f"""
WITH {CLEAN_SERIES_CTE},
r AS (SELECT c.* FROM clean_series c WHERE c.resolution = 'day' AND c.region = 'DE'
      AND c.filter_id IN (SELECT filter_id FROM series_catalog WHERE category <> 'price')),
b AS (SELECT filter_id, date, mwh, avg(mwh) OVER w AS baseline_mean, stddev_samp(mwh) OVER w AS baseline_sd,
             count(mwh) OVER w AS n
      FROM r WINDOW w AS (PARTITION BY filter_id ORDER BY date, timestamp_ms ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT filter_id, date, mwh, baseline_mean, baseline_sd, (mwh - baseline_mean) / baseline_sd AS z
FROM b WHERE n = 30 AND baseline_sd > 0 AND abs(mwh - baseline_mean) > 3 * baseline_sd
"""

REGIONAL_PERIOD_STATS_SQL = f"""
WITH {CLEAN_SERIES_CTE},
r AS (SELECT c.*, d.category,
             CASE WHEN c.date BETWEEN DATE '2022-04-15' AND DATE '2023-04-14' THEN 'year_before' ELSE 'year_after' END AS comparison_window
      FROM clean_series c LEFT JOIN series_catalog d USING (filter_id)
      WHERE (d.category IS NULL OR d.category <> 'price') AND c.date BETWEEN DATE '2022-04-15' AND DATE '2024-04-13'),
s AS (SELECT filter_id, region, comparison_window, avg(mwh / 1000.0::DOUBLE) AS avg_gwh, sum(mwh / 1000.0::DOUBLE) AS total_gwh,
             CAST(count(DISTINCT date) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS rows,
             bool_or(coalesce(category LIKE 'generation%', false)) AS is_gen
      FROM r GROUP BY ALL)
SELECT filter_id, region, comparison_window, avg_gwh, total_gwh, days, rows,
       100.0 * avg_gwh / nullif(sum(CASE WHEN is_gen THEN avg_gwh END) OVER (PARTITION BY region, comparison_window), 0) AS share_pct
FROM s
"""


def mix_shift_by_category(facts: DataFrame) -> DataFrame:
    """Change in mean daily output per catalog category between the two windows.

    Each series' mean over its rows in a window is summed within its category, so a
    category's figure is its mean daily output when the input is daily.  The change
    is after minus before; the percentage is relative to before (null when before
    is missing or zero).
    """
    per_series = (facts.where(F.col("comparison_window").isin(list(COMPARISON_WINDOWS)))
                  .groupBy("category", "filter_id", "comparison_window")
                  .agg(F.avg(_gwh()).alias("avg_gwh")))
    wide = (per_series.groupBy("category")
            .agg(F.sum(F.when(F.col("comparison_window") == "year_before", F.col("avg_gwh"))).alias("before_gwh"),
                 F.sum(F.when(F.col("comparison_window") == "year_after", F.col("avg_gwh"))).alias("after_gwh")))
    change = F.col("after_gwh") - F.col("before_gwh")
    return wide.select("category", "before_gwh", "after_gwh", change.alias("change_gwh"),
                       (F.lit(100.0) * zero_safe_divide(change, F.col("before_gwh"))).alias("change_pct"))


def mix_shift_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_shift_by_category(compared_generation_from(spark, data_dir))


MIX_SHIFT_BY_CATEGORY_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {GENERATION_FACTS_CTE},
s AS (SELECT category, filter_id, comparison_window, avg(mwh / 1000.0::DOUBLE) AS avg_gwh
      FROM generation_facts WHERE comparison_window IN ('year_before', 'year_after') GROUP BY ALL),
w AS (SELECT category, sum(avg_gwh) FILTER (WHERE comparison_window = 'year_before') AS before_gwh,
             sum(avg_gwh) FILTER (WHERE comparison_window = 'year_after') AS after_gwh
      FROM s GROUP BY category)
SELECT category, before_gwh, after_gwh, after_gwh - before_gwh AS change_gwh,
       100.0 * (after_gwh - before_gwh) / nullif(before_gwh, 0) AS change_pct
FROM w
"""
