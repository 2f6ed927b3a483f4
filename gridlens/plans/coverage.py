"""Calendar coverage: sub-daily completeness, daily roll-ups, coverage and gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.time import day_hours, local_date
from gridlens.operators.labels import in_analysis_range, period_label, window_label
from gridlens.plans.sql_parts import CLEAN_SERIES_CTE, local_day
from gridlens.plans.marts import clean_for
from gridlens.plans.staging import clean_series
from gridlens.sources.tables import read_catalog, read_observations

SUBDAILY = ("hour", "quarterhour")
SERIES = ["filter_id", "region", "resolution"]


def dst_day_profile(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct sub-daily intervals per local day against the day's real length."""
    points = (raw.where(F.col("resolution").isin(*SUBDAILY) & F.col("value").isNotNull())
              .select(*SERIES, "timestamp_ms").distinct())
    per_day = (points.withColumn("local_date", local_date("timestamp_ms", cfg.timezone))
               .groupBy(*SERIES, "local_date")
               .agg(F.count(F.lit(1)).cast("long").alias("intervals")))
    per_hour = F.when(F.col("resolution") == "quarterhour", 4).otherwise(1)
    return (per_day.withColumn("expected", (day_hours("local_date", cfg.timezone) * per_hour).cast("long"))
            .withColumn("complete", F.col("intervals") == F.col("expected")))


def daily_from_subdaily(clean: DataFrame) -> DataFrame:
    """Clean hourly and quarter-hourly values rolled up to local days."""
    return (clean.where(F.col("resolution").isin(*SUBDAILY))
            .groupBy(*SERIES, "date")
            .agg(F.count(F.lit(1)).cast("long").alias("intervals"),
                 F.sum("mwh").alias("daily_total"), F.avg("mwh").alias("daily_mean"),
                 F.min("mwh").alias("daily_min"), F.max("mwh").alias("daily_max")))


def series_coverage(clean: DataFrame) -> DataFrame:
    """First and last local date, dates present and dates missing per series."""
    return (clean.groupBy(*SERIES)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_distinct("date").cast("long").alias("dates"),
                 F.count(F.lit(1)).cast("long").alias("rows"))
            .withColumn("missing_dates",
                        (F.datediff("last_date", "first_date") + 1 - F.col("dates")).cast("long"))
            .select(*SERIES, "first_date", "last_date", "dates", "missing_dates", "rows"))


def daily_gaps(clean: DataFrame, catalog: DataFrame, start: date, end: date,
               region: str) -> DataFrame:
    """Dates of ``start..end`` on which a catalog code has no clean value in ``region``.

    Output-sensitive: only the dates that are present are shuffled.  Each code's
    present dates are bracketed by sentinels just outside the range, the gap between
    neighbouring dates is found with ``lag``, and only missing dates are generated.
    No code-by-date grid is built.
    """
    codes = catalog.select("filter_id").distinct()
    present = (clean.where((F.col("region") == F.lit(region))
                           & F.col("date").between(F.lit(start), F.lit(end)))
               .select("filter_id", "date").distinct()
               .join(codes, "filter_id", "left_semi"))
    sentinels = codes.select("filter_id", F.explode(F.array(
        F.date_sub(F.lit(start), 1), F.date_add(F.lit(end), 1))).alias("date"))
    # One partition per code holds at most the range's dates plus two.
    by_code = Window.partitionBy("filter_id").orderBy("date")
    runs = (present.unionByName(sentinels)
            .withColumn("prev", F.lag("date").over(by_code))
            .where(F.datediff("date", "prev") > 1)
            .select("filter_id", F.date_add("prev", 1).alias("gap_start"),
                    F.date_sub("date", 1).alias("gap_end")))
    return (runs.withColumn("date", F.explode(F.sequence("gap_start", "gap_end")))
            .withColumn("gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("long"))
            .select("filter_id", "date", "gap_start", "gap_end", "gap_days"))


def period_labels(raw: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every local date in the data with its period, window and range membership."""
    dates = raw.select(local_date("timestamp_ms", cfg.timezone).alias("date")).distinct()
    d = F.col("date")
    return dates.select("date", period_label(d, cfg).alias("phaseout_period"),
                        window_label(d, cfg).alias("comparison_window"),
                        in_analysis_range(d, cfg).alias("in_analysis_range"))


# Jobs over a folder of stored tables.

def dst_day_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dst_day_profile(read_observations(spark, data_dir))


def daily_from_subdaily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_from_subdaily(clean_series(read_observations(spark, data_dir)))


def series_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_coverage(clean_series(read_observations(spark, data_dir)))


def daily_gaps_job(spark: SparkSession, data_dir: str, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    clean = clean_for(spark, data_dir, cfg, cfg.analysis_start, cfg.analysis_end)
    return daily_gaps(clean, read_catalog(spark, data_dir), cfg.analysis_start,
                      cfg.analysis_end, cfg.home_region)


def period_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_labels(read_observations(spark, data_dir))


DST_DAY_PROFILE_SQL = f"""
WITH p AS (SELECT DISTINCT filter_id, region, resolution, timestamp_ms FROM observations
           WHERE resolution IN ('hour', 'quarterhour') AND value IS NOT NULL),
d AS (SELECT filter_id, region, resolution, {local_day('timestamp_ms')} AS local_date,
             CAST(count(*) AS BIGINT) AS intervals FROM p GROUP BY ALL)
SELECT *, CAST(date_diff('hour', timezone('Europe/Berlin', local_date::TIMESTAMP),
                                 timezone('Europe/Berlin', (local_date + 1)::TIMESTAMP))
              * CASE WHEN resolution = 'quarterhour' THEN 4 ELSE 1 END AS BIGINT) AS expected,
       intervals = expected AS complete
FROM d
"""

DAILY_FROM_SUBDAILY_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT filter_id, region, resolution, date, CAST(count(*) AS BIGINT) AS intervals,
       sum(mwh) AS daily_total, avg(mwh) AS daily_mean, min(mwh) AS daily_min, max(mwh) AS daily_max
FROM clean_series WHERE resolution IN ('hour', 'quarterhour') GROUP BY ALL
"""

SERIES_COVERAGE_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT filter_id, region, resolution, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS dates,
       CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_dates,
       CAST(count(*) AS BIGINT) AS rows
FROM clean_series GROUP BY ALL
"""

DAILY_GAPS_SQL = f"""
WITH {CLEAN_SERIES_CTE},
grid AS (SELECT c.filter_id, CAST(d AS DATE) AS date
         FROM (SELECT DISTINCT filter_id FROM series_catalog) c,
              range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
missing AS (SELECT g.* FROM grid g WHERE NOT EXISTS (
              SELECT 1 FROM clean_series s WHERE s.filter_id = g.filter_id AND s.region = 'DE' AND s.date = g.date)),
islands AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY filter_id ORDER BY date) AS INTEGER) AS grp FROM missing)
SELECT filter_id, date, min(date) OVER w AS gap_start, max(date) OVER w AS gap_end,
       CAST(count(*) OVER w AS BIGINT) AS gap_days
FROM islands WINDOW w AS (PARTITION BY filter_id, grp)
"""

PERIOD_LABELS_SQL = f"""
SELECT date,
       CASE WHEN date < DATE '2023-04-15' THEN 'before' ELSE 'after' END AS phaseout_period,
       CASE WHEN date BETWEEN DATE '2022-04-15' AND DATE '2023-04-14' THEN 'year_before'
            WHEN date BETWEEN DATE '2023-04-15' AND DATE '2024-04-13' THEN 'year_after'
            ELSE 'outside_comparison_window' END AS comparison_window,
       date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31' AS in_analysis_range
FROM (SELECT DISTINCT {local_day('timestamp_ms')} AS date FROM observations) d
"""
