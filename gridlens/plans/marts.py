"""Marts: generation and price facts, the generation mix and the price comparison.

The marts answer two questions about a cutoff date: how the generation mix shifted
between the year before and the year after, and how the home market's day-ahead
price moved against the neighbouring market's.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.numeric import stable_round, zero_safe_divide
from gridlens.functions.time import date_to_epoch_ms
from gridlens.operators.joins import enrich
from gridlens.operators.labels import (
    COMPARISON_WINDOWS, in_analysis_range, in_range, label_periods, map_values,
    period_label,
)
from gridlens.plans.sql_parts import (
    CLEAN_SERIES_CTE, DAILY_MARKETS_CTE, GENERATION_FACTS_CTE, PRICE_FACTS_CTE, rnd,
)
from gridlens.plans.staging import clean_series
from gridlens.sources.tables import read_catalog, read_observations

DAY_MS = 86_400_000

GENERATION_FACT_COLUMNS = ["filter_id", "energy_source", "energy_source_de", "category",
                           "region", "date", "year", "month", "mwh", "phaseout_period",
                           "comparison_window"]
PRICE_FACT_COLUMNS = ["filter_id", "price_area", "country", "date", "year", "month",
                      "eur_per_mwh", "phaseout_period"]
MIX_COLUMNS = ["filter_id", "energy_source", "energy_source_de", "category",
               "comparison_window", "period_label", "avg_gwh_per_day", "total_gwh_period",
               "days_in_period", "pct_of_generation_mix"]
PRICE_COMPARISON_COLUMNS = ["date", "year", "month", "phaseout_period",
                            "de_avg_price_eur_mwh", "fr_avg_price_eur_mwh",
                            "de_fr_price_spread", "de_negative_days", "fr_negative_days",
                            "de_price_30d_avg", "fr_price_30d_avg"]


def instant_bounds(start: date | None, end: date | None) -> F.Column:
    """Loose epoch-ms bounds implied by a local date range.

    Local dates are derived from ``timestamp_ms`` by an expression the Parquet reader
    cannot evaluate, so this adds plain comparisons on ``timestamp_ms`` (a day of
    slack on each side covers every UTC offset) that do reach the scan.  The exact
    date filter still follows.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("timestamp_ms") >= date_to_epoch_ms(F.lit(start)) - DAY_MS)
    if end is not None:
        cond = cond & (F.col("timestamp_ms") < date_to_epoch_ms(F.lit(end)) + 2 * DAY_MS)
    return cond


def generation_facts(clean: DataFrame, catalog: DataFrame,
                     cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Generation and consumption of the home region, labelled around the cutoff.

    Not aggregated: sub-daily rows stay several per date.  Codes missing from the
    catalog keep null names.
    """
    facts = clean.where(
        F.col("filter_id").isin(list(cfg.generation_codes))
        & (F.col("region") == F.lit(cfg.home_region))
        & in_analysis_range(F.col("date"), cfg))
    names = catalog.select("filter_id", F.col("filter_name_en").alias("energy_source"),
                           F.col("filter_name_de").alias("energy_source_de"), "category")
    return label_periods(enrich(facts, names, "filter_id"), cfg).select(*GENERATION_FACT_COLUMNS)


def price_facts(clean: DataFrame, catalog: DataFrame,
                cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Day-ahead prices of the two markets, every region pooled."""
    facts = clean.where(F.col("filter_id").isin(list(cfg.price_codes))
                        & in_analysis_range(F.col("date"), cfg))
    names = catalog.select("filter_id", F.col("filter_name_en").alias("price_area"))
    return (enrich(facts, names, "filter_id")
            .withColumn("country", map_values(F.col("filter_id"), cfg.countries))
            .withColumn("eur_per_mwh", F.col("mwh"))
            .withColumn("phaseout_period", period_label(F.col("date"), cfg))
            .select(*PRICE_FACT_COLUMNS))


def in_mix_order(mix: DataFrame) -> DataFrame:
    return mix.orderBy(*(F.col(c).asc_nulls_last() for c in ("comparison_window", "category", "energy_source")))


def generation_mix(facts: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean, total, day count and mix share per source and comparison window.

    The mean is over the rows present (daily input gives GWh per day).  The share's
    denominator sums the means of every ``generation*`` category in the window, so
    consumption gets a share but does not add to it.  Rounded last.
    """
    keys = ["filter_id", "energy_source", "energy_source_de", "category", "comparison_window"]
    stats = (facts.where(F.col("comparison_window").isin(list(COMPARISON_WINDOWS)))
             .withColumn("gwh", F.col("mwh") / F.lit(1000.0))
             .groupBy(*keys)
             .agg(F.avg("gwh").alias("avg_gwh"), F.sum("gwh").alias("total_gwh"),
                  F.count_distinct("date").alias("days_in_period")))
    # At most (series x 2) rows reach this window.
    denominator = F.sum(F.when(F.col("category").startswith("generation"), F.col("avg_gwh"))) \
        .over(Window.partitionBy("comparison_window"))
    shares = (stats
              .withColumn("pct_of_generation_mix",
                          stable_round(F.lit(100.0) * zero_safe_divide(F.col("avg_gwh"), denominator), 2))
              .withColumn("period_label", map_values(F.col("comparison_window"), cfg.period_labels))
              .withColumn("avg_gwh_per_day", stable_round(F.col("avg_gwh"), 2))
              .withColumn("total_gwh_period", stable_round(F.col("total_gwh"), 0))
              .withColumn("days_in_period", F.col("days_in_period").cast("long")))
    return in_mix_order(shares.select(*MIX_COLUMNS))


def daily_markets(prices: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unrounded daily means and negative counts of both markets, one row per date.

    One aggregation pivots the two countries side by side; a country without rows on
    a date gets a null mean and a null (not zero) negative count.
    """
    def side(country: str):
        is_c = F.col("country") == F.lit(country)
        mean = F.avg(F.when(is_c, F.col("eur_per_mwh")))
        neg = F.when(F.count(F.when(is_c, 1)) > 0,
                     F.count(F.when(is_c & (F.col("eur_per_mwh") < 0), 1)))
        return mean, neg

    de_mean, de_neg = side(cfg.home_country)
    fr_mean, fr_neg = side(cfg.neighbour_country)
    return prices.groupBy("date").agg(de_mean.alias("de_avg"), fr_mean.alias("fr_avg"),
                                      de_neg.cast("long").alias("de_neg"),
                                      fr_neg.cast("long").alias("fr_neg"))


def price_comparison(prices: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both markets side by side per date, with spread and trailing 30-row means.

    The trailing mean spans ``cfg.rolling_rows`` output rows, not calendar days: it
    starts with shorter frames and reaches across missing dates.  Its window has no
    partition key, but it runs after the daily aggregation, so it sees one row per
    calendar date of the analysis range, never raw volume.
    """
    n = cfg.rolling_rows
    trailing = Window.orderBy("date").rowsBetween(-(n - 1), 0)
    daily = daily_markets(prices, cfg)
    return (daily
            .withColumn("de_roll", F.avg("de_avg").over(trailing))
            .withColumn("fr_roll", F.avg("fr_avg").over(trailing))
            .select("date",
                    F.year("date").cast("long").alias("year"),
                    F.month("date").cast("long").alias("month"),
                    period_label(F.col("date"), cfg).alias("phaseout_period"),
                    stable_round(F.col("de_avg"), 2).alias("de_avg_price_eur_mwh"),
                    stable_round(F.col("fr_avg"), 2).alias("fr_avg_price_eur_mwh"),
                    stable_round(F.col("de_avg") - F.col("fr_avg"), 2).alias("de_fr_price_spread"),
                    F.col("de_neg").alias("de_negative_days"),
                    F.col("fr_neg").alias("fr_negative_days"),
                    stable_round(F.col("de_roll"), 2).alias("de_price_30d_avg"),
                    stable_round(F.col("fr_roll"), 2).alias("fr_price_30d_avg"))
            .orderBy("date"))


def source_report(facts: DataFrame, start: date, end: date) -> DataFrame:
    """Generation per source over an inclusive date range (dashboard query).

    When ``facts`` is the stored mart, the ``year`` predicate prunes its partitions.
    """
    gwh = F.col("mwh") / F.lit(1000.0)
    return (facts.where(F.col("year").between(start.year, end.year)
                        & in_range(F.col("date"), start, end))
            .groupBy("filter_id", "energy_source", "category")
            .agg(F.sum(gwh).alias("total_gwh"), F.avg(gwh).alias("avg_gwh"),
                 F.count_distinct("date").cast("long").alias("days"),
                 F.count(F.lit(1)).cast("long").alias("rows")))


# Jobs over a folder of stored tables.

def clean_for(spark: SparkSession, data_dir: str, cfg: MarketConfig = DEFAULT_CONFIG,
              start: date | None = None, end: date | None = None) -> DataFrame:
    """Clean series of the stored observations, with scan bounds for a date range.

    ``timestamp_ms`` is part of the point key, so bounding it before the latest
    revision is chosen removes whole points and cannot change a winner.
    """
    raw = read_observations(spark, data_dir)
    if start is not None or end is not None:
        raw = raw.where(instant_bounds(start, end))
    return clean_series(raw, cfg)


def generation_facts_from(spark: SparkSession, data_dir: str, cfg: MarketConfig = DEFAULT_CONFIG,
                          start: date | None = None, end: date | None = None) -> DataFrame:
    """Generation facts of the stored observations.

    Callers that go on to filter a shorter range than the analysis pass it as ``start`` and
    ``end``: the scan then skips other dates, but may let a day or two beyond them through.
    """
    clean = clean_for(spark, data_dir, cfg, start or cfg.analysis_start, end or cfg.analysis_end)
    return generation_facts(clean, read_catalog(spark, data_dir), cfg)


def price_facts_from(spark: SparkSession, data_dir: str, cfg: MarketConfig = DEFAULT_CONFIG,
                     start: date | None = None, end: date | None = None) -> DataFrame:
    """Price facts of the stored observations.

    Callers that go on to filter a shorter range than the analysis pass it as ``start`` and
    ``end``: the scan then skips other dates, but may let a day or two beyond them through.
    """
    clean = clean_for(spark, data_dir, cfg, start or cfg.analysis_start, end or cfg.analysis_end)
    return price_facts(clean, read_catalog(spark, data_dir), cfg)


def compared_generation_from(spark: SparkSession, data_dir: str,
                             cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Generation facts for jobs that only use the two comparison windows."""
    return generation_facts_from(spark, data_dir, cfg, cfg.before_start, cfg.after_end)


def generation_mix_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation_mix(compared_generation_from(spark, data_dir))


def price_comparison_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_comparison(price_facts_from(spark, data_dir))


REPORT_START, REPORT_END = date(2023, 1, 1), date(2023, 12, 31)


def source_report_job(spark: SparkSession, data_dir: str, start: date = REPORT_START,
                      end: date = REPORT_END) -> DataFrame:
    return source_report(generation_facts_from(spark, data_dir, start=start, end=end), start, end)


GENERATION_FACTS_SQL = f"WITH {CLEAN_SERIES_CTE}, {GENERATION_FACTS_CTE} SELECT * FROM generation_facts"
PRICE_FACTS_SQL = f"WITH {CLEAN_SERIES_CTE}, {PRICE_FACTS_CTE} SELECT * FROM price_facts"

# Mix and comparison over the fact CTEs; the full statements prepend the facts.
GENERATION_MIX_FROM_FACTS = f"""
WITH stats AS (
  SELECT filter_id, energy_source, energy_source_de, category, comparison_window,
         avg(mwh / 1000.0::DOUBLE) AS avg_gwh, sum(mwh / 1000.0::DOUBLE) AS total_gwh,
         CAST(count(DISTINCT date) AS BIGINT) AS days_in_period
  FROM generation_facts WHERE comparison_window IN ('year_before', 'year_after')
  GROUP BY ALL),
shares AS (
  SELECT *, sum(CASE WHEN category LIKE 'generation%' THEN avg_gwh END)
              OVER (PARTITION BY comparison_window) AS denom FROM stats)
SELECT filter_id, energy_source, energy_source_de, category, comparison_window,
       CASE comparison_window WHEN 'year_before' THEN 'Apr 2022 – Apr 2023 (Before phase-out)'
                              WHEN 'year_after' THEN 'Apr 2023 – Apr 2024 (After phase-out)' END AS period_label,
       {rnd('avg_gwh', 2)} AS avg_gwh_per_day,
       {rnd('total_gwh', 0)} AS total_gwh_period,
       days_in_period,
       {rnd('100.0 * avg_gwh / nullif(denom, 0)', 2)} AS pct_of_generation_mix
FROM shares
ORDER BY comparison_window, category, energy_source
"""

PRICE_COMPARISON_FROM_FACTS = f"""
WITH {DAILY_MARKETS_CTE},
rolled AS (
  SELECT *, avg(de_avg) OVER w AS de_roll, avg(fr_avg) OVER w AS fr_roll
  FROM daily_markets WINDOW w AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT date, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       CASE WHEN date < DATE '2023-04-15' THEN 'before' ELSE 'after' END AS phaseout_period,
       {rnd('de_avg', 2)} AS de_avg_price_eur_mwh,
       {rnd('fr_avg', 2)} AS fr_avg_price_eur_mwh,
       {rnd('de_avg - fr_avg', 2)} AS de_fr_price_spread,
       de_neg AS de_negative_days, fr_neg AS fr_negative_days,
       {rnd('de_roll', 2)} AS de_price_30d_avg,
       {rnd('fr_roll', 2)} AS fr_price_30d_avg
FROM rolled ORDER BY date
"""

GENERATION_MIX_SQL = (f"WITH {CLEAN_SERIES_CTE}, {GENERATION_FACTS_CTE} "
                      f"SELECT * FROM ({GENERATION_MIX_FROM_FACTS}) ORDER BY comparison_window, category, energy_source")
PRICE_COMPARISON_SQL = (f"WITH {CLEAN_SERIES_CTE}, {PRICE_FACTS_CTE} "
                        f"SELECT * FROM ({PRICE_COMPARISON_FROM_FACTS}) ORDER BY date")

SOURCE_REPORT_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {GENERATION_FACTS_CTE}
SELECT filter_id, energy_source, category,
       sum(mwh / 1000.0::DOUBLE) AS total_gwh, avg(mwh / 1000.0::DOUBLE) AS avg_gwh,
       CAST(count(DISTINCT date) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS rows
FROM generation_facts WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY filter_id, energy_source, category
"""


def catalog_enrichment(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every clean point with its series names and category; unlisted codes keep nulls."""
    points = clean.select("filter_id", "region", "timestamp_ms", "date", "mwh")
    names = catalog.select("filter_id", "filter_name_en", "filter_name_de", "category")
    return enrich(points, names, "filter_id").select(
        "filter_id", "region", "timestamp_ms", "date", "mwh", "filter_name_en",
        "filter_name_de", "category")


def catalog_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_enrichment(clean_for(spark, data_dir), read_catalog(spark, data_dir))


CATALOG_ENRICHMENT_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT c.filter_id, c.region, c.timestamp_ms, c.date, c.mwh, d.filter_name_en, d.filter_name_de, d.category
FROM clean_series c LEFT JOIN series_catalog d ON c.filter_id = d.filter_id
"""
