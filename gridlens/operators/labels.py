"""Before/after labels and date-range filters around a cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import MarketConfig

BEFORE, AFTER = "before", "after"
YEAR_BEFORE, YEAR_AFTER, OUTSIDE = "year_before", "year_after", "outside_comparison_window"
COMPARISON_WINDOWS = (YEAR_BEFORE, YEAR_AFTER)


def period_label(d: Column, cfg: MarketConfig) -> Column:
    """``before`` for dates before the cutoff, otherwise ``after``."""
    return F.when(d < F.lit(cfg.cutoff), F.lit(BEFORE)).otherwise(F.lit(AFTER))


def window_label(d: Column, cfg: MarketConfig) -> Column:
    """Symmetric comparison window of ``cfg.window_days`` days around the cutoff."""
    return (F.when(d.between(F.lit(cfg.before_start), F.lit(cfg.before_end)), F.lit(YEAR_BEFORE))
            .when(d.between(F.lit(cfg.after_start), F.lit(cfg.after_end)), F.lit(YEAR_AFTER))
            .otherwise(F.lit(OUTSIDE)))


def in_range(d: Column, start: date | None, end: date | None) -> Column:
    """``start <= d <= end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return cond


def in_analysis_range(d: Column, cfg: MarketConfig) -> Column:
    return in_range(d, cfg.analysis_start, cfg.analysis_end)


def in_comparison_windows(d: Column, cfg: MarketConfig) -> Column:
    return d.between(F.lit(cfg.before_start), F.lit(cfg.after_end))


def label_periods(df: DataFrame, cfg: MarketConfig, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return (df.withColumn("phaseout_period", period_label(d, cfg))
              .withColumn("comparison_window", window_label(d, cfg)))


def map_values(c: Column, mapping: dict) -> Column:
    """Chained ``when`` over a literal mapping; unmapped values give null."""
    out = None
    for k, v in mapping.items():
        out = F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v))
    return out if out is not None else F.lit(None)
