"""How published figures have changed since: what later data added and what revisions moved."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.numeric import zero_safe_divide
from gridlens.functions.time import local_date
from gridlens.operators.dedup import latest_in_all_and_part
from gridlens.operators.joins import enrich
from gridlens.operators.labels import COMPARISON_WINDOWS, window_label
from gridlens.plans.marts import instant_bounds
from gridlens.plans.sql_parts import GENERATION_FACTS_CTE, clean_series_cte
from gridlens.plans.staging import POINT_KEY
from gridlens.sources.tables import read_catalog, read_observations

PUBLISHED = datetime(2024, 5, 1, tzinfo=timezone.utc)


def mix_restatement(raw: DataFrame, catalog: DataFrame, published: datetime = PUBLISHED,
                    cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The generation mix as known at ``published`` and as known now, per source and window.

    ``added_gwh`` comes from points that had no value then, ``revised_gwh`` from points whose
    value changed, so gwh_then + added_gwh + revised_gwh = gwh_now.  The shares are those of the
    generation mix, unrounded; ``pct_then`` is null for a source without values then.
    """
    valued = raw.where(F.col("value").isNotNull() & (F.col("region") == cfg.home_region)
                       & F.col("filter_id").isin(list(cfg.generation_codes))
                       & instant_bounds(cfg.before_start, cfg.after_end))
    now, then = F.col("in_all.value"), F.col("in_part.value")
    points = (latest_in_all_and_part(valued, POINT_KEY, F.col("fetched_at") <= F.lit(published))
              .select("filter_id", window_label(local_date("timestamp_ms", cfg.timezone), cfg).alias("comparison_window"),
                      (now / 1000).alias("now"), (then / 1000).alias("then"), (now != then).alias("revised"))
              .where(F.col("comparison_window").isin(list(COMPARISON_WINDOWS))))

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    new = F.col("then").isNull()
    sums = points.groupBy("filter_id", "comparison_window").agg(
        total(F.col("then")).alias("gwh_then"), total(F.when(new, F.col("now"))).alias("added_gwh"),
        total(F.col("now") - F.col("then")).alias("revised_gwh"), total(F.col("now")).alias("gwh_now"),
        F.count_if(new).alias("added_points"), F.count_if("revised").alias("revised_points"),
        F.avg("then").alias("mean_then"), F.avg("now").alias("mean_now"))

    def share(mean: str) -> F.Column:
        # At most one row per series and window reaches this window.
        generated = F.sum(F.when(F.col("category").startswith("generation"), F.col(mean)))
        return F.lit(100.0) * zero_safe_divide(F.col(mean), generated.over(Window.partitionBy("comparison_window")))

    return enrich(sums, catalog.select("filter_id", "category"), "filter_id").select(
        "filter_id", "comparison_window", "gwh_then", "added_gwh", "revised_gwh", "gwh_now", "added_points",
        "revised_points", share("mean_then").alias("pct_then"), share("mean_now").alias("pct_now"))


def mix_restatement_job(spark: SparkSession, data_dir: str, published: datetime = PUBLISHED) -> DataFrame:
    return mix_restatement(read_observations(spark, data_dir), read_catalog(spark, data_dir), published)


def _facts(name: str, fetched_by: str | None) -> str:
    return f"""{name} AS (
  WITH {clean_series_cte(fetched_by)}, {GENERATION_FACTS_CTE.replace("c.region, c.date", "c.region, c.timestamp_ms, c.date")}
  SELECT *, avg(mwh) OVER (PARTITION BY filter_id, comparison_window) AS mean,
         count(*) OVER (PARTITION BY filter_id, comparison_window) AS n
  FROM generation_facts WHERE comparison_window <> 'outside_comparison_window'),
{name}_mix AS (
  SELECT comparison_window, sum(mean / n) AS total FROM {name} WHERE category LIKE 'generation%' GROUP BY ALL)"""


MIX_RESTATEMENT_SQL = f"""
WITH {_facts("published", "2024-05-01 00:00:00+00")},
{_facts("latest", None)}
SELECT l.filter_id, l.comparison_window, coalesce(sum(p.mwh), 0) / 1000 AS gwh_then,
       coalesce(sum(l.mwh) FILTER (p.filter_id IS NULL), 0) / 1000 AS added_gwh,
       coalesce(sum(l.mwh - p.mwh), 0) / 1000 AS revised_gwh, sum(l.mwh) / 1000 AS gwh_now,
       count(*) FILTER (p.filter_id IS NULL) AS added_points, count(*) FILTER (p.mwh <> l.mwh) AS revised_points,
       100 * any_value(p.mean) / nullif(any_value(pm.total), 0) AS pct_then,
       100 * any_value(l.mean) / nullif(any_value(lm.total), 0) AS pct_now
FROM latest l
LEFT JOIN published p ON p.filter_id = l.filter_id AND p.timestamp_ms = l.timestamp_ms
LEFT JOIN published_mix pm ON pm.comparison_window = l.comparison_window
LEFT JOIN latest_mix lm ON lm.comparison_window = l.comparison_window
GROUP BY l.filter_id, l.comparison_window"""
