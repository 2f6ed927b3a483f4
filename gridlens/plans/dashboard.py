"""The dashboard's two tiles, served from the stored marts.

``generation_mix`` bars compare each source's mean daily output before and after the
cutoff; the ``price_line`` tile plots both markets' daily mean prices with the
cutoff date marked.  Both come out in one long table a chart layer can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.plans.marts import MIX_COLUMNS, PRICE_COMPARISON_COLUMNS
from gridlens.plans.refresh import full_refresh
from gridlens.session import run_dir
from gridlens.sources.sinks import read_back
from gridlens.sources.tables import read_catalog, read_observations

TILE_COLUMNS = ["tile", "label", "date", "series", "value", "pct", "is_cutoff"]


def dashboard_tiles(mix: DataFrame, comparison: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long-format rows for both tiles: bars by source and period, lines by market."""
    bars = mix.select(F.lit("generation_mix").alias("tile"), F.col("energy_source").alias("label"),
                      F.lit(None).cast("date").alias("date"), F.col("period_label").alias("series"),
                      F.col("avg_gwh_per_day").alias("value"), F.col("pct_of_generation_mix").alias("pct"),
                      F.lit(False).alias("is_cutoff"))
    prices = comparison.select(
        "date", F.explode(F.array(
            F.struct(F.lit(cfg.home_country).alias("series"), F.col("de_avg_price_eur_mwh").alias("value")),
            F.struct(F.lit(cfg.neighbour_country).alias("series"), F.col("fr_avg_price_eur_mwh").alias("value")),
        )).alias("p"))
    line = prices.select(F.lit("price_line").alias("tile"), F.lit(None).cast("string").alias("label"),
                         "date", F.col("p.series").alias("series"), F.col("p.value").alias("value"),
                         F.lit(None).cast("double").alias("pct"),
                         (F.col("date") == F.lit(cfg.cutoff)).alias("is_cutoff"))
    return bars.unionByName(line).select(*TILE_COLUMNS)


def dashboard_tiles_from(spark: SparkSession, marts_root: str) -> DataFrame:
    mix = read_back(spark, f"{marts_root}/generation_mix", MIX_COLUMNS)
    comparison = read_back(spark, f"{marts_root}/price_comparison", PRICE_COMPARISON_COLUMNS)
    return dashboard_tiles(mix, comparison)


def dashboard_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the stored tables, then serve the tiles from them."""
    root = run_dir(spark, "dashboard")
    full_refresh(spark, read_observations(spark, data_dir), read_catalog(spark, data_dir), root)
    return dashboard_tiles_from(spark, root)
