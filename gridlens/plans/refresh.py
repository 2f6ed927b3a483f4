"""Transformation build: stage, rebuild the four marts and run the declared checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.operators.quality import check_not_null, check_unique, union_checks
from gridlens.plans.marts import (
    GENERATION_FACT_COLUMNS, MIX_COLUMNS, PRICE_COMPARISON_COLUMNS, PRICE_FACT_COLUMNS,
    generation_facts, generation_facts_from, generation_mix, generation_mix_from, in_mix_order,
    price_comparison, price_comparison_from, price_facts, price_facts_from,
)
from gridlens.plans.marts import GENERATION_MIX_FROM_FACTS, PRICE_COMPARISON_FROM_FACTS
from gridlens.plans.sql_parts import CLEAN_SERIES_CTE, GENERATION_FACTS_CTE, PRICE_FACTS_CTE
from gridlens.plans.staging import clean_series, publish_view
from gridlens.schemas import CHECK_RESULT_SCHEMA
from gridlens.session import run_dir, shared_dir
from gridlens.sources.sinks import read_back, write_table
from gridlens.sources.tables import read_catalog, read_observations

# Declared checks: not-null columns per table, then unique keys per table.
NOT_NULL_CHECKS = {
    "clean_series": ["filter_id", "region", "date", "mwh"],
    "generation_facts": ["filter_id", "energy_source", "date", "mwh", "phaseout_period",
                         "comparison_window"],
    "price_facts": ["date", "country", "eur_per_mwh"],
    "generation_mix": ["energy_source", "comparison_window", "avg_gwh_per_day"],
    "price_comparison": ["date", "de_avg_price_eur_mwh", "fr_avg_price_eur_mwh"],
    "series_catalog": ["filter_id", "filter_name_en", "category"],
}
UNIQUE_CHECKS = {
    "price_comparison": ["date"],
    "series_catalog": ["filter_id"],
}

FACT_PARTITIONING = ["year"]
FACT_CLUSTERING = ["filter_id"]


def write_generation_facts(facts: DataFrame, path: str) -> None:
    """Full rebuild, partitioned by year of the local date and sorted by series."""
    write_table(facts, path, FACT_PARTITIONING, FACT_CLUSTERING)


def write_price_facts(facts: DataFrame, path: str) -> None:
    write_table(facts, path, FACT_PARTITIONING, FACT_CLUSTERING)


def run_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Results of the checks declared for the given tables."""
    checks = [check_not_null(tables[t], t, cols) for t, cols in NOT_NULL_CHECKS.items() if t in tables]
    checks += [check_unique(tables[t], t, cols) for t, cols in UNIQUE_CHECKS.items() if t in tables]
    return union_checks(checks)


def full_refresh(spark: SparkSession, raw: DataFrame, catalog: DataFrame, target: str,
                 cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild the staging view and the four marts below ``target``, then check them.

    The facts are written and read back before the reports are built on them, so
    each report plans against stored, partitioned tables rather than recomputing the
    deduplication.  Check failures are recorded, never raised.  Returns the stored
    check results.
    """
    def path(name: str) -> str:
        return f"{target.rstrip('/')}/{name}"

    publish_view(clean_series(raw, cfg), "clean_series")
    # The build reads the clean series three times (facts, prices, checks); it is
    # materialised once in the checkpoint folder instead of deduplicating thrice.
    shared_dir(spark)
    clean = clean_series(raw, cfg).checkpoint()
    gen, prices = generation_facts(clean, catalog, cfg), price_facts(clean, catalog, cfg)
    write_generation_facts(gen, path("generation_facts"))
    write_price_facts(prices, path("price_facts"))
    gen = read_back(spark, path("generation_facts"), GENERATION_FACT_COLUMNS, gen.schema)
    prices = read_back(spark, path("price_facts"), PRICE_FACT_COLUMNS, prices.schema)
    write_table(generation_mix(gen, cfg), path("generation_mix"))
    write_table(price_comparison(prices, cfg), path("price_comparison"))
    tables = {
        "clean_series": clean,
        "generation_facts": gen,
        "price_facts": prices,
        "generation_mix": read_back(spark, path("generation_mix"), MIX_COLUMNS),
        "price_comparison": read_back(spark, path("price_comparison"), PRICE_COMPARISON_COLUMNS),
        "series_catalog": catalog,
    }
    write_table(run_checks(tables), path("check_results"))
    return read_back(spark, path("check_results"), CHECK_RESULT_SCHEMA.fieldNames())


# Jobs over a folder of stored tables.

def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_refresh(spark, read_observations(spark, data_dir),
                        read_catalog(spark, data_dir), run_dir(spark, "full-refresh"))


def generation_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the generation facts table and return what was stored."""
    path = run_dir(spark, "generation-facts")
    write_generation_facts(generation_facts_from(spark, data_dir), path)
    return read_back(spark, path, GENERATION_FACT_COLUMNS)


def price_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the price facts table and return what was stored."""
    path = run_dir(spark, "price-facts")
    write_price_facts(price_facts_from(spark, data_dir), path)
    return read_back(spark, path, PRICE_FACT_COLUMNS)


def generation_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of the generation mix and return what was stored."""
    path = run_dir(spark, "generation-mix")
    write_table(generation_mix_from(spark, data_dir), path)
    return in_mix_order(read_back(spark, path, MIX_COLUMNS))


def price_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table that compares both markets and return what was stored."""
    path = run_dir(spark, "price-comparison")
    write_table(price_comparison_from(spark, data_dir), path)
    return read_back(spark, path, PRICE_COMPARISON_COLUMNS).orderBy("date")


def _full_refresh_sql() -> str:
    parts = []
    for table, cols in NOT_NULL_CHECKS.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {table}")
    for table, cols in UNIQUE_CHECKS.items():
        key = ", ".join(cols)
        parts.append(f"SELECT '{table}', '{','.join(cols)}', 'unique', CAST(count(*) AS BIGINT) FROM "
                     f"(SELECT {key} FROM {table} WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} "
                     f"GROUP BY {key} HAVING count(*) > 1)")
    return (f"WITH {CLEAN_SERIES_CTE}, {GENERATION_FACTS_CTE}, {PRICE_FACTS_CTE},\n"
            f"generation_mix AS ({GENERATION_MIX_FROM_FACTS}),\n"
            f"price_comparison AS ({PRICE_COMPARISON_FROM_FACTS})\n"
            + "\nUNION ALL\n".join(parts))


FULL_REFRESH_SQL = _full_refresh_sql()
