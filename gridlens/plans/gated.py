"""A build in which a table that fails its checks stops whatever reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.plans.marts import (
    GENERATION_FACT_COLUMNS, MIX_COLUMNS, PRICE_COMPARISON_COLUMNS, PRICE_FACT_COLUMNS,
    generation_facts, generation_mix, price_comparison, price_facts,
)
from gridlens.plans.refresh import run_checks, write_generation_facts, write_price_facts
from gridlens.plans.staging import clean_series, publish_view
from gridlens.sources.sinks import read_back, write_table
from gridlens.sources.tables import read_dimension_csv

PASSED, FAILED, SKIPPED = "passed", "failed", "skipped"
#: Each table, in building order, with the tables it reads.
INPUTS = {
    "series_catalog": [],
    "clean_series": [],
    "generation_facts": ["clean_series", "series_catalog"],
    "price_facts": ["clean_series", "series_catalog"],
    "generation_mix": ["generation_facts"],
    "price_comparison": ["price_facts"],
}


def gated_build(spark: SparkSession, raw: DataFrame, seed: str, target: str,
                cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the marts below ``target`` from raw rows and a CSV file of the series catalog.

    Each table passes its declared checks before any table that reads it is built.  A table
    whose input failed or was skipped is skipped as well and keeps its old content.  Returns
    one row per table: table_name, status, rows and failures (null if skipped).
    """
    def stored(name: str, table: DataFrame, columns: list[str], write=write_table) -> DataFrame:
        write(table, f"{target.rstrip('/')}/{name}")
        return read_back(spark, f"{target.rstrip('/')}/{name}", columns, table.schema)

    def build(name: str) -> DataFrame:
        match name:
            case "series_catalog":
                return stored(name, read_dimension_csv(spark, seed),
                              ["filter_id", "filter_name_de", "filter_name_en", "category"])
            case "clean_series":
                return publish_view(clean_series(raw, cfg), name)
            case "generation_facts":
                facts = generation_facts(tables["clean_series"], tables["series_catalog"], cfg)
                return stored(name, facts, GENERATION_FACT_COLUMNS, write_generation_facts)
            case "price_facts":
                facts = price_facts(tables["clean_series"], tables["series_catalog"], cfg)
                return stored(name, facts, PRICE_FACT_COLUMNS, write_price_facts)
            case "generation_mix":
                return stored(name, generation_mix(tables["generation_facts"], cfg), MIX_COLUMNS)
            case "price_comparison":
                return stored(name, price_comparison(tables["price_facts"], cfg), PRICE_COMPARISON_COLUMNS)

    tables, report = {}, {}
    for name, inputs in INPUTS.items():
        if any(report[i][0] != PASSED for i in inputs):
            report[name] = SKIPPED, None, None
            continue
        tables[name] = build(name)
        failures = run_checks({name: tables[name]}).agg(F.sum("failures")).first()[0]
        report[name] = FAILED if failures else PASSED, tables[name].count(), failures
    return spark.createDataFrame([(name, *row) for name, row in report.items()],
                                 "table_name string, status string, rows bigint, failures bigint")
