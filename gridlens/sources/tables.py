"""Reading the stored tables of a data folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridlens.schemas import CATALOG_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark look up many small files or folders in a few tasks per core instead of one task each."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan a raw observation table (a file or a partitioned folder) as the raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, "observations"))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series catalog with its declared schema."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(table_path(data_dir, "series_catalog"))


#: Quotes, commas, line breaks and outer spaces survive, and null and empty texts stay apart.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def read_dimension_csv(spark: SparkSession, path: str) -> DataFrame:
    """The series catalog kept as a hand-edited CSV seed file with a header row.

    A field with nothing in it is null, and ``""`` is an empty text.
    """
    # Spark takes texts equal to nullValue for null, so it must be one that no field holds.
    return (spark.read.schema(CATALOG_SCHEMA)
            .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue="\0", emptyValue="").csv(path))


def write_dimension_csv(catalog: DataFrame, path: str) -> None:
    """Write the series catalog as a CSV seed file, in a folder of its own."""
    catalog.select(*CATALOG_SCHEMA.fieldNames()).coalesce(1).write.options(**CSV_OPTIONS).csv(path)
