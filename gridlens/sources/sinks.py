"""Table sinks: raw appends and full or partial mart rebuilds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.schemas import RAW_COLUMNS

#: Types of the columns that tables are partitioned by.
PARTITION_TYPES = {"year": "bigint", "filter_id": "bigint"}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), dynamic: bool = False) -> None:
    """Overwrite a Parquet table, optionally partitioned and clustered.

    Rows are hash-partitioned on the partition and cluster columns, so each
    (partition, cluster) group is written by one task as one sorted file, and
    sorted within the task for row-group pruning.  The marts written here hold one
    row per point at most, so a group's size follows the calendar, not the raw
    revision volume.  ``dynamic`` replaces only the partitions present in ``df``
    and keeps the others.
    """
    partition_by, cluster_by = list(partition_by), list(cluster_by)
    order = partition_by + cluster_by
    if order:
        df = df.repartition(*order).sortWithinPartitions(*order)
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_raw(df: DataFrame, path: str) -> dict:
    """Append raw rows, partitioned by ingestion date and clustered by series.

    No deduplication: the raw table is a revision log and readers pick the latest
    revision of each point.  Returns the appended row and null counts, observed
    while writing rather than by a second pass.  Rows are range-partitioned on
    (ingestion date, series, region) first: a load spanning many dates writes few
    files per date, and a load concentrated on one date or series is still split
    into balanced tasks.
    """
    audit = Observation("raw_append")
    # Observed after the range exchange, so the exchange's sampling pass is not counted.
    balanced = df.select(*RAW_COLUMNS).repartitionByRange(
        "ingestion_date", "filter_id", "region", "timestamp_ms")
    (balanced.observe(audit, F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("value").isNull()).alias("null_values"))
       .sortWithinPartitions("ingestion_date", "filter_id", "region")
       .write.mode("append").partitionBy("ingestion_date").parquet(path))
    return audit.get


def read_back(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read a written table with its columns in the given order.

    Spark guesses the types of partition columns; they come back as they were written.  A
    partitioned table without rows has no files to tell its columns, so pass its ``schema``.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).select(
        *(F.col(c).cast(PARTITION_TYPES[c]).alias(c) if c in PARTITION_TYPES else c for c in columns))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
