"""Continuous ingestion of landed NDJSON files into a raw location of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridlens.schemas import RAW_COLUMNS, RAW_SCHEMA
from gridlens.sources.landing import (
    bad_lines, counted, good_records, parse_lines, placed_lines, to_load, with_line_numbers,
)
from gridlens.sources.sinks import path_exists
from gridlens.sources.tables import few_listing_tasks

QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "reason"]
#: Text that one micro-batch takes unless told otherwise.  Landed files are small, and every
#: micro-batch costs a few seconds whatever it holds, so a count of files is a poor measure.
BATCH_BYTES = 1 << 30


def landing_file_stream(spark: SparkSession, landing_root: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The lines of landed files; all lines of a file arrive together, exactly once.

    A micro-batch takes ``files_per_trigger`` files, or else files of ``BATCH_BYTES`` in all.
    """
    reader = (spark.readStream.format("text")
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.jsonl"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return placed_lines(reader.load(landing_root), landing_root)


def ingest_landing(spark: SparkSession, landing_root: str, raw_path: str, quarantine_path: str,
                   checkpoint: str, files_per_trigger: int | None = None,
                   available_now: bool = True, every: str | None = None):
    """Load newly landed files: good lines to ``raw_path``, bad ones to quarantine.

    The file source's checkpoint records which files were taken, so a restart
    neither rereads nor skips a file.  Each micro-batch writes into its own
    ``batch_id`` partition with overwrite, so a batch replayed after a failure
    replaces its partial output instead of adding to it.  No watermark: files are
    loaded whatever their event times.

    By default the call returns when all files there are loaded.  Without ``available_now``
    it returns the running query, which looks for files all the time or once per interval of
    ``every`` (such as ``10 minutes``).
    """
    lines = landing_file_stream(spark, landing_root.rstrip("/"), files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = to_load(parse_lines(counted(batch))).cache()
        try:
            # Ranges of dates give each date one file or a few, however many tasks read the lines.
            (good_records(parsed).repartitionByRange("ingestion_date", "filter_id", "region", "timestamp_ms")
             .sortWithinPartitions("ingestion_date", "filter_id", "region")
             .write.mode("overwrite").partitionBy("ingestion_date").parquet(f"{raw_path}/batch_id={batch_id}"))
            bad = with_line_numbers(parsed.where(F.col("reason").isNotNull()), parsed)
            bad_lines(bad).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    with few_listing_tasks(spark):
        query = writer.start()
        if available_now:
            query.awaitTermination()
    return query


def read_stream_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """Raw rows appended by the landing stream, with the raw schema."""
    if not path_exists(spark, raw_path):
        return spark.createDataFrame([], RAW_SCHEMA)
    schema = StructType(RAW_SCHEMA.fields + [StructField("batch_id", LongType())])
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(raw_path).select(*RAW_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file_path string, line_no bigint, line string, reason string")
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def compare_loads(restarted: DataFrame, one_shot: DataFrame) -> DataFrame:
    """How often each distinct raw record was stored by either of two loads.

    Both are raw tables.  If a stream that stopped and went on loaded every file once, its
    counts equal those of a load of all files in one go.
    """
    def marked(rows: DataFrame, first: bool) -> DataFrame:
        return rows.select(*RAW_COLUMNS, F.lit(first).alias("_first"))

    return (marked(restarted, True).unionByName(marked(one_shot, False)).groupBy(*RAW_COLUMNS)
            .agg(F.count_if("_first").alias("restarted_rows"), F.count_if(~F.col("_first")).alias("one_shot_rows")))


def union_raw(batch_loads: DataFrame, stream_loads: DataFrame) -> DataFrame:
    """The raw table as batch loads plus stream-ingested rows; repeats are kept."""
    return batch_loads.select(*RAW_COLUMNS).unionByName(stream_loads.select(*RAW_COLUMNS))
