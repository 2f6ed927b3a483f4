"""Streams of raw observations: latest values, load counts and daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.functions.time import local_date
from gridlens.operators.dedup import LATEST_ORDER
from gridlens.plans.sql_parts import CLEAN_SERIES_CTE
from gridlens.schemas import RAW_SCHEMA
from gridlens.session import run_dir
from gridlens.sources.keyed import POINT, LatestValues, event_year, rewrite_partitions
from gridlens.sources.sinks import path_exists, read_back

#: Parquet data that one micro-batch takes unless told otherwise.  Every micro-batch opens and
#: saves the whole state's partitions, so many small ones cost far more than a few large ones.
BATCH_BYTES = 1 << 30
DAILY_PRICE_COLUMNS = ["filter_id", "region", "date", "avg_price", "n"]


def raw_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
               files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows arriving as Parquet files in ``folder`` (matching ``pattern``).

    A micro-batch takes ``files_per_trigger`` files, or else files of ``BATCH_BYTES`` in all.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def _run(query, available_now: bool):
    if available_now:
        query.awaitTermination()
    return query


def latest_changes(rows: DataFrame) -> DataFrame:
    """The points of a stream whose latest non-null value a trigger has changed.

    Spark's state store holds the latest row of each point.  It also holds when that row
    came, so a trigger passes on only those points whose latest row is one of its own.  A row
    from an older fetch, a null or a copy changes nothing, however late it comes.
    """
    now = F.unix_micros(F.current_timestamp())
    # Of equal rows the first to come is the greatest, so a later copy is no change.
    latest = (rows.where(F.col("value").isNotNull()).withColumn("came", -now)
              .groupBy(*POINT).agg(F.max(F.struct(*LATEST_ORDER, "came")).alias("latest")))
    return latest.where(F.col("latest.came") == -now).select(*POINT, *(f"latest.{c}" for c in LATEST_ORDER))


def stream_latest_values(rows: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True):
    """Keep ``table_path`` equal to the latest non-null value of every point seen.

    Each trigger adds only the points that it changed (see ``latest_changes``).  Nothing is
    dropped for lateness, so the state has one row per point.  Set the session's state store
    to RocksDB when the points don't fit the executors' memory.
    """
    table = LatestValues(rows.sparkSession, table_path)
    writer = (latest_changes(rows).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda changed, _id: table.append(changed)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def stream_load_counts(rows: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True):
    """Running row and null counts per (ingestion_date, filter_id).

    A stateful aggregation in the state store; each trigger overwrites the counts
    table with the full current result (one row per load date and series).
    """
    counts = (rows.groupBy("ingestion_date", "filter_id")
              .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                   F.count_if(F.col("value").isNull()).cast("long").alias("null_values")))

    def publish(batch: DataFrame, _id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def stream_daily_prices(rows: DataFrame, root: str, checkpoint: str,
                        cfg: MarketConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Daily mean prices per market, region and local date, corrected by revisions.

    Each micro-batch merges its price rows into a latest-value table, then
    recomputes the (series, year) partitions of the daily table that it touched.
    """
    spark = rows.sparkSession
    latest = LatestValues(spark, f"{root}/latest_prices")
    daily_path = f"{root}/daily_prices"
    prices = rows.where(F.col("filter_id").isin(list(cfg.price_codes)))

    def apply(batch: DataFrame, _id: int) -> None:
        touched = (batch.where(F.col("value").isNotNull())
                   .select("filter_id", event_year().alias("event_year")).distinct())
        if not touched.take(1):
            return
        latest.merge(batch)
        # A point's local year is within one of its UTC year; rebuilding a local
        # year needs the UTC years on both sides of it.
        def around(k: int) -> DataFrame:
            y = F.col("event_year")
            return touched.select("filter_id", F.explode(F.sequence(y - k, y + k)).alias("event_year")).distinct()

        stored = latest.read(touched=around(2))
        years = around(1).withColumnRenamed("event_year", "year")
        daily = (stored.withColumn("date", local_date("timestamp_ms", cfg.timezone))
                 .withColumn("year", F.year("date"))
                 .join(years, ["filter_id", "year"], "left_semi")
                 .groupBy("filter_id", "region", "date", "year")
                 .agg(F.avg("value").alias("avg_price"), F.count(F.lit(1)).cast("long").alias("n")))
        rewrite_partitions(spark, daily, daily_path, ["filter_id", "year"], ["region", "date"])

    writer = prices.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), available_now)


def read_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/daily_prices"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "filter_id bigint, region string, date date, avg_price double, n bigint")
    return read_back(spark, path, DAILY_PRICE_COLUMNS)


# Jobs over a folder of stored tables: the observations file is streamed as it lies.

def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_stream(spark, data_dir, "observations.parquet")


def streaming_latest_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-latest-values")
    stream_latest_values(_source(spark, data_dir), f"{root}/latest", f"{root}/_checkpoint")
    return LatestValues(spark, f"{root}/latest").read().select(
        "filter_id", "region", "timestamp_ms", "value", "resolution", "fetched_at", "ingestion_date")


def streaming_load_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-load-counts")
    stream_load_counts(_source(spark, data_dir), f"{root}/counts", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/counts").select("ingestion_date", "filter_id", "rows", "null_values")


def streaming_daily_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream-daily-prices")
    stream_daily_prices(_source(spark, data_dir), root, f"{root}/_checkpoint")
    return read_daily_prices(spark, root)


def _clean_columns(cols: str) -> str:
    return f"WITH {CLEAN_SERIES_CTE} SELECT {cols} FROM clean_series"


STREAMING_LATEST_VALUES_SQL = _clean_columns(
    "filter_id, region, timestamp_ms, mwh AS value, resolution, fetched_at, ingestion_date")

STREAMING_LOAD_COUNTS_SQL = """
SELECT ingestion_date, filter_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values
FROM observations GROUP BY ALL
"""

STREAMING_DAILY_PRICES_SQL = _clean_columns(
    "filter_id, region, date, avg(mwh) AS avg_price, CAST(count(*) AS BIGINT) AS n") + \
    " WHERE filter_id IN (7710, 318) GROUP BY filter_id, region, date"
