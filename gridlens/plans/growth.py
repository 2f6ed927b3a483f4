"""How many distinct points each series holds after every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.session import run_dir
from gridlens.sources.tables import read_observations

#: Sketches of 2^14 cells are within 2.1 percent of the exact count in 99 of 100 cases.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "filter_id bigint, rows bigint, points binary, ingestion_date date"


def add_loads(raw: DataFrame, path: str) -> None:
    """Store one summary per load and series: the rows with a value and a sketch of their points.

    ``raw`` holds whole loads, that is all rows of their ingestion dates.  Their summaries
    replace earlier ones of the same dates; all others stay as they are, unread.
    """
    point = F.xxhash64("region", "resolution", "timestamp_ms")
    (raw.where(F.col("value").isNotNull()).groupBy("filter_id", "ingestion_date")
     .agg(F.count("*").alias("rows"), F.hll_sketch_agg(point, SKETCH_SIZE).alias("points"))
     .repartition("ingestion_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingestion_date").parquet(path))


def point_growth(summaries: DataFrame) -> DataFrame:
    """Rows and approximate distinct points of each series up to and including every load.

    Sketches are merged, so a point that several loads fetched counts once.  The window reads
    one short summary per load of a series.
    """
    so_far = Window.partitionBy("filter_id").orderBy("ingestion_date")
    return summaries.select(
        "filter_id", "ingestion_date", F.sum("rows").over(so_far).alias("rows_so_far"),
        F.hll_sketch_estimate(F.hll_union_agg("points").over(so_far)).alias("approx_points"))


def point_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "load-summaries")
    add_loads(read_observations(spark, data_dir), path)
    return point_growth(spark.read.schema(SUMMARY_SCHEMA).parquet(path))


#: States the exact number of points instead of an approximate one.
POINT_GROWTH_SQL = """
WITH firsts AS (
  SELECT filter_id, region, resolution, timestamp_ms, min(ingestion_date) AS ingestion_date
  FROM observations WHERE value IS NOT NULL GROUP BY ALL),
new AS (SELECT filter_id, ingestion_date, count(*) AS points FROM firsts GROUP BY ALL),
loads AS (SELECT filter_id, ingestion_date, count(*) AS rows FROM observations WHERE value IS NOT NULL GROUP BY ALL)
SELECT filter_id, ingestion_date, CAST(sum(rows) OVER so_far AS BIGINT) AS rows_so_far,
       CAST(sum(coalesce(points, 0)) OVER so_far AS BIGINT) AS approx_points
FROM loads LEFT JOIN new USING (filter_id, ingestion_date)
WINDOW so_far AS (PARTITION BY filter_id ORDER BY ingestion_date)"""
