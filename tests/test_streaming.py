"""Streams and keyed merges: batching, late rows, restarts and replays."""

import os
import time
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from gridlens.schemas import RAW_SCHEMA
from gridlens.streaming import landing, observations
from gridlens.streaming.landing import ingest_landing, read_quarantine, read_stream_raw
from gridlens.streaming.observations import (
    raw_stream, read_daily_prices, stream_daily_prices, stream_load_counts,
)


def ts(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def row(code, region, ms, value, fetch_day, hour=0):
    return (code, region, "hour", ms, value, date(2024, 1, fetch_day), ts(fetch_day, hour))


BASE = 1704067200000  # 2024-01-01T00:00Z
BATCHES = [
    [row(7710, "DE", BASE, 10.0, 2), row(7710, "DE", BASE + 3_600_000, -5.0, 2),
     row(318, "DE", BASE, 20.0, 2), row(2101, "DE", BASE, None, 2)],
    [row(7710, "DE", BASE, 12.0, 5), row(7710, "DE", BASE + 3_600_000, None, 5),
     row(2101, "DE", BASE, 3.0, 5)],
    # A late, older fetch and an exact repeat arrive last.
    [row(7710, "DE", BASE, 99.0, 3), row(318, "DE", BASE, 20.0, 2), row(318, "DE", BASE, 20.0, 2)],
]


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"batch{i:03d}"))


def all_rows(spark, batches):
    return spark.createDataFrame([r for b in batches for r in b], RAW_SCHEMA)


def collect_sorted(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def test_load_counts_count_each_row_once(spark, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    os.makedirs(src)
    write_batches(spark, src, BATCHES[:1])
    stream_load_counts(raw_stream(spark, src, files_per_trigger=1), table, ckpt)
    write_batches(spark, os.path.join(src, "later"), BATCHES[1:])
    stream_load_counts(raw_stream(spark, src, files_per_trigger=1), table, ckpt)
    expect = (all_rows(spark, BATCHES).groupBy("ingestion_date", "filter_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_values")))
    cols = ["ingestion_date", "filter_id", "rows", "null_values"]
    assert collect_sorted(spark.read.parquet(table), cols) == collect_sorted(expect, cols)


def test_daily_prices_follow_revisions(spark, tmp_path):
    src, root, ckpt = str(tmp_path / "src"), str(tmp_path / "prices"), str(tmp_path / "ckpt")
    os.makedirs(src)
    write_batches(spark, src, BATCHES)
    stream_daily_prices(raw_stream(spark, src, files_per_trigger=1), root, ckpt)
    got = {(r.filter_id, r.date): (r.avg_price, r.n) for r in read_daily_prices(spark, root).collect()}
    assert got == {(7710, date(2024, 1, 1)): (3.5, 2), (318, date(2024, 1, 1)): (20.0, 1)}


# Landing files below are made up for the test, with deliberately broken lines.
GOOD = ('{"filter_id": 7710, "region": "DE", "resolution": "hour", "timestamp_ms": 1704067200000, '
        '"value": "12.5", "ingestion_date": "2024-01-02", "fetched_at": "2024-01-02T11:00:00.000123+00:00"}')
NULL_VALUE = GOOD.replace('"12.5"', "null")
NO_REGION = GOOD.replace('"region": "DE", ', "")
EXTRA = GOOD.replace('"value"', '"note": 1, "value"')
BAD_TYPE = GOOD.replace('"12.5"', '"twelve"')
TRUNCATED = GOOD[:40]


def write_file(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_landed_files_of_one_date_share_a_batch_and_a_stored_file(spark, tmp_path):
    for i in range(12):
        write_file(str(tmp_path / "land"), f"raw/{i}.jsonl", [GOOD.replace("1704067200000", str(1704067200000 + i))])
    spark.conf.set("spark.sql.files.openCostInBytes", str(64 << 20))
    try:
        ingest_landing(spark, *(str(tmp_path / d) for d in ("land", "raw", "quarantine", "checkpoint")))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert read_stream_raw(spark, str(tmp_path / "raw")).count() == 12
    assert len(list((tmp_path / "raw").glob("batch_id=*/ingestion_date=*/*.parquet"))) == 1


def test_observation_batches_are_cut_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(observations, "BATCH_BYTES", 1)
    source = str(tmp_path / "arriving")
    write_batches(spark, source, BATCHES)
    query = stream_load_counts(raw_stream(spark, source), str(tmp_path / "counts"), str(tmp_path / "checkpoint"))
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 3
    assert sum(r["rows"] for r in spark.read.parquet(str(tmp_path / "counts")).collect()) == sum(map(len, BATCHES))


def test_landed_files_are_looked_up_in_few_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / "landing" / str(i)).mkdir(parents=True)
        # Made up: a line that can't be loaded.
        (tmp_path / "landing" / str(i) / "a.jsonl").write_text("no json\n")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    most = 4 * spark.sparkContext.defaultParallelism
    with landing.few_listing_tasks(spark):
        assert int(spark.conf.get(setting)) <= most
    assert spark.conf.get(setting) == before
    landing.ingest_landing(spark, *(str(tmp_path / name) for name in ("landing", "raw", "quarantine", "checkpoint")))
    assert spark.conf.get(setting) == before
    assert landing.read_quarantine(spark, str(tmp_path / "quarantine")).count() == 60


def test_stored_loads_are_looked_up_in_few_tasks(spark, tmp_path):
    (spark.range(40).selectExpr("id AS filter_id", "date_add(DATE'2024-01-01', int(id)) AS ingestion_date").coalesce(1)
     .write.partitionBy("ingestion_date").parquet(str(tmp_path / "raw" / "batch_id=0")))
    context = spark.sparkContext
    context.setJobGroup("lookup", "look up stored loads")
    try:
        rows = read_stream_raw(spark, str(tmp_path / "raw"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker, tasks, until = context.statusTracker(), [], time.monotonic() + 20
    while not tasks and time.monotonic() < until:
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("lookup")]
        stages = [tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
        tasks = [stage.numTasks for stage in stages if stage]
    assert tasks and max(tasks) <= 4 * context.defaultParallelism
    assert rows.count() == 40
