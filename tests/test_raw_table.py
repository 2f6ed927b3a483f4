"""The stored raw table is replaced as a whole or not at all."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.plans import raw_maintenance
from gridlens.schemas import RAW_SCHEMA
from gridlens.sources import raw_table
from gridlens.sources.raw_table import RawTable
from tests.compare import assert_same_rows


def load(spark, day, values):
    fetched = datetime(2024, 1, day, 12, 0, 0, 7, tzinfo=timezone.utc)
    return spark.createDataFrame([(2101, region, "day", ms, value, date(2024, 1, day), fetched)
                                  for region, ms, value in values], RAW_SCHEMA)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_compaction_matches_sql(spark, tiny_dir):
    assert_same_rows(raw_maintenance.raw_compaction_job(spark, tiny_dir), tiny_dir, raw_maintenance.RAW_COMPACTION_SQL)


def test_compaction_drops_exact_copies_only_and_merges_files(spark, tmp_path):
    table = RawTable(spark, str(tmp_path / "raw"))
    assert table.read().count() == 0
    first = load(spark, 1, [("DE", 0, 1.0), ("de", 0, 1.0), ("DE", 1, None)])
    for _ in range(3):
        table.append(first)
    table.append(load(spark, 2, [("DE", 0, 1.0)]))
    assert table.read().count() == 10
    table.compact()
    compact = rows(table.read())
    assert len(compact) == 4
    files = list((tmp_path / "raw").glob(table.folder().rsplit("/", 1)[1] + "/ingestion_date=*/*.parquet"))
    assert len(files) == 2
    table.compact()
    assert rows(table.read()) == compact
    table.append(first)
    assert table.read().count() == 7


def test_a_stop_leaves_the_old_table_whole(spark, tmp_path, monkeypatch):
    table = RawTable(spark, str(tmp_path / "raw"))
    table.append(load(spark, 1, [("DE", i, float(i)) for i in range(20)]))
    before = rows(table.read())
    breaks = table.read().withColumn(
        "value", F.when(F.col("timestamp_ms") == 19, F.raise_error(F.lit("stopped")).cast("double")).otherwise(0.0))
    with pytest.raises(Exception, match="stopped"):
        table.replace(breaks)
    assert rows(table.read()) == before
    with monkeypatch.context() as patch:
        # Everything is written, but the job stops before it names the new folder.
        patch.setattr(table, "_publish", lambda folder: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            table.compact()
    assert rows(RawTable(spark, table.path).read()) == before
    table.compact()
    assert rows(table.read()) == before


def test_no_task_of_a_compaction_takes_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_table, "TASK_ROWS", 50, raising=False)
    table = RawTable(spark, str(tmp_path / "raw"))
    table.append(load(spark, 1, [("DE", i, float(i)) for i in range(400)]))
    before = rows(table.read())
    table.compact()
    assert rows(table.read()) == before
    stored = table.read().groupBy(F.input_file_name()).count().collect()
    assert len(stored) >= 6 and max(r["count"] for r in stored) <= 100
