"""Plan shape: broadcasts, pushed filters, no Python in the relational jobs."""

from datetime import date, datetime, timedelta, timezone

import pytest

from gridlens.config import DEFAULT_CONFIG
from gridlens.plans import generation, marts, prices, staging


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_join_broadcasts_and_filters_reach_scan(spark, tiny_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        facts = marts.generation_facts_from(spark, tiny_dir)
        text = facts._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "In(filter_id" in text and "EqualTo(region,DE)" in text
    assert "GreaterThanOrEqual(timestamp_ms" in text


def test_latest_revision_is_combined_before_the_shuffle(spark, tiny_dir):
    text = plan(staging.clean_series_job(spark, tiny_dir))
    assert "partial_max" in text
    assert text.index("partial_max") > text.index("Exchange")


def test_top_days_limit_each_task_before_the_single_partition(spark, tiny_dir):
    text = plan(prices.top_negative_price_days_job(spark, tiny_dir))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job,start,end", [
    (marts.source_report_job, date(2023, 1, 1), date(2023, 12, 31)),
    (marts.generation_mix_from, DEFAULT_CONFIG.before_start, DEFAULT_CONFIG.after_end),
    (generation.seasonal_profile_job, DEFAULT_CONFIG.before_start, DEFAULT_CONFIG.after_end),
    (prices.before_after_price_summary_job, DEFAULT_CONFIG.before_start, DEFAULT_CONFIG.after_end),
], ids=lambda x: getattr(x, "__name__", ""))
def test_scan_skips_dates_that_cannot_count(spark, tiny_dir, job, start, end):
    def ms(day: date, shift: int) -> int:
        at = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=shift)
        return int(at.timestamp() * 1000)

    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan(job(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert f"GreaterThanOrEqual(timestamp_ms,{ms(start, -1)})" in text
    assert f"LessThan(timestamp_ms,{ms(end, 2)})" in text
