"""Distinct points after every load, and where the data itself breaks."""

from datetime import date, datetime, timedelta, timezone

import pytest

from gridlens.plans import cutoff, growth
from gridlens.schemas import RAW_SCHEMA
from gridlens.sources.tables import read_observations
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_cutoff_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(cutoff.cutoff_search_job(spark, data_dir), data_dir, cutoff.CUTOFF_SEARCH_SQL)


def test_planted_breaks_are_found(spark):
    fetched = datetime(2025, 1, 1, tzinfo=timezone.utc)
    breaks = {1: date(2023, 4, 15), 2: date(2023, 7, 1), 3: None}
    rows = []
    for code, day in breaks.items():
        for i in range(1000):
            d = date(2022, 1, 1) + timedelta(days=i)
            season = 10.0 * abs(i % 365 - 182)
            ms = int(datetime(d.year, d.month, d.day, 12, tzinfo=timezone.utc).timestamp() * 1000)
            rows.append((code, "DE", "day", ms, season - (5000 if day and d >= day else 0) if day else 1.0, fetched.date(), fetched))
    found = {r.filter_id: r for r in cutoff.cutoff_search(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert {code: r.cutoff_date for code, r in found.items()} == {1: breaks[1], 2: breaks[2]}
    assert found[1].pairs == 365 and found[1].mean_before - found[1].mean_after == pytest.approx(5000)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_points_after_every_load_are_close(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r[:2]: r[2:] for r in duckdb_rows(data_dir, growth.POINT_GROWTH_SQL)[1]}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in growth.point_growth_job(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for key, (rows, points) in exact.items():
        assert got[key][0] == rows and abs(got[key][1] - points) <= 0.05 * points


def test_a_new_load_needs_no_earlier_rows(spark, tiny_dir, tmp_path):
    everything = read_observations(spark, tiny_dir)
    dates = [r[0] for r in everything.select("ingestion_date").distinct().orderBy("ingestion_date").limit(4).collect()]
    raw = everything.where(everything.ingestion_date <= dates[-1])
    whole, grown = str(tmp_path / "whole"), str(tmp_path / "grown")
    growth.add_loads(raw, whole)
    for day in [dates[0], *reversed(dates)]:  # one load is summarised twice
        growth.add_loads(raw.where(raw.ingestion_date == day), grown)

    def rows(path):
        return sorted(map(tuple, growth.point_growth(spark.read.schema(growth.SUMMARY_SCHEMA).parquet(path)).collect()))

    assert len(dates) == 4 and rows(grown) == rows(whole)
