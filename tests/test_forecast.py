"""Forecasts use only what was known before each day began, and beat the last known value."""

import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.plans import forecast
from gridlens.schemas import RAW_SCHEMA
from gridlens.sources.tables import read_observations
from tests.compare import assert_same_rows

START = datetime(2022, 1, 1, tzinfo=timezone.utc)


def at(day: float) -> datetime:
    return START + timedelta(days=day)


def log(spark, rows):
    """Raw rows of one series from (day, day of the fetch, value)."""
    return spark.createDataFrame(
        [(1, "DE", "day", int(at(day).timestamp() * 1000), value, date(2022, 1, 1), at(fetched))
         for day, fetched, value in rows], RAW_SCHEMA)


def run(raw, folder):
    path = str(folder / "forecasts")
    forecast.seasonal_forecasts(raw).write.mode("overwrite").parquet(path)
    found = forecast.with_last_known(raw.sparkSession.read.parquet(path), raw)
    return {(r.filter_id, r.region, r.timestamp_ms): (r.actual, r.naive, r.forecast) for r in found.collect()}


def by_day(raw, folder):
    first = int(START.timestamp() * 1000)
    return {(key[2] - first) // 86_400_000: row for key, row in run(raw, folder).items()}


@pytest.mark.parametrize("which", ["tiny_dir", "small_dir", "odd_dir"])
def test_last_known_values_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = forecast.day_ahead_forecast_job(spark, data_dir)
    assert found.where("(naive IS NULL) <> (forecast IS NULL)").count() == 0
    assert_same_rows(found.drop("forecast"), data_dir, forecast.LAST_KNOWN_VALUES_SQL)


def test_hand_worked_log(spark, tmp_path):
    got = by_day(log(spark, [
        (0, 1.5, 10.0), (0, 3.5, 12.0), (0, 3.5, 12.0),  # revised on day 3, and loaded twice
        (1, 4.0, 20.0),                                   # fetched as day 4 begins: too late for it
        (2, 9.0, None), (3, 9.0, 30.0), (4, 9.0, 40.0), (5, 4.5, 50.0)]), tmp_path)
    assert {day: row[:2] for day, row in got.items()} == {
        0: (12.0, None), 1: (20.0, None), 3: (30.0, 10.0), 4: (40.0, 12.0), 5: (50.0, 20.0)}
    assert got[0][2] is None and got[1][2] is None
    assert got[3][2] == pytest.approx(10, rel=0.2)


def test_values_that_are_no_numbers_teach_nothing(spark, tmp_path):
    got = by_day(log(spark, [(0, 0.5, math.inf), (1, 1.5, 5.0), (2, 2.5, 7.0), (3, 3.5, math.nan), (4, 4.5, 6.0)]),
                 tmp_path)
    assert got[1][1:] == (math.inf, math.inf)
    assert all(math.isfinite(got[day][2]) for day in (2, 3, 4))


def test_no_rows_give_no_forecasts(spark, tmp_path):
    assert run(log(spark, []), tmp_path) == {}


def test_later_fetches_change_no_forecast(spark, small_dir, tmp_path):
    raw = read_observations(spark, small_dir)
    cut = datetime(2025, 6, 1, tzinfo=timezone.utc)
    cut_ms = int(cut.timestamp() * 1000)
    # Half of the later rows are dropped, the others changed.
    changed = raw.where((F.col("fetched_at") < F.lit(cut)) | (F.crc32(F.col("timestamp_ms").cast("string")) % 2 == 0)) \
        .withColumn("value", F.when(F.col("fetched_at") < F.lit(cut), F.col("value")).otherwise(-F.col("value") * 3))
    whole, other = run(raw, tmp_path), run(changed, tmp_path)
    shared = [key for key in whole.keys() & other.keys() if key[2] <= cut_ms]
    assert sum(whole[key][2] is not None for key in shared) > 20
    assert all(whole[key][1:] == other[key][1:] for key in shared)


def test_forecasts_beat_the_last_known_value(spark, tmp_path):
    pick = random.Random(5)
    rows = [(day, day + 40, 100 + 30 * math.sin(day / 58) - 20 * (at(day).weekday() > 4) + pick.gauss(0, 5))
            for day in range(900)]
    got = [row for row in by_day(log(spark, rows), tmp_path).values() if row[1] is not None]
    assert len(got) == 859

    def miss(column):
        return sum(abs(row[column] - row[0]) for row in got) / len(got)

    assert miss(2) < 0.6 * miss(1)
