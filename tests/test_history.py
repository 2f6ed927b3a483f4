"""Periods of validity, sizes of revisions and exact medians of large groups."""

import random
from datetime import date, datetime, timedelta, timezone
from statistics import median

import pytest
from pyspark.sql import functions as F

from gridlens.operators.medians import exact_medians
from gridlens.plans import history
from gridlens.plans.history import known_at, value_changes, value_history
from gridlens.schemas import RAW_SCHEMA
from gridlens.sources.tables import read_observations
from tests.compare import assert_same_rows


def at(hour: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hour)


def log(spark, rows):
    return spark.createDataFrame([(1, "DE", "day", ms, value, date(2024, 1, 1), at(hour))
                                  for ms, hour, value in rows], RAW_SCHEMA)


@pytest.mark.parametrize("job,sql", [
    (history.value_history_job, history.VALUE_HISTORY_SQL),
    (history.revision_size_by_lag_job, history.REVISION_SIZE_BY_LAG_SQL),
], ids=["value_history", "revision_size_by_lag"])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_periods_merge_equal_neighbours_and_keep_returning_values(spark):
    raw = log(spark, [(0, 1, 5.0), (0, 2, 5.0), (0, 2, 5.0), (0, 3, None), (0, 4, 6.0), (0, 5, 5.0),
                      (1, 1, float("nan")), (1, 2, float("nan")), (2, 1, None)])
    got = [(r.timestamp_ms, r.value, r.known_from.timestamp(), r.known_until and r.known_until.timestamp())
           for r in value_history(raw).orderBy("timestamp_ms", "known_from").collect()]
    assert got[:3] == [(0, 5.0, at(1).timestamp(), at(4).timestamp()), (0, 6.0, at(4).timestamp(), at(5).timestamp()),
                       (0, 5.0, at(5).timestamp(), None)]
    assert len(got) == 4 and got[3][2:] == (at(1).timestamp(), None)


def test_rows_of_one_fetch_that_disagree_make_no_empty_period(spark):
    raw = log(spark, [(0, 1, 5.0), (0, 2, 3.0), (0, 2, 5.0)])
    assert [(r.value, r.known_until) for r in value_history(raw).collect()] == [(5.0, None)]


def test_any_instant_shows_the_latest_fetch_by_then(spark, tiny_dir):
    raw = read_observations(spark, tiny_dir).where("value IS NOT NULL")
    periods = value_history(raw).cache()
    first, last = raw.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    pick = random.Random(3)
    moments = [first - timedelta(seconds=1), first, last] + [
        first + (last - first) * pick.random() for _ in range(4)]
    for moment in (m.astimezone(timezone.utc) for m in moments):
        expected = (raw.where(F.col("fetched_at") <= F.lit(moment)).groupBy(*history.POINT)
                    .agg(F.max_by("value", "fetched_at").alias("value")))
        known = known_at(periods, moment).select(*history.POINT, "value")
        assert known.count() == expected.count()
        assert known.exceptAll(expected).isEmpty()
    periods.unpersist()


def test_history_shuffles_the_log_once(spark, tiny_dir):
    plan = value_history(read_observations(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_first_values_are_no_revisions(spark):
    changes = value_changes(log(spark, [(0, 1, 5.0), (0, 2, 7.0), (0, 900, 4.0)]))
    rows = history.revision_size_by_lag(changes).orderBy("lag_band").collect()
    assert [(r.lag_band, r.revisions, r.median_change) for r in rows] == [(657, 1, 2.0), (658, 1, -3.0)]


def test_medians_of_skewed_groups_equal_a_sort(spark):
    pick = random.Random(5)
    groups = {
        "hot": [pick.gauss(0, 1) for _ in range(4001)], "even": [pick.random() for _ in range(1000)],
        "same": [2.5] * 300, "two": [1.0, 4.0], "one": [-7.0],
        "gap": [0.0] * 50 + [10.0] * 50, "tail": [0.0] * 90 + [float(i) for i in range(89)],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    assert {r.k: r.median for r in exact_medians(df, ["k"], "v").collect()} == {
        k: median(v) for k, v in groups.items()}


def test_medians_stay_exact_when_the_sketch_is_useless(spark, monkeypatch):
    monkeypatch.setattr("gridlens.operators.medians.MIDDLE", (0.9, 0.95))
    values = [float(i * i) for i in range(501)]
    df = spark.createDataFrame([("a", v) for v in values], "k string, v double")
    assert exact_medians(df, ["k"], "v").first().median == median(values)


def test_medians_look_groups_up_instead_of_sorting_them(spark):
    df = spark.range(1000).select(F.lit(1).alias("k"), F.col("id").cast("double").alias("v"))
    found = exact_medians(df, ["k"], "v")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert found.first().median == 499.5


def test_value_changes_get_more_tasks_with_more_rows(spark, tiny_dir, monkeypatch):
    raw = read_observations(spark, tiny_dir)
    whole = sorted(map(repr, value_changes(raw).collect()))
    monkeypatch.setattr(history, "TASK_ROWS", 500, raising=False)
    changes = value_changes(raw)
    assert changes.rdd.getNumPartitions() >= raw.count() // 500
    assert sorted(map(repr, changes.collect())) == whole
