"""Price episodes, prices earned by output, and prices expected from the neighbour."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.operators.runs import find_runs
from gridlens.plans import price_events, price_value
from gridlens.schemas import CATALOG_SCHEMA, RAW_SCHEMA
from tests.compare import assert_same_rows

HOUR = 3_600_000
FETCH = datetime(2024, 6, 1, tzinfo=timezone.utc)


def raw_rows(spark, rows, resolution="hour", region="DE"):
    return spark.createDataFrame([(code, region, resolution, ms, value, FETCH.date(), FETCH)
                                  for code, ms, value in rows], RAW_SCHEMA)


@pytest.mark.parametrize("job,sql", [
    (price_events.negative_price_episodes_job, price_events.NEGATIVE_PRICE_EPISODES_SQL),
    (price_events.price_spikes_job, price_events.PRICE_SPIKES_SQL),
    (price_value.counterfactual_prices_job, price_value.COUNTERFACTUAL_PRICES_SQL),
    (price_value.capture_prices_job, price_value.CAPTURE_PRICES_SQL),
], ids=["negative_price_episodes", "price_spikes", "counterfactual_prices", "capture_prices"])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_episodes_end_at_zero_and_at_gaps(spark):
    prices = {0: -1.0, 1: -3.0, 2: 0.0, 3: -2.0, 5: -4.0, 6: None}
    got = price_events.negative_price_episodes(raw_rows(spark, [(7710, h * HOUR, p) for h, p in prices.items()]))
    rows = [(r.start_utc.timestamp() / 3600, r.hours, r.min_price, r.mean_price) for r in got.orderBy("start_utc").collect()]
    assert rows == [(0, 2.0, -3.0, -2.0), (3, 1.0, -2.0, -2.0), (5, 1.0, -4.0, -4.0)]


@pytest.mark.parametrize("width", [1, 2, 3, 7, 1000])
def test_runs_do_not_depend_on_the_slices(spark, width):
    pick = random.Random(width)
    points = {}
    for series in "ab":
        for t in range(-30, 90):
            if pick.random() < 0.9:
                points[series, t * 10] = pick.random() < 0.8
            if pick.random() < 0.1:
                points[series, t * 10 + 5] = pick.random() < 0.5  # off the grid, so it ends a run
    expected, last = [], None
    for (series, t), inside in sorted(points.items()):
        if inside and last and last[0] == series and last[1] + 10 == t:
            expected[-1][2:] = [t, expected[-1][3] + 1]
        elif inside:
            expected.append([series, t, t, 1])
        last = (series, t) if inside else None
    df = spark.createDataFrame([(s, t, 1.0 if i else 0.0) for (s, t), i in points.items()],
                               "series string, timestamp_ms long, value double").repartition(5)
    got = find_runs(df, ["series"], F.col("value") > 0, F.lit(10), slice_ms=width * 10)
    assert sorted([r.series, r.first_ms, r.last_ms, r.points] for r in got.collect()) == expected


def test_one_extreme_price_does_not_hide_the_next(spark):
    start = price_events.SLICE_MS * 700 - 40 * HOUR  # the hours before lie in another slice
    prices = [50.0 + (h % 5) for h in range(80)]
    prices[60], prices[61] = 9000.0, 300.0
    raw = raw_rows(spark, [(7710, start + h * HOUR, p) for h, p in enumerate(prices)])
    got = {(r.timestamp_ms - start) // HOUR: r for r in price_events.price_spikes(raw).collect()}
    assert set(got) == {60, 61}
    assert (got[61].baseline_median, got[61].baseline_spread) == (52.0, 1.4826)
    scaled = price_events.price_spikes(raw.withColumn("value", F.col("value") * 4)).collect()
    assert {(r.timestamp_ms - start) // HOUR: r.score for r in scaled} == pytest.approx({h: r.score for h, r in got.items()})


def facts(spark, days):
    rows = [(d, country, price) for d, pair in days.items() for country, price in zip(("Germany", "France"), pair)
            if price is not None]
    return spark.createDataFrame(rows, "date date, country string, eur_per_mwh double")


def test_expected_prices_follow_the_year_before_only(spark):
    before = {date(2022, 5, 1) + timedelta(days=i): (10 + 2.0 * i, float(i)) for i in range(9)}
    after = {date(2023, 6, 1): (50.0, 10.0), date(2023, 6, 2): (7.0, None), date(2024, 4, 14): (1.0, 1.0)}
    rows = price_value.counterfactual_prices(facts(spark, before | after)).collect()
    assert [(r.date, r.actual_price, r.neighbour_price) for r in rows] == [(date(2023, 6, 1), 50.0, 10.0)]
    assert rows[0].expected_price == pytest.approx(30.0) and rows[0].premium == pytest.approx(20.0)
    # One amount on top of every home price moves the line, not the premium.
    raised = {d: (h + 100, n) for d, (h, n) in (before | after).items()}
    assert price_value.counterfactual_prices(facts(spark, raised)).first().premium == pytest.approx(20.0)
    flat = {d: (h, 3.0) for d, (h, _) in before.items()}
    assert price_value.counterfactual_prices(facts(spark, flat | after)).first().premium is None


def test_capture_price_weights_by_output_and_drops_unpaired_values(spark):
    catalog = spark.createDataFrame([(3303, "", "Solar", "generation_renewable"), (520, "", "Load", "consumption"),
                                     (7710, "", "Price", "price")], CATALOG_SCHEMA)
    jan = int(datetime(2024, 1, 10, tzinfo=timezone.utc).timestamp() * 1000)
    prices = [(7710, jan, 100.0), (7710, jan + HOUR, 20.0), (7710, jan + 3 * HOUR, 999.0)]
    solar = [(3303, jan, 1.0), (3303, jan + HOUR, 3.0), (3303, jan + 2 * HOUR, 50.0)]
    raw = raw_rows(spark, prices + solar + [(520, jan, 5.0)])
    got = price_value.capture_prices(raw, catalog).collect()
    assert [tuple(r) for r in got] == [(3303, "hour", 2024, 1, 2, 4.0, 40.0, 60.0, 40.0 / 60.0)]
    none = raw.withColumn("value", F.when(F.col("filter_id") == 3303, 0.0).otherwise(F.col("value")))
    assert [(r.total_mwh, r.capture_price, r.capture_rate) for r in price_value.capture_prices(none, catalog).collect()] == [
        (0.0, None, None)]
