"""Hand-worked cases for the rules that are easy to get wrong."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG
from gridlens.plans.coverage import dst_day_profile
from gridlens.plans.marts import generation_facts, generation_mix, price_comparison, price_facts
from gridlens.plans.staging import clean_series, local_calendar
from gridlens.schemas import CATALOG_SCHEMA, RAW_SCHEMA

CATALOG = [
    (2101, "Braunkohlestrom", "Brown Coal", "generation_fossil"),
    (2102, "Kernkraftstrom", "Nuclear", "generation_nuclear"),
    (2103, "Windkraft auf See", "Offshore Wind", "generation_renewable"),
    (3303, "Sonnenstrom", "Solar", "generation_renewable"),
    (3305, "Pumpspeicherung", "Pumped Hydro", "generation_other"),
    (520, "Netzlast gesamt", "Grid Load", "consumption"),
    (7710, "Preis Heimatzone", "Day-ahead Price Home Zone", "price"),
    (318, "Preis Nachbarzone", "Day-ahead Price Neighbour Zone", "price"),
]

BERLIN_MIDNIGHT_2023_04_15 = 1681509600000
BERLIN_MIDNIGHT_2023_01_01 = 1672527600000
DAY = 86_400_000


def fetched(d: str) -> datetime:
    return datetime.fromisoformat(d).replace(hour=11, tzinfo=timezone.utc)


def raw_df(spark, rows):
    full = [(f, r, res, ms, v, datetime.fromisoformat(at).date(), fetched(at))
            for f, r, res, ms, v, at in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def catalog_df(spark, rows=CATALOG):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def berlin_midnight(d: date) -> int:
    """Epoch ms of Berlin midnight for dates in summer (UTC+2) or winter (UTC+1)."""
    offset_h = 2 if date(d.year, 3, 31) <= d < date(d.year, 10, 29) else 1
    return int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp() * 1000) - offset_h * 3_600_000


@pytest.fixture(scope="module", params=["UTC", "Europe/Berlin", "America/Los_Angeles"])
def any_zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_cleaning_rules(any_zone):
    spark = any_zone
    ms = BERLIN_MIDNIGHT_2023_04_15
    raw = raw_df(spark, [
        (2101, "DE", "day", ms, 100.0, "2023-04-16"),
        (2101, "DE", "day", ms, 110.0, "2023-04-17"),
        (2101, "DE", "day", ms, None, "2023-04-18"),
        (2101, "AT", "day", ms, 5.0, "2023-04-16"),
        (3303, "DE", "day", ms, 900.0, "2023-04-16"),
        (3303, "DE", "hour", ms, 0.0, "2023-04-17"),
        (2103, "DE", "day", BERLIN_MIDNIGHT_2023_01_01, 6.0, "2023-04-16"),
        (2103, "DE", "day", BERLIN_MIDNIGHT_2023_01_01, 7.0, "2023-04-16"),
        (2103, "DE", "day", BERLIN_MIDNIGHT_2023_01_01, 7.0, "2023-04-16"),  # exact copy
    ])
    got = {(r.filter_id, r.region): r for r in clean_series(raw).collect()}
    assert len(got) == 4
    assert got[(2101, "DE")].mwh == 110.0 and got[(2101, "DE")].date == date(2023, 4, 15)
    assert got[(2101, "AT")].mwh == 5.0
    assert got[(3303, "DE")].resolution == "hour" and got[(3303, "DE")].mwh == 0.0
    wind = got[(2103, "DE")]
    assert (wind.mwh, wind.year, wind.month, wind.date) == (7.0, 2023, 1, date(2023, 1, 1))
    facts = generation_facts(clean_series(raw), catalog_df(spark)).collect()
    assert {(r.filter_id, r.region) for r in facts} == {(2101, "DE"), (3303, "DE"), (2103, "DE")}


@pytest.mark.parametrize("d,period,window", [
    (date(2022, 1, 1), "before", "outside_comparison_window"),
    (date(2022, 4, 14), "before", "outside_comparison_window"),
    (date(2022, 4, 15), "before", "year_before"),
    (date(2023, 4, 14), "before", "year_before"),
    (date(2023, 4, 15), "after", "year_after"),
    (date(2024, 4, 13), "after", "year_after"),
    (date(2024, 4, 14), "after", "outside_comparison_window"),
    (date(2026, 12, 31), "after", "outside_comparison_window"),
    (date(2021, 12, 31), None, None),
    (date(2027, 1, 1), None, None),
])
def test_label_boundaries(spark, d, period, window):
    raw = raw_df(spark, [(2101, "DE", "day", berlin_midnight(d), 1.0, "2027-02-01")])
    rows = generation_facts(clean_series(raw), catalog_df(spark)).collect()
    if period is None:
        assert rows == []
    else:
        assert [(r.date, r.phaseout_period, r.comparison_window) for r in rows] == [(d, period, window)]


def test_generation_mix_shares(spark):
    def at(d):
        return berlin_midnight(date.fromisoformat(d))
    raw = raw_df(spark, [
        (520, "DE", "day", at("2023-04-15"), 350000.0, "2023-05-01"),
        (520, "DE", "day", at("2023-04-14"), 400000.0, "2023-05-01"),
        (2101, "DE", "day", at("2023-04-13"), 300000.0, "2023-05-01"),
        (2101, "DE", "day", at("2023-04-14"), 100000.0, "2023-05-01"),
        (2102, "DE", "day", at("2023-04-14"), 100000.0, "2023-05-01"),
        (3305, "DE", "day", at("2023-04-14"), 20000.0, "2023-05-01"),
    ])
    mix = generation_mix(generation_facts(clean_series(raw), catalog_df(spark))).collect()
    got = [(r.filter_id, r.comparison_window, r.avg_gwh_per_day, r.total_gwh_period,
            r.days_in_period, r.pct_of_generation_mix) for r in mix]
    assert got == [
        (520, "year_after", 350.0, 350.0, 1, None),
        (520, "year_before", 400.0, 400.0, 1, 125.0),
        (2101, "year_before", 200.0, 400.0, 2, 62.5),
        (2102, "year_before", 100.0, 100.0, 1, 31.25),
        (3305, "year_before", 20.0, 20.0, 1, 6.25),
    ]
    assert mix[1].period_label == "Apr 2022 – Apr 2023 (Before phase-out)"


def test_price_comparison_sides(spark):
    def at(d):
        return berlin_midnight(date.fromisoformat(d))
    raw = raw_df(spark, [
        (7710, "DE", "day", at("2023-04-13"), 100.0, "2023-05-01"),
        (318, "DE", "day", at("2023-04-13"), 90.0, "2023-05-01"),
        (7710, "DE", "day", at("2023-04-14"), -10.0, "2023-05-01"),
        (7710, "DE", "day", at("2023-04-15"), 0.0, "2023-05-01"),
        (318, "DE", "day", at("2023-04-15"), 30.0, "2023-05-01"),
        (7710, "DE", "day", at("2023-04-17"), 50.0, "2023-05-01"),
        (7710, "AT", "day", at("2023-04-17"), 70.0, "2023-05-01"),
        (318, "DE", "day", at("2023-04-17"), -6.0, "2023-05-01"),
    ])
    rows = price_comparison(price_facts(clean_series(raw), catalog_df(spark))).collect()
    got = [(r.date.isoformat(), r.de_avg_price_eur_mwh, r.fr_avg_price_eur_mwh, r.de_fr_price_spread,
            r.de_negative_days, r.fr_negative_days, r.de_price_30d_avg, r.fr_price_30d_avg) for r in rows]
    assert got == [
        ("2023-04-13", 100.0, 90.0, 10.0, 0, 0, 100.0, 90.0),
        ("2023-04-14", -10.0, None, None, 1, None, 45.0, 90.0),
        ("2023-04-15", 0.0, 30.0, -30.0, 0, 0, 30.0, 60.0),
        ("2023-04-17", 60.0, -6.0, 66.0, 0, 1, 37.5, 38.0),
    ]


def test_rolling_frame_and_rounding(spark):
    start = date(2022, 6, 1)
    rows = [(7710, "DE", "day", berlin_midnight(start + timedelta(days=2 * i)), float(i + 1), "2023-01-01")
            for i in range(31)]
    rows += [(7710, "DE", "day", berlin_midnight(date(2023, 1, 10)), 10.004, "2023-01-20"),
             (318, "DE", "day", berlin_midnight(date(2023, 1, 10)), 5.006, "2023-01-20")]
    out = price_comparison(price_facts(clean_series(raw_df(spark, rows)), catalog_df(spark))).collect()
    assert out[29].de_price_30d_avg == 15.5 and out[30].de_price_30d_avg == 16.5
    last = out[31]
    assert (last.de_avg_price_eur_mwh, last.fr_avg_price_eur_mwh, last.de_fr_price_spread) == (10.0, 5.01, 5.0)


def test_daylight_saving_days(any_zone):
    spark = any_zone
    spring = [(2101, "DE", "hour", 1679785200000 + h * 3_600_000, 1.0, "2023-04-01") for h in range(23)]
    autumn = [(2101, "DE", "hour", 1698530400000 + h * 3_600_000, 1.0, "2023-11-01") for h in range(25)]
    raw = raw_df(spark, spring + autumn)
    prof = {r.local_date: (r.intervals, r.expected, r.complete) for r in dst_day_profile(raw).collect()}
    assert prof == {date(2023, 3, 26): (23, 23, True), date(2023, 10, 29): (25, 25, True)}
    cal = local_calendar(raw).where(F.col("local_date") == date(2023, 10, 29)).collect()
    twos = sorted((r.local_hour, r.utc_offset_minutes) for r in cal if r.local_hour == 2)
    assert twos == [(2, 60), (2, 120)]
    assert DEFAULT_CONFIG.timezone == "Europe/Berlin"


def test_as_of_ignores_later_corrections(spark):
    ms = BERLIN_MIDNIGHT_2023_04_15
    raw = raw_df(spark, [
        (2101, "DE", "day", ms, 100.0, "2023-04-16"),
        (2101, "DE", "day", ms, 150.0, "2024-02-01"),  # correction after the instant
    ])
    from gridlens.plans.staging import clean_series_as_of
    as_of = datetime(2024, 1, 1, tzinfo=timezone.utc)
    assert [r.mwh for r in clean_series_as_of(raw, as_of).collect()] == [100.0]
    assert [r.mwh for r in clean_series(raw).collect()] == [150.0]


def test_fact_tables_keep_their_declared_types(spark, tiny_dir):
    from gridlens.plans.refresh import generation_facts_job, price_facts_job
    for job in (generation_facts_job, price_facts_job):
        assert dict(job(spark, tiny_dir).dtypes)["year"] == "bigint"
