"""Properties: order, partitioning and replays do not change results."""

from pyspark.sql import functions as F

from gridlens.plans.marts import generation_facts, generation_mix
from gridlens.plans.staging import clean_series
from gridlens.sources.tables import read_catalog, read_observations

COLS = ["filter_id", "region", "resolution", "timestamp_ms", "mwh", "fetched_at", "ingestion_date"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLS).collect()), key=repr)


def test_order_partitioning_and_replays_do_not_change_clean_series(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    base = rows(clean_series(raw))
    shuffled = raw.repartition(7).orderBy(F.rand(3))
    assert rows(clean_series(shuffled)) == base
    assert rows(clean_series(raw.unionByName(raw))) == base


def test_generation_shares_sum_to_one_hundred(spark, small_dir):
    facts = generation_facts(clean_series(read_observations(spark, small_dir)), read_catalog(spark, small_dir))
    mix = generation_mix(facts).where(F.col("category").startswith("generation"))
    for window, total in mix.groupBy("comparison_window").agg(F.sum("pct_of_generation_mix")).collect():
        # Shares are rounded to two places each, so the sum may drift by a few hundredths.
        assert abs(total - 100.0) < 0.01 * mix.where(F.col("comparison_window") == window).count(), window
