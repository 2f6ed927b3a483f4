"""Generic operators on small hand-made frames, odd rows included."""

from datetime import datetime

from pyspark.sql import functions as F

from gridlens.operators.asof import asof_join
from gridlens.operators.dedup import keep_latest
from gridlens.operators.joins import enrich
from gridlens.operators.quality import check_not_null, check_unique


def test_asof_join_carries_across_periods(spark):
    right = spark.createDataFrame([
        ("a", datetime(2024, 1, 5), 1), ("a", datetime(2024, 3, 1), 2), ("b", datetime(2024, 2, 1), 9),
    ], "k string, rt timestamp, v int")
    left = spark.createDataFrame([
        ("a", datetime(2024, 1, 4)), ("a", datetime(2024, 1, 5)), ("a", datetime(2024, 2, 20)),
        ("a", datetime(2024, 3, 2)), ("b", datetime(2024, 1, 1)), ("c", datetime(2024, 5, 1)),
    ], "k string, lt timestamp")
    got = {(r.k, r.lt): (r.m.v if r.m else None)
           for r in asof_join(left, right, ["k"], "lt", "rt", ["v"], out="m").collect()}
    assert got == {("a", datetime(2024, 1, 4)): None, ("a", datetime(2024, 1, 5)): 1,
                   ("a", datetime(2024, 2, 20)): 1, ("a", datetime(2024, 3, 2)): 2,
                   ("b", datetime(2024, 1, 1)): None, ("c", datetime(2024, 5, 1)): None}


def test_asof_join_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    right_rows = [(rnd.choice("xyz"), datetime(2024, rnd.randint(1, 6), rnd.randint(1, 28), rnd.randint(0, 23)), i)
                  for i in range(200)]
    left_rows = [(rnd.choice("xyzw"), datetime(2024, rnd.randint(1, 6), rnd.randint(1, 28), rnd.randint(0, 23)))
                 for _ in range(300)]
    right = spark.createDataFrame(right_rows, "k string, rt timestamp, v int")
    left = spark.createDataFrame(left_rows, "k string, lt timestamp")
    got = sorted((r.k, r.lt, r.m.rt if r.m else None)
                 for r in asof_join(left, right, ["k"], "lt", "rt", ["v"], out="m").collect())
    expect = sorted((k, t, max((rt for rk, rt, _ in right_rows if rk == k and rt <= t), default=None))
                    for k, t in left_rows)
    assert got == expect


def test_keep_latest_collapses_copies_and_breaks_ties(spark):
    df = spark.createDataFrame([
        (1, datetime(2024, 1, 1), 5.0, "day"), (1, datetime(2024, 1, 2), 3.0, "day"),
        (1, datetime(2024, 1, 2), 4.0, "day"), (1, datetime(2024, 1, 2), 4.0, "day"),
        (2, datetime(2024, 1, 1), None, "hour"),
    ], "k int, fetched_at timestamp, value double, resolution string")
    got = {r.k: (r.fetched_at, r.value) for r in keep_latest(df, ["k"], ("fetched_at", "value")).collect()}
    assert got == {1: (datetime(2024, 1, 2), 4.0), 2: (datetime(2024, 1, 1), None)}


def test_enrich_keeps_unmatched_and_multiplies_duplicates(spark):
    facts = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, 3.0)], "filter_id long, v double")
    dim = spark.createDataFrame([(1, "a"), (1, "b")], "filter_id long, name string")
    got = sorted((r.filter_id or 0, r.name or "") for r in enrich(facts, dim, "filter_id").collect())
    assert got == [(0, ""), (1, "a"), (1, "b"), (2, "")]


def test_checks_count_failures(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (None, "y")], "id long, name string")
    nn = {r.column_name: r.failures for r in check_not_null(df, "t", ["id", "name"]).collect()}
    assert nn == {"id": 1, "name": 1}
    assert check_unique(df, "t", ["id"]).collect()[0].failures == 1
    assert check_unique(df.where(F.col("name") == "x"), "t", ["id"]).collect()[0].failures == 0


def test_required_fields_fail_the_query(spark):
    import pytest
    from gridlens.operators.quality import require_fields
    ok = spark.createDataFrame([(1, "DE")], "filter_id long, region string")
    assert require_fields(ok, ["filter_id", "region"]).count() == 1
    bad = spark.createDataFrame([(1, None)], "filter_id long, region string")
    with pytest.raises(Exception, match="required field is null"):
        require_fields(bad, ["filter_id", "region"]).collect()


def test_catalog_seed_csv_keeps_non_ascii_names(spark, tmp_path):
    from gridlens.sources.tables import read_dimension_csv
    path = tmp_path / "series.csv"
    path.write_text("filter_id,filter_name_de,filter_name_en,category\n"
                    "3305,Pumpspeicherung,Pumped Hydro,generation_other\n"
                    "2105,Übrige Fossile,Other Fossil,generation_fossil\n", encoding="utf-8")
    rows = sorted(tuple(r) for r in read_dimension_csv(spark, str(path)).collect())
    assert rows == [(2105, "Übrige Fossile", "Other Fossil", "generation_fossil"),
                    (3305, "Pumpspeicherung", "Pumped Hydro", "generation_other")]
