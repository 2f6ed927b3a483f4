import pytest

from gridlens.plans import checks, prices
from tests.compare import duckdb_rows, spark_rows


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_distinct_points_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, got = spark_rows(checks.distinct_points_approx_job(spark, data_dir))
    _, exact = duckdb_rows(data_dir, checks.DISTINCT_POINTS_APPROX_SQL)
    exact = {r[0]: r for r in exact}
    assert set(exact) == {r[0] for r in got}
    for fid, approx, rows in got:
        assert rows == exact[fid][2]
        assert abs(approx - exact[fid][1]) <= 0.05 * exact[fid][1]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_price_quantiles_within_rank_tolerance(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, got = spark_rows(prices.price_quantiles_approx_job(spark, data_dir))
    values_sql = prices.PRICE_QUANTILES_APPROX_SQL.split("SELECT filter_id, CASE")[0] + \
        "SELECT filter_id, CASE WHEN date < DATE '2023-04-15' THEN 'before' ELSE 'after' END, avg_price FROM d"
    _, vals = duckdb_rows(data_dir, values_sql)
    groups = {}
    for fid, period, v in vals:
        groups.setdefault((fid, period), []).append(v)
    assert {(r[0], r[1]) for r in got} == set(groups)
    for fid, period, n, *qs in got:
        sorted_vals = sorted(groups[(fid, period)])
        assert n == len(sorted_vals)
        for q, v in zip([0.1, 0.5, 0.9], qs):
            ranks = [i + 1 for i, x in enumerate(sorted_vals) if abs(x - v) <= 1e-9 * max(1.0, abs(v))]
            assert ranks, (q, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1.0)
