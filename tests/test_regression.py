import numpy as np

from gridlens.plans import marts, regression
from gridlens.plans.sql_parts import CLEAN_SERIES_CTE, DAILY_MARKETS_CTE, PRICE_FACTS_CTE
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

# Training set stated independently: one row per qualifying date.
TRAINING_SQL = f"""
WITH {CLEAN_SERIES_CTE}, {PRICE_FACTS_CTE}, {DAILY_MARKETS_CTE},
g AS (SELECT c.date,
             sum(c.mwh / 1000.0) FILTER (WHERE d.category = 'generation_fossil') AS fossil,
             sum(c.mwh / 1000.0) FILTER (WHERE d.category = 'generation_renewable') AS ren,
             sum(c.mwh / 1000.0) FILTER (WHERE c.filter_id = 520) AS load
      FROM clean_series c LEFT JOIN series_catalog d USING (filter_id)
      WHERE c.resolution = 'day' AND c.region = 'DE' GROUP BY c.date)
SELECT CASE WHEN m.date <= DATE '2023-04-14' THEN 'year_before' ELSE 'year_after' END AS w,
       m.de_avg, g.fossil, g.ren, g.load
FROM daily_markets m JOIN g USING (date)
WHERE m.de_avg IS NOT NULL AND g.fossil IS NOT NULL AND g.ren IS NOT NULL AND g.load IS NOT NULL
  AND m.date BETWEEN DATE '2022-04-15' AND DATE '2024-04-13'
"""


def test_regression_matches_least_squares(spark, small_dir):
    _, got = spark_rows(regression.price_regression_job(spark, small_dir))
    _, train = duckdb_rows(small_dir, TRAINING_SQL)
    by_window = {}
    for w, y, *x in train:
        by_window.setdefault(w, []).append((y, x))
    assert {r[0] for r in got} == {"year_before", "year_after"}
    for w, term, coef, n, r2 in got:
        rows = by_window.get(w, [])
        assert n == len(rows)
        if n < 4:
            assert coef is None and r2 is None
            continue
        y = np.array([r[0] for r in rows])
        X = np.column_stack([np.ones(n)] + [[r[1][i] for r in rows] for i in range(3)])
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        expect = dict(zip(regression.TERMS, beta))
        assert np.isclose(coef, expect[term], rtol=1e-6, atol=1e-6), (w, term, coef, expect[term])
        resid = y - X @ beta
        assert np.isclose(r2, 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rtol=1e-6)


def test_catalog_enrichment(spark, odd_dir):
    assert_same_rows(marts.catalog_enrichment_job(spark, odd_dir), odd_dir, marts.CATALOG_ENRICHMENT_SQL)


def _days(spark, rows):
    return spark.createDataFrame(rows, "comparison_window string, price double, fossil_gwh double, "
                                       "renewable_gwh double, load_gwh double")


def test_regression_nulls_for_small_or_singular_designs(spark):
    few = _days(spark, [("year_before", 1.0 * i, 1.0 * i, 2.0 * i * i, 3.0 + i) for i in range(3)])
    rows = regression.price_regression(few).collect()
    assert {r.comparison_window for r in rows} == {"year_before", "year_after"}
    assert all(r.coefficient is None and r.r2 is None for r in rows)
    collinear = _days(spark, [("year_after", float(i % 5), float(i), 2.0 * i, float(i * i % 7)) for i in range(20)])
    rows = [r for r in regression.price_regression(collinear).collect() if r.comparison_window == "year_after"]
    assert len(rows) == 4 and all(r.coefficient is None for r in rows) and rows[0].n == 20


def test_regression_recovers_an_exact_fit(spark):
    data = [("year_before", 5.0 + 2.0 * f - 1.5 * r + 0.25 * ld, f, r, ld)
            for f, r, ld in [(float(i), float(i * i % 11), float(3 * i % 7 + i)) for i in range(30)]]
    got = {r.term: r.coefficient for r in regression.price_regression(_days(spark, data)).collect()
           if r.comparison_window == "year_before"}
    assert np.allclose([got[t] for t in regression.TERMS], [5.0, 2.0, -1.5, 0.25], atol=1e-8)
