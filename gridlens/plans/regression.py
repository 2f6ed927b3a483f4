"""Regression of the home market's daily price on fossil output, renewable output and load.

Ordinary least squares per comparison window, solved from sufficient statistics:
Spark aggregates the centred cross products of the training dates per window, and
the resulting 3 x 3 system is solved in closed form with column expressions, so
no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, MarketConfig
from gridlens.operators.labels import COMPARISON_WINDOWS, window_label
from gridlens.plans.marts import clean_for, daily_markets, price_facts
from gridlens.sources.tables import read_catalog

TERMS = ["intercept", "fossil_gwh", "renewable_gwh", "load_gwh"]
FEATURES = TERMS[1:]


def training_days(clean: DataFrame, catalog: DataFrame, prices: DataFrame,
                  cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per training date: price, fossil and renewable output and load, in GWh.

    A date qualifies when it has the home market's daily mean, a load row and at
    least one fossil and one renewable series (daily data of the home region).
    """
    cats = catalog.select("filter_id", "category")
    rows = (clean.where((F.col("resolution") == "day") & (F.col("region") == F.lit(cfg.home_region)))
            .join(cats, "filter_id", "left"))
    is_load = F.col("filter_id") == F.lit(cfg.load_code)
    fossil = F.col("category") == "generation_fossil"
    renewable = F.col("category") == "generation_renewable"
    gwh = F.col("mwh") / F.lit(1000.0)
    daily = (rows.groupBy("date")
             .agg(F.sum(F.when(fossil, gwh)).alias("fossil_gwh"),
                  F.sum(F.when(renewable, gwh)).alias("renewable_gwh"),
                  F.sum(F.when(is_load, gwh)).alias("load_gwh"))
             .where(F.col("fossil_gwh").isNotNull() & F.col("renewable_gwh").isNotNull()
                    & F.col("load_gwh").isNotNull()))
    price = daily_markets(prices, cfg).where(F.col("de_avg").isNotNull()) \
        .select("date", F.col("de_avg").alias("price"))
    return (daily.join(price, "date")
            .withColumn("comparison_window", window_label(F.col("date"), cfg))
            .where(F.col("comparison_window").isin(list(COMPARISON_WINDOWS))))


def _solve_columns(n, c, m):
    """Column expressions solving the centred 3 x 3 normal equations (Cramer's rule).

    ``c(a, b)`` is the centred cross product of features a and b (or "y"), ``m(a)``
    a mean.  The design counts as singular when the determinant of the features'
    correlation matrix is (numerically) zero.
    """
    x = FEATURES
    a, b, cc = c(x[0], x[0]), c(x[0], x[1]), c(x[0], x[2])
    e, f, i = c(x[1], x[1]), c(x[1], x[2]), c(x[2], x[2])
    det = a * (e * i - f * f) - b * (b * i - f * cc) + cc * (b * f - e * cc)
    scale = a * e * i
    ok = (n >= len(TERMS)) & (a > 0) & (e > 0) & (i > 0) & (F.abs(det) > F.lit(1e-12) * scale)
    # Adjugate of the symmetric matrix [[a, b, cc], [b, e, f], [cc, f, i]].
    adj = [[e * i - f * f, cc * f - b * i, b * f - cc * e],
           [cc * f - b * i, a * i - cc * cc, b * cc - a * f],
           [b * f - cc * e, b * cc - a * f, a * e - b * b]]
    sy = [c(v, "y") for v in x]
    beta = [F.try_divide(adj[r][0] * sy[0] + adj[r][1] * sy[1] + adj[r][2] * sy[2], det)
            for r in range(3)]
    intercept = m("y") - (beta[0] * m(x[0]) + beta[1] * m(x[1]) + beta[2] * m(x[2]))
    sse = c("y", "y") - (beta[0] * sy[0] + beta[1] * sy[1] + beta[2] * sy[2])
    r2 = F.lit(1.0) - F.try_divide(sse, c("y", "y"))
    coefs = [intercept] + beta
    return [F.when(ok, v) for v in coefs], F.when(ok, r2)


def price_regression(days: DataFrame) -> DataFrame:
    """OLS coefficients, n and R^2 per comparison window; null when n < 4 or singular."""
    cols = FEATURES + ["y"]
    data = days.withColumnRenamed("price", "y")
    # Partitions hold one row per date of one window.
    per_window = Window.partitionBy("comparison_window")
    for v in cols:
        data = data.withColumn(f"m_{v}", F.avg(v).over(per_window)) \
                   .withColumn(f"d_{v}", F.col(v) - F.col(f"m_{v}"))
    sums = [F.sum(F.col(f"d_{a}") * F.col(f"d_{b}")).alias(f"c_{a}_{b}")
            for i, a in enumerate(cols) for b in cols[i:]]
    sums += [F.first(f"m_{v}").alias(f"m_{v}") for v in cols]
    # A handful of sums per window; the 3 x 3 system is solved in column expressions.
    stats = data.groupBy("comparison_window").agg(F.count(F.lit(1)).alias("n"), *sums)
    # Both windows report, even one without training dates.
    windows = days.sparkSession.createDataFrame([(w,) for w in COMPARISON_WINDOWS],
                                                "comparison_window string")
    stats = windows.join(stats, "comparison_window", "left").fillna({"n": 0})

    def c(a: str, b: str):
        i, j = sorted((cols.index(a), cols.index(b)))
        return F.col(f"c_{cols[i]}_{cols[j]}")

    coefs, r2 = _solve_columns(F.col("n"), c, lambda v: F.col(f"m_{v}"))
    terms = F.array(*[F.struct(F.lit(t).alias("term"), v.alias("coefficient"))
                      for t, v in zip(TERMS, coefs)])
    return (stats.select("comparison_window", F.explode(terms).alias("t"),
                         F.col("n").cast("long").alias("n"), r2.alias("r2"))
            .select("comparison_window", "t.term", "t.coefficient", "n", "r2"))


def price_regression_job(spark: SparkSession, data_dir: str,
                         cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    clean = clean_for(spark, data_dir, cfg, cfg.analysis_start, cfg.analysis_end)
    catalog = read_catalog(spark, data_dir)
    return price_regression(training_days(clean, catalog, price_facts(clean, catalog, cfg), cfg))
