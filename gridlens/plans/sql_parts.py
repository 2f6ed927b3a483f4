"""SQL fragments shared by the oracle SQL of the jobs (DuckDB dialect).

The oracle SQL states independently what a job returns, over the stored tables
registered as views under their own names; tests compare each job with it.
"""

# Europe/Berlin calendar date and wall clock of an epoch-millisecond column.
def local_ts(ms: str) -> str:
    return f"((epoch_ms({ms}) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin')"


def local_day(ms: str) -> str:
    return f"CAST({local_ts(ms)} AS DATE)"


def rnd(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding through a decimal, as the jobs round."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,9)), {digits}) AS DOUBLE)"


# Latest non-null revision of every point, with the deterministic tie-break the
# jobs use: latest fetch, then larger value, resolution name, ingestion date.
def clean_series_cte(fetched_by: str | None = None) -> str:
    """The clean series; with ``fetched_by`` only fetches up to that instant count."""
    cond = "value IS NOT NULL"
    if fetched_by:
        cond += f" AND fetched_at <= TIMESTAMPTZ '{fetched_by}'"
    return f"""
clean_series AS (
  SELECT filter_id, region, resolution, timestamp_ms,
         epoch_ms(timestamp_ms) AT TIME ZONE 'UTC' AS ts_utc,
         {local_day('timestamp_ms')} AS date,
         CAST(year({local_day('timestamp_ms')}) AS BIGINT) AS year,
         CAST(month({local_day('timestamp_ms')}) AS BIGINT) AS month,
         value AS mwh, ingestion_date, fetched_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY filter_id, region, timestamp_ms
      ORDER BY fetched_at DESC, value DESC, resolution DESC, ingestion_date DESC) AS rn
    FROM observations WHERE {cond}) ranked
  WHERE rn = 1
)"""


CLEAN_SERIES_CTE = clean_series_cte()

GENERATION_CODES_SQL = "(2101, 2102, 2103, 2104, 2105, 2106, 3301, 3302, 3303, 3304, 3305, 3306, 520)"

GENERATION_FACTS_CTE = f"""
generation_facts AS (
  SELECT c.filter_id, d.filter_name_en AS energy_source, d.filter_name_de AS energy_source_de,
         d.category, c.region, c.date, c.year, c.month, c.mwh,
         CASE WHEN c.date < DATE '2023-04-15' THEN 'before' ELSE 'after' END AS phaseout_period,
         CASE WHEN c.date BETWEEN DATE '2022-04-15' AND DATE '2023-04-14' THEN 'year_before'
              WHEN c.date BETWEEN DATE '2023-04-15' AND DATE '2024-04-13' THEN 'year_after'
              ELSE 'outside_comparison_window' END AS comparison_window
  FROM clean_series c LEFT JOIN series_catalog d ON c.filter_id = d.filter_id
  WHERE c.filter_id IN {GENERATION_CODES_SQL} AND c.region = 'DE'
    AND c.date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
)"""

PRICE_FACTS_CTE = """
price_facts AS (
  SELECT c.filter_id, d.filter_name_en AS price_area,
         CASE WHEN c.filter_id = 7710 THEN 'Germany' WHEN c.filter_id = 318 THEN 'France' END AS country,
         c.date, c.year, c.month, c.mwh AS eur_per_mwh,
         CASE WHEN c.date < DATE '2023-04-15' THEN 'before' ELSE 'after' END AS phaseout_period
  FROM clean_series c LEFT JOIN series_catalog d ON c.filter_id = d.filter_id
  WHERE c.filter_id IN (7710, 318) AND c.date BETWEEN DATE '2022-01-01' AND DATE '2026-12-31'
)"""

# Unrounded daily means and negative counts of both markets, one row per date.
DAILY_MARKETS_CTE = """
daily_markets AS (
  SELECT date,
         avg(CASE WHEN country = 'Germany' THEN eur_per_mwh END) AS de_avg,
         avg(CASE WHEN country = 'France' THEN eur_per_mwh END) AS fr_avg,
         CASE WHEN count(CASE WHEN country = 'Germany' THEN 1 END) > 0
              THEN CAST(count(CASE WHEN country = 'Germany' AND eur_per_mwh < 0 THEN 1 END) AS BIGINT) END AS de_neg,
         CASE WHEN count(CASE WHEN country = 'France' THEN 1 END) > 0
              THEN CAST(count(CASE WHEN country = 'France' AND eur_per_mwh < 0 THEN 1 END) AS BIGINT) END AS fr_neg
  FROM price_facts GROUP BY date
)"""
