"""Oracle SQL (DuckDB) for the fetch and landing jobs, over the stored API tables."""

from gridlens.plans.sql_parts import CLEAN_SERIES_CTE

# Latest index per selected series at the run instant, with its listed buckets.
_REQUESTS = """
li AS (
  SELECT * FROM (
    SELECT i.*, row_number() OVER (PARTITION BY filter_id, region, resolution
                                   ORDER BY fetched_at DESC, http_status DESC, body DESC) AS rn
    FROM chart_index i
    WHERE fetched_at <= TIMESTAMPTZ '{run_at}' AND region = 'DE' AND resolution = 'day'
      AND filter_id IN (SELECT filter_id FROM series_catalog)) WHERE rn = 1),
req AS (
  SELECT DISTINCT filter_id, region, resolution, CAST(b AS BIGINT) AS bucket_ms, fetched_at AS index_fetched_at
  FROM (SELECT *, unnest(CAST(json_extract(body, '$.timestamps') AS BIGINT[])) AS b FROM li
        WHERE http_status = 200 AND body IS NOT NULL)
  WHERE b + CASE WHEN resolution IN ('day', 'week', 'month') THEN 366 ELSE 7 END * CAST(86400000 AS BIGINT)
          >= epoch_ms(DATE '{start}') AND b <= epoch_ms(DATE '{end}') + 86399999)"""

_FETCH = """
seen AS (
  SELECT p.* FROM chart_payloads p SEMI JOIN req USING (filter_id, region, resolution, bucket_ms)
  WHERE p.fetched_at <= TIMESTAMPTZ '{run_at}'),
lp AS (SELECT s.* FROM seen s JOIN (SELECT filter_id, region, resolution, bucket_ms, max(fetched_at) AS fetched_at
                                    FROM seen GROUP BY filter_id, region, resolution, bucket_ms) x
       USING (filter_id, region, resolution, bucket_ms, fetched_at)),
fetched AS (
  SELECT r.filter_id, r.region, r.resolution, r.bucket_ms,
         CAST(coalesce(lp.http_status, 404) AS INTEGER) AS http_status,
         CASE WHEN lp.http_status = 200 THEN lp.body END AS body
  FROM req r LEFT JOIN lp USING (filter_id, region, resolution, bucket_ms))"""

# One row per element of a payload body, with the element as JSON.
_ELEMENTS = """
SELECT {cols}, e FROM (SELECT *, unnest(json_extract(body, '$.series[*]')) AS e FROM {src}
                       WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body))"""

_WELL_FORMED = "(json_type(e) = 'ARRAY' AND json_array_length(e) >= 2)"


def _fill(sql: str, run_at: str, start: str, end: str) -> str:
    return sql.replace("{run_at}", run_at).replace("{start}", start).replace("{end}", end)


RUN_AT = "2026-04-20 12:00:00+00"

BUCKET_INDEX_SCAN_SQL = """
SELECT filter_id, region, resolution, fetched_at, CAST(b AS BIGINT) AS bucket_ms
FROM (SELECT *, unnest(CAST(json_extract(body, '$.timestamps') AS BIGINT[])) AS b FROM chart_index
      WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body))
"""

BUCKET_REQUESTS_SQL = _fill(f"WITH {_REQUESTS} SELECT * FROM req", RUN_AT, "2022-01-01", "2026-04-19")

BUCKET_FETCH_SQL = _fill(f"WITH {_REQUESTS}, {_FETCH} SELECT * FROM fetched", RUN_AT,
                         "2022-01-01", "2026-04-19")

PAYLOAD_UNNEST_SQL = f"""
WITH el AS ({_ELEMENTS.format(cols='filter_id, region, resolution, bucket_ms, fetched_at', src='chart_payloads')})
SELECT filter_id, region, resolution, bucket_ms, fetched_at,
       TRY_CAST(e->>'$[0]' AS BIGINT) AS timestamp_ms, TRY_CAST(e->>'$[1]' AS DOUBLE) AS value
FROM el WHERE {_WELL_FORMED}
"""

PAYLOAD_QUALITY_SQL = f"""
WITH p AS (SELECT * FROM chart_payloads WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
           AND json_type(body, '$.series') = 'ARRAY'),
el AS ({_ELEMENTS.format(cols='filter_id, region, resolution, bucket_ms, fetched_at', src='p')}),
c AS (SELECT filter_id, region, resolution, bucket_ms, fetched_at,
             count(*) FILTER (WHERE NOT {_WELL_FORMED} OR e IS NULL) AS malformed,
             count(*) FILTER (WHERE {_WELL_FORMED} AND json_type(e, '$[1]') = 'NULL') AS null_values,
             count(*) FILTER (WHERE {_WELL_FORMED} AND json_type(e, '$[1]') = 'VARCHAR') AS string_values,
             count(*) FILTER (WHERE {_WELL_FORMED} AND (TRY_CAST(e->>'$[0]' AS BIGINT) < bucket_ms OR
                TRY_CAST(e->>'$[0]' AS BIGINT) >= bucket_ms + CASE WHEN resolution IN ('day', 'week', 'month')
                THEN 366 ELSE 7 END * CAST(86400000 AS BIGINT))) AS outside_bucket
      FROM el GROUP BY ALL)
SELECT p.filter_id, p.region, p.resolution, p.bucket_ms, p.fetched_at,
       CAST(json_array_length(p.body, '$.series') AS BIGINT) AS elements,
       CAST(coalesce(c.malformed, 0) AS BIGINT) AS malformed, CAST(coalesce(c.null_values, 0) AS BIGINT) AS null_values,
       CAST(coalesce(c.string_values, 0) AS BIGINT) AS string_values,
       CAST(coalesce(c.outside_bucket, 0) AS BIGINT) AS outside_bucket
FROM p LEFT JOIN c USING (filter_id, region, resolution, bucket_ms, fetched_at)
"""

INDEX_PAYLOAD_CONSISTENCY_SQL = """
WITH m AS (
  SELECT p.filter_id, p.region, p.resolution, p.bucket_ms, p.fetched_at,
         (SELECT max(i.fetched_at) FROM chart_index i WHERE i.filter_id = p.filter_id AND i.region = p.region
            AND i.resolution = p.resolution AND i.fetched_at <= p.fetched_at) AS index_fetched_at
  FROM chart_payloads p)
SELECT m.*, EXISTS (SELECT 1 FROM chart_index i WHERE i.filter_id = m.filter_id AND i.region = m.region
                      AND i.resolution = m.resolution AND i.fetched_at = m.index_fetched_at
                      AND i.http_status = 200 AND json_valid(i.body)
                      AND list_contains(CAST(json_extract(i.body, '$.timestamps') AS BIGINT[]), m.bucket_ms)) AS listed
FROM m
"""



def _api_vs_raw() -> str:
    return f"""
WITH {CLEAN_SERIES_CTE},
u AS ({PAYLOAD_UNNEST_SQL}),
a AS (SELECT filter_id, region, timestamp_ms, first(value ORDER BY fetched_at DESC, value DESC) AS api_value
      FROM u WHERE value IS NOT NULL GROUP BY ALL)
SELECT filter_id, region, timestamp_ms, a.api_value, c.mwh AS raw_value,
       CASE WHEN c.mwh IS NULL THEN 'api_only' WHEN a.api_value IS NULL THEN 'raw_only'
            WHEN a.api_value = c.mwh THEN 'equal' ELSE 'differ' END AS status
FROM a FULL OUTER JOIN (SELECT filter_id, region, timestamp_ms, mwh FROM clean_series) c
  USING (filter_id, region, timestamp_ms)
"""


API_VS_RAW_RECONCILIATION_SQL = _api_vs_raw()


def _fetched_rows(run_at: str, start: str, end: str, ingestion: str) -> str:
    return _fill(f"""
WITH {_REQUESTS}, {_FETCH},
el AS ({_ELEMENTS.format(cols='filter_id, region, resolution', src='fetched')})
SELECT filter_id, region, resolution, TRY_CAST(e->>'$[0]' AS BIGINT) AS timestamp_ms,
       TRY_CAST(e->>'$[1]' AS DOUBLE) AS value, DATE '{ingestion}' AS ingestion_date,
       TIMESTAMPTZ '{run_at}' AS fetched_at
FROM el WHERE {_WELL_FORMED}
  AND TRY_CAST(e->>'$[0]' AS BIGINT) BETWEEN epoch_ms(DATE '{start}') AND epoch_ms(DATE '{end}') + 86399999
""", run_at, start, end)


BACKFILL_RANGE_SQL = _fetched_rows(RUN_AT, "2022-01-01", "2026-04-19", "2026-04-20")
DAILY_INCREMENT_SQL = _fetched_rows(RUN_AT, "2026-04-19", "2026-04-19", "2026-04-20")

# Landing validation: one row per line with its problems and typed fields.
_PARSED = """
js AS (
  SELECT *, CASE WHEN trim(line) <> '' AND json_valid(line) THEN line END AS j FROM landing_lines),
parsed AS (
  SELECT file_path, line_no, line, j, trim(line) = '' AS empty,
         coalesce(json_type(j) = 'OBJECT', false) AS valid_json,
         TRY_CAST(j->>'$.filter_id' AS BIGINT) AS filter_id, j->>'$.region' AS region,
         j->>'$.resolution' AS resolution, TRY_CAST(j->>'$.timestamp_ms' AS BIGINT) AS timestamp_ms,
         TRY_CAST(j->>'$.value' AS DOUBLE) AS value, TRY_CAST(j->>'$.ingestion_date' AS DATE) AS ingestion_date,
         TRY_CAST(j->>'$.fetched_at' AS TIMESTAMPTZ) AS fetched_at
  FROM js),
checked AS (
  SELECT *,
    valid_json AND len(list_filter(json_keys(j), lambda k: k NOT IN
      ('filter_id', 'region', 'resolution', 'timestamp_ms', 'value', 'ingestion_date', 'fetched_at'))) > 0 AS unknown,
    valid_json AND NOT (coalesce(json_type(j, '$.filter_id'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.region'), 'NULL') <> 'NULL'
      AND coalesce(json_type(j, '$.resolution'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.timestamp_ms'), 'NULL') <> 'NULL'
      AND coalesce(json_type(j, '$.ingestion_date'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.fetched_at'), 'NULL') <> 'NULL') AS missing,
    valid_json AND (
      (coalesce(json_type(j, '$.filter_id'), 'NULL') <> 'NULL' AND filter_id IS NULL)
      OR (coalesce(json_type(j, '$.timestamp_ms'), 'NULL') <> 'NULL' AND timestamp_ms IS NULL)
      OR (coalesce(json_type(j, '$.value'), 'NULL') <> 'NULL' AND value IS NULL)
      OR (coalesce(json_type(j, '$.ingestion_date'), 'NULL') <> 'NULL' AND ingestion_date IS NULL)
      OR (coalesce(json_type(j, '$.fetched_at'), 'NULL') <> 'NULL' AND fetched_at IS NULL)) AS bad_type
  FROM parsed)"""

REQUIRED_FIELDS_CHECK_SQL = f"""
WITH {_PARSED}
SELECT file_path, CAST(count(*) FILTER (WHERE NOT empty) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE NOT empty AND NOT valid_json) AS BIGINT) AS invalid_json,
       CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS missing_required,
       CAST(count(*) FILTER (WHERE unknown) AS BIGINT) AS unknown_fields,
       CAST(count(*) FILTER (WHERE bad_type) AS BIGINT) AS bad_type,
       count(*) FILTER (WHERE (NOT empty AND NOT valid_json) OR missing OR unknown OR bad_type) = 0 AS loadable
FROM checked GROUP BY file_path
"""

LANDING_QUARANTINE_LOAD_SQL = f"""
WITH {_PARSED}
SELECT filter_id, region, resolution, timestamp_ms, value, ingestion_date, fetched_at
FROM checked WHERE NOT empty AND valid_json AND NOT unknown AND NOT missing AND NOT bad_type
"""

LANDING_LOAD_SQL = f"""
WITH {_PARSED}
SELECT filter_id, region, resolution, timestamp_ms, value, ingestion_date, fetched_at
FROM checked WHERE NOT empty AND NOT EXISTS (
  SELECT 1 FROM checked b WHERE NOT b.empty AND (NOT b.valid_json OR b.unknown OR b.missing OR b.bad_type))
"""

_PATH = r"'^raw/filter=(-?\d+)/region=([^/]+)/resolution=([^/]+)/dt=(\d{4}-\d{2}-\d{2})/(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})\.jsonl$'"

LANDING_FILE_INVENTORY_SQL = f"""
WITH {_PARSED},
p AS (SELECT *, regexp_matches(file_path, {_PATH}) AS m FROM checked),
q AS (SELECT *, CASE WHEN m THEN CAST(regexp_extract(file_path, {_PATH}, 1) AS BIGINT) END AS path_filter_id,
             CASE WHEN m THEN regexp_extract(file_path, {_PATH}, 2) END AS path_region,
             CASE WHEN m THEN regexp_extract(file_path, {_PATH}, 3) END AS path_resolution,
             CASE WHEN m THEN CAST(regexp_extract(file_path, {_PATH}, 5) AS DATE) END AS path_start,
             CASE WHEN m THEN CAST(regexp_extract(file_path, {_PATH}, 6) AS DATE) END AS path_end FROM p)
SELECT file_path, path_filter_id, path_region, path_resolution, path_start, path_end,
       CAST(count(*) FILTER (WHERE NOT empty) AS BIGINT) AS lines,
       CAST(count(DISTINCT timestamp_ms) FILTER (WHERE valid_json) AS BIGINT) AS points,
       CAST(count(*) FILTER (WHERE valid_json AND (filter_id IS DISTINCT FROM path_filter_id
            OR region IS DISTINCT FROM path_region OR resolution IS DISTINCT FROM path_resolution)) AS BIGINT) AS mismatched,
       CAST(count(*) FILTER (WHERE valid_json AND (timestamp_ms < epoch_ms(path_start)
            OR timestamp_ms > epoch_ms(path_end) + 86399999)) AS BIGINT) AS out_of_range
FROM q GROUP BY ALL
"""
