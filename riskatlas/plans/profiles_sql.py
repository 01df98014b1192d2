"""Reference SQL (DuckDB dialect) for the profiling, link-check and storage
jobs; standalone queries over the raw tables registered under their names."""

from __future__ import annotations

from riskatlas import schemas
from riskatlas.plans.profiles import EVENT_NUMERIC_COLUMNS
from riskatlas.plans.reports_sql import (
    CLEAN_COUNTS_CTE, CLEAN_EVENTS_CTE, WITH_ANALYSIS_COUNTS, WITH_ANALYSIS_EVENTS,
    _clean_event_select, _date_sql,
)


def _describe(table: str, columns: list[str]) -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {table}" for c in columns)
    return f""", v AS (
  {unions})
SELECT column_name, COUNT(value) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
       MIN(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, MAX(value) AS max
FROM v GROUP BY column_name"""


DESCRIBE_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE}" + _describe("clean_events", EVENT_NUMERIC_COLUMNS)

DESCRIBE_COUNTS_SQL = (WITH_ANALYSIS_COUNTS.rstrip()
                       + _describe("analysis_counts", ["articles", "magnitude"]))

DESCRIBE_RISK_INDEX_SQL = WITH_ANALYSIS_EVENTS + """,
idx AS (SELECT country, COALESCE(SUM(risk_index), 0) AS risk_index
        FROM analysis_events GROUP BY country)""" + _describe("idx", ["risk_index"])

_DUCK_TYPE_NAMES = {"bigint": "bigint", "int": "int", "double": "double",
                    "string": "string", "date": "date"}

NULL_PROFILE_SQL = f"WITH {CLEAN_EVENTS_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{schemas.event_type(c)}' AS dtype, "
    f"COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS nulls FROM clean_events"
    for c in schemas.CLEAN_EVENT_COLUMNS if c in schemas.EVENT_FIELDS) + "\nUNION ALL " + \
    "\nUNION ALL ".join(
        f"SELECT '{c}', 'string', COUNT({c}), COUNT(*) - COUNT({c}) FROM clean_events"
        for c in schemas.EVENT_DERIVED)


def _extreme_slot(c: str) -> str:
    t = schemas.event_type(c) if c in schemas.EVENT_FIELDS else "string"
    num = f"CAST({c} AS DOUBLE)" if t in ("bigint", "int", "double") else "CAST(NULL AS DOUBLE)"
    date = c if t == "date" else "CAST(NULL AS DATE)"
    text = c if t == "string" else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{c}' AS column_name, {num} AS value_num, {date} AS value_date, "
            f"{text} AS value_text FROM clean_events WHERE {c} IS NOT NULL")


COLUMN_EXTREMES_SQL = f"WITH {CLEAN_EVENTS_CTE},\nv AS (SELECT DISTINCT * FROM (\n" + \
    "\nUNION ALL ".join(_extreme_slot(c) for c in schemas.CLEAN_EVENT_COLUMNS) + """)),
r AS (SELECT *,
  row_number() OVER (PARTITION BY column_name ORDER BY value_num ASC NULLS LAST,
                     value_date ASC NULLS LAST, value_text ASC NULLS LAST) AS lo,
  row_number() OVER (PARTITION BY column_name ORDER BY value_num DESC NULLS LAST,
                     value_date DESC NULLS LAST, value_text DESC NULLS LAST) AS hi
  FROM v)
SELECT column_name, 'low' AS side, CAST(lo AS INTEGER) AS rank, value_num, value_date, value_text
FROM r WHERE lo <= 5
UNION ALL
SELECT column_name, 'high', CAST(hi AS INTEGER), value_num, value_date, value_text
FROM r WHERE hi <= 5"""

COUNTRY_COVERAGE_SQL = WITH_ANALYSIS_COUNTS.rstrip() + f""", {CLEAN_EVENTS_CTE}
SELECT e.n AS n_events, c.n AS n_counts, e.n = c.n AS same_size
FROM (SELECT COUNT(DISTINCT action_geo_country_code) AS n FROM clean_events) e,
     (SELECT COUNT(DISTINCT country) AS n FROM analysis_counts) c"""

RECONCILE_ROW_COUNTS_SQL = """WITH f AS (
  SELECT source_file, COUNT(*) AS n_rows FROM event_records GROUP BY source_file)
SELECT source_file, n_rows, CAST(SUM(n_rows) OVER () AS BIGINT) AS expected,
       (SELECT COUNT(*) FROM event_records) AS actual, CAST(59 AS INTEGER) AS n_columns
FROM f"""

_FEED = ", ".join(schemas.EVENT_FIELDS)

DAILY_LOAD_AUDIT_SQL = f"""WITH
basic AS (
  SELECT source_file, COUNT(*) AS raw_rows,
         COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(sqldate, '[0-9]{{8}}')
                                            AND try_strptime(sqldate, '%Y%m%d') IS NOT NULL,
                                            FALSE)) AS bad_sqldate,
         COUNT(*) FILTER (WHERE action_geo_country_code IS NULL
                          OR action_geo_country_code = '') AS no_country
  FROM event_records GROUP BY source_file),
dr AS (SELECT source_file, COUNT(*) AS distinct_raw_rows
       FROM (SELECT DISTINCT source_file, {_FEED} FROM event_records) GROUP BY source_file),
cr AS (SELECT source_file, COUNT(*) AS clean_rows
       FROM ({_clean_event_select(("source_file",))}) GROUP BY source_file)
SELECT basic.source_file, raw_rows, distinct_raw_rows, clean_rows, bad_sqldate, no_country
FROM basic LEFT JOIN dr USING (source_file) LEFT JOIN cr USING (source_file)"""

UNION_PARTS_SQL = f"""SELECT {_FEED} FROM event_records
WHERE source_file LIKE '%/year=2024/month=08/day=07/%'"""

_LINKED_ID = ("CASE WHEN regexp_full_match(cameo_event_ids, '[+-]?[0-9]+') "
              "THEN TRY_CAST(cameo_event_ids AS BIGINT) END")
_LINKED_EVENT = ("CASE WHEN regexp_full_match(event_id, '[+-]?[0-9]+') "
                 "THEN TRY_CAST(event_id AS BIGINT) END")

COUNTS_LINK_COVERAGE_SQL = f"""WITH {CLEAN_EVENTS_CTE}, {CLEAN_COUNTS_CTE},
ids AS (SELECT DISTINCT global_event_id AS id FROM clean_events WHERE global_event_id IS NOT NULL)
SELECT matched, COUNT(*) AS n FROM (
  SELECT ({_LINKED_ID}) IN (SELECT id FROM ids) IS TRUE AS matched FROM clean_counts)
GROUP BY matched"""

EVENTS_LINK_COVERAGE_SQL = f"""WITH {CLEAN_EVENTS_CTE}, {CLEAN_COUNTS_CTE},
named AS (SELECT DISTINCT {_LINKED_ID} AS id FROM clean_counts)
SELECT matched, COUNT(*) AS n FROM (
  SELECT global_event_id IN (SELECT id FROM named WHERE id IS NOT NULL) IS TRUE AS matched
  FROM clean_events)
GROUP BY matched"""

_LINKS = f""",
links AS (
  SELECT {_LINKED_EVENT} AS event_id, c.count_type, c.magnitude, c.country AS count_country,
         c.articles, e.action_geo_country_code AS event_country, e.sqldate AS event_date,
         e.event_root_code, e.is_root_event, e.avg_tone
  FROM analysis_counts c JOIN clean_events e ON {_LINKED_EVENT} = e.global_event_id)"""

LINK_COUNTS_TO_EVENTS_SQL = (WITH_ANALYSIS_COUNTS.rstrip() + f", {CLEAN_EVENTS_CTE}" + _LINKS
                             + "\nSELECT * FROM links")

MAGNITUDE_BY_EVENT_ROOT_SQL = (WITH_ANALYSIS_COUNTS.rstrip() + f", {CLEAN_EVENTS_CTE}" + _LINKS
                               + """
SELECT event_root_code, count_type, CAST(COALESCE(SUM(magnitude), 0) AS BIGINT) AS magnitude,
       COUNT(*) AS n_links, COUNT(DISTINCT event_id) AS n_events
FROM links WHERE event_root_code IS NOT NULL AND count_type IS NOT NULL
GROUP BY event_root_code, count_type""")

LABEL_CODES_SQL = WITH_ANALYSIS_EVENTS + """,
names AS (SELECT country_code, MIN(country) AS country_name FROM country_codes GROUP BY 1),
descs AS (SELECT cameo_code, MIN(cameo) AS event_description FROM event_codes GROUP BY 1)
SELECT a.*, names.country_name, descs.event_description,
       CASE a.quad_class WHEN 1 THEN 'verbal cooperation' WHEN 2 THEN 'material cooperation'
            WHEN 3 THEN 'verbal conflict' WHEN 4 THEN 'material conflict' END AS quad_class_name
FROM analysis_events a LEFT JOIN names ON a.country = names.country_code
LEFT JOIN descs ON a.event_code = descs.cameo_code"""

_LINKS_CTE = """links AS (
  SELECT page_url, fetched_at,
         CASE WHEN regexp_full_match(raw, '(".*"|''.*'')', 's') THEN raw[2:-2] ELSE raw END AS href
  FROM (SELECT page_url, fetched_at,
               unnest(regexp_extract_all(html,
                 '(?is)<a\\s(?:[^>]*?\\s)?href\\s*=\\s*("[^"]*"|''[^'']*''|[^\\s"''>]+)', 1)) AS raw
        FROM index_pages))"""

EXTRACT_LINKS_SQL = f"WITH {_LINKS_CTE}\nSELECT * FROM links WHERE href <> ''"

_MANIFEST_CTE = _LINKS_CTE + """,
q AS (
  SELECT page_url, href,
         CASE WHEN regexp_full_match(substr(href, 1, 8), '[0-9]{8}')
              THEN CAST(try_strptime(substr(href, 1, 8), '%Y%m%d') AS DATE) END AS file_date
  FROM links WHERE href <> '' AND starts_with(href, '202')),
manifest AS (
  SELECT feed, href AS file_name, MIN(file_date) AS file_date,
         MIN(regexp_extract(page_url, '^(.*/)', 1) || href) AS url
  FROM (SELECT 'events' AS feed, * FROM q WHERE contains(href, '.export.')
        UNION ALL SELECT 'gkg', * FROM q WHERE contains(href, '.gkg.csv')
        UNION ALL SELECT 'gkgcounts', * FROM q WHERE contains(href, '.gkgcounts.csv'))
  WHERE file_date > DATE '2024-06-01'
  GROUP BY feed, href)"""

FEED_MANIFEST_SQL = f"WITH {_MANIFEST_CTE}\nSELECT * FROM manifest"

PENDING_DOWNLOADS_SQL = f"""WITH {_MANIFEST_CTE},
landed AS (
  SELECT DISTINCT CASE WHEN starts_with(key, 'raw/events/') THEN 'events'
                       WHEN starts_with(key, 'raw/gkg_counts/') THEN 'gkgcounts' END AS feed,
         CAST(try_strptime(regexp_extract(key, 'year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/', 1)
              || regexp_extract(key, 'year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/', 2)
              || regexp_extract(key, 'year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/', 3),
              '%Y%m%d') AS DATE) AS file_date
  FROM object_listing)
SELECT m.* FROM manifest m
WHERE m.feed IN ('events', 'gkgcounts')
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.feed = m.feed AND l.file_date = m.file_date)"""

_INVENTORY_CTE = """inv AS (
  SELECT key AS path, split_part(key, '/', 1) AS zone, split_part(key, '/', 2) AS feed,
         COALESCE(
           CAST(try_strptime(regexp_extract(key, '(^|/)year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})(/|$)', 2)
                || regexp_extract(key, '(^|/)year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})(/|$)', 3)
                || regexp_extract(key, '(^|/)year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})(/|$)', 4),
                '%Y%m%d') AS DATE),
           CAST(try_strptime(regexp_extract(key, '(^|/)date_added=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2),
                '%Y-%m-%d') AS DATE),
           CAST(try_strptime(regexp_extract(key, '(^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2),
                '%Y-%m-%d') AS DATE)) AS file_date,
         size, last_modified
  FROM object_listing
  WHERE (starts_with(key, 'raw/') AND ends_with(lower(key), '.csv'))
     OR (starts_with(key, 'parquet/') AND ends_with(key, '.parquet')))"""

FILE_INVENTORY_SQL = f"WITH {_INVENTORY_CTE}\nSELECT * FROM inv"

PENDING_TRANSFORMS_SQL = f"""WITH {_INVENTORY_CTE}
SELECT DISTINCT r.feed, r.path, r.file_date FROM inv r
WHERE r.zone = 'raw' AND r.file_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM inv p WHERE p.zone = 'parquet' AND p.feed = r.feed
                  AND p.file_date = r.file_date)"""

LOCATE_UNLINKED_REPORTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}, raw AS (
  SELECT DISTINCT {", ".join(schemas.COUNT_FIELDS)} FROM count_records
  WHERE regexp_full_match(COALESCE(cameo_event_ids, ''), '[,\\s]*')),
reports AS (
  SELECT row_number() OVER () AS id, {_date_sql("date")} AS report_date, count_type, TRY_CAST(number AS BIGINT) AS number,
         geo_fullname, source_urls, TRY_CAST(geo_lat AS DOUBLE) AS lat, TRY_CAST(geo_long AS DOUBLE) AS lon FROM raw),
near AS (
  SELECT id, global_event_id AS event_id, abs(report_date - sqldate) AS days,
         2 * 6371 * asin(sqrt(LEAST(1, pow(sin(radians(lat - action_geo_lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(action_geo_lat)) * pow(sin(radians(lon - action_geo_long) / 2), 2)))) AS km
  FROM reports JOIN clean_events ON abs(report_date - sqldate) <= 3 AND global_event_id IS NOT NULL
   AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
   AND action_geo_lat BETWEEN -90 AND 90 AND action_geo_long BETWEEN -180 AND 180
   AND CASE count_type WHEN 'PROTEST' THEN event_root_code = '14' WHEN 'ARREST' THEN event_root_code = '17'
       WHEN 'KIDNAP' THEN event_root_code = '18' WHEN 'KILL' THEN event_root_code IN ('18', '19', '20')
       WHEN 'WOUND' THEN event_root_code IN ('18', '19', '20') ELSE TRUE END),
best AS (SELECT * FROM near WHERE km <= 50
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(km, 3), days, event_id) = 1)
SELECT report_date, count_type, number, geo_fullname, source_urls, event_id, round(km, 3) AS distance_km
FROM reports LEFT JOIN best USING (id)"""

ESCALATION_PATTERNS_SQL = f"""WITH {CLEAN_EVENTS_CTE}, acts AS (
  SELECT actor_1_country_code AS a, actor_2_country_code AS b, sqldate AS d, event_root_code AS c,
         COALESCE(bool_or(quad_class = 4), FALSE) AS conflict
  FROM clean_events WHERE sqldate IS NOT NULL AND actor_1_country_code IS NOT NULL
   AND actor_2_country_code IS NOT NULL AND event_root_code IS NOT NULL GROUP BY ALL),
cases AS (SELECT a, b, d AS day, bool_or(conflict) AS conflict FROM acts GROUP BY ALL),
totals AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (conflict) AS n_conflicts FROM cases),
history AS (SELECT a, b, day, cases.conflict, d, c FROM cases JOIN acts USING (a, b)
            WHERE day - d BETWEEN 1 AND 7),
held AS (
  SELECT DISTINCT a, b, day, conflict, c AS pattern FROM history
  UNION SELECT x.a, x.b, x.day, x.conflict, x.c || '>' || y.c FROM history x JOIN history y
    ON x.a = y.a AND x.b = y.b AND x.day = y.day AND x.d < y.d
  UNION SELECT x.a, x.b, x.day, x.conflict, x.c || '>' || y.c || '>' || z.c FROM history x JOIN history y
    ON x.a = y.a AND x.b = y.b AND x.day = y.day AND x.d < y.d
    JOIN history z ON x.a = z.a AND x.b = z.b AND x.day = z.day AND y.d < z.d)
SELECT pattern, COUNT(*) FILTER (conflict) AS conflicts, COUNT(*) AS cases,
       COUNT(*) FILTER (conflict) / COUNT(*) / (ANY_VALUE(n_conflicts) / ANY_VALUE(n)) AS lift
FROM held, totals GROUP BY pattern
HAVING COUNT(*) FILTER (conflict) >= GREATEST(0.01 * ANY_VALUE(n_conflicts), 1)"""
