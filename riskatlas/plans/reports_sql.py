"""Reference SQL (DuckDB dialect) stating what the analysis jobs return.

Each constant is a standalone query over the raw tables registered as views
under their own names (``event_records``, ``count_records``,
``country_codes``...).  The tests run them in DuckDB and compare the result
with the Spark job of the same name.  The shared prefixes rebuild the clean
and analysis tables so every statement reads the raw tables only.
"""

from __future__ import annotations

from riskatlas import schemas


def _date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END")


_DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def _clean_event_select(keep: tuple[str, ...] = ()) -> str:
    cols = list(keep)
    for n in schemas.EVENT_FIELDS:
        if n in schemas.EVENT_DATES:
            cols.append(f"{_date_sql(n)} AS {n}")
        elif n in schemas.EVENT_NUMERIC:
            cols.append(f"TRY_CAST({n} AS {_DUCK_TYPES[schemas.EVENT_NUMERIC[n]]}) AS {n}")
        elif n in schemas.EVENT_UPPERCASE:
            cols.append(f"NULLIF(upper({n}), '') AS {n}")
        else:
            cols.append(f"NULLIF({n}, '') AS {n}")
    for n in schemas.EVENT_FEATURE_ID_SPLITS:
        v = f"upper({n})" if n in schemas.EVENT_UPPERCASE else n
        cols.append(f"NULLIF(regexp_extract({v}, '^[0-9]+$', 0), '') AS {n}_num")
        cols.append(f"NULLIF(regexp_extract({v}, '^[^0-9]+$', 0), '') AS {n}_text")
    return "SELECT DISTINCT " + ", ".join(cols) + " FROM event_records"


def _clean_count_select() -> str:
    cols = []
    for n in schemas.COUNT_FIELDS:
        if n == "date":
            cols.append(f"{_date_sql(n)} AS {n}")
        elif n in schemas.COUNT_NUMERIC:
            cols.append(f"TRY_CAST({n} AS {_DUCK_TYPES[schemas.COUNT_NUMERIC[n]]}) AS {n}")
        elif n == "cameo_event_ids":
            cols.append(f"unnest(string_split({n}, ',')) AS {n}")
        else:
            cols.append(n)
    return ("SELECT DISTINCT * FROM (SELECT " + ", ".join(cols)
            + " FROM count_records WHERE cameo_event_ids IS NOT NULL)")


# The clean event and counts tables.
CLEAN_EVENTS_CTE = f"clean_events AS ({_clean_event_select()})"
CLEAN_COUNTS_CTE = f"clean_counts AS ({_clean_count_select()})"

# Non-root events with a country, renamed, with the per-event risk index.
ANALYSIS_EVENTS_CTE = """analysis_events AS (
  SELECT global_event_id AS event_id, sqldate AS event_date, is_root_event AS is_root,
         event_code, quad_class, goldstein_scale AS goldstein, num_mentions AS mentions,
         num_articles AS articles, avg_tone AS tone, action_geo_country_code AS country,
         source_url, CAST(num_mentions AS DOUBLE) * avg_tone AS risk_index
  FROM clean_events
  WHERE action_geo_country_code IS NOT NULL AND is_root_event = 0)"""

# Counts with an upper-case, non-empty country.
ANALYSIS_COUNTS_CTE = """analysis_counts AS (
  SELECT numarts AS articles, count_type, number AS magnitude, upper(geo_country_code) AS country,
         cameo_event_ids AS event_id, source_urls
  FROM clean_counts
  WHERE upper(geo_country_code) IS NOT NULL AND upper(geo_country_code) <> '')"""

# Events with a country, every root value, with the score analyses' names.
SCORED_EVENTS_CTE = """scored AS (
  SELECT *, action_geo_country_code AS country, goldstein_scale AS goldstein
  FROM clean_events WHERE action_geo_country_code IS NOT NULL)"""

WITH_ANALYSIS_EVENTS = f"WITH {CLEAN_EVENTS_CTE},\n{ANALYSIS_EVENTS_CTE}\n"
WITH_SCORED_EVENTS = f"WITH {CLEAN_EVENTS_CTE},\n{SCORED_EVENTS_CTE}\n"
WITH_ANALYSIS_COUNTS = f"WITH {CLEAN_COUNTS_CTE},\n{ANALYSIS_COUNTS_CTE}\n"

CLEAN_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE} SELECT * FROM clean_events"
CLEAN_COUNTS_SQL = f"WITH {CLEAN_COUNTS_CTE} SELECT * FROM clean_counts"
ANALYSIS_EVENTS_SQL = WITH_ANALYSIS_EVENTS + "SELECT * FROM analysis_events"
ANALYSIS_COUNTS_SQL = WITH_ANALYSIS_COUNTS + "SELECT * FROM analysis_counts"

ROWS_MISSING_COUNTRY_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT global_event_id, sqldate, date_added, action_geo_type, action_geo_fullname, source_url
FROM clean_events WHERE action_geo_country_code IS NULL"""

COUNTRY_RISK_INDEX_SQL = WITH_ANALYSIS_EVENTS + """
SELECT country, COALESCE(SUM(risk_index), 0) AS risk_index
FROM analysis_events GROUP BY country ORDER BY risk_index DESC, country"""

BEST_COUNTRIES_SQL = WITH_ANALYSIS_EVENTS + """,
idx AS (SELECT country, COALESCE(SUM(risk_index), 0) AS risk_index
        FROM analysis_events GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY risk_index DESC, country) AS INTEGER) AS rank,
       country, risk_index
FROM idx ORDER BY risk_index DESC, country LIMIT 10"""

WORST_COUNTRIES_SQL = WITH_ANALYSIS_EVENTS + """,
idx AS (SELECT country, COALESCE(SUM(risk_index), 0) AS risk_index
        FROM analysis_events GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY risk_index ASC, country) AS INTEGER) AS rank,
       country, risk_index
FROM idx ORDER BY risk_index ASC, country LIMIT 10"""

COUNTRY_DRILLDOWN_SQL = WITH_ANALYSIS_EVENTS + """
SELECT *, rank() OVER (ORDER BY risk_index ASC NULLS LAST) AS worst_rank
FROM analysis_events WHERE country = 'US'"""

COUNTRY_RISK_TIMELINE_SQL = WITH_ANALYSIS_EVENTS + """
SELECT country, event_date, COALESCE(SUM(risk_index), 0) AS risk_index, COUNT(*) AS n_events
FROM analysis_events WHERE event_date IS NOT NULL GROUP BY country, event_date"""

RISK_INDEX_BY_QUAD_CLASS_SQL = WITH_ANALYSIS_EVENTS + """
SELECT country, quad_class, COALESCE(SUM(risk_index), 0) AS risk_index, COUNT(*) AS n_events
FROM analysis_events WHERE quad_class IS NOT NULL GROUP BY country, quad_class"""

COUNTRY_RISK_REPORT_SQL = WITH_ANALYSIS_EVENTS + """,
per AS (SELECT country, COALESCE(SUM(risk_index), 0) AS risk_index, COUNT(*) AS n_events,
               AVG(tone) AS mean_tone
        FROM analysis_events GROUP BY country),
names AS (SELECT country_code, MIN(country) AS country_name FROM country_codes
          GROUP BY country_code)
SELECT per.country, names.country_name, per.risk_index,
       CAST(rank() OVER (ORDER BY per.risk_index ASC) AS INTEGER) AS risk_rank,
       per.n_events, per.mean_tone
FROM per LEFT JOIN names ON per.country = names.country_code"""

RANK_EVENTS_SQL = WITH_ANALYSIS_EVENTS + """
SELECT *, rank() OVER (ORDER BY goldstein DESC NULLS LAST, articles DESC NULLS LAST)
          AS position_rank
FROM analysis_events"""

EVENTS_BY_COUNTRY_CODE_SQL = WITH_SCORED_EVENTS + """
SELECT country, event_code, COUNT(*) AS n FROM scored
WHERE event_code IS NOT NULL GROUP BY country, event_code"""

GOLDSTEIN_STATS_SQL = WITH_SCORED_EVENTS + """
SELECT country, event_code, goldstein, quantile_cont(goldstein, 0.5) AS median,
       AVG(goldstein) AS mean
FROM scored WHERE country IS NOT NULL AND event_code IS NOT NULL AND goldstein IS NOT NULL
GROUP BY country, event_code, goldstein"""

CODE_GOLDSTEIN_COUNTS_SQL = WITH_SCORED_EVENTS + """
SELECT event_code, goldstein, COUNT(*) AS n FROM scored
WHERE event_code IS NOT NULL AND goldstein IS NOT NULL GROUP BY event_code, goldstein"""

GOLDSTEIN_DISTRIBUTION_SQL = WITH_SCORED_EVENTS + """
SELECT goldstein, COUNT(event_code) AS n FROM scored
WHERE goldstein IS NOT NULL GROUP BY goldstein"""

GOLDSTEIN_DICTIONARY_SQL = WITH_SCORED_EVENTS + """
SELECT DISTINCT event_code, goldstein FROM scored
WHERE event_code IS NOT NULL AND goldstein IS NOT NULL"""

HEAD_PER_GROUP_SQL = WITH_SCORED_EVENTS + """,
g AS (SELECT event_code, goldstein, global_event_id, country,
             row_number() OVER (PARTITION BY event_code, goldstein ORDER BY global_event_id) AS rn,
             rank() OVER (PARTITION BY event_code, goldstein ORDER BY global_event_id) AS rk
      FROM scored WHERE event_code IS NOT NULL AND goldstein IS NOT NULL)
SELECT event_code, goldstein, global_event_id, country, CAST(rk AS INTEGER) AS group_rank
FROM g WHERE rn <= 6"""

PREVIEW_ROWS_SQL = WITH_ANALYSIS_EVENTS + """
(SELECT 'head' AS side, * FROM analysis_events ORDER BY event_id ASC NULLS LAST LIMIT 10)
UNION ALL
(SELECT 'tail' AS side, * FROM analysis_events ORDER BY event_id DESC NULLS LAST LIMIT 10)"""

MENTIONS_VS_ARTICLES_SQL = WITH_ANALYSIS_EVENTS + """,
t AS (
  SELECT 'with_country' AS scope,
         CAST(COALESCE(SUM(num_mentions), 0) AS BIGINT) AS mentions,
         CAST(COALESCE(SUM(num_articles), 0) AS BIGINT) AS articles
  FROM clean_events WHERE action_geo_country_code IS NOT NULL
  UNION ALL
  SELECT 'non_root', CAST(COALESCE(SUM(mentions), 0) AS BIGINT),
         CAST(COALESCE(SUM(articles), 0) AS BIGINT)
  FROM analysis_events)
SELECT scope, mentions, articles, mentions = articles AS equal, mentions - articles AS delta,
       CASE WHEN mentions <> 0 THEN (mentions - articles) * 100.0 / mentions END AS delta_pct
FROM t"""

VALUE_COUNTS_EVENTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT column_name, value, COUNT(*) AS n FROM (
  SELECT 'global_event_id' AS column_name, CAST(global_event_id AS VARCHAR) AS value FROM clean_events
  UNION ALL SELECT 'action_geo_country_code', action_geo_country_code FROM clean_events
  UNION ALL SELECT 'is_root_event', CAST(is_root_event AS VARCHAR) FROM clean_events
  UNION ALL SELECT 'quad_class', CAST(quad_class AS VARCHAR) FROM clean_events)
WHERE value IS NOT NULL GROUP BY column_name, value"""

VALUE_COUNTS_COUNTS_SQL = f"""WITH {CLEAN_COUNTS_CTE}
SELECT column_name, value, COUNT(*) AS n FROM (
  SELECT 'geo_country_code' AS column_name, geo_country_code AS value FROM clean_counts
  UNION ALL SELECT 'object_type', object_type FROM clean_counts
  UNION ALL SELECT 'geo_type', CAST(geo_type AS VARCHAR) FROM clean_counts
  UNION ALL SELECT 'count_type', count_type FROM clean_counts
  UNION ALL SELECT 'cameo_event_ids', cameo_event_ids FROM clean_counts)
WHERE value IS NOT NULL GROUP BY column_name, value"""

MAGNITUDE_BY_COUNTRY_SQL = WITH_ANALYSIS_COUNTS + """
SELECT country, count_type, CAST(COALESCE(SUM(magnitude), 0) AS BIGINT) AS magnitude
FROM analysis_counts WHERE count_type IS NOT NULL GROUP BY country, count_type"""

REPORT_TOTALS_BY_COUNTRY_SQL = """WITH reports AS (
  SELECT DISTINCT date, numarts, count_type, number, object_type, geo_type, geo_fullname,
         geo_country_code, geo_adm1_code, geo_lat, geo_long, geo_feature_id,
         cameo_event_ids, sources, source_urls
  FROM count_records)
SELECT upper(geo_country_code) AS country, count_type,
       CAST(SUM(COALESCE(TRY_CAST(number AS BIGINT), 0)) AS BIGINT) AS magnitude,
       COUNT(*) AS n_reports
FROM reports
WHERE upper(geo_country_code) IS NOT NULL AND upper(geo_country_code) <> ''
  AND count_type IS NOT NULL AND count_type <> ''
GROUP BY 1, 2"""

# Non-root events with a country, all columns, and their part of the index.
WITH_RISK_EVENTS = f"""WITH {CLEAN_EVENTS_CTE}, risk AS (
  SELECT *, COALESCE(num_mentions * avg_tone, 0) AS part, action_geo_country_code AS country
  FROM clean_events WHERE action_geo_country_code IS NOT NULL AND is_root_event = 0)
"""

RISK_BY_PLACE_LEVEL_SQL = WITH_RISK_EVENTS + """
SELECT 'world' AS level, NULL AS country, NULL AS region, NULL AS place, COUNT(*) AS n_events, SUM(part) AS risk_index
FROM risk HAVING COUNT(*) > 0
UNION ALL SELECT 'country', country, NULL, NULL, COUNT(*), SUM(part) FROM risk GROUP BY country
UNION ALL SELECT 'region', country, action_geo_adm1_code, NULL, COUNT(*), SUM(part)
FROM risk GROUP BY country, action_geo_adm1_code
UNION ALL SELECT 'place', country, action_geo_adm1_code, action_geo_fullname, COUNT(*), SUM(part)
FROM risk GROUP BY country, action_geo_adm1_code, action_geo_fullname"""

RISK_HOT_SPOTS_SQL = WITH_RISK_EVENTS + """, cells AS (
  SELECT CAST(LEAST(floor(action_geo_lat), 89) AS INTEGER) AS lat_cell,
         CAST(CASE WHEN action_geo_long = 180 THEN -180 ELSE floor(action_geo_long) END AS INTEGER) AS lon_cell,
         COUNT(*) AS n_events, SUM(part) AS risk_index
  FROM risk WHERE action_geo_lat BETWEEN -90 AND 90 AND action_geo_long BETWEEN -180 AND 180 GROUP BY 1, 2),
world AS (SELECT COUNT(*) AS n, AVG(risk_index) AS m, STDDEV_POP(risk_index) AS s FROM cells),
around AS (
  SELECT a.lat_cell, a.lon_cell, COUNT(*) AS k, SUM(b.risk_index) AS near
  FROM cells a JOIN cells b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) IN (0, 1, 359)
  GROUP BY 1, 2)
SELECT lat_cell, lon_cell, n_events, risk_index, CAST(k AS INTEGER) AS k,
       (near - k * m) / NULLIF(s * sqrt(GREATEST((n * k - k * k) / NULLIF(n - 1, 0), 0)), 0) AS hot_spot
FROM cells JOIN around USING (lat_cell, lon_cell), world"""

RISK_INDEX_REVISIONS_SQL = WITH_RISK_EVENTS + """, days AS (
  SELECT DISTINCT country, sqldate, date_added FROM risk WHERE sqldate IS NOT NULL AND date_added IS NOT NULL)
SELECT d.country, d.sqldate AS event_date, d.date_added AS known_on,
       COUNT(*) FILTER (r.date_added = d.date_added) AS new_events, COUNT(*) AS n_events, SUM(part) AS risk_index
FROM days d JOIN risk r ON r.country = d.country AND r.sqldate = d.sqldate AND r.date_added <= d.date_added
GROUP BY 1, 2, 3"""
