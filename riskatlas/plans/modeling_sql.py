"""Reference SQL (DuckDB dialect) for the feature and statistics jobs;
standalone queries over the raw tables registered under their names."""

from __future__ import annotations

from itertools import product

from riskatlas.operators.features import TEST_SPLIT_BELOW
from riskatlas.plans.reports_sql import WITH_ANALYSIS_EVENTS
from riskatlas.schemas import FEATURES, LABEL

_DICTIONARY_CTE = """dictionary AS (
  SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS country_num
  FROM (SELECT DISTINCT action_geo_country_code AS country FROM clean_events
        WHERE action_geo_country_code IS NOT NULL))"""

_FEATURES_CTE = """features AS (
  SELECT a.event_id,
         CASE WHEN regexp_full_match(a.event_code, '[+-]?[0-9]+')
              THEN TRY_CAST(a.event_code AS INTEGER) END AS cameo,
         a.mentions, a.tone,
         CAST(year(a.event_date) AS INTEGER) AS year,
         CAST(month(a.event_date) AS INTEGER) AS month,
         CAST(day(a.event_date) AS INTEGER) AS day,
         CAST(isodow(a.event_date) - 1 AS INTEGER) AS day_of_week,
         CAST(dayofyear(a.event_date) AS INTEGER) AS day_of_year,
         d.country_num, a.risk_index
  FROM analysis_events a LEFT JOIN dictionary d ON a.country = d.country)"""

_SPLIT = (f"CASE WHEN substr(md5(CAST(event_id AS VARCHAR)), 1, 4) < '{TEST_SPLIT_BELOW}' "
          "THEN 'test' ELSE 'train' END")

WITH_FEATURES = WITH_ANALYSIS_EVENTS.rstrip() + f",\n{_DICTIONARY_CTE},\n{_FEATURES_CTE}\n"

COUNTRY_DICTIONARY_SQL = WITH_ANALYSIS_EVENTS.rstrip() + f",\n{_DICTIONARY_CTE}\n" + \
    "SELECT * FROM dictionary"

FEATURE_TABLE_SQL = WITH_FEATURES + "SELECT * FROM features"

FEATURES_CSV_ROUNDTRIP_SQL = FEATURE_TABLE_SQL

TRAIN_TEST_SPLIT_SQL = WITH_FEATURES + f"SELECT event_id, {_SPLIT} AS split FROM features"

_MODEL_ROWS_CTE = (",\nmodel_rows AS (SELECT *, " + _SPLIT + " AS split FROM features WHERE "
                   + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES + [LABEL]) + ")")

STANDARDIZE_FEATURES_SQL = WITH_FEATURES.rstrip() + _MODEL_ROWS_CTE + ",\ns AS (SELECT " + \
    ", ".join(f"AVG({f}) AS {f}_m, STDDEV_POP({f}) AS {f}_s" for f in FEATURES) + \
    " FROM model_rows WHERE split = 'train')\nSELECT event_id, split, " + \
    ", ".join(f"CASE WHEN s.{f}_s = 0 OR s.{f}_s IS NULL THEN {f} - s.{f}_m "
              f"ELSE ({f} - s.{f}_m) / s.{f}_s END AS {f}" for f in FEATURES) + \
    ", risk_index FROM model_rows, s"

_COLUMNS = FEATURES + [LABEL]


def _pair(a: str, b: str) -> str:
    if a == b:
        return (f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN STDDEV_SAMP({a}) > 0 THEN 1.0 END "
                f"AS r FROM features")
    return f"SELECT '{a}', '{b}', corr({a}, {b}) FROM features"


_MATRIX_CTE = ",\nmatrix AS (" + "\n  UNION ALL ".join(
    _pair(a, b) for a, b in product(_COLUMNS, _COLUMNS)) + ")\n"

CORRELATION_MATRIX_SQL = WITH_FEATURES.rstrip() + _MATRIX_CTE + "SELECT * FROM matrix"

TARGET_CORRELATIONS_SQL = WITH_FEATURES.rstrip() + _MATRIX_CTE + f"""
SELECT a AS feature, r,
       CAST(rank() OVER (ORDER BY r DESC NULLS LAST) AS INTEGER) AS position
FROM (SELECT a, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM matrix
      WHERE b = '{LABEL}' AND a <> '{LABEL}')"""

FEATURE_TRENDS_SQL = WITH_FEATURES + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, regr_count({LABEL}, {f}) AS n, "
    f"CASE WHEN regr_count({LABEL}, {f}) >= 2 AND regr_sxx({LABEL}, {f}) > 0 "
    f"THEN regr_slope({LABEL}, {f}) END AS slope, "
    f"CASE WHEN regr_count({LABEL}, {f}) >= 2 AND regr_sxx({LABEL}, {f}) > 0 "
    f"THEN regr_intercept({LABEL}, {f}) END AS intercept FROM features"
    for f in ("mentions", "tone", "cameo"))
