"""Reference SQL (DuckDB dialect) for the request and response parsing jobs."""

from __future__ import annotations

from riskatlas.functions.requests import DECIMAL_PATTERN
from riskatlas.schemas import FEATURES

_PIECE = "regexp_replace(x, '^\\s+|\\s+$', '', 'g')"

PARSE_FEATURE_TEXT_SQL = f"""WITH p AS (
  SELECT request_id, body, string_split(body, ',') AS pieces FROM risk_requests),
e AS (
  SELECT request_id, pieces,
         CASE WHEN body IS NULL OR regexp_full_match(body, '\\s*', 's') THEN 'empty'
              WHEN len(pieces) <> 9 THEN 'wrong length'
              WHEN NOT list_bool_and(list_transform(pieces, lambda x:
                     regexp_matches({_PIECE}, '{DECIMAL_PATTERN}')
                     AND COALESCE(isfinite(TRY_CAST({_PIECE} AS DOUBLE)), FALSE)))
              THEN 'not numeric' END AS error
  FROM p)
SELECT request_id, """ + ", ".join(
    f"CASE WHEN error IS NULL THEN CAST(regexp_replace(pieces[{i + 1}], '^\\s+|\\s+$', '', 'g') "
    f"AS DOUBLE) END AS {f}" for i, f in enumerate(FEATURES)) + ", error FROM e"

EXTRACT_RISK_SQL = """WITH r AS (
  SELECT request_id, response,
         CASE WHEN json_valid(response) AND json_type(response) = 'ARRAY'
                   AND json_array_length(response) >= 1
                   AND json_type(response, '$[0]') = 'OBJECT' THEN TRUE ELSE FALSE END AS ok
  FROM risk_requests)
SELECT request_id,
       CASE WHEN ok THEN
         CASE WHEN list_contains(json_keys(json_extract(response, '$[0]')), 'risk')
              THEN json_extract_string(response, '$[0].risk') ELSE 'unknown' END
       END AS risk_result,
       CASE WHEN NOT ok THEN 'unusable response' END AS error
FROM r"""
