"""Reference SQL (DuckDB dialect) for the lake jobs."""

from __future__ import annotations

from riskatlas.operators.curate import GOLD_COUNT_COLUMNS, GOLD_EVENT_COLUMNS
from riskatlas.plans.reports_sql import CLEAN_COUNTS_CTE, CLEAN_EVENTS_CTE


GOLD_EVENTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT DISTINCT {", ".join(GOLD_EVENT_COLUMNS)} FROM clean_events
WHERE action_geo_country_code IS NOT NULL AND is_root_event = 0"""

GOLD_COUNTS_SQL = f"""WITH {CLEAN_COUNTS_CTE}
SELECT DISTINCT {", ".join(GOLD_COUNT_COLUMNS)} FROM clean_counts"""

REGISTER_LAKE_SQL = f"""WITH {CLEAN_EVENTS_CTE}, {CLEAN_COUNTS_CTE}
SELECT 'events' AS table_name,
       COUNT(DISTINCT date_added) + MAX(CASE WHEN date_added IS NULL THEN 1 ELSE 0 END)
         AS partitions,
       COUNT(*) AS n_rows
FROM clean_events
UNION ALL
SELECT 'gkg_counts', COUNT(DISTINCT date) + MAX(CASE WHEN date IS NULL THEN 1 ELSE 0 END),
       COUNT(*)
FROM clean_counts"""
