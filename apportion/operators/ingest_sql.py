"""Reference SQL (DuckDB) for weekly report validation and the release-week merge."""

from apportion.operators.dimensions_sql import GEO_DIMENSION_CTE
from apportion.operators.series_sql import HEADLINE_SERIES_CTE, RELEASE_ROWS_CTE
from apportion.operators.sql_text import parse_mdy, with_ctes

CLASSIFIED_REPORTS_CTE = f"""classified AS (
  SELECT *,
         CASE WHEN coalesce(trim(st), '') = '' THEN 'st'
              WHEN endweek IS NULL THEN 'rptdate'
              WHEN c3 IS NULL THEN 'c3' END AS reason
  FROM (SELECT DISTINCT *, {parse_mdy('rptdate')} AS endweek FROM weekly_claims))"""

WEEKLY_CLAIMS_INGEST_SQL = with_ctes(
    [CLASSIFIED_REPORTS_CTE],
    """SELECT st AS stateabb, endweek, c1, c3, c4, c5, c7, c8, c18, loaded_at, c3 + c7 AS ic_headline
FROM classified WHERE reason IS NULL""",
)

WEEKLY_CLAIMS_QUARANTINE_SQL = with_ctes(
    [CLASSIFIED_REPORTS_CTE],
    "SELECT * EXCLUDE (endweek) FROM classified WHERE reason IS NOT NULL",
)

RELEASE_WEEK_UPSERT_SQL = with_ctes(
    [GEO_DIMENSION_CTE, HEADLINE_SERIES_CTE, RELEASE_ROWS_CTE],
    """SELECT h.* FROM headline_series h
WHERE NOT EXISTS (SELECT 1 FROM release_rows r WHERE r.stateabb = h.stateabb AND r.endweek = h.endweek)
UNION ALL
SELECT stateabb, endweek, ic_headline FROM release_rows""",
)
