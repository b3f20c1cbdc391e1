"""Reference SQL (DuckDB) for the headline series queries."""

from apportion.operators.dimensions_sql import GEO_DIMENSION_CTE
from apportion.operators.sql_text import parse_mdy, with_ctes

HEADLINE_SERIES_CTE = f"""headline_series AS (
  SELECT st AS stateabb, endweek, c3 + c7 AS ic_headline
  FROM (SELECT DISTINCT *, {parse_mdy('rptdate')} AS endweek FROM weekly_claims)
  WHERE endweek >= DATE '2020-03-14')"""

RELEASE_ROWS_CTE = """release_rows AS (
  SELECT g.stateabb, DATE '2020-05-23' AS endweek, r.initialclaims_may23 AS ic_headline
  FROM advance_release r JOIN geo_dimension g ON g.statename = r.STATE)"""

APPEND_RELEASE_CTE = """append_release AS (
  SELECT stateabb, endweek, ic_headline FROM headline_series
  UNION ALL
  SELECT stateabb, endweek, ic_headline FROM release_rows)"""

HEADLINES = [GEO_DIMENSION_CTE, HEADLINE_SERIES_CTE, RELEASE_ROWS_CTE, APPEND_RELEASE_CTE]

HEADLINE_SERIES_SQL = with_ctes([HEADLINE_SERIES_CTE], "SELECT * FROM headline_series")

APPEND_RELEASE_SQL = with_ctes(HEADLINES, "SELECT * FROM append_release")

CLEANED_RELEASE_HEADLINES_SQL = with_ctes(
    [
        GEO_DIMENSION_CTE,
        HEADLINE_SERIES_CTE,
        """cleaned AS (
  SELECT r.initialclaims_may23,
         regexp_replace(regexp_replace(r.STATE, '[\\s*]+$', ''), '^\\s+', '') AS name
  FROM advance_release r)""",
        """resolved AS (
  SELECT c.initialclaims_may23,
         CASE WHEN c.name LIKE 'The %'
                   AND substr(c.name, 5) IN (SELECT statename FROM geo_dimension)
              THEN substr(c.name, 5) ELSE c.name END AS name
  FROM cleaned c)""",
    ],
    """
SELECT stateabb, endweek, ic_headline FROM headline_series
UNION ALL
SELECT g.stateabb, DATE '2020-05-23', r.initialclaims_may23
FROM resolved r JOIN geo_dimension g ON g.statename = r.name""",
)

UNPIVOT_PUA_WEEKS_CTE = """unpivot_pua_weeks AS (
  SELECT STATE, DATE '2020-05-02' AS endweek, may2_pua_claims AS pua_ic FROM pua_release
  UNION ALL
  SELECT STATE, DATE '2020-05-09', may9_pua_claims FROM pua_release)"""

UNPIVOT_PUA_WEEKS_SQL = with_ctes([UNPIVOT_PUA_WEEKS_CTE], "SELECT * FROM unpivot_pua_weeks")

ADD_SUPPLEMENT_SQL = with_ctes(
    HEADLINES
    + [
        UNPIVOT_PUA_WEEKS_CTE,
        """supplement AS (
  SELECT g.stateabb, u.endweek, u.pua_ic
  FROM unpivot_pua_weeks u JOIN geo_dimension g ON g.statename = u.STATE)""",
    ],
    """
SELECT h.stateabb, h.endweek, h.ic_headline + coalesce(s.pua_ic, 0) AS ic_headline
FROM append_release h
LEFT JOIN supplement s ON s.stateabb = h.stateabb AND s.endweek = h.endweek""",
)

UNMATCHED_RELEASE_NAMES_SQL = with_ctes(
    [GEO_DIMENSION_CTE],
    """
SELECT STATE, initialclaims_may23 FROM advance_release
WHERE STATE NOT IN (SELECT statename FROM geo_dimension WHERE statename IS NOT NULL)""",
)

REPORT_DATE_PARSE_SQL = f"""
SELECT rptdate, endweek, dayofweek(endweek) = 6 AS is_saturday
FROM (SELECT DISTINCT rptdate, {parse_mdy('rptdate')} AS endweek FROM weekly_claims)"""

LATE_REPORT_AUDIT_SQL = f"""
SELECT st AS stateabb, endweek, loaded_at, CAST(CAST(loaded_at AS DATE) - endweek AS INTEGER) AS days_late
FROM (SELECT DISTINCT *, {parse_mdy('rptdate')} AS endweek FROM weekly_claims)
WHERE endweek IS NOT NULL AND loaded_at >= CAST(endweek + 8 AS TIMESTAMP)"""

HEADLINE_OVERLAP_CHECK_SQL = with_ctes(
    HEADLINES,
    """
SELECT stateabb, endweek, count(*) AS rows, min(ic_headline) AS min_headline, max(ic_headline) AS max_headline
FROM append_release GROUP BY stateabb, endweek HAVING count(*) >= 2""",
)

MISSING_HEADLINE_WEEKS_SQL = with_ctes(
    HEADLINES,
    """
SELECT g.stateabb, w.endweek,
       CASE WHEN count(h.stateabb) = 0 THEN 'absent' ELSE 'null' END AS status
FROM (SELECT DISTINCT stateabb FROM geo_dimension) g
CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2020-03-14', DATE '2020-05-23', INTERVAL 7 DAY)) AS DATE) AS endweek) w
LEFT JOIN append_release h ON h.stateabb = g.stateabb AND h.endweek = w.endweek
GROUP BY g.stateabb, w.endweek
HAVING count(h.ic_headline) = 0""",
)

WEEKLY_HEADLINE_TOTALS_CTE = """weekly_headline_totals AS (
  SELECT stateabb, endweek,
         CAST(CASE WHEN count(ic_headline) = count(*) THEN sum(ic_headline) END AS BIGINT) AS ic_headline
  FROM headline_series GROUP BY stateabb, endweek)"""
