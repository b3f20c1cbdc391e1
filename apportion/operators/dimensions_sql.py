"""Reference SQL (DuckDB) for the dimension queries."""

from apportion.operators.sql_text import strict_sum, with_ctes

_DIGITS = r"\s*[+-]?[0-9]+\s*"

GEO_DIMENSION_CTE = f"""geo_dimension AS (
  SELECT TRY_CAST(trim(state_code) AS INTEGER) AS statefips,
         min(state_name) AS statename, min(state) AS stateabb
  FROM geo_codes
  WHERE regexp_full_match(state_code, '{_DIGITS}')
    AND TRY_CAST(trim(state_code) AS INTEGER) IS NOT NULL
  GROUP BY 1)"""

_AREA_PREFIX = "CASE WHEN length(area_fips) > 3 THEN substr(area_fips, 1, length(area_fips) - 3) END"

EXPOSURE_TABLE_CTE = f"""exposure_table AS (
  SELECT g.statefips, g.stateabb, g.statename, a.industry_code AS sector, a.emp
  FROM (SELECT *, CASE WHEN regexp_full_match({_AREA_PREFIX}, '{_DIGITS}')
                       THEN TRY_CAST(trim({_AREA_PREFIX}) AS INTEGER) END AS statefips
        FROM area_employment) a
  JOIN geo_dimension g ON g.statefips = a.statefips)"""

EXPOSURE_TOTALS_CTE = f"""exposure_totals AS (
  SELECT stateabb, {strict_sum('emp')} AS emp_state_total FROM exposure_table GROUP BY stateabb)"""

GEO_DIMENSION_SQL = with_ctes([GEO_DIMENSION_CTE], "SELECT * FROM geo_dimension")

GEO_CODE_CONFLICTS_SQL = f"""
SELECT TRY_CAST(trim(state_code) AS INTEGER) AS statefips,
       count(DISTINCT state_name) AS names, count(DISTINCT state) AS abbreviations
FROM geo_codes
WHERE regexp_full_match(state_code, '{_DIGITS}') AND TRY_CAST(trim(state_code) AS INTEGER) IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT state_name) >= 2 OR count(DISTINCT state) >= 2"""

EXPOSURE_TABLE_SQL = with_ctes([GEO_DIMENSION_CTE, EXPOSURE_TABLE_CTE], "SELECT * FROM exposure_table")

EXPOSURE_GRID_GAPS_SQL = with_ctes(
    [GEO_DIMENSION_CTE, EXPOSURE_TABLE_CTE],
    """
SELECT g.statefips, s.sector,
       CASE WHEN c.n IS NULL THEN 'absent'
            WHEN c.n_known < c.n THEN 'null'
            WHEN c.n_zero = c.n THEN 'zero' END AS status
FROM geo_dimension g
CROSS JOIN (SELECT DISTINCT industry_code AS sector FROM area_employment) s
LEFT JOIN (SELECT statefips, sector, count(*) AS n, count(emp) AS n_known,
                  count(*) FILTER (WHERE emp = 0) AS n_zero
           FROM exposure_table GROUP BY ALL) c
  ON c.statefips = g.statefips AND c.sector = s.sector
WHERE c.n IS NULL OR c.n_known < c.n OR c.n_zero = c.n""",
)
