"""Reference SQL (DuckDB) for the impact queries.

Totals here are summed straight from the detail rows, while the Spark
plan sums per sector first; agreement confirms the two-level aggregation.
"""

from apportion.operators.allocation_sql import PANEL
from apportion.operators.donors_sql import DONOR_PANEL_CTE, SECTOR_DIMENSION_CTE
from apportion.operators.sql_text import strict_sum, with_ctes
from apportion.operators.survey_sql import COVERAGE

CUMULATE_PERIODS_CTE = f"""cumulate_periods AS (
  SELECT stateabb, statename, statefips, sector, sectorname, {strict_sum('ic')} AS ic, min(emp) AS emp
  FROM prediction_panel WHERE endweek >= DATE '2020-03-21'
  GROUP BY stateabb, statename, statefips, sector, sectorname)"""

SECTOR_IMPACT_CTE = f"""sector_rows AS (
  SELECT s.sectorname, s.emp_change, s.emp_change / NULLIF(s.emp, 0) AS emp_change_share, c.ephi_rate,
         s.emp_change * c.ephi_rate AS ephi_change
  FROM (SELECT sector, min(sectorname) AS sectorname, {strict_sum('ic')} AS emp_change, {strict_sum('emp')} AS emp
        FROM cumulate_periods GROUP BY sector) s
  JOIN coverage_rates c ON c.sector = s.sector),
total_row AS (
  SELECT 'All industries' AS sectorname, t.emp_change, t.emp,
         t.emp_change / NULLIF(t.emp, 0) AS emp_change_share,
         (SELECT sum(ephi_change) FROM sector_rows) / NULLIF(t.emp_change, 0) AS ephi_rate,
         (SELECT sum(ephi_change) FROM sector_rows) AS ephi_change
  FROM (SELECT {strict_sum('ic')} AS emp_change, {strict_sum('emp')} AS emp, count(*) AS n
        FROM cumulate_periods) t
  WHERE t.n > 0),
sector_impact AS (
  SELECT sectorname, emp_change, emp_change_share, ephi_rate, ephi_change, false AS is_total FROM sector_rows
  UNION ALL
  SELECT sectorname, emp_change, emp_change_share, ephi_rate, ephi_change, true FROM total_row)"""

GEO_IMPACT_CTE = f"""geo_impact AS (
  SELECT CASE WHEN aliased THEN 'The ' || statename ELSE statename END AS statename,
         emp_change, ephi_change, emp_change / NULLIF(emp, 0) AS emp_change_share
  FROM (SELECT p.statename, bool_or(p.statefips = 1) AS aliased,
               {strict_sum('p.ic')} AS emp_change,
               {strict_sum('c.ephi_rate * p.ic')} AS ephi_change,
               {strict_sum('p.emp')} AS emp
        FROM cumulate_periods p JOIN coverage_rates c ON c.sector = p.sector
        GROUP BY p.statename))"""

CUMULATIVE = PANEL + [CUMULATE_PERIODS_CTE]
IMPACT = CUMULATIVE + COVERAGE + [SECTOR_IMPACT_CTE, GEO_IMPACT_CTE]

CUMULATE_PERIODS_SQL = with_ctes(CUMULATIVE, "SELECT * FROM cumulate_periods")

SECTOR_IMPACT_SQL = with_ctes(
    IMPACT,
    "SELECT sectorname, emp_change, emp_change_share, ephi_rate, ephi_change FROM sector_impact "
    "ORDER BY is_total, sectorname",
)

GEO_IMPACT_SQL = with_ctes(IMPACT, "SELECT * FROM geo_impact")

GEO_SECTOR_IMPACT_SQL = with_ctes(
    CUMULATIVE + COVERAGE,
    """
SELECT p.stateabb, p.statename, p.sector, p.sectorname, p.ic AS emp_change, p.emp, c.ephi_rate,
       c.ephi_rate * p.ic AS ephi_change
FROM cumulate_periods p JOIN coverage_rates c ON c.sector = p.sector""",
)

WEEKLY_SECTOR_IMPACT_SQL = with_ctes(
    PANEL + COVERAGE,
    """
SELECT p.endweek, p.sector, sum(p.ic) AS ic, c.ephi_rate, sum(p.ic) * c.ephi_rate AS ephi_change
FROM prediction_panel p JOIN coverage_rates c ON c.sector = p.sector
WHERE p.endweek >= DATE '2020-03-21'
GROUP BY p.endweek, p.sector, c.ephi_rate""",
)

WEEKLY_GEO_IMPACT_SQL = with_ctes(
    PANEL + COVERAGE,
    f"""
SELECT statefips, stateabb, statename, endweek, emp_change, ephi_change,
       CASE WHEN count(ephi_change) OVER so_far = count(*) OVER so_far THEN sum(ephi_change) OVER so_far END
         AS ephi_change_to_date
FROM (SELECT p.statefips, p.stateabb, p.statename, p.endweek,
             {strict_sum('p.ic')} AS emp_change, {strict_sum('c.ephi_rate * p.ic')} AS ephi_change
      FROM prediction_panel p JOIN coverage_rates c ON c.sector = p.sector
      WHERE p.endweek >= DATE '2020-03-21'
      GROUP BY p.statefips, p.stateabb, p.statename, p.endweek)
WINDOW so_far AS (PARTITION BY statefips, stateabb, statename ORDER BY endweek
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
)

# geography sector rates with the number of rated respondents behind them
LOCAL_RATES_CTE = """local_rates AS (
  SELECT gestfips, sector,
         sum(CASE WHEN covered THEN marsupwt ELSE 0 END) / NULLIF(sum(marsupwt), 0) AS ephi_rate,
         count(*) / (count(*) + 30.0) AS own_weight
  FROM rated_workers GROUP BY gestfips, sector)"""

GEO_IMPACT_LOCAL_RATES_SQL = with_ctes(
    CUMULATIVE + COVERAGE + [LOCAL_RATES_CTE],
    f"""
SELECT statefips, stateabb, statename, emp_change, ephi_change, ephi_change_local,
       ephi_change_local - ephi_change AS ephi_change_difference, local_cells, cells
FROM (SELECT p.statefips, p.stateabb, p.statename,
             {strict_sum('p.ic')} AS emp_change,
             {strict_sum('c.ephi_rate * p.ic')} AS ephi_change,
             {strict_sum('coalesce(l.own_weight * l.ephi_rate + (1 - l.own_weight) * c.ephi_rate, c.ephi_rate) * p.ic')} AS ephi_change_local,
             count(l.ephi_rate) AS local_cells, count(*) AS cells
      FROM cumulate_periods p
      JOIN coverage_rates c ON c.sector = p.sector
      LEFT JOIN local_rates l ON l.gestfips = p.statefips AND l.sector = p.sector
      GROUP BY p.statefips, p.stateabb, p.statename)""",
)

PERIOD_TOTALS_SQL = with_ctes(
    IMPACT,
    """
SELECT emp_change AS total_claims, ephi_change AS total_impact, emp AS total_employment,
       emp_change_share AS claims_share, ephi_rate AS impact_rate
FROM total_row""",
)

LABELLED_RATES_SQL = with_ctes(
    [DONOR_PANEL_CTE, SECTOR_DIMENSION_CTE] + COVERAGE,
    """
SELECT s.sectorname, c.ephi_rate FROM coverage_rates c JOIN sector_dimension s ON s.sector = c.sector
ORDER BY s.sectorname""",
)


def _count(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN format('{{:,.0f}}', {x}) END"


def _percent(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN format('{{:,.1f}}', {x} * 100) || '%' END"


SECTOR_REPORT_SQL = with_ctes(
    IMPACT,
    f"""
SELECT sectorname, {_count('emp_change')} AS emp_change, {_percent('ephi_rate')} AS ephi_rate,
       {_count('ephi_change')} AS ephi_change, {_percent('emp_change_share')} AS emp_change_share,
       sectorname = 'All industries' AS is_total
FROM sector_impact ORDER BY is_total, sectorname""",
)

GEO_REPORT_SQL = with_ctes(
    IMPACT,
    f"""
SELECT statename, {_count('emp_change')} AS emp_change, {_count('ephi_change')} AS ephi_change,
       {_percent('emp_change_share')} AS emp_change_share
FROM geo_impact ORDER BY statename""",
)
