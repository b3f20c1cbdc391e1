"""Reference SQL (DuckDB) for the donor panel and pooled-rate queries."""

from apportion.operators.series_sql import HEADLINE_SERIES_CTE, HEADLINES, WEEKLY_HEADLINE_TOTALS_CTE
from apportion.operators.sql_text import strict_sum, with_ctes

DONOR_PANEL_CTE = """donor_panel AS (
  SELECT * FROM donor_claims
  WHERE endweek BETWEEN DATE '2020-03-14' AND DATE '2020-05-02' AND statefips NOT IN (2, 4))"""

POOLED_RATES_CTE = f"""pooled_rates AS (
  SELECT endweek, sector, ({strict_sum('ic')}) / NULLIF({strict_sum('emp')}, 0) AS basis_shock_industry
  FROM donor_panel GROUP BY endweek, sector)"""

CARRY_FORWARD_RATES_CTE = """carry_forward_rates AS (
  SELECT endweek, sector, basis_shock_industry FROM pooled_rates
  UNION ALL
  SELECT unnest([DATE '2020-05-09', DATE '2020-05-16', DATE '2020-05-23']) AS endweek,
         sector, basis_shock_industry
  FROM pooled_rates WHERE endweek = DATE '2020-05-02')"""

SECTOR_DIMENSION_CTE = """sector_dimension AS (
  SELECT DISTINCT sector, sectorname FROM donor_panel WHERE sector <> '22-23')"""

RATES = [DONOR_PANEL_CTE, POOLED_RATES_CTE, CARRY_FORWARD_RATES_CTE]

_PANEL_DOUBLES = ["ic", "ic_share_sumic", "ic_headline", "emp", "ic_share_emp", "emp_state_total"]

DONOR_PANEL_SQL = with_ctes([DONOR_PANEL_CTE], "SELECT * FROM donor_panel")

POOLED_RATES_SQL = with_ctes([DONOR_PANEL_CTE, POOLED_RATES_CTE], "SELECT * FROM pooled_rates")

CARRY_FORWARD_RATES_SQL = with_ctes(RATES, "SELECT * FROM carry_forward_rates")

SECTOR_DIMENSION_SQL = with_ctes([DONOR_PANEL_CTE, SECTOR_DIMENSION_CTE], "SELECT * FROM sector_dimension")

SECTOR_NAME_CONFLICTS_SQL = with_ctes(
    [DONOR_PANEL_CTE, SECTOR_DIMENSION_CTE],
    """
SELECT sector, count(DISTINCT sectorname) AS names, min(sectorname) AS first_name
FROM sector_dimension GROUP BY sector HAVING count(DISTINCT sectorname) >= 2""",
)

DONOR_PANEL_AUDIT_SQL = """
SELECT stateabb, sector, endweek,
       CASE WHEN sector NOT IN (SELECT industry_code FROM area_employment WHERE industry_code IS NOT NULL)
                 THEN 'sector_code'
            WHEN ic IS NULL THEN 'ic_null'
            WHEN emp IS NULL THEN 'emp_null'
            WHEN emp = 0 THEN 'emp_zero' END AS reason
FROM donor_claims
WHERE sector NOT IN (SELECT industry_code FROM area_employment WHERE industry_code IS NOT NULL)
   OR ic IS NULL OR emp IS NULL OR emp = 0"""

DONOR_ELIGIBILITY_SQL = """
SELECT *, coarse_codes = 0 AND missing_weeks = 0 AS eligible
FROM (SELECT stateabb,
             count(DISTINCT sector) FILTER (WHERE donor_week AND NOT regexp_full_match(sector, '[0-9]{2}(-[0-9]{2})?')) AS coarse_codes,
             8 - count(DISTINCT endweek) FILTER (WHERE donor_week AND ic IS NOT NULL) AS missing_weeks,
             max(endweek) FILTER (WHERE ic IS NOT NULL) AS last_week
      FROM (SELECT *, endweek IN (SELECT CAST(unnest(generate_series(DATE '2020-03-14', DATE '2020-05-02', INTERVAL 7 DAY)) AS DATE)) AS donor_week
            FROM donor_claims)
      GROUP BY stateabb)"""

CARRY_FORWARD_BACKTEST_SQL = with_ctes(
    RATES
    + [
        """usable AS (
  SELECT * FROM donor_claims WHERE statefips NOT IN (2, 4) AND ic IS NOT NULL AND emp IS NOT NULL)""",
        """later AS (
  SELECT endweek, sector, sum(ic) / NULLIF(sum(emp), 0) AS actual_rate, count(DISTINCT stateabb) AS geographies
  FROM usable u
  WHERE endweek IN (DATE '2020-05-09', DATE '2020-05-16', DATE '2020-05-23')
    AND EXISTS (SELECT 1 FROM usable a
                WHERE a.endweek = DATE '2020-05-02' AND a.stateabb = u.stateabb AND a.sector = u.sector)
  GROUP BY endweek, sector)""",
        """earlier AS (
  SELECT w.endweek, a.sector, sum(a.ic) / NULLIF(sum(a.emp), 0) AS anchor_rate
  FROM usable a JOIN (SELECT DISTINCT endweek, stateabb, sector FROM usable) w
    ON w.stateabb = a.stateabb AND w.sector = a.sector
  WHERE a.endweek = DATE '2020-05-02' GROUP BY w.endweek, a.sector)""",
    ],
    """
SELECT endweek, sector, basis_shock_industry, anchor_rate, actual_rate,
       actual_rate / NULLIF(anchor_rate, 0) AS ratio, geographies
FROM later JOIN earlier USING (endweek, sector) LEFT JOIN carry_forward_rates USING (endweek, sector)""",
)

DONOR_TOTAL_CONSISTENCY_SQL = """
SELECT stateabb, endweek, ic_sum, ic_headline, null_rows,
       coalesce(abs(ic_sum - ic_headline) <= 1e-6 * greatest(1.0, abs(ic_headline)), false) AS consistent
FROM (SELECT stateabb, endweek, sum(ic) AS ic_sum, max(ic_headline) AS ic_headline,
             count(*) FILTER (WHERE ic IS NULL) AS null_rows
      FROM donor_claims GROUP BY stateabb, endweek)"""

DONOR_VS_WEEKLY_TOTALS_SQL = with_ctes(
    [HEADLINE_SERIES_CTE, WEEKLY_HEADLINE_TOTALS_CTE],
    """
SELECT d.stateabb, d.endweek, d.ic_detail, w.ic_headline,
       d.ic_detail / NULLIF(CAST(w.ic_headline AS DOUBLE), 0) AS ratio
FROM (SELECT stateabb, endweek, sum(ic) AS ic_detail FROM donor_claims GROUP BY ALL) d
JOIN weekly_headline_totals w ON w.stateabb = d.stateabb AND w.endweek = d.endweek""",
)

DONOR_HEADLINE_SHARE_SQL = with_ctes(
    HEADLINES + [DONOR_PANEL_CTE],
    """
SELECT endweek, CAST(sum(ic_headline) AS BIGINT) AS ic_headline,
       CAST(sum(ic_headline) FILTER (WHERE donor) AS BIGINT) AS donor_headline,
       sum(ic_headline) FILTER (WHERE donor) / NULLIF(CAST(sum(ic_headline) AS DOUBLE), 0) AS donor_share,
       count(ic_headline) AS geographies,
       count(*) FILTER (WHERE donor AND ic_headline IS NOT NULL) AS donors
FROM (SELECT h.stateabb, h.endweek, h.ic_headline,
             EXISTS (SELECT 1 FROM donor_panel d
                     WHERE d.stateabb = h.stateabb
                       AND d.endweek = CASE WHEN h.endweek IN (DATE '2020-05-09', DATE '2020-05-16', DATE '2020-05-23')
                                            THEN DATE '2020-05-02' ELSE h.endweek END) AS donor
      FROM (SELECT stateabb, endweek, sum(ic_headline) AS ic_headline
            FROM append_release GROUP BY stateabb, endweek) h)
GROUP BY endweek""",
)

DONOR_EMPLOYMENT_CHECK_SQL = """
WITH quarters AS (
  SELECT TRY_CAST(area_fips[:-4] AS INT) AS statefips, industry_code AS sector, year, quarter,
         (month1 + month2 + month3) / 3.0 AS stated FROM employment_quarters),
areas AS (SELECT TRY_CAST(area_fips[:-4] AS INT) AS statefips, industry_code AS sector, emp AS area FROM area_employment)
SELECT d.stateabb, d.statefips, d.sector, d.emp, p.year, p.quarter, stated AS emp_stated, area AS emp_area,
       abs(d.emp - stated) <= 1e-6 * greatest(1, stated) AS donor_matches,
       abs(area - stated) <= 1e-6 * greatest(1, stated) AS area_matches
FROM (SELECT DISTINCT stateabb, statefips, sector, emp FROM donor_claims) d
LEFT JOIN donor_employment_periods p USING (stateabb, sector)
LEFT JOIN quarters q ON q.statefips = d.statefips AND q.sector = d.sector AND q.year = p.year AND q.quarter = p.quarter
LEFT JOIN areas a ON a.statefips = d.statefips AND a.sector = d.sector"""
