"""Reference SQL (DuckDB) for the allocation queries.

The allocation here sums its denominator per headline row (numbered with
``row_number``), the way the rule is stated, rather than per
geography-week as the Spark plan does; agreement of the two confirms that
duplicate headline rows are handled.
"""

from apportion.operators.dimensions_sql import EXPOSURE_TABLE_CTE, EXPOSURE_TOTALS_CTE
from apportion.operators.donors_sql import DONOR_PANEL_CTE, POOLED_RATES_CTE, RATES, SECTOR_DIMENSION_CTE
from apportion.operators.series_sql import HEADLINES
from apportion.operators.sql_text import strict_sum, with_ctes

GEO_HEADLINES_CTE = """geo_headlines AS (
  SELECT t.stateabb, t.emp_state_total, h.endweek, h.ic_headline
  FROM exposure_totals t JOIN append_release h ON h.stateabb = t.stateabb)"""

ALLOCATE_TO_TOTALS_CTE = f"""numbered_headlines AS (
  SELECT row_number() OVER () AS headline_row, stateabb, endweek, ic_headline FROM append_release),
allocation_terms AS (
  SELECT h.headline_row, h.stateabb, h.endweek, e.sector, h.ic_headline, e.emp, r.basis_shock_industry
  FROM numbered_headlines h
  JOIN exposure_table e ON e.stateabb = h.stateabb
  JOIN carry_forward_rates r ON r.endweek = h.endweek AND r.sector = e.sector),
allocation_denominators AS (
  SELECT headline_row, {strict_sum('basis_shock_industry * emp')} AS denominator
  FROM allocation_terms GROUP BY headline_row),
allocate_to_totals AS (
  SELECT stateabb, endweek, sector, ic_headline, emp, basis_shock_industry, ic_share_emp,
         ic_share_emp * emp AS ic,
         ic_share_emp * emp / NULLIF(CAST(ic_headline AS DOUBLE), 0) AS ic_share_sumic
  FROM (SELECT t.*, t.basis_shock_industry * CAST(t.ic_headline AS DOUBLE) / NULLIF(d.denominator, 0) AS ic_share_emp
        FROM allocation_terms t JOIN allocation_denominators d USING (headline_row)))"""

PREDICTION_PANEL_CTE = """prediction_panel AS (
  SELECT a.stateabb, g.statename, g.statefips, a.sector, s.sectorname, a.endweek, a.ic, a.ic_share_sumic,
         CAST(a.ic_headline AS DOUBLE) AS ic_headline, a.emp, a.ic_share_emp, gh.emp_state_total
  FROM allocate_to_totals a
  JOIN geo_dimension g ON g.stateabb = a.stateabb
  JOIN geo_headlines gh ON gh.stateabb = a.stateabb AND gh.endweek = a.endweek
  JOIN sector_dimension s ON s.sector = a.sector)"""

ALLOCATION = (
    HEADLINES
    + [EXPOSURE_TABLE_CTE, EXPOSURE_TOTALS_CTE, GEO_HEADLINES_CTE]
    + RATES
    + [ALLOCATE_TO_TOTALS_CTE]
)
PANEL = ALLOCATION + [SECTOR_DIMENSION_CTE, PREDICTION_PANEL_CTE]

_PANEL_DOUBLES = ["ic", "ic_share_sumic", "ic_headline", "emp", "ic_share_emp", "emp_state_total"]

GEO_HEADLINES_SQL = with_ctes(HEADLINES + [EXPOSURE_TABLE_CTE, EXPOSURE_TOTALS_CTE, GEO_HEADLINES_CTE], "SELECT * FROM geo_headlines")

HEADLINE_CLAIMS_RATE_SQL = with_ctes(
    HEADLINES + [EXPOSURE_TABLE_CTE, EXPOSURE_TOTALS_CTE, GEO_HEADLINES_CTE],
    """
SELECT stateabb, endweek, ic_headline, emp_state_total,
       CAST(ic_headline AS DOUBLE) / NULLIF(emp_state_total, 0) AS claims_rate
FROM geo_headlines""",
)

ALLOCATE_TO_TOTALS_SQL = with_ctes(ALLOCATION, "SELECT * FROM allocate_to_totals")

PREDICTION_PANEL_SQL = with_ctes(PANEL, "SELECT * FROM prediction_panel")

SPLIT_COMBINED_CTE = f"""split_terms AS (
  SELECT d.stateabb, d.statename, d.statefips, d.endweek, d.ic AS combined, e.sector, e.emp, r.basis_shock_industry
  FROM donor_panel d
  JOIN exposure_table e ON e.statefips = d.statefips AND e.sector IN ('22', '23')
  JOIN pooled_rates r ON r.endweek = d.endweek AND r.sector = e.sector
  WHERE d.statefips = 5 AND d.sector = '22-23'),
split_rows AS (
  SELECT t.*, t.basis_shock_industry * t.combined
              / NULLIF(CASE WHEN count(t.basis_shock_industry * t.emp) OVER w = count(*) OVER w
                            THEN sum(t.basis_shock_industry * t.emp) OVER w END, 0) AS ic_share_emp
  FROM split_terms t
  WINDOW w AS (PARTITION BY t.stateabb, t.endweek)),
split_combined AS (
  SELECT s.stateabb, s.statename, s.statefips, s.sector,
         CASE WHEN s.sector = '22' THEN 'Utilities' ELSE 'Construction' END AS sectorname,
         s.endweek, s.ic_share_emp * s.emp AS ic,
         s.ic_share_emp * s.emp / NULLIF(CAST(h.ic_headline AS DOUBLE), 0) AS ic_share_sumic,
         CAST(h.ic_headline AS DOUBLE) AS ic_headline, s.emp, s.ic_share_emp, h.emp_state_total
  FROM split_rows s JOIN geo_headlines h ON h.stateabb = s.stateabb AND h.endweek = s.endweek)"""

SPLIT = HEADLINES + [EXPOSURE_TABLE_CTE, EXPOSURE_TOTALS_CTE, GEO_HEADLINES_CTE, DONOR_PANEL_CTE, POOLED_RATES_CTE, SPLIT_COMBINED_CTE]

SPLIT_COMBINED_SQL = with_ctes(SPLIT, "SELECT * FROM split_combined")

REPLACE_COMBINED_SQL = with_ctes(
    SPLIT,
    """
SELECT stateabb, statename, statefips, sector, sectorname, endweek, ic, ic_share_sumic, ic_headline, emp,
       ic_share_emp, emp_state_total
FROM donor_panel WHERE NOT (statefips = 5 AND sector = '22-23')
UNION ALL
SELECT * FROM split_combined""",
)

ALLOCATION_BALANCE_CHECK_SQL = with_ctes(
    ALLOCATION,
    f"""
SELECT h.stateabb, h.endweek, h.ic_headline, a.ic_allocated, coalesce(a.sectors, 0) AS sectors,
       abs(a.ic_allocated - h.ic_headline) <= 1e-6 * greatest(1.0, abs(h.ic_headline)) AS balanced
FROM (SELECT stateabb, endweek, CAST({strict_sum('ic_headline')} AS BIGINT) AS ic_headline
      FROM append_release GROUP BY ALL) h
LEFT JOIN (SELECT stateabb, endweek, {strict_sum('ic')} AS ic_allocated, count(*) AS sectors
           FROM allocate_to_totals GROUP BY ALL) a
  ON a.stateabb = h.stateabb AND a.endweek = h.endweek""",
)

DONOR_FIT_CHECK_SQL = with_ctes(
    ALLOCATION,
    """
SELECT d.stateabb, d.sector, d.endweek, d.ic AS ic_reported, a.ic AS ic_allocated, a.ic - d.ic AS error
FROM donor_panel d
JOIN allocate_to_totals a ON a.stateabb = d.stateabb AND a.sector = d.sector AND a.endweek = d.endweek""",
)

NATIONAL_WEEKLY_CLAIMS_SQL = with_ctes(
    PANEL,
    """
SELECT h.endweek, h.ic_headline, h.geographies, coalesce(p.ic_allocated, 0.0) AS ic_allocated,
       h.endweek IN (SELECT endweek FROM carry_forward_rates) AS rates_known
FROM (SELECT endweek, CAST(sum(ic_headline) AS BIGINT) AS ic_headline,
             count(DISTINCT stateabb) FILTER (WHERE ic_headline IS NOT NULL) AS geographies
      FROM append_release GROUP BY endweek) h
LEFT JOIN (SELECT endweek, sum(ic) AS ic_allocated FROM prediction_panel GROUP BY endweek) p
  ON p.endweek = h.endweek""",
)
