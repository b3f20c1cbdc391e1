"""Reference SQL (DuckDB) for the survey queries."""


UNIVERSE_CONDITION = "prpertyp IN (2, 3) AND industry > 0 AND clwk IN (1, 2)"

# census industry code ranges (inclusive) to sectors
SECTOR_OF_INDUSTRY = """CASE
    WHEN industry BETWEEN 170 AND 290 THEN '11'
    WHEN industry BETWEEN 370 AND 490 THEN '21'
    WHEN industry BETWEEN 570 AND 690 THEN '22'
    WHEN industry = 770 THEN '23'
    WHEN industry BETWEEN 1070 AND 3990 THEN '31-33'
    WHEN industry BETWEEN 4070 AND 4590 THEN '42'
    WHEN industry BETWEEN 4670 AND 5790 THEN '44-45'
    WHEN industry BETWEEN 6070 AND 6390 THEN '48-49'
    WHEN industry BETWEEN 6470 AND 6780 THEN '51'
    WHEN industry BETWEEN 6870 AND 6990 THEN '52'
    WHEN industry BETWEEN 7070 AND 7190 THEN '53'
    WHEN industry BETWEEN 7270 AND 7490 THEN '54'
    WHEN industry = 7570 THEN '55'
    WHEN industry BETWEEN 7580 AND 7790 THEN '56'
    WHEN industry BETWEEN 7860 AND 7890 THEN '61'
    WHEN industry BETWEEN 7970 AND 8470 THEN '62'
    WHEN industry BETWEEN 8560 AND 8590 THEN '71'
    WHEN industry BETWEEN 8660 AND 8690 THEN '72'
    WHEN industry BETWEEN 8770 AND 9290 THEN '81'
    WHEN industry BETWEEN 9370 AND 9890 THEN '92'
  END"""

RATED_WORKERS_CTE = f"""rated_workers AS (
  SELECT gestfips, {SECTOR_OF_INDUSTRY} AS sector, marsupwt, hi = 1 AS covered
  FROM survey_persons
  WHERE {UNIVERSE_CONDITION} AND hi IS NOT NULL AND marsupwt IS NOT NULL)"""

COVERAGE_RATES_CTE = """coverage_rates AS (
  SELECT sector, sum(CASE WHEN covered THEN marsupwt ELSE 0 END) / NULLIF(sum(marsupwt), 0) AS ephi_rate
  FROM rated_workers GROUP BY sector)"""

COVERAGE = [RATED_WORKERS_CTE, COVERAGE_RATES_CTE]

SURVEY_UNIVERSE_SQL = f"SELECT * FROM survey_persons WHERE {UNIVERSE_CONDITION}"

COVERAGE_RATES_SQL = f"WITH {RATED_WORKERS_CTE},\n{COVERAGE_RATES_CTE}\nSELECT * FROM coverage_rates"

COVERAGE_RATES_BY_GEO_SQL = f"""WITH {RATED_WORKERS_CTE}
SELECT gestfips, sector, count(*) AS respondents, sum(marsupwt) AS weight,
       sum(CASE WHEN covered THEN marsupwt ELSE 0 END) / NULLIF(sum(marsupwt), 0) AS ephi_rate
FROM rated_workers GROUP BY gestfips, sector"""

COVERAGE_SURVEY_COUNTS_SQL = f"""WITH {RATED_WORKERS_CTE}
SELECT sector, count(*) AS respondents, count(*) FILTER (WHERE covered) AS covered,
       sum(marsupwt) AS weight, sum(CASE WHEN covered THEN marsupwt ELSE 0 END) AS covered_weight
FROM rated_workers GROUP BY sector"""

INDUSTRY_SECTOR_RECODE_SQL = f"""
SELECT industry, {SECTOR_OF_INDUSTRY} AS sector, count(*) AS respondents
FROM survey_persons WHERE industry IS NOT NULL GROUP BY industry"""

SURVEY_GEO_COUNTS_SQL = f"""
SELECT gestfips, count(*) AS respondents, count(DISTINCT h_seq) AS households, sum(marsupwt) AS weight,
       count(*) FILTER (WHERE {UNIVERSE_CONDITION}) AS universe
FROM survey_persons GROUP BY gestfips"""
