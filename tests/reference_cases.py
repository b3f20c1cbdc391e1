"""Queries paired with the reference SQL that states what they return."""

from apportion.operators import (
    allocation_sql,
    dimensions_sql,
    donors_sql,
    impact_sql,
    ingest_sql,
    series_sql,
    survey_sql,
)
from apportion.plans import queries as Q
from apportion.plans import runs

CASES = {
    "geo_dimension": (Q.geo_dimension, dimensions_sql.GEO_DIMENSION_SQL),
    "geo_code_conflicts": (Q.geo_code_conflicts, dimensions_sql.GEO_CODE_CONFLICTS_SQL),
    "exposure_table": (Q.exposure_table, dimensions_sql.EXPOSURE_TABLE_SQL),
    "exposure_grid_gaps": (Q.exposure_grid_gaps, dimensions_sql.EXPOSURE_GRID_GAPS_SQL),
    "headline_series": (Q.headline_series, series_sql.HEADLINE_SERIES_SQL),
    "append_release": (Q.append_release, series_sql.APPEND_RELEASE_SQL),
    "cleaned_release_headlines": (Q.cleaned_release_headlines, series_sql.CLEANED_RELEASE_HEADLINES_SQL),
    "unpivot_pua_weeks": (Q.unpivot_pua_weeks, series_sql.UNPIVOT_PUA_WEEKS_SQL),
    "add_supplement": (Q.add_supplement, series_sql.ADD_SUPPLEMENT_SQL),
    "unmatched_release_names": (Q.unmatched_release_names, series_sql.UNMATCHED_RELEASE_NAMES_SQL),
    "report_date_parse": (Q.report_date_parse, series_sql.REPORT_DATE_PARSE_SQL),
    "late_report_audit": (Q.late_report_audit, series_sql.LATE_REPORT_AUDIT_SQL),
    "headline_overlap_check": (Q.headline_overlap_check, series_sql.HEADLINE_OVERLAP_CHECK_SQL),
    "missing_headline_weeks": (Q.missing_headline_weeks, series_sql.MISSING_HEADLINE_WEEKS_SQL),
    "donor_panel": (Q.donor_panel, donors_sql.DONOR_PANEL_SQL),
    "pooled_rates": (Q.pooled_rates, donors_sql.POOLED_RATES_SQL),
    "carry_forward_rates": (Q.carry_forward_rates, donors_sql.CARRY_FORWARD_RATES_SQL),
    "sector_dimension": (Q.sector_dimension, donors_sql.SECTOR_DIMENSION_SQL),
    "sector_name_conflicts": (Q.sector_name_conflicts, donors_sql.SECTOR_NAME_CONFLICTS_SQL),
    "donor_panel_audit": (Q.donor_panel_audit, donors_sql.DONOR_PANEL_AUDIT_SQL),
    "donor_eligibility": (Q.donor_eligibility, donors_sql.DONOR_ELIGIBILITY_SQL),
    "carry_forward_backtest": (Q.carry_forward_backtest, donors_sql.CARRY_FORWARD_BACKTEST_SQL),
    "donor_employment_check": (Q.donor_employment_check, donors_sql.DONOR_EMPLOYMENT_CHECK_SQL),
    "donor_total_consistency": (Q.donor_total_consistency, donors_sql.DONOR_TOTAL_CONSISTENCY_SQL),
    "donor_vs_weekly_totals": (Q.donor_vs_weekly_totals, donors_sql.DONOR_VS_WEEKLY_TOTALS_SQL),
    "donor_headline_share": (Q.donor_headline_share, donors_sql.DONOR_HEADLINE_SHARE_SQL),
    "geo_headlines": (Q.geo_headlines, allocation_sql.GEO_HEADLINES_SQL),
    "headline_claims_rate": (Q.headline_claims_rate, allocation_sql.HEADLINE_CLAIMS_RATE_SQL),
    "allocate_to_totals": (Q.allocate_to_totals, allocation_sql.ALLOCATE_TO_TOTALS_SQL),
    "prediction_panel": (Q.prediction_panel, allocation_sql.PREDICTION_PANEL_SQL),
    "split_combined": (Q.split_combined, allocation_sql.SPLIT_COMBINED_SQL),
    "replace_combined": (Q.replace_combined, allocation_sql.REPLACE_COMBINED_SQL),
    "allocation_balance_check": (Q.allocation_balance_check, allocation_sql.ALLOCATION_BALANCE_CHECK_SQL),
    "donor_fit_check": (Q.donor_fit_check, allocation_sql.DONOR_FIT_CHECK_SQL),
    "national_weekly_claims": (Q.national_weekly_claims, allocation_sql.NATIONAL_WEEKLY_CLAIMS_SQL),
    "survey_universe": (Q.survey_universe, survey_sql.SURVEY_UNIVERSE_SQL),
    "coverage_rates": (Q.coverage_rates, survey_sql.COVERAGE_RATES_SQL),
    "coverage_rates_by_geo": (Q.coverage_rates_by_geo, survey_sql.COVERAGE_RATES_BY_GEO_SQL),
    "coverage_survey_counts": (Q.coverage_survey_counts, survey_sql.COVERAGE_SURVEY_COUNTS_SQL),
    "industry_sector_recode": (Q.industry_sector_recode, survey_sql.INDUSTRY_SECTOR_RECODE_SQL),
    "survey_geo_counts": (Q.survey_geo_counts, survey_sql.SURVEY_GEO_COUNTS_SQL),
    "cumulate_periods": (Q.cumulate_periods, impact_sql.CUMULATE_PERIODS_SQL),
    "sector_impact": (Q.sector_impact, impact_sql.SECTOR_IMPACT_SQL),
    "geo_impact": (Q.geo_impact, impact_sql.GEO_IMPACT_SQL),
    "geo_sector_impact": (Q.geo_sector_impact, impact_sql.GEO_SECTOR_IMPACT_SQL),
    "weekly_sector_impact": (Q.weekly_sector_impact, impact_sql.WEEKLY_SECTOR_IMPACT_SQL),
    "weekly_geo_impact": (Q.weekly_geo_impact, impact_sql.WEEKLY_GEO_IMPACT_SQL),
    "geo_impact_local_rates": (Q.geo_impact_local_rates, impact_sql.GEO_IMPACT_LOCAL_RATES_SQL),
    "period_totals": (Q.period_totals, impact_sql.PERIOD_TOTALS_SQL),
    "labelled_rates": (Q.labelled_rates, impact_sql.LABELLED_RATES_SQL),
    "sector_report": (Q.sector_report, impact_sql.SECTOR_REPORT_SQL),
    "geo_report": (Q.geo_report, impact_sql.GEO_REPORT_SQL),
}

# queries whose row order is part of the result
ORDERED = {"sector_impact", "labelled_rates", "sector_report", "geo_report"}

# batch runs that write tables, with the SQL of what they return
RUN_CASES = {
    "weekly_claims_ingest": (runs.weekly_claims_ingest, ingest_sql.WEEKLY_CLAIMS_INGEST_SQL),
    "coverage_rates_run": (runs.coverage_rates_run, survey_sql.COVERAGE_RATES_SQL),
    "claims_allocation_run": (runs.claims_allocation_run, allocation_sql.PREDICTION_PANEL_SQL),
    "impact_report_run": (runs.impact_report_run, impact_sql.SECTOR_IMPACT_SQL),
    "release_week_upsert": (runs.release_week_upsert, ingest_sql.RELEASE_WEEK_UPSERT_SQL),
    "report_csv_export": (runs.report_csv_export, impact_sql.SECTOR_REPORT_SQL),
}
RUN_ORDERED = {"impact_report_run", "report_csv_export"}
