"""Named queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
Parquet tables, and returns a lazy ``DataFrame``. Doubles keep their full
precision; only the display tables round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.config import DEFAULT, saturdays
from apportion.operators import allocation, dimensions, donors, impact, replicates, scenarios, series, survey, workers
from apportion.plans.model import ClaimsModel
from apportion.session import shared_folder
from apportion.sources.tables import read_table


def _model(spark: SparkSession, folder: str) -> ClaimsModel:
    return ClaimsModel.from_folder(spark, folder)


# dimensions ------------------------------------------------------------
def geo_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per geography code with its name and abbreviation."""
    return _model(spark, folder).geos


def geo_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Geography codes carrying more than one name or abbreviation."""
    return dimensions.geo_code_conflicts(read_table(spark, folder, "geo_codes"))


def exposure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Employment by geography and sector with names attached."""
    return _model(spark, folder).exposure


def exposure_grid_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Geography-sector cells absent, zero or null in the employment table."""
    m = _model(spark, folder)
    return dimensions.exposure_grid_gaps(m.inputs.area_employment, m.geos)


def sector_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sector code and name pairs of the donor panel."""
    return _model(spark, folder).sectors


def sector_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sector codes with more than one name."""
    return dimensions.sector_name_conflicts(_model(spark, folder).sectors)


# headlines ---------------------------------------------------------------
def headline_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly headline claims per geography from the first shock week on."""
    return _model(spark, folder).headline_series


def append_release(spark: SparkSession, folder: str) -> DataFrame:
    """Headline series plus the advance release week (exact name match)."""
    return _model(spark, folder).headlines


def cleaned_release_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline series plus the release week after cleaning release names."""
    m = _model(spark, folder)
    p = m.preset
    cleaned = series.clean_release_names(m.inputs.advance_release, m.geos)
    return series.append_release(m.headline_series, cleaned, m.geos, p.release_column, p.release_week)


def add_supplement(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines plus second-programme weekly counts (absent counts add 0)."""
    m = _model(spark, folder)
    return series.add_supplement(m.headlines, m.inputs.pua_release, m.geos, m.preset.supplement_weeks)


def unpivot_pua_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Second-programme file as one row per name and week."""
    return series.unpivot_weeks(read_table(spark, folder, "pua_release"), DEFAULT.supplement_weeks, "pua_ic")


def unmatched_release_names(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows whose name matches no geography exactly."""
    m = _model(spark, folder)
    return series.unmatched_release_names(m.inputs.advance_release, m.geos, m.preset.release_column)


def report_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct report date texts with their parsed date and a Saturday flag."""
    return series.report_date_parse(read_table(spark, folder, "weekly_claims"))


def late_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows loaded later than the normal reporting lag."""
    return series.late_report_audit(read_table(spark, folder, "weekly_claims"), DEFAULT.late_after_days)


def headline_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    """Geography-weeks with more than one headline row."""
    return series.headline_overlap_check(_model(spark, folder).headlines)


def missing_headline_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Geography-weeks of the modelled period without a usable headline."""
    m = _model(spark, folder)
    return series.missing_headline_weeks(m.headlines, m.geos, m.preset.modelled_weeks)


def geo_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headline rows with the geography's total employment."""
    return _model(spark, folder).geo_headlines


def headline_claims_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly headline claims as a fraction of total employment."""
    return allocation.headline_claims_rate(_model(spark, folder).geo_headlines)


# donors ----------------------------------------------------------------
def donor_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Sector detail limited to donor weeks and usable geographies."""
    return _model(spark, folder).donor_panel


def pooled_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Basis claim rate per sector and week (ratio of sums)."""
    return _model(spark, folder).pooled_rates


def carry_forward_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled rates with the last donor week copied to the following weeks."""
    return _model(spark, folder).rates


def donor_panel_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows unfit as donor data, with the reason."""
    m = _model(spark, folder)
    return donors.donor_panel_audit(m.inputs.donor_claims, m.inputs.area_employment)


def donor_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Which geographies' sector detail is complete and fine enough for the donor rates."""
    donor_weeks = saturdays(DEFAULT.donor_start, DEFAULT.donor_end)
    return donors.donor_eligibility(read_table(spark, folder, "donor_claims"), donor_weeks)


def carry_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Carried-forward rates against what donors later reported."""
    m = _model(spark, folder)
    p = m.preset
    return donors.carry_forward_backtest(
        m.inputs.donor_claims, m.rates, p.carry_anchor, p.carry_targets, p.excluded_donors
    )


def donor_total_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Does each donor geography-week's stated total equal its sector sum?"""
    d = read_table(spark, folder, "donor_claims")
    return donors.donor_total_consistency(d, DEFAULT.balance_tolerance)


def donor_vs_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Donor detail totals against the weekly report's headlines."""
    m = _model(spark, folder)
    weekly = series.weekly_headline_totals(m.headline_series)
    return donors.donor_vs_weekly_totals(m.inputs.donor_claims, weekly)


def donor_headline_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each week's national headline claims from the geographies behind its rates."""
    m = _model(spark, folder)
    p = m.preset
    return donors.donor_headline_share(m.headlines, m.donor_panel, p.carry_anchor, p.carry_targets)


# allocation ------------------------------------------------------------
def allocate_to_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines spread over sectors in proportion to rate x employment."""
    return _model(spark, folder).allocated


def split_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Combined utilities-and-construction claims split into the two sectors."""
    return _model(spark, folder).split_combined


def replace_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Donor panel with the combined-code rows replaced by their split rows."""
    return _model(spark, folder).replace_combined


def prediction_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve-column allocated panel."""
    return _model(spark, folder).prediction_panel


def allocation_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Do allocated sector claims add back up to each headline?"""
    m = _model(spark, folder)
    return allocation.allocation_balance_check(m.headlines, m.allocated, m.preset.balance_tolerance)


def donor_fit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Donors' reported sector claims against their allocated claims."""
    m = _model(spark, folder)
    return allocation.donor_fit_check(m.donor_panel, m.allocated)


def national_weekly_claims(spark: SparkSession, folder: str) -> DataFrame:
    """National headline and allocated claims per week."""
    m = _model(spark, folder)
    return allocation.national_weekly_claims(m.headlines, m.prediction_panel, m.rates)


# survey ----------------------------------------------------------------
def survey_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents in the coverage universe."""
    return survey.survey_universe(read_table(spark, folder, "survey_persons"), DEFAULT)


def coverage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted employer-coverage rate per sector."""
    return survey.coverage_rates(read_table(spark, folder, "survey_persons"), DEFAULT)


def coverage_rates_by_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted employer-coverage rate per geography and sector."""
    return survey.coverage_rates_by_geo(read_table(spark, folder, "survey_persons"), DEFAULT)


def coverage_survey_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and weights behind each sector's coverage rate."""
    return survey.coverage_survey_counts(read_table(spark, folder, "survey_persons"), DEFAULT)


def industry_sector_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Every survey industry code with its sector."""
    return survey.industry_sector_recode(read_table(spark, folder, "survey_persons"), DEFAULT)


def survey_geo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents, households, weight and universe size per geography."""
    return survey.survey_geo_counts(read_table(spark, folder, "survey_persons"), DEFAULT)


# impact ----------------------------------------------------------------
def cumulate_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Claims cumulated over the counted weeks per geography and sector."""
    return _model(spark, folder).cumulative


def sector_impact(spark: SparkSession, folder: str) -> DataFrame:
    """National result by sector with an all-industries total row."""
    return _model(spark, folder).sector_impact


def geo_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Result by geography."""
    return _model(spark, folder).geo_impact


def geo_sector_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage losses per geography and sector."""
    m = _model(spark, folder)
    return impact.geo_sector_impact(m.cumulative, m.coverage)


def weekly_sector_impact(spark: SparkSession, folder: str) -> DataFrame:
    """National claims and losses per week and sector."""
    m = _model(spark, folder)
    return impact.weekly_sector_impact(m.prediction_panel, m.coverage, m.preset.first_cumulated_week)


def weekly_geo_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and coverage losses per geography and week, with losses to date."""
    m = _model(spark, folder)
    return impact.weekly_geo_impact(m.prediction_panel, m.coverage, m.preset.first_cumulated_week)


def geo_impact_local_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Geography losses with local sector coverage rates, weighted by the size of the local survey sample."""
    m = _model(spark, folder)
    weights = survey.coverage_weights_by_geo(m.inputs.survey_persons, m.preset)
    return impact.geo_impact_local_rates(m.cumulative, weights, m.preset.local_rate_even_respondents)


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the period."""
    m = _model(spark, folder)
    return impact.period_totals(m.cumulative, m.coverage, m.preset.total_label)


def impact_standard_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage rates and losses by sector and in total, with their sampling errors."""
    m = _model(spark, folder)
    rates = replicates.replicate_rates(m.inputs.survey_persons, m.inputs.survey_households, m.inputs.survey_clusters, m.preset)
    return replicates.with_standard_errors(impact.sector_claims(m.cumulative), rates, m.preset.total_label)


def allocation_rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Total losses without each donor in turn, and how far a single geography's losses move."""
    m = _model(spark, folder)
    p = m.preset
    rates = donors.carry_forward(scenarios.rates_without_each_donor(m.donor_panel), p.carry_anchor, p.carry_targets)
    return scenarios.donor_influence(m.donor_panel, rates, m.exposure, m.headlines, m.geos, m.sectors, m.coverage, p.first_cumulated_week)


def publication_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """What each weekly publication would have said, beside today's figures for the same weeks."""
    m = _model(spark, folder)
    p = m.preset
    weeks = saturdays(p.first_cumulated_week, p.last_reported_week)
    shares = scenarios.cell_shares(m.exposure, F.broadcast(m.rates))
    return scenarios.publication_vintages(m.inputs.weekly_claims, p.headline_components, shares, m.geos, m.sectors, m.coverage, weeks)


def correction_effects(spark: SparkSession, folder: str) -> DataFrame:
    """National claims and losses with known input faults mended, one at a time and all together."""
    m = _model(spark, folder)
    p = m.preset
    release = series.release_rows(m.inputs.advance_release, m.geos, p.release_column, p.release_week)
    cleaned = series.clean_release_names(m.inputs.advance_release, m.geos)
    cleaned = series.release_rows(cleaned, m.geos, p.release_column, p.release_week)
    headlines = scenarios.corrected_headlines(m.headline_series, release, cleaned)
    rates = scenarios.rates_with_and_without_split(m.donor_panel, m.split_combined, p.combined_geo, p.combined_code)
    rates = donors.carry_forward(rates, p.carry_anchor, p.carry_targets)
    return scenarios.correction_effects(headlines, rates, m.exposure, m.geos, m.sectors, m.coverage, p.first_cumulated_week)


def household_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Losses by sector with the dependants in the workers' households."""
    m = _model(spark, folder)
    dependants = workers.dependants_per_worker(m.inputs.survey_persons, m.preset)
    return workers.household_impact(m.cumulative, m.coverage, dependants, m.preset.total_label)


def impact_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """National claims and losses by sex and age group."""
    m = _model(spark, folder)
    return workers.impact_by_demographics(m.cumulative, m.coverage, m.inputs.survey_persons, m.preset)


def continuing_claims_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Losses of people still claiming each week, beside losses from all claims so far."""
    m = _model(spark, folder)
    p = m.preset
    return series.continuing_claims_impact(m.inputs.weekly_claims, m.allocated, m.coverage, p.first_week, p.first_cumulated_week)


def donor_employment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Do employment figures describe the quarter that each donor states?"""
    tables = ("donor_claims", "donor_employment_periods", "employment_quarters", "area_employment")
    return donors.donor_employment_check(*(read_table(spark, folder, name) for name in tables), DEFAULT.balance_tolerance)


def labelled_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage rates labelled with sector names."""
    m = _model(spark, folder)
    return impact.labelled_rates(m.coverage, m.sectors)


def sector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Display table of the sector result."""
    return _model(spark, folder).sector_report


def geo_report(spark: SparkSession, folder: str) -> DataFrame:
    """Display table of the geography result."""
    return _model(spark, folder).geo_report
