"""The allocation and impact dataflow, wired once from raw inputs and a preset.

Every attribute is a lazy ``DataFrame``; nothing runs until a caller acts
on one. The dataflow:

    geo_codes -> geo_dimension -> exposure_table -----------------------+
    weekly_claims -> headline_series -> append_release (headlines) -----+-> allocate_to_totals
    donor_claims -> donor_panel -> pooled_rates -> carry_forward -------+        |
                                                                      prediction_panel
    survey_persons -> coverage_rates ---------------------------+           |
                                                                +-- cumulate_periods
                                                                  |-> sector_impact -> sector_report
                                                                  +-> geo_impact    -> geo_report
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from apportion.config import DEFAULT, Preset
from apportion.operators import allocation, dimensions, donors, impact, report, series, survey
from apportion.sources.tables import ClaimsInputs, FolderInputs


@dataclass
class ClaimsModel:
    inputs: ClaimsInputs | FolderInputs
    preset: Preset = field(default=DEFAULT)
    coverage_override: DataFrame | None = None
    with_supplement: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, preset: Preset = DEFAULT) -> ClaimsModel:
        return cls(FolderInputs(spark, folder), preset)

    # dimensions -------------------------------------------------------
    @cached_property
    def geos(self) -> DataFrame:
        return dimensions.geo_dimension(self.inputs.geo_codes)

    @cached_property
    def exposure(self) -> DataFrame:
        return dimensions.exposure_table(self.inputs.area_employment, self.geos)

    # headlines --------------------------------------------------------
    @cached_property
    def headline_series(self) -> DataFrame:
        p = self.preset
        return series.headline_series(self.inputs.weekly_claims, p.headline_components, p.first_week)

    @cached_property
    def headlines(self) -> DataFrame:
        """Headline series with the advance release week appended (exact names).

        With ``with_supplement``, the second programme's claims are added.
        """
        p = self.preset
        first = series.append_release(
            self.headline_series, self.inputs.advance_release, self.geos, p.release_column, p.release_week
        )
        if not self.with_supplement:
            return first
        return series.add_supplement(first, self.inputs.pua_release, self.geos, p.supplement_weeks)

    @cached_property
    def geo_headlines(self) -> DataFrame:
        return allocation.geo_headlines(self.exposure, self.headlines)

    # donor rates ------------------------------------------------------
    @cached_property
    def donor_panel(self) -> DataFrame:
        p = self.preset
        return donors.donor_panel(self.inputs.donor_claims, p.donor_start, p.donor_end, p.excluded_donors)

    @cached_property
    def sectors(self) -> DataFrame:
        return dimensions.sector_dimension(self.donor_panel, self.preset.combined_code)

    @cached_property
    def pooled_rates(self) -> DataFrame:
        return donors.pooled_rates(self.donor_panel)

    @cached_property
    def rates(self) -> DataFrame:
        """Pooled rates carried forward past the last donor week."""
        p = self.preset
        return donors.carry_forward(self.pooled_rates, p.carry_anchor, p.carry_targets)

    # allocation -------------------------------------------------------
    @cached_property
    def allocated(self) -> DataFrame:
        return allocation.allocate_to_totals(self.headlines, self.exposure, self.rates)

    @cached_property
    def prediction_panel(self) -> DataFrame:
        return allocation.prediction_panel(self.headlines, self.exposure, self.rates, self.geos, self.sectors)

    @cached_property
    def split_combined(self) -> DataFrame:
        p = self.preset
        return allocation.split_combined(
            self.donor_panel,
            self.exposure,
            self.pooled_rates,
            self.geo_headlines,
            p.combined_geo,
            p.combined_code,
            p.combined_parts,
        )

    @cached_property
    def replace_combined(self) -> DataFrame:
        p = self.preset
        return allocation.replace_combined(self.donor_panel, self.split_combined, p.combined_geo, p.combined_code)

    # survey -----------------------------------------------------------
    @cached_property
    def coverage(self) -> DataFrame:
        if self.coverage_override is not None:
            return self.coverage_override
        return survey.coverage_rates(self.inputs.survey_persons, self.preset)

    # impact -----------------------------------------------------------
    @cached_property
    def cumulative(self) -> DataFrame:
        return impact.cumulate_periods(self.prediction_panel, self.preset.first_cumulated_week)

    @cached_property
    def sector_impact(self) -> DataFrame:
        return impact.sector_impact(self.cumulative, self.coverage, self.preset.total_label)

    @cached_property
    def geo_impact(self) -> DataFrame:
        return impact.geo_impact(self.cumulative, self.coverage, self.preset.display_alias)

    @cached_property
    def sector_report(self) -> DataFrame:
        return report.sector_report(self.sector_impact, self.preset.total_label)

    @cached_property
    def geo_report(self) -> DataFrame:
        return report.geo_report(self.geo_impact)
