"""Survey microdata to coverage rates.

The respondent table is the largest input. Every query here is a filter,
a projection and a grouped aggregate over a handful of groups (sectors, or
geography and sector), so Spark combines map-side and shuffles one row per
group per task: a geography holding a large share of respondents does not
skew anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.config import Preset
from apportion.functions.columns import range_recode, ratio


def universe_condition(preset: Preset):
    """Adults or armed forces with an industry who worked as private or government employees.

    A null in any tested column makes the condition null, which drops the row.
    """
    return (
        F.col("prpertyp").isin(*preset.person_types)
        & (F.col("industry") > 0)
        & F.col("clwk").isin(*preset.worker_classes)
    )


def survey_universe(persons: DataFrame, preset: Preset) -> DataFrame:
    """Respondents in the coverage universe, all columns unchanged."""
    return persons.where(universe_condition(preset))


def rated_workers(persons: DataFrame, preset: Preset, *keep: str) -> DataFrame:
    """Universe rows with a known outcome and weight: their sector, weight and outcome, and the columns ``keep``."""
    w = F.col(preset.weight_column)
    covered = F.col(preset.outcome_column) == preset.outcome_value
    return (
        survey_universe(persons, preset)
        .where(F.col(preset.outcome_column).isNotNull() & w.isNotNull())
        .select(
            "gestfips",
            range_recode("industry", preset.sector_ranges).alias("sector"),
            w.alias("_weight"),
            covered.alias("_covered"),
            *keep,
        )
    )


def _rate_aggregates():
    covered_weight = F.sum(F.when(F.col("_covered"), F.col("_weight")).otherwise(F.lit(0.0)))
    return covered_weight, F.sum("_weight")


def coverage_rates(persons: DataFrame, preset: Preset) -> DataFrame:
    """Weighted share of universe workers with employer coverage, per sector.

    Industry codes outside every range form one null-sector row. The rate
    is null when the sector's weight sums to 0.
    """
    covered_weight, weight = _rate_aggregates()
    return (
        rated_workers(persons, preset)
        .groupBy("sector")
        .agg(ratio(covered_weight, weight).alias("ephi_rate"))
    )


def coverage_weights_by_geo(persons: DataFrame, preset: Preset) -> DataFrame:
    """Per (geography, sector): rated respondents, their weight and their covered weight.

    This is the one pass over the respondent table that both geography and
    national rates can be built from: national sums are sums of these.
    """
    covered_weight, weight = _rate_aggregates()
    return (
        rated_workers(persons, preset)
        .groupBy("gestfips", "sector")
        .agg(
            F.count(F.lit(1)).alias("respondents"),
            weight.alias("weight"),
            covered_weight.alias("covered_weight"),
        )
    )


def coverage_rates_by_geo(persons: DataFrame, preset: Preset) -> DataFrame:
    """Coverage rate per (geography, sector), with respondent count and weight."""
    return coverage_weights_by_geo(persons, preset).select(
        "gestfips",
        "sector",
        "respondents",
        "weight",
        ratio("covered_weight", "weight").alias("ephi_rate"),
    )


def national_rates_from_geo(weights: DataFrame) -> DataFrame:
    """Sector coverage rates from per-geography weights: a ratio of the summed weights."""
    return weights.groupBy("sector").agg(
        ratio(F.sum("covered_weight"), F.sum("weight")).alias("ephi_rate")
    )


def coverage_survey_counts(persons: DataFrame, preset: Preset) -> DataFrame:
    """Per sector, the counts and weights behind its coverage rate."""
    covered_weight, weight = _rate_aggregates()
    return (
        rated_workers(persons, preset)
        .groupBy("sector")
        .agg(
            F.count(F.lit(1)).alias("respondents"),
            F.count(F.when(F.col("_covered"), True)).alias("covered"),
            weight.alias("weight"),
            covered_weight.alias("covered_weight"),
        )
    )


def industry_sector_recode(persons: DataFrame, preset: Preset) -> DataFrame:
    """Every industry code found in the survey, its sector and its respondent count."""
    return (
        persons.where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.count(F.lit(1)).alias("respondents"))
        .select(
            "industry",
            range_recode("industry", preset.sector_ranges).alias("sector"),
            "respondents",
        )
    )


def survey_geo_counts(persons: DataFrame, preset: Preset) -> DataFrame:
    """Respondents, households, summed weight and universe size per geography."""
    return persons.groupBy("gestfips").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_distinct("h_seq").alias("households"),
        F.sum(preset.weight_column).alias("weight"),
        F.count(F.when(universe_condition(preset), True)).alias("universe"),
    )
