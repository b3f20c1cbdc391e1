"""Batch jobs that write tables: ingest, survey rates, claims allocation, impact run and exports.

Each job takes the session, the folder of input tables and an output folder
``out``. Without ``out`` it writes below the session's shared folder (the
checkpoint directory), in a subfolder named after the input folder, so jobs
over the same inputs share their stages and jobs over different inputs
never mix them. Every write replaces what was there, so a job stopped at
any point can simply be run again: finished stages are rewritten, not
appended to. The jobs return the stored result read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.config import DEFAULT, UNITED_STATES, Preset
from apportion.functions.columns import date_lit
from apportion.operators import impact, ingest, report, series, survey
from apportion.plans.model import ClaimsModel
from apportion.session import shared_folder
from apportion.sources.stores import (
    read_csv_file,
    files_state,
    is_saved,
    read_saved,
    replace_partitions,
    reuse_or_stage,
    stage,
    stage_made_from,
    write_csv_file,
    write_table,
)
from apportion.sources.tables import CsvInputs, read_table

SECTOR_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in
     ("sectorname", "emp_change", "ephi_rate", "ephi_change", "emp_change_share")]
    + [T.StructField("is_total", T.BooleanType())]
)
GEO_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("statename", "emp_change", "ephi_change", "emp_change_share")]
)
SECTOR_REPORT_ORDER = ("is_total", "sectorname")
GEO_REPORT_ORDER = ("statename",)


def output_folder(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """``out`` if given, else a folder for these inputs below the shared folder."""
    if out:
        return out.rstrip("/")
    token = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/runs/{token}"


def _sector_order(sector_impact: DataFrame, total_label: str) -> DataFrame:
    return sector_impact.orderBy((F.col("sectorname") == total_label).asc_nulls_first(), "sectorname")


# weekly report ---------------------------------------------------------
def weekly_claims_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate and type the raw weekly report; write the clean table and a quarantine.

    Writes ``weekly_claims_clean`` (one row per distinct good row, every
    week) and ``weekly_claims_quarantine`` (bad rows with the first failed
    check). Both are read from ``weekly_claims_classified``, so the report is
    de-duplicated once. Returns the clean table.
    """
    root = output_folder(spark, folder, out)
    classified = stage(
        ingest.classify_reports(read_table(spark, folder, "weekly_claims")), f"{root}/weekly_claims_classified"
    )
    write_table(ingest.quarantined_reports(classified), f"{root}/weekly_claims_quarantine")
    return stage(ingest.clean_reports(classified), f"{root}/weekly_claims_clean")


def release_week_upsert(
    spark: SparkSession, folder: str, out: str | None = None, preset: Preset = DEFAULT
) -> DataFrame:
    """Merge the advance release week into the stored headline table.

    The table ``headlines`` is partitioned by week. If there is none yet, it
    starts as the headline series of the weekly report. Each release row
    replaces every stored row of the same geography and week. Only the release
    week's partition is written, so other weeks stay as they are, weeks merged
    earlier included, and running the merge again changes nothing.
    """
    root = output_folder(spark, folder, out)
    table = f"{root}/headlines"
    m = ClaimsModel.from_folder(spark, folder, preset)
    if not is_saved(spark, table):
        write_table(m.headline_series, table, partition_by=("endweek",))
    schema = m.headline_series.schema
    stored = read_saved(spark, table, schema).select(schema.names)
    release = series.release_rows(m.inputs.advance_release, m.geos, preset.release_column, preset.release_week)
    week = stored.where(F.col("endweek") == date_lit(preset.release_week))
    replace_partitions(ingest.upsert(week, release, ("stateabb", "endweek")), table, ("endweek",))
    return read_saved(spark, table, schema).select(schema.names)


# survey ------------------------------------------------------------------
def coverage_inputs(spark: SparkSession, folder: str, preset: Preset) -> str:
    """What coverage rates depend on: the state of the survey files and the survey settings."""
    fields = ("person_types", "worker_classes", "outcome_column", "outcome_value", "weight_column", "sector_ranges")
    settings = ", ".join(f"{name}={getattr(preset, name)}" for name in fields)
    return f"{files_state(spark, f'{folder}/survey_persons.parquet')}, {settings}"


def coverage_rates_run(
    spark: SparkSession, folder: str, out: str | None = None, preset: Preset = DEFAULT
) -> DataFrame:
    """Compute sector coverage rates from the respondent file and save them.

    Writes ``coverage_rates``, replacing an earlier one; the impact run
    reads that table instead of scanning the survey again.
    """
    root = output_folder(spark, folder, out)
    rates = survey.coverage_rates(read_table(spark, folder, "survey_persons"), preset)
    return stage_made_from(rates, f"{root}/coverage_rates", coverage_inputs(spark, folder, preset))


# claims ------------------------------------------------------------------
def claims_allocation_run(
    spark: SparkSession, folder: str, out: str | None = None, preset: Preset = DEFAULT
) -> DataFrame:
    """Headlines, donor rates and allocation to the twelve-column panel, saved.

    Writes ``prediction_panel``, the donor panel with the combined sector
    split (``replace_combined``, a side output that does not feed the
    rates) and ``unmatched_release_names``. Returns the panel.
    """
    root = output_folder(spark, folder, out)
    m = ClaimsModel.from_folder(spark, folder, preset)
    write_table(m.replace_combined, f"{root}/replace_combined")
    write_table(
        series.unmatched_release_names(m.inputs.advance_release, m.geos, preset.release_column),
        f"{root}/unmatched_release_names",
    )
    return stage(m.prediction_panel, f"{root}/prediction_panel")


# whole run ---------------------------------------------------------------
def impact_report_run(
    spark: SparkSession, folder: str, out: str | None = None, preset: Preset = DEFAULT
) -> DataFrame:
    """The whole batch: raw inputs to both impact tables and both display tables.

    Coverage rates saved by an earlier run (``coverage_rates_run`` or this
    job) are reused if the survey files and survey settings are the same;
    otherwise they are computed and saved. The allocated
    panel and its cumulation (``cumulate_periods``) are staged once and
    feed both impact tables, which are written as Parquet (``sector_impact``,
    ``geo_impact``); the display tables are written as CSV
    (``sector_report.csv``, ``geo_report.csv``). Returns the sector impact
    table.
    """
    root = output_folder(spark, folder, out)
    m = ClaimsModel.from_folder(spark, folder, preset)
    coverage = reuse_or_stage(
        spark,
        f"{root}/coverage_rates",
        coverage_inputs(spark, folder, preset),
        lambda: survey.coverage_rates(m.inputs.survey_persons, preset),
    )
    panel = stage(m.prediction_panel, f"{root}/prediction_panel")
    cumulative = stage(impact.cumulate_periods(panel, preset.first_cumulated_week), f"{root}/cumulate_periods")
    sectors = stage(
        impact.sector_impact(cumulative, coverage, preset.total_label), f"{root}/sector_impact"
    )
    geos = stage(impact.geo_impact(cumulative, coverage, preset.display_alias), f"{root}/geo_impact")
    write_csv_file(report.sector_report(sectors, preset.total_label), f"{root}/sector_report.csv", SECTOR_REPORT_ORDER)
    write_csv_file(report.geo_report(geos), f"{root}/geo_report.csv", GEO_REPORT_ORDER)
    return _sector_order(sectors, preset.total_label)


def second_programme_impact(
    spark: SparkSession, folder: str, out: str | None = None, preset: Preset = DEFAULT
) -> DataFrame:
    """Both impact tables with the second programme's claims, and how they change each geography.

    Writes ``sector_impact_all`` and ``geo_impact_all``, which include the
    second programme, and ``geo_impact``, which does not. Saved coverage rates
    are reused as in ``impact_report_run``. Returns claims and losses per
    geography without and with the second programme, from the stored tables.
    """
    root = output_folder(spark, folder, out)
    m = ClaimsModel.from_folder(spark, folder, preset)
    coverage = reuse_or_stage(
        spark,
        f"{root}/coverage_rates",
        coverage_inputs(spark, folder, preset),
        lambda: survey.coverage_rates(m.inputs.survey_persons, preset),
    )
    both = ClaimsModel(m.inputs, preset, with_supplement=True)
    cumulative = stage(both.cumulative, f"{root}/cumulate_periods_all")
    stage(impact.sector_impact(cumulative, coverage, preset.total_label), f"{root}/sector_impact_all")
    geos = stage(impact.geo_impact(cumulative, coverage, preset.display_alias), f"{root}/geo_impact_all")
    first = stage(impact.geo_impact(m.cumulative, coverage, preset.display_alias), f"{root}/geo_impact")
    return impact.compare_programmes(first, geos)


def csv_impact_run(
    spark: SparkSession, folder: str, survey_folder: str, out: str | None = None, preset: Preset = UNITED_STATES
) -> DataFrame:
    """The whole batch from CSV files, with the settings for the states' own codes.

    ``folder`` holds one CSV file (or folder of them) per input table, and ``survey_folder`` the survey as
    Parquet. Writes both impact tables as CSV with a header (``sector_impact.csv``, ``geo_impact.csv``) and the
    donor panel with the combined sector split (``replace_combined``). Returns the geography impact table.
    """
    root = output_folder(spark, folder, out)
    m = ClaimsModel(CsvInputs(spark, folder, survey_folder), preset)
    write_table(m.replace_combined, f"{root}/replace_combined")
    coverage = stage(m.coverage, f"{root}/coverage_rates")
    cumulative = stage(m.cumulative, f"{root}/cumulate_periods")
    sectors = impact.sector_impact(cumulative, coverage, preset.total_label)
    geos = stage(impact.geo_impact(cumulative, coverage, preset.display_alias), f"{root}/geo_impact")
    is_total = F.col("sectorname") == preset.total_label
    write_csv_file(sectors.withColumn("_is_total", is_total), f"{root}/sector_impact.csv", ("_is_total", "sectorname"))
    write_csv_file(geos, f"{root}/geo_impact.csv", ("statename",))
    return geos


def report_csv_export(
    spark: SparkSession, folder: str, out: str | None = None, preset: Preset = DEFAULT
) -> DataFrame:
    """Export both display tables as CSV with a header and read the sector table back.

    Each table becomes one CSV file (in folder ``sector_report.csv`` and
    ``geo_report.csv``), replacing an earlier export; missing values are
    written as NA and quotes inside fields are doubled.
    """
    root = output_folder(spark, folder, out)
    m = ClaimsModel.from_folder(spark, folder, preset)
    write_csv_file(m.sector_report, f"{root}/sector_report.csv", SECTOR_REPORT_ORDER)
    write_csv_file(m.geo_report, f"{root}/geo_report.csv", GEO_REPORT_ORDER)
    return read_csv_file(spark, f"{root}/sector_report.csv", SECTOR_REPORT_SCHEMA)
