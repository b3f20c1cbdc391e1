"""Cumulated claims and coverage losses by sector and by geography.

Inputs here are already reduced to one row per geography and sector
(``cumulate_periods``), so sector-level results have a bounded number of
rows. Totals are taken from the per-sector rows, never from a one-partition
window over the detail.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions.columns import date_lit, ratio, strict_sum
from apportion.operators.survey import national_rates_from_geo

CELL_KEYS = ("stateabb", "statename", "statefips", "sector", "sectorname")


def cumulate_periods(panel: DataFrame, first_week: date) -> DataFrame:
    """Claims summed over weeks from ``first_week`` per geography and sector.

    Employment is a stock, constant over weeks, so it is taken once (the
    smallest value if a cell has several); claims are a flow and are summed,
    null if any week is null.
    """
    return (
        panel.where(F.col("endweek") >= date_lit(first_week))
        .groupBy(*CELL_KEYS)
        .agg(strict_sum("ic").alias("ic"), F.min("emp").alias("emp"))
    )


def _rates_present(coverage: DataFrame) -> DataFrame:
    return F.broadcast(
        coverage.select("sector", "ephi_rate").withColumn("_rated", F.lit(True))
    )


def sector_claims(cumulative: DataFrame) -> DataFrame:
    """Claims and employment per sector, with the first of its names and the number of cells behind them."""
    return cumulative.groupBy("sector").agg(
        F.min("sectorname").alias("sectorname"),
        strict_sum("ic").alias("emp_change"),
        strict_sum("emp").alias("emp"),
        F.count(F.lit(1)).alias("_cells"),
    )


def sector_rows(cumulative: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per sector: claims, employment, first name, rate and losses (rate may be absent)."""
    return sector_claims(cumulative).join(_rates_present(coverage), "sector", "left").withColumn(
        "ephi_change", F.col("emp_change") * F.col("ephi_rate")
    )


def _total_row(sectors: DataFrame, label: str) -> DataFrame:
    """The all-sectors row: sectors without a rate count in claims but add no losses."""
    total = sectors.agg(
        strict_sum("emp_change").alias("emp_change"),
        strict_sum("emp").alias("emp"),
        F.sum(F.when(F.col("_rated"), F.col("ephi_change"))).alias("ephi_change"),
        F.sum("_cells").alias("_cells"),
    )
    return total.where(F.col("_cells") > 0).select(
        F.lit(label).alias("sectorname"),
        "emp_change",
        "emp",
        ratio("emp_change", "emp").alias("emp_change_share"),
        ratio("ephi_change", "emp_change").alias("ephi_rate"),
        "ephi_change",
    )


def sector_impact(cumulative: DataFrame, coverage: DataFrame, total_label: str) -> DataFrame:
    """National result by sector plus a last total row, sorted by name (byte order).

    Sector rows keep only sectors that have a coverage rate. The total row
    counts claims and employment of every sector, sums the sector rows'
    losses skipping nulls, and takes its rate as losses / claims. Empty
    input gives no rows.

    Sector rows and the total come out of one ``rollup`` over the per-sector
    table (about twenty rows), so the allocation upstream runs once.
    """
    sectors = sector_rows(cumulative, coverage)
    rolled = sectors.rollup("sector").agg(
        F.grouping("sector").alias("_grouping"),
        F.min("sectorname").alias("sectorname"),
        strict_sum("emp_change").alias("emp_change"),
        strict_sum("emp").alias("emp"),
        F.min("ephi_rate").alias("_sector_rate"),
        F.sum(F.when(F.col("_rated"), F.col("ephi_change"))).alias("_losses"),
        F.max(F.coalesce(F.col("_rated"), F.lit(False))).alias("_rated"),
        F.sum("_cells").alias("_cells"),
    )
    is_total = F.col("_grouping") == 1
    return (
        rolled.where((~is_total & F.col("_rated")) | (is_total & (F.col("_cells") > 0)))
        .select(
            F.when(is_total, F.lit(total_label)).otherwise(F.col("sectorname")).alias("sectorname"),
            "emp_change",
            ratio("emp_change", "emp").alias("emp_change_share"),
            F.when(is_total, ratio("_losses", "emp_change")).otherwise(F.col("_sector_rate")).alias("ephi_rate"),
            F.col("_losses").alias("ephi_change"),
            is_total.alias("_is_total"),
        )
        .orderBy("_is_total", "sectorname")
        .drop("_is_total")
    )


def period_totals(cumulative: DataFrame, coverage: DataFrame, total_label: str) -> DataFrame:
    """One-row summary: total claims, losses, employment and the two shares."""
    total = _total_row(sector_rows(cumulative, coverage), total_label)
    return total.select(
        F.col("emp_change").alias("total_claims"),
        F.col("ephi_change").alias("total_impact"),
        F.col("emp").alias("total_employment"),
        F.col("emp_change_share").alias("claims_share"),
        F.col("ephi_rate").alias("impact_rate"),
    )


def geo_sector_impact(cumulative: DataFrame, coverage: DataFrame) -> DataFrame:
    """Coverage losses per geography and sector (sectors with a rate only)."""
    return cumulative.join(
        F.broadcast(coverage.select("sector", "ephi_rate")), "sector", "inner"
    ).select(
        "stateabb",
        "statename",
        "sector",
        "sectorname",
        F.col("ic").alias("emp_change"),
        "emp",
        "ephi_rate",
        (F.col("ephi_rate") * F.col("ic")).alias("ephi_change"),
    )


def geo_impact(
    cumulative: DataFrame, coverage: DataFrame, display_alias: tuple[int, str]
) -> DataFrame:
    """Result by geography: claims, losses and claims as a share of employment.

    The geography with code ``display_alias[0]`` is shown under the name
    ``display_alias[1]``, in which ``{}`` stands for its own name.
    """
    alias_geo, template = display_alias
    prefix, placeholder, suffix = template.partition("{}")
    alias = F.concat(F.lit(prefix), F.col("statename"), F.lit(suffix)) if placeholder else F.lit(template)
    cells = cumulative.join(
        F.broadcast(coverage.select("sector", "ephi_rate")), "sector", "inner"
    ).withColumn("ephi_change", F.col("ephi_rate") * F.col("ic"))
    by_geo = cells.groupBy("statename").agg(
        strict_sum("ic").alias("emp_change"),
        strict_sum("ephi_change").alias("ephi_change"),
        strict_sum("emp").alias("emp"),
        F.max(F.col("statefips") == alias_geo).alias("_aliased"),
    )
    name = F.when(F.col("_aliased"), alias).otherwise(F.col("statename"))
    return by_geo.select(
        name.alias("statename"),
        "emp_change",
        "ephi_change",
        ratio("emp_change", "emp").alias("emp_change_share"),
    )


def weekly_sector_impact(panel: DataFrame, coverage: DataFrame, first_week: date) -> DataFrame:
    """National allocated claims and losses per week and sector (sectors with a rate)."""
    weekly = (
        panel.where(F.col("endweek") >= date_lit(first_week))
        .groupBy("endweek", "sector")
        .agg(F.sum("ic").alias("ic"))
    )
    return weekly.join(
        F.broadcast(coverage.select("sector", "ephi_rate")), "sector", "inner"
    ).select("endweek", "sector", "ic", "ephi_rate", (F.col("ic") * F.col("ephi_rate")).alias("ephi_change"))


def weekly_geo_impact(panel: DataFrame, coverage: DataFrame, first_week: date) -> DataFrame:
    """Claims and coverage losses per geography and week, with the losses to date.

    Only sectors with a coverage rate count, as in the geography result, so
    the last week's ``ephi_change_to_date`` equals the geography's total
    losses. Sums are null when any term is null. The running total is a
    window over one geography's weeks (a fixed span), so its shuffle carries
    one row per geography and week and no partition is large.
    """
    geo = ["statefips", "stateabb", "statename"]
    weekly = (
        panel.where(F.col("endweek") >= date_lit(first_week))
        .join(F.broadcast(coverage.select("sector", "ephi_rate")), "sector", "inner")
        .groupBy(*geo, "endweek")
        .agg(
            strict_sum("ic").alias("emp_change"),
            strict_sum(F.col("ephi_rate") * F.col("ic")).alias("ephi_change"),
        )
    )
    so_far = Window.partitionBy(*geo).orderBy("endweek").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = F.when(
        F.count("ephi_change").over(so_far) == F.count(F.lit(1)).over(so_far),
        F.sum("ephi_change").over(so_far),
    )
    return weekly.select(*geo, "endweek", "emp_change", "ephi_change", to_date.alias("ephi_change_to_date"))


def geo_impact_local_rates(
    cumulative: DataFrame, geo_weights: DataFrame, even_respondents: int
) -> DataFrame:
    """Geography losses with the geography's own sector rates, as far as its sample supports them.

    ``geo_weights`` holds, per (gestfips, sector), the rated respondents,
    their weight and covered weight. With n respondents behind it, a cell's own
    rate weighs n / (n + ``even_respondents``) and the national rate of its
    sector the rest, so one respondent more or less changes little. A cell
    without a rate of its own takes the national one. National
    rates are summed from the same weights, so the respondent table is read
    once. Cells of sectors without a national rate drop, as in the
    geography result, whose losses ``ephi_change`` repeats here.

    The local-rate table has one row per geography and sector, so it grows
    with the geographies and its join is left to the planner; the national
    table has one row per sector and is broadcast.
    """
    national = national_rates_from_geo(geo_weights).select("sector", F.col("ephi_rate").alias("_national"))
    local = (
        geo_weights.select(
            F.col("gestfips").alias("statefips"),
            "sector",
            (F.col("respondents") / (F.col("respondents") + even_respondents)).alias("_own_weight"),
            ratio("covered_weight", "weight").alias("_local"),
        )
        .where(F.col("_local").isNotNull())
    )
    cells = cumulative.join(F.broadcast(national), "sector", "inner").join(
        local, ["statefips", "sector"], "left"
    )
    blended = F.col("_own_weight") * F.col("_local") + (1 - F.col("_own_weight")) * F.col("_national")
    rate = F.coalesce(blended, F.col("_national"))
    by_geo = cells.groupBy("statefips", "stateabb", "statename").agg(
        strict_sum("ic").alias("emp_change"),
        strict_sum(F.col("_national") * F.col("ic")).alias("ephi_change"),
        strict_sum(rate * F.col("ic")).alias("ephi_change_local"),
        F.count("_local").alias("local_cells"),
        F.count(F.lit(1)).alias("cells"),
    )
    return by_geo.select(
        "statefips",
        "stateabb",
        "statename",
        "emp_change",
        "ephi_change",
        "ephi_change_local",
        (F.col("ephi_change_local") - F.col("ephi_change")).alias("ephi_change_difference"),
        "local_cells",
        "cells",
    )


def compare_programmes(first: DataFrame, both: DataFrame) -> DataFrame:
    """Geography results of the first programme beside those of both (columns ending in ``_all``)."""
    more = both.select(
        "statename", F.col("emp_change").alias("emp_change_all"), F.col("ephi_change").alias("ephi_change_all")
    )
    return first.join(more, "statename", "left").select(
        "statename", "emp_change", "ephi_change", "emp_change_all", "ephi_change_all"
    )


def labelled_rates(coverage: DataFrame, sectors: DataFrame) -> DataFrame:
    """Coverage rates labelled with sector names, sorted by name (byte order)."""
    return (
        coverage.join(F.broadcast(sectors), "sector", "inner")
        .select("sectorname", "ephi_rate")
        .orderBy("sectorname")
    )
