"""Donor panel (sector detail from the geographies that report it) and pooled rates.

The pooled basis rate of a sector and week is a ratio of sums over the
donor geographies: total claims over total employment. The result has one
row per (week, sector) -- a bounded table, since the week span and the set
of sectors are fixed -- which later steps broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions.columns import date_lit, ratio, strict_sum, within_tolerance
from apportion.operators.dimensions import area_code_geo

RATE_COLUMNS = ("endweek", "sector", "basis_shock_industry")


def donor_panel(
    donors: DataFrame, start: date, end: date, excluded: Sequence[int]
) -> DataFrame:
    """Detail rows of the donor weeks, without geographies whose detail is unusable.

    A null week or geography code drops the row.
    """
    return donors.where(
        F.col("endweek").between(date_lit(start), date_lit(end))
        & ~F.col("statefips").isin(*excluded)
    )


def pooled_rates(panel: DataFrame) -> DataFrame:
    """Basis claim rate per (endweek, sector): sum of claims / sum of employment.

    Null when any claim or employment value of the group is null, or when
    the employment sum is 0. Never a mean of per-geography ratios.
    """
    return panel.groupBy("endweek", "sector").agg(
        ratio(strict_sum("ic"), strict_sum("emp")).alias("basis_shock_industry")
    )


def carry_forward(rates: DataFrame, anchor: date, targets: Sequence[date]) -> DataFrame:
    """Rates plus copies of the ``anchor`` week's rows stamped with each target week.

    Done in one pass: each anchor row explodes into itself and its copies,
    every other row into itself. A sector absent on the anchor week gets
    no copies. Further columns of ``rates`` are kept.
    """
    weeks = F.when(
        F.col("endweek") == date_lit(anchor),
        F.array(date_lit(anchor), *[date_lit(t) for t in targets]),
    ).otherwise(F.array(F.col("endweek")))
    return rates.select(F.explode(weeks).alias("endweek"), *(c for c in rates.columns if c != "endweek"))


def donor_panel_audit(donors: DataFrame, area_employment: DataFrame) -> DataFrame:
    """Detail rows that cannot serve as donor data, with the first failing reason.

    Reasons, in order: 'sector_code' (code not among the employment table's
    sector codes), 'ic_null', 'emp_null', 'emp_zero'.
    """
    codes = area_employment.select(F.col("industry_code").alias("sector")).distinct()
    flagged = donors.join(
        F.broadcast(codes.withColumn("_known", F.lit(True))), "sector", "left"
    )
    reason = (
        F.when(F.col("_known").isNull(), "sector_code")
        .when(F.col("ic").isNull(), "ic_null")
        .when(F.col("emp").isNull(), "emp_null")
        .when(F.col("emp") == 0, "emp_zero")
    )
    return flagged.select("stateabb", "sector", "endweek", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def donor_eligibility(donors: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Per geography: can its sector detail serve for the basis rates of ``weeks``?

    It can if every sector code in those weeks is two digits, or two such
    pairs joined by a hyphen, and every week has a claims count. Also gives
    the last week, of all, that has a count.
    """
    in_weeks = F.col("endweek").isin(*[date_lit(w) for w in weeks])
    coarse = ~F.col("sector").rlike(r"\A[0-9]{2}(-[0-9]{2})?\z")
    counted = F.when(F.col("ic").isNotNull(), F.col("endweek"))
    found = donors.groupBy("stateabb").agg(
        F.count_distinct(F.when(in_weeks & coarse, F.col("sector"))).alias("coarse_codes"),
        (F.lit(len(weeks)) - F.count_distinct(F.when(in_weeks, counted))).cast("bigint").alias("missing_weeks"),
        F.max(counted).alias("last_week"),
    )
    return found.withColumn("eligible", (F.col("coarse_codes") == 0) & (F.col("missing_weeks") == 0))


def carry_forward_backtest(
    donors: DataFrame, rates: DataFrame, anchor: date, targets: Sequence[date], excluded: Sequence[int]
) -> DataFrame:
    """Rates carried forward from ``anchor`` beside what donors reported for the ``targets`` weeks.

    Only geographies that report a sector in both weeks count for it, so
    ``ratio`` shows the change of the rate and not that of the donors.
    """
    usable = donors.where(
        F.col("endweek").isin(*[date_lit(w) for w in (anchor, *targets)])
        & ~F.col("statefips").isin(*excluded)
        & F.col("ic").isNotNull()
        & F.col("emp").isNotNull()
    )
    cells = usable.groupBy("stateabb", "sector", "endweek").agg(F.sum("ic").alias("ic"), F.sum("emp").alias("emp"))
    cell = Window.partitionBy("stateabb", "sector")
    at_anchor = F.col("endweek") == date_lit(anchor)
    matched = cells.select(
        "*",
        F.max(F.when(at_anchor, F.col("ic"))).over(cell).alias("_anchor_ic"),
        F.max(F.when(at_anchor, F.col("emp"))).over(cell).alias("_anchor_emp"),
    ).where(~at_anchor & F.col("_anchor_ic").isNotNull())
    by_week = matched.groupBy("endweek", "sector").agg(
        ratio(F.sum("_anchor_ic"), F.sum("_anchor_emp")).alias("anchor_rate"),
        ratio(F.sum("ic"), F.sum("emp")).alias("actual_rate"),
        F.count(F.lit(1)).alias("geographies"),
    )
    return by_week.join(F.broadcast(rates), ["endweek", "sector"], "left").select(
        "endweek",
        "sector",
        "basis_shock_industry",
        "anchor_rate",
        "actual_rate",
        ratio("actual_rate", "anchor_rate").alias("ratio"),
        "geographies",
    )


def donor_total_consistency(donors: DataFrame, tolerance: float) -> DataFrame:
    """Per donor geography-week: does the stated total equal the sum of sector claims?"""
    out = donors.groupBy("stateabb", "endweek").agg(
        F.sum("ic").alias("ic_sum"),
        F.max("ic_headline").alias("ic_headline"),
        F.count(F.when(F.col("ic").isNull(), True)).alias("null_rows"),
    )
    return out.withColumn(
        "consistent", F.coalesce(within_tolerance("ic_sum", "ic_headline", tolerance), F.lit(False))
    )


def donor_vs_weekly_totals(donors: DataFrame, weekly_totals: DataFrame) -> DataFrame:
    """Donor detail totals against the weekly report's headline for the same week."""
    detail = donors.groupBy("stateabb", "endweek").agg(F.sum("ic").alias("ic_detail"))
    return detail.join(weekly_totals, ["stateabb", "endweek"], "inner").select(
        "stateabb",
        "endweek",
        "ic_detail",
        "ic_headline",
        ratio("ic_detail", "ic_headline").alias("ratio"),
    )


def donor_headline_share(
    headlines: DataFrame, panel: DataFrame, anchor: date, targets: Sequence[date]
) -> DataFrame:
    """Per headline week, the share of national headline claims from the rate donors.

    The donors of a week are the geographies with detail rows in the donor
    panel for the week its rates come from: the week itself, or ``anchor``
    for the weeks in ``targets`` that reuse the anchor week's rates. Null
    headlines are skipped; the share is null when the week's total is 0.
    A low share means the pooled rates rest on a small part of the claims.

    Headline rows are first reduced to one row per geography and week, so
    the weekly totals are a second aggregate over a table the size of the
    geographies times the weeks.
    """
    basis = F.when(F.col("endweek").isin(*[date_lit(t) for t in targets]), date_lit(anchor)).otherwise(
        F.col("endweek")
    )
    donors = panel.select("stateabb", F.col("endweek").alias("_basis"), F.lit(True).alias("_donor")).distinct()
    per_geo = (
        headlines.groupBy("stateabb", "endweek")
        .agg(F.sum("ic_headline").alias("ic_headline"))
        .withColumn("_basis", basis)
        .join(donors, ["stateabb", "_basis"], "left")
    )
    donor = F.coalesce(F.col("_donor"), F.lit(False))
    return per_geo.groupBy("endweek").agg(
        F.sum("ic_headline").alias("ic_headline"),
        F.sum(F.when(donor, F.col("ic_headline"))).alias("donor_headline"),
        F.count("ic_headline").alias("geographies"),
        F.count(F.when(donor & F.col("ic_headline").isNotNull(), True)).alias("donors"),
    ).select(
        "endweek",
        F.col("ic_headline").cast("bigint").alias("ic_headline"),
        F.col("donor_headline").cast("bigint").alias("donor_headline"),
        ratio("donor_headline", "ic_headline").alias("donor_share"),
        "geographies",
        "donors",
    )


def donor_employment_check(donors: DataFrame, periods: DataFrame, quarters: DataFrame, area_employment: DataFrame, tolerance: float) -> DataFrame:
    """Do donors' employment figures, and the employment table, describe the quarter that each donor states?

    A quarter's employment is the mean of its three months. Values that are absent give null answers.
    """
    stated = (F.col("month1") + F.col("month2") + F.col("month3")) / 3
    quarters = quarters.select(area_code_geo(), F.col("industry_code").alias("sector"), "year", "quarter", stated.alias("emp_stated"))
    areas = area_employment.select(area_code_geo(), F.col("industry_code").alias("sector"), F.col("emp").alias("emp_area"))
    found = donors.select("stateabb", "statefips", "sector", "emp").distinct().join(periods, ["stateabb", "sector"], "left")
    found = found.join(quarters, ["statefips", "sector", "year", "quarter"], "left").join(areas, ["statefips", "sector"], "left")
    return found.select(
        "stateabb",
        "statefips",
        "sector",
        "emp",
        "year",
        "quarter",
        "emp_stated",
        "emp_area",
        within_tolerance("emp", "emp_stated", tolerance).alias("donor_matches"),
        within_tolerance("emp_area", "emp_stated", tolerance).alias("area_matches"),
    )
