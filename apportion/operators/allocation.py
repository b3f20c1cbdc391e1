"""Spread each geography-week total over sectors so that the parts add up.

For geography g, sector k and week t, with headline H[g,t], employment
E[g,k] and basis rate b[k,t]:

    D[g,t] = sum over k of b[k,t] * E[g,k]
    ic_share_emp[g,k,t] = b[k,t] * H[g,t] / D[g,t]
    ic[g,k,t] = ic_share_emp[g,k,t] * E[g,k]          (so sum over k = H)

This is one closed-form step of proportional fitting to a single margin.

Plan shape: the rate table is bounded (weeks x sectors) and broadcast, so
exposure x rates is a map-side expansion. D depends only on (g, t), so it
is computed from that expansion with a window partitioned by (g, t) --
never from the headline rows -- which keeps the result right when a
geography-week has more than one headline row. The headlines then join on
(g, t); each window partition holds one row per sector, so a large
geography causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions.columns import ratio, strict_sum, within_tolerance
from apportion.operators.dimensions import exposure_totals

PANEL_COLUMNS = (
    "stateabb",
    "statename",
    "statefips",
    "sector",
    "sectorname",
    "endweek",
    "ic",
    "ic_share_sumic",
    "ic_headline",
    "emp",
    "ic_share_emp",
    "emp_state_total",
)


def _window_strict_sum(c, window):
    return F.when(F.count(c).over(window) == F.count(F.lit(1)).over(window), F.sum(c).over(window))


def exposure_rates(exposure: DataFrame, rates: DataFrame, geo: str = "stateabb") -> DataFrame:
    """Each exposure cell with every week's rate for its sector, and the week's D."""
    cells = exposure.select(geo, "sector", "emp").join(F.broadcast(rates), "sector", "inner")
    by_geo_week = Window.partitionBy(geo, "endweek")
    return cells.withColumn(
        "_denominator",
        _window_strict_sum(F.col("basis_shock_industry") * F.col("emp"), by_geo_week),
    )


def allocate_to_totals(
    headlines: DataFrame, exposure: DataFrame, rates: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Allocate each headline row over its geography's sectors in proportion to rate x employment.

    ``headlines`` (stateabb, endweek, ic_headline), ``exposure`` (stateabb,
    sector, emp) and ``rates`` (endweek, sector, basis_shock_industry).
    ``keep`` names further headline columns to carry along.
    Unmatched combinations drop; a sector without a rate leaves the sum.
    Division by zero gives null; a zero headline or zero employment gives
    zero claims when the denominator is positive.
    """
    cells = exposure_rates(exposure, rates)
    h = F.col("ic_headline").cast("double")
    share = ratio(F.col("basis_shock_industry") * h, F.col("_denominator"))
    return (
        headlines.select("stateabb", "endweek", "ic_headline", *keep)
        .join(cells, ["stateabb", "endweek"], "inner")
        .withColumn("ic_share_emp", share)
        .withColumn("ic", F.col("ic_share_emp") * F.col("emp"))
        .select(
            "stateabb",
            "endweek",
            "sector",
            "ic_headline",
            "emp",
            "basis_shock_industry",
            "ic_share_emp",
            "ic",
            ratio("ic", "ic_headline").alias("ic_share_sumic"),
            *keep,
        )
    )


def geo_headlines(exposure: DataFrame, headlines: DataFrame) -> DataFrame:
    """Headline rows with their geography's total employment (inner match)."""
    return exposure_totals(exposure).join(
        headlines.select("stateabb", "endweek", "ic_headline"), "stateabb", "inner"
    ).select("stateabb", "emp_state_total", "endweek", "ic_headline")


def split_combined(
    panel: DataFrame,
    exposure: DataFrame,
    rates: DataFrame,
    headlines_with_totals: DataFrame,
    geo: int,
    code: str,
    parts: Sequence[tuple[str, str]],
) -> DataFrame:
    """Split a count reported under a combined sector code into its parts.

    Each panel row of geography ``geo`` with sector ``code`` (count C) is
    spread over the ``parts`` sectors of that geography in proportion to
    rate x employment, as in ``allocate_to_totals`` with C as the total.
    The shares of the total divide by the geography's whole headline.
    Returns rows in the twelve-column panel layout.
    """
    part_codes = [p for p, _ in parts]
    name = None
    for p, label in parts:
        cond = F.col("sector") == p
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    combined = panel.where((F.col("statefips") == geo) & (F.col("sector") == code)).select(
        "stateabb", "statename", "statefips", "endweek", F.col("ic").alias("_count")
    )
    part_exposure = exposure.where(
        (F.col("statefips") == geo) & F.col("sector").isin(*part_codes)
    ).select("statefips", "sector", "emp")
    by_row = Window.partitionBy("stateabb", "endweek")
    split = (
        combined.join(part_exposure, "statefips", "inner")
        .join(F.broadcast(rates), ["endweek", "sector"], "inner")
        .withColumn(
            "_denominator",
            _window_strict_sum(F.col("basis_shock_industry") * F.col("emp"), by_row),
        )
        .withColumn(
            "ic_share_emp", ratio(F.col("basis_shock_industry") * F.col("_count"), F.col("_denominator"))
        )
        .withColumn("ic", F.col("ic_share_emp") * F.col("emp"))
    )
    return split.join(
        headlines_with_totals, ["stateabb", "endweek"], "inner"
    ).select(
        "stateabb",
        "statename",
        "statefips",
        "sector",
        name.alias("sectorname"),
        "endweek",
        "ic",
        ratio("ic", "ic_headline").alias("ic_share_sumic"),
        F.col("ic_headline").cast("double").alias("ic_headline"),
        "emp",
        "ic_share_emp",
        "emp_state_total",
    )


def replace_combined(panel: DataFrame, split: DataFrame, geo: int, code: str) -> DataFrame:
    """Panel with the combined-code rows of ``geo`` swapped for their split rows."""
    kept = panel.where(~((F.col("statefips") == geo) & (F.col("sector") == code)))
    return kept.select(*PANEL_COLUMNS).unionByName(split.select(*PANEL_COLUMNS))


def prediction_panel(
    headlines: DataFrame,
    exposure: DataFrame,
    rates: DataFrame,
    geos: DataFrame,
    sectors: DataFrame,
) -> DataFrame:
    """The twelve-column allocated panel with names and total employment.

    All joins are inner and keep every match. A week that a geography lists
    n times has n headline rows, and each of them counts n times, because
    total employment belongs to every one; counting the rows with a window
    does this in the one pass over the headlines. Names are joined after the
    allocation window so that its shuffle carries only keys and measures;
    the sector names are a bounded list and are broadcast.
    """
    listed = F.count(F.lit(1)).over(Window.partitionBy("stateabb", "endweek"))
    allocated = allocate_to_totals(headlines.withColumn("_listed", listed), exposure, rates, keep=("_listed",))
    return (
        allocated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_listed"))))
        .join(geos.select("stateabb", "statename", "statefips"), "stateabb", "inner")
        .join(exposure_totals(exposure), "stateabb", "inner")
        .join(F.broadcast(sectors), "sector", "inner")
        .select(
            "stateabb",
            "statename",
            "statefips",
            "sector",
            "sectorname",
            "endweek",
            "ic",
            "ic_share_sumic",
            F.col("ic_headline").cast("double").alias("ic_headline"),
            "emp",
            "ic_share_emp",
            "emp_state_total",
        )
    )


def allocation_balance_check(
    headlines: DataFrame, allocated: DataFrame, tolerance: float
) -> DataFrame:
    """Per geography-week: do the allocated sector claims add back up to the headline?"""
    totals = headlines.groupBy("stateabb", "endweek").agg(
        strict_sum("ic_headline").cast("bigint").alias("ic_headline")
    )
    parts = allocated.groupBy("stateabb", "endweek").agg(
        strict_sum("ic").alias("ic_allocated"), F.count(F.lit(1)).alias("sectors")
    )
    both = totals.join(parts, ["stateabb", "endweek"], "left")
    return both.select(
        "stateabb",
        "endweek",
        "ic_headline",
        "ic_allocated",
        F.coalesce(F.col("sectors"), F.lit(0)).alias("sectors"),
        within_tolerance("ic_allocated", "ic_headline", tolerance).alias("balanced"),
    )


def donor_fit_check(panel: DataFrame, allocated: DataFrame) -> DataFrame:
    """Donors' reported sector claims next to what the allocation assigns them."""
    reported = panel.select("stateabb", "sector", "endweek", F.col("ic").alias("ic_reported"))
    assigned = allocated.select("stateabb", "sector", "endweek", F.col("ic").alias("ic_allocated"))
    return reported.join(assigned, ["stateabb", "sector", "endweek"], "inner").select(
        "stateabb",
        "sector",
        "endweek",
        "ic_reported",
        "ic_allocated",
        (F.col("ic_allocated") - F.col("ic_reported")).alias("error"),
    )


def national_weekly_claims(
    headlines: DataFrame, panel: DataFrame, rates: DataFrame
) -> DataFrame:
    """National headline and allocated claims per week, with geography counts."""
    heads = headlines.groupBy("endweek").agg(
        F.sum("ic_headline").cast("bigint").alias("ic_headline"),
        F.count_distinct(F.when(F.col("ic_headline").isNotNull(), F.col("stateabb"))).alias(
            "geographies"
        ),
    )
    allocated = panel.groupBy("endweek").agg(F.sum("ic").alias("_allocated"))
    known = rates.select("endweek").distinct().withColumn("_rates", F.lit(True))
    return (
        heads.join(allocated, "endweek", "left")
        .join(F.broadcast(known), "endweek", "left")
        .select(
            "endweek",
            "ic_headline",
            "geographies",
            F.coalesce(F.col("_allocated"), F.lit(0.0)).alias("ic_allocated"),
            F.coalesce(F.col("_rates"), F.lit(False)).alias("rates_known"),
        )
    )


def headline_claims_rate(headlines_with_totals: DataFrame) -> DataFrame:
    """Weekly headline claims as a fraction of the geography's total employment."""
    return headlines_with_totals.select(
        "stateabb",
        "endweek",
        "ic_headline",
        "emp_state_total",
        ratio("ic_headline", "emp_state_total").alias("claims_rate"),
    )
