"""Results under many variants of the inputs at once: donors left out, faults mended, earlier publications.

Each variant is a value of a key column, so one plan computes them all and no
input is allocated anew for each. The allocation is linear in the headlines:
a cell's claims are its geography's headline times a share that depends on
rates and employment only. Shares are therefore computed once per set of rates, and
headlines once per variant, before the two meet.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions.columns import date_array, date_lit, ratio, strict_sum
from apportion.operators.donors import pooled_rates
from apportion.operators.series import headline_value, parsed_reports

#: Days after a week's end by which its reports are normally loaded.
REPORTING_DAYS = 8


def cell_shares(exposure: DataFrame, rates: DataFrame, *variant: str) -> DataFrame:
    """Share of a geography-week's headline that goes to each sector, for each set of rates.

    ``variant`` names the columns of ``rates`` that tell the sets apart.
    """
    cells = exposure.select("stateabb", "sector", "emp").join(rates, "sector")
    product = F.col("basis_shock_industry") * F.col("emp")
    week = Window.partitionBy(*variant, "stateabb", "endweek")
    whole = F.when(F.count(product).over(week) == F.count(F.lit(1)).over(week), F.sum(product).over(week))
    return cells.select(*variant, "stateabb", "endweek", "sector", ratio(product, whole).alias("share"))


def weekly_claims_to_spread(headlines: DataFrame, geos: DataFrame, *variant: str) -> DataFrame:
    """Claims to allocate per geography and week. A week listed n times counts each of its rows n times, as in the panel."""
    listed = strict_sum("ic_headline") * F.count(F.lit(1))
    weekly = headlines.groupBy(*variant, "stateabb", "endweek").agg(listed.cast("double").alias("claims"))
    return weekly.join(geos.select("stateabb", "statename"), "stateabb")


def name_copies(sectors: DataFrame) -> DataFrame:
    """How many names a sector has: each gives the panel a row of its own."""
    return sectors.groupBy("sector").agg(F.count(F.lit(1)).alias("copies"))


def national_totals(cells: DataFrame, coverage: DataFrame, *variant: str) -> DataFrame:
    """Claims and losses of all sectors per variant, from ``cells`` with a sector and its claims ``ic``.

    Claims are null if any cell's are. Losses skip sectors without a coverage rate or with unknown claims.
    """
    sectors = cells.groupBy(*variant, "sector").agg(strict_sum("ic").alias("emp_change"))
    rated = sectors.join(F.broadcast(coverage.select("sector", "ephi_rate")), "sector", "left")
    losses = F.sum(F.col("emp_change") * F.col("ephi_rate"))
    return rated.groupBy(*variant).agg(strict_sum("emp_change").alias("emp_change"), losses.alias("ephi_change"))


# one donor left out -------------------------------------------------------
def rates_without_each_donor(panel: DataFrame) -> DataFrame:
    """Pooled rates with all donors (``left_out`` null) and without each one.

    The sums over a donor's colleagues add those before it and those after it,
    so nothing is subtracted and a rate of few donors keeps its precision.
    """
    own = panel.groupBy("endweek", "sector", "stateabb").agg(
        F.count(F.lit(1)).alias("n"), F.count("ic").alias("n_ic"), F.count("emp").alias("n_emp"), F.sum("ic").alias("ic"), F.sum("emp").alias("emp")
    )
    group = Window.partitionBy("endweek", "sector")
    sides = [group.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("stateabb"), F.desc("stateabb"))]
    others = own.select(
        "endweek",
        "sector",
        F.col("stateabb").alias("left_out"),
        *(sum(F.coalesce(F.sum(c).over(side), F.lit(0)) for side in sides).alias(c) for c in ("n", "n_ic", "n_emp", "ic", "emp")),
    )
    known = (F.col("n_ic") == F.col("n")) & (F.col("n_emp") == F.col("n"))
    others = others.select("endweek", "sector", "left_out", "n", F.when(known, ratio("ic", "emp")).alias("rate"))
    donors = panel.select(F.array_sort(F.collect_set("stateabb"))).scalar()
    every = pooled_rates(panel).select("*", F.explode(F.array_append(donors, F.lit(None))).alias("left_out"))
    met = every.join(others, ["endweek", "sector", "left_out"], "left").where("n is null or n > 0")
    rate = F.when(F.col("n").isNull(), F.col("basis_shock_industry")).otherwise(F.col("rate"))
    return met.select("left_out", "endweek", "sector", rate.alias("basis_shock_industry"))


def donor_influence(
    panel: DataFrame,
    rates: DataFrame,
    exposure: DataFrame,
    headlines: DataFrame,
    geos: DataFrame,
    sectors: DataFrame,
    coverage: DataFrame,
    first_week: date,
) -> DataFrame:
    """How losses change when a donor is left out of the pooled rates, one row per donor.

    ``rates`` are those of ``rates_without_each_donor``, carried forward. ``impact_all`` and
    ``impact_without`` are total losses with and without the donor, null if a geography's are unknown.
    ``min_ratio`` and ``max_ratio`` bound the change of a single geography. The donor itself still
    gets claims. The result compares every geography under every donor, so the plan has a
    row for each such pair and week, but each input is read once.
    """
    shares = cell_shares(exposure, rates, "left_out").where(F.col("endweek") >= date_lit(first_week))
    lost = F.col("share") * F.col("copies") * F.col("ephi_rate")
    rated = F.broadcast(name_copies(sectors).join(coverage.select("sector", "ephi_rate"), "sector"))
    weekly = shares.join(rated, "sector").groupBy("left_out", "stateabb", "endweek").agg(strict_sum(lost).alias("lost share"))
    claims = weekly_claims_to_spread(headlines, geos)
    found = weekly.join(claims, ["stateabb", "endweek"]).groupBy("left_out", "statename")
    found = found.agg(strict_sum(F.col("lost share") * F.col("claims")).alias("losses"), F.lit(True).alias("present"))
    full = F.max(F.when(F.col("left_out").isNull(), F.col("losses"))).over(Window.partitionBy("statename"))
    found = found.withColumn("change", ratio("losses", full))
    total = found.where("left_out is null").agg(strict_sum("losses").alias("impact_all"))
    each = found.where("left_out is not null").groupBy(F.col("left_out").alias("stateabb")).agg(
        strict_sum("losses").alias("impact_without"), F.min("change").alias("min_ratio"), F.max("change").alias("max_ratio")
    )
    names = panel.select("stateabb").distinct()
    return names.join(each, "stateabb", "left").select("stateabb", total.scalar().alias("impact_all"), "impact_without", "min_ratio", "max_ratio")


# earlier publications -----------------------------------------------------
def publication_vintages(
    weekly_claims: DataFrame,
    components: Sequence[str],
    shares: DataFrame,
    geos: DataFrame,
    sectors: DataFrame,
    coverage: DataFrame,
    weeks: Sequence[date],
) -> DataFrame:
    """Total claims and losses as each week's publication had them, beside today's for the same weeks.

    A publication knows the reports loaded within ``REPORTING_DAYS`` days of its week's end, and
    cumulates from the first of ``weeks`` on. Each report is read once and goes to
    the publications that it belongs to. Weeks without a report have null figures.
    """
    reports = parsed_reports(weekly_claims).where(F.col("endweek").between(date_lit(weeks[0]), date_lit(weeks[-1])))
    reports = reports.select(F.col("st").alias("stateabb"), "endweek", headline_value(components).alias("ic_headline"), "loaded_at")
    later = F.filter(date_array(weeks), lambda week: week >= F.col("endweek"))
    seen = reports.withColumn("published", F.explode(later))
    in_time = F.col("loaded_at") < F.to_timestamp_ntz(F.date_add("published", REPORTING_DAYS))
    seen = seen.withColumn("final", F.explode(F.when(in_time, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))))
    claims = weekly_claims_to_spread(seen, geos, "published", "final")
    cells = claims.join(shares, ["stateabb", "endweek"]).join(F.broadcast(name_copies(sectors)), "sector")
    cells = cells.withColumn("ic", F.col("claims") * F.col("share") * F.col("copies"))
    totals = national_totals(cells, coverage, "published", "final").groupBy(F.col("published").alias("endweek"))
    pick = lambda column, final: F.max(F.when(F.col("final") == final, F.col(column)))
    totals = totals.agg(
        pick("emp_change", False).alias("emp_change"),
        pick("ephi_change", False).alias("ephi_change"),
        pick("emp_change", True).alias("emp_change_final"),
        pick("ephi_change", True).alias("ephi_change_final"),
    )
    current = seen.where("not final and endweek = published and ic_headline is not null")
    current = current.groupBy("endweek").agg(F.count_distinct("stateabb").alias("geographies"))
    every = weekly_claims.sparkSession.range(1).select(F.explode(date_array(weeks)).alias("endweek"))
    found = every.join(totals, "endweek", "left").join(current, "endweek", "left")
    return found.select(
        "endweek", F.coalesce("geographies", F.lit(0)).alias("geographies"), "emp_change", "ephi_change", "emp_change_final", "ephi_change_final"
    )


# input faults mended ------------------------------------------------------
#: Which faults each scenario mends: release names, overlapping weeks, doubled sector names, the combined sector.
CORRECTIONS: dict[str, tuple[str, ...]] = {
    "as_is": (),
    "names": ("names",),
    "overlap": ("overlap",),
    "sectors": ("sectors",),
    "split": ("split",),
    "all": ("names", "overlap", "sectors", "split"),
}


def _scenarios(**mended: bool):
    """Array of the scenarios that mend, or don't mend, the given faults."""
    return F.array(*(F.lit(name) for name, faults in CORRECTIONS.items() if all((f in faults) == wanted for f, wanted in mended.items())))


def corrected_headlines(series: DataFrame, release: DataFrame, cleaned_release: DataFrame) -> DataFrame:
    """Headline rows of every ``scenario``: the series, and the release as it is or with cleaned names.

    Where overlaps are mended, a release row replaces the series' rows of its geography and week.
    """
    keys = ["stateabb", "endweek"]
    exact = release.select(*keys).distinct().withColumn("in exact", F.lit(True))
    cleaned = cleaned_release.select(*keys).distinct().withColumn("in cleaned", F.lit(True))
    marked = series.join(exact, keys, "left").join(cleaned, keys, "left")
    stay = F.concat(
        _scenarios(overlap=False),
        F.when(F.col("in exact").isNull(), _scenarios(overlap=True, names=False)).otherwise(F.array().cast("array<string>")),
        F.when(F.col("in cleaned").isNull(), _scenarios(overlap=True, names=True)).otherwise(F.array().cast("array<string>")),
    )
    columns = ["stateabb", "endweek", "ic_headline"]
    rows = marked.select(*columns, F.explode(stay).alias("scenario"))
    rows = rows.unionByName(release.select(*columns, F.explode(_scenarios(names=False)).alias("scenario")))
    return rows.unionByName(cleaned_release.select(*columns, F.explode(_scenarios(names=True)).alias("scenario")))


def rates_with_and_without_split(panel: DataFrame, split: DataFrame, geo: int, code: str) -> DataFrame:
    """Pooled rates of the donor panel (``split`` false) and of the panel with the combined sector split."""
    combined = (F.col("statefips") == geo) & (F.col("sector") == code)
    sets = F.when(combined, F.array(F.lit(False))).when(~combined, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = panel.select("endweek", "sector", "ic", "emp", F.explode(sets).alias("split"))
    rows = rows.unionByName(split.select("endweek", "sector", "ic", "emp", F.lit(True).alias("split")))
    return rows.groupBy("split", "endweek", "sector").agg(ratio(strict_sum("ic"), strict_sum("emp")).alias("basis_shock_industry"))


def correction_effects(
    headlines: DataFrame, rates: DataFrame, exposure: DataFrame, geos: DataFrame, sectors: DataFrame, coverage: DataFrame, first_week: date
) -> DataFrame:
    """Total claims and losses of every scenario; null where a scenario has no rows."""
    holds = lambda fault: F.col("scenario").isin([name for name, faults in CORRECTIONS.items() if fault in faults])
    claims = weekly_claims_to_spread(headlines.where(F.col("endweek") >= date_lit(first_week)), geos, "scenario")
    shares = cell_shares(exposure, F.broadcast(rates), "split")
    cells = claims.withColumn("split", holds("split")).join(shares, ["split", "stateabb", "endweek"])
    cells = cells.join(F.broadcast(name_copies(sectors)), "sector")
    copies = F.when(holds("sectors"), F.lit(1)).otherwise(F.col("copies"))
    totals = national_totals(cells.withColumn("ic", F.col("claims") * F.col("share") * copies), coverage, "scenario")
    every = headlines.sparkSession.range(1).select(F.explode(_scenarios()).alias("scenario"))
    return every.join(totals, "scenario", "left").select("scenario", "emp_change", "ephi_change")
