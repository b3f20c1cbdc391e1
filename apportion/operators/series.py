"""Weekly headline series: raw report rows, the advance release and the supplement.

All frames here are keyed by (stateabb, endweek) and grow with the number
of geographies times a fixed span of weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions.columns import date_array, date_lit, parse_mdy, ratio, strict_sum

HEADLINE_COLUMNS = ("stateabb", "endweek", "ic_headline")


def headline_value(components: Sequence[str]):
    """Sum of the component counts; null when any component is null."""
    total = F.col(components[0])
    for c in components[1:]:
        total = total + F.col(c)
    return total


def parsed_reports(weekly_claims: DataFrame) -> DataFrame:
    """Distinct report rows with their parsed week as ``endweek``.

    Reports loaded twice arrive as identical rows; they count once.
    """
    return weekly_claims.distinct().withColumn("endweek", parse_mdy("rptdate"))


def headline_series(
    weekly_claims: DataFrame, components: Sequence[str], first_week: date
) -> DataFrame:
    """Weekly headline claims per geography from the raw weekly report.

    One row per distinct report row whose date parses and falls on or after
    ``first_week``; the headline is the sum of ``components`` (initial plus
    work-sharing claims). Distinct rows of the same geography-week all stay.
    """
    return (
        weekly_claims.withColumn("endweek", parse_mdy("rptdate"))
        .where(F.col("endweek") >= date_lit(first_week))
        .distinct()
        .select(
            F.col("st").alias("stateabb"),
            "endweek",
            headline_value(components).alias("ic_headline"),
        )
    )


def release_rows(
    release: DataFrame, geos: DataFrame, value_column: str, week: date, name_column: str = "STATE"
) -> DataFrame:
    """Name-keyed release rows as headline rows of ``week`` (exact name match)."""
    return (
        release.select(F.col(name_column).alias("statename"), F.col(value_column).alias("ic_headline"))
        .join(geos.select("statename", "stateabb"), "statename", "inner")
        .select("stateabb", date_lit(week).alias("endweek"), F.col("ic_headline").cast("bigint"))
    )


def append_release(
    series: DataFrame, release: DataFrame, geos: DataFrame, value_column: str, week: date
) -> DataFrame:
    """Headline series plus the advance release week, matched by exact name.

    Release names that match no geography (footnote marks, aliases, the
    national total row) drop; ``unmatched_release_names`` lists them. The
    week is appended even when the series already has it.
    """
    return series.select(*HEADLINE_COLUMNS).unionByName(
        release_rows(release, geos, value_column, week)
    )


def unmatched_release_names(
    release: DataFrame, geos: DataFrame, value_column: str, name_column: str = "STATE"
) -> DataFrame:
    """Release rows whose name equals no geography name exactly."""
    names = geos.select(F.col("statename").alias(name_column))
    return release.join(names, name_column, "left_anti").select(name_column, value_column)


def clean_release_names(release: DataFrame, geos: DataFrame, name_column: str = "STATE") -> DataFrame:
    """Replace release names by the geography name they denote, where one is found.

    A name loses trailing '*' footnote marks and surrounding white space;
    a leading 'The ' is dropped when the rest then names a geography.
    Names that still match nothing are kept (cleaned) and will not join.
    """
    cleaned = F.regexp_replace(F.col(name_column), r"^\s+|[\s*]+$", "")
    known = geos.select(F.col("statename").alias("_known")).distinct()
    staged = release.withColumn("_cleaned", cleaned).withColumn(
        "_without_article",
        F.when(F.col("_cleaned").startswith("The "), F.expr("substring(_cleaned, 5)")),
    )
    matched = staged.join(
        known, staged["_without_article"] == known["_known"], "left"
    )
    return matched.withColumn(
        name_column, F.when(F.col("_known").isNotNull(), F.col("_without_article")).otherwise(F.col("_cleaned"))
    ).drop("_cleaned", "_without_article", "_known")


def unpivot_weeks(
    wide: DataFrame,
    week_columns: Sequence[tuple[str, date]],
    value_name: str,
    id_column: str = "STATE",
) -> DataFrame:
    """One row per id and week from a file with one column per week; null counts stay."""
    names = [c for c, _ in week_columns]
    week_of = F.col("_week_column")
    week = None
    for c, d in week_columns:
        week = F.when(week_of == c, date_lit(d)) if week is None else week.when(week_of == c, date_lit(d))
    return wide.unpivot(id_column, names, "_week_column", value_name).select(
        id_column, week.alias("endweek"), F.col(value_name).cast("bigint")
    )


def add_supplement(
    series: DataFrame,
    wide: DataFrame,
    geos: DataFrame,
    week_columns: Sequence[tuple[str, date]],
) -> DataFrame:
    """Add second-programme weekly counts to the headline of the same geography-week.

    A missing supplement row or a null count adds 0; a null headline stays
    null. Two supplement rows for one geography-week repeat the headline row.
    """
    extra = (
        unpivot_weeks(wide, week_columns, "pua_ic")
        .withColumnRenamed("STATE", "statename")
        .join(geos.select("statename", "stateabb"), "statename", "inner")
        .select("stateabb", "endweek", "pua_ic")
    )
    return series.join(extra, ["stateabb", "endweek"], "left").select(
        "stateabb",
        "endweek",
        (F.col("ic_headline") + F.coalesce(F.col("pua_ic"), F.lit(0))).alias("ic_headline"),
    )


def report_date_parse(weekly_claims: DataFrame) -> DataFrame:
    """Every distinct report date text with its parsed date and a Saturday flag."""
    return (
        weekly_claims.select("rptdate")
        .distinct()
        .withColumn("endweek", parse_mdy("rptdate"))
        .withColumn("is_saturday", F.dayofweek("endweek") == 7)
    )


def late_report_audit(weekly_claims: DataFrame, late_after_days: int) -> DataFrame:
    """Distinct report rows loaded ``late_after_days`` or more days after their week ended."""
    rows = parsed_reports(weekly_claims).where(F.col("endweek").isNotNull())
    due = F.to_timestamp_ntz(F.date_add("endweek", late_after_days))
    return rows.where(F.col("loaded_at") >= due).select(
        F.col("st").alias("stateabb"),
        "endweek",
        "loaded_at",
        F.datediff(F.to_date("loaded_at"), F.col("endweek")).alias("days_late"),
    )


def headline_overlap_check(headlines: DataFrame) -> DataFrame:
    """Geography-weeks with more than one headline row."""
    return (
        headlines.groupBy("stateabb", "endweek")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ic_headline").alias("min_headline"),
            F.max("ic_headline").alias("max_headline"),
        )
        .where(F.col("rows") >= 2)
    )


def missing_headline_weeks(headlines: DataFrame, geos: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Geography-weeks of the modelled period without a usable headline.

    The grid is every geography abbreviation times the given weeks (a fixed,
    short list attached to each geography as an array, so there is no
    cross join).
    """
    grid = geos.select("stateabb").distinct().select(
        "stateabb", F.explode(date_array(weeks)).alias("endweek")
    )
    seen = headlines.groupBy("stateabb", "endweek").agg(
        F.count(F.lit(1)).alias("n"), F.count("ic_headline").alias("n_known")
    )
    status = F.when(F.col("n").isNull(), "absent").when(F.col("n_known") == 0, "null")
    return (
        grid.join(seen, ["stateabb", "endweek"], "left")
        .select("stateabb", "endweek", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


def weekly_headline_totals(headlines: DataFrame) -> DataFrame:
    """One headline per geography-week: the sum of its rows, null if any is null."""
    return headlines.groupBy("stateabb", "endweek").agg(
        strict_sum("ic_headline").cast("bigint").alias("ic_headline")
    )


def continuing_claims_impact(
    weekly_claims: DataFrame, allocated: DataFrame, coverage: DataFrame, base_week: date, first_week: date
) -> DataFrame:
    """Losses of people who still claim each week, beside losses added up from all claims so far.

    People still claiming are the continued weeks claimed beyond those of ``base_week``. They are taken to
    have had coverage as often as all claimants to date. Of reports that differ for one geography and
    week, the largest count is used. A loss is null if a term of its sums is unknown.
    """
    reports = weekly_claims.select(F.col("st").alias("stateabb"), parse_mdy("rptdate").alias("endweek"), "c8")
    reports = reports.where(F.col("endweek") >= date_lit(base_week)).groupBy("stateabb", "endweek").agg(F.max("c8").alias("c8"))
    geo = Window.partitionBy("stateabb")
    base = F.max(F.when(F.col("endweek") == date_lit(base_week), F.col("c8"))).over(geo)
    reports = reports.withColumn("still_claiming", F.col("c8") - base).where(F.col("endweek") >= date_lit(first_week))
    rated = allocated.where(F.col("endweek") >= date_lit(first_week)).join(F.broadcast(coverage.select("sector", "ephi_rate")), "sector")
    loss = F.col("ic") * F.col("ephi_rate")
    weekly = rated.groupBy("stateabb", "endweek").agg(
        F.count(F.lit(1)).alias("n"), F.count(loss).alias("known"), F.sum("ic").alias("ic"), F.sum(loss).alias("loss")
    )
    so_far = geo.orderBy("endweek").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Weeks with claims but without a report count too, so the running sums cover both.
    both = reports.withColumn("reported", F.lit(True)).join(weekly, ["stateabb", "endweek"], "full")
    both = both.withColumns({c: F.sum(c).over(so_far) for c in ("n", "known", "ic", "loss")}).where("reported")
    to_date = F.when(F.col("known") == F.col("n"), F.col("loss"))
    return both.select(
        "stateabb", "endweek", "still_claiming", (F.col("still_claiming") * ratio(to_date, "ic")).alias("ephi_still"), to_date.alias("ephi_to_date")
    )


def _distinctive(name):
    """Name in lower case without footnote marks, outer white space and a leading article."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"(?U)^\s+|[\s*]+$", ""), "^the ", "")


def _one_deleted(names):
    """The names, and each of them without one character."""
    shorter = lambda s: F.transform(F.sequence(F.lit(0), F.length(s)), lambda i: F.concat(s.substr(F.lit(1), i), s.substr(i + 2, F.length(s))))
    return F.array_distinct(F.flatten(F.transform(names, shorter)))


def match_release_names(release: DataFrame, geos: DataFrame, name_column: str = "STATE", max_distance: int = 2) -> DataFrame:
    """Release rows with the geographies whose names are nearest to theirs, at most ``max_distance`` edits away.

    Adds ``stateabb``, ``distance`` and ``status``: 'exact' or 'near' for a single candidate, 'ambiguous' for
    several at the same distance (a row for each), 'none' without any (nulls). Case, footnote marks, outer
    white space and a leading article do not count.

    Names within n edits become equal when up to n characters are deleted from each, so only names that
    share such a variant are compared.
    """

    def variants(names: DataFrame, name: str) -> DataFrame:
        found = F.array(F.col(name))
        for _ in range(max_distance):
            found = _one_deleted(found)
        return names.select("*", F.explode(found).alias("variant"))

    asked = release.select(_distinctive(name_column).alias("asked")).distinct()
    known = geos.select(_distinctive("statename").alias("known"), "stateabb").distinct()
    pairs = variants(asked, "asked").join(variants(known, "known"), "variant").select("asked", "known", "stateabb").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("asked", "known")).where(F.col("distance") <= max_distance)
    name = Window.partitionBy("asked")
    nearest = pairs.withColumn("least", F.min("distance").over(name)).where("distance = least").select("asked", "stateabb", "distance").distinct()
    status = F.when(F.count(F.lit(1)).over(name) > 1, "ambiguous").when(F.col("distance") == 0, "exact").otherwise("near")
    found = release.withColumn("asked", _distinctive(name_column)).join(nearest.withColumn("status", status), "asked", "left")
    return found.withColumn("status", F.coalesce("status", F.lit("none"))).drop("asked")
