"""Stored results brought up to date when reports or donor detail arrive late.

The stored panel is partitioned by week and geography. Beside it lies a list of its
geography-weeks, each with a hash of the inputs that its rows depend on: its headlines, the
week's rates, the geography's employment and the sector names. An update allocates
only geography-weeks whose hash has changed, and writes only those whose rows differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.config import DEFAULT, Preset
from apportion.functions.columns import strict_sum
from apportion.operators import allocation, impact, survey
from apportion.plans.model import ClaimsModel
from apportion.plans.runs import coverage_inputs, output_folder
from apportion.sources.stores import MADE_FROM, files_state, is_saved, read_saved, replace_partitions, reuse_or_stage, stage, stage_made_from
from apportion.sources.tables import read_table

PAIR = ("stateabb", "endweek")
CLAIMS_TABLES = ("weekly_claims", "advance_release", "donor_claims", "area_employment", "geo_codes")
TEXTS = ("stateabb", "statename", "sector", "sectorname")
NUMBERS = ("ic", "ic_share_sumic", "ic_headline", "emp", "ic_share_emp", "emp_state_total")
PANEL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXTS]
    + [T.StructField("statefips", T.IntegerType()), T.StructField("endweek", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in NUMBERS]
)
#: Relative difference up to which numbers count as unchanged. Sums may differ in their last digits between runs.
SAME = 1e-9


def pair_inputs(m: ClaimsModel) -> DataFrame:
    """``(stateabb, endweek, inputs)``: a hash of all that the panel's rows of a geography-week depend on."""
    rounded = lambda c: F.format_string("%.10e", F.col(c))
    listed = lambda *columns: F.sort_array(F.collect_list(F.struct(*columns)))
    headlines = m.headlines.groupBy(*PAIR).agg(listed("ic_headline").alias("headlines"))
    rates = m.rates.groupBy("endweek").agg(listed("sector", rounded("basis_shock_industry")).alias("rates"))
    employment = m.exposure.groupBy("stateabb").agg(listed("statefips", "statename", "sector", "emp").alias("employment"))
    names = m.sectors.agg(F.xxhash64(listed("sector", "sectorname"))).scalar()
    found = headlines.join(F.broadcast(rates), "endweek").join(employment, "stateabb")
    return found.select(*PAIR, F.xxhash64("headlines", "rates", "employment", names).alias("inputs"))


def changed_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(stateabb, endweek, action)`` for geography-weeks of ``new``: 'added', 'rewritten' or 'kept'.

    Kept ones hold the same rows in ``old``, in any order, with numbers equal within ``SAME``.
    """
    keys = ("stateabb", "endweek", "statename", "statefips", "sector", "sectorname")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*NUMBERS))
    rows = lambda df, side: df.select(*keys, place.alias("place"), F.struct(*NUMBERS).alias(side))
    a, b = rows(old, "before").alias("a"), rows(new, "after").alias("b")
    keys = (*keys, "place")
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in keys]
    both = a.join(b, on, "full").select(*(F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in PAIR), "before", "after")
    close = lambda x, y: F.coalesce(F.abs(x - y) <= SAME * F.greatest(F.abs(x), F.abs(y)), x.isNull() & y.isNull())
    same = F.col("before").isNotNull() & F.col("after").isNotNull()
    for number in NUMBERS:
        same &= close(F.col(f"before.{number}"), F.col(f"after.{number}"))
    pairs = both.groupBy(*PAIR).agg(F.count("before").alias("old"), F.count("after").alias("new"), F.every(same).alias("same"))
    action = F.when(F.col("old") == 0, "added").when(F.col("same"), "kept").otherwise("rewritten")
    return pairs.where("new > 0").select(*PAIR, action.alias("action"))


def update_impact(
    spark: SparkSession, folder: str, out: str | None = None, preset: Preset = DEFAULT, survey_folder: str | None = None
) -> DataFrame:
    """Bring the stored panel and both impact tables up to date with the input tables.

    Returns one row for each geography-week of the panel: its ``action`` in this update, and its claims and
    losses in sectors with a coverage rate. The first update stores everything. Without a change in the
    claims inputs nothing is written to the panel. Geography-weeks that no longer occur leave the
    list, so they are not read again, though their files stay. A job stopped at any point can be run again.
    """
    root = output_folder(spark, folder, out)
    m = ClaimsModel.from_folder(spark, folder, preset)
    persons = survey_folder or folder
    coverage = reuse_or_stage(
        spark,
        f"{root}/coverage_rates",
        coverage_inputs(spark, persons, preset),
        lambda: survey.coverage_rates(read_table(spark, persons, "survey_persons"), preset),
    )
    table, pairs_path = f"{root}/panel_by_week", f"{root}/panel_pairs"
    inputs = ", ".join(files_state(spark, f"{folder}/{name}.parquet") for name in CLAIMS_TABLES) + f", {preset}"
    first = not is_saved(spark, pairs_path)
    stored = spark.createDataFrame([], "stateabb string, endweek date, inputs long, rows boolean") if first else spark.read.parquet(pairs_path)
    panel = lambda pairs: read_saved(spark, table, PANEL_SCHEMA).join(pairs.where("rows").select(*PAIR), list(PAIR), "left_semi")
    if not first and stored.schema[0].metadata.get(MADE_FROM) == inputs:
        actions = stored.where("rows").select(*PAIR, F.lit("kept").alias("action"))
        pairs = stored
    else:
        # The list is replaced below, so what is still needed of it is kept apart.
        stored = stored.checkpoint()
        current = stage(pair_inputs(m), f"{root}/current_inputs")
        known = stored.select(*PAIR, F.col("inputs").alias("known inputs"), "rows")
        compared = current.join(known, list(PAIR), "left")
        changed = compared.where("`known inputs` is null or `known inputs` <> inputs").select(*PAIR)
        headlines = m.headlines.join(changed, list(PAIR), "left_semi")
        fresh = stage(allocation.prediction_panel(headlines, m.exposure, m.rates, m.geos, m.sectors), f"{root}/fresh_panel")
        before = spark.createDataFrame([], PANEL_SCHEMA) if first else panel(stored).join(changed, list(PAIR), "left_semi")
        found = stage(changed_pairs(before, fresh), f"{root}/changed_pairs")
        differ = fresh.join(found.where("action <> 'kept'"), list(PAIR), "left_semi").select(*PANEL_SCHEMA.names)
        if first or not differ.isEmpty():
            replace_partitions(differ, table, ("endweek", "stateabb"))
        unchanged = compared.where("`known inputs` = inputs").select(*PAIR, "inputs", "rows", F.lit("kept").alias("action"))
        redone = current.join(changed, list(PAIR), "left_semi").join(found, list(PAIR), "left")
        redone = redone.select(*PAIR, "inputs", F.col("action").isNotNull().alias("rows"), "action")
        listed = stage(unchanged.unionByName(redone), f"{root}/pair_actions")
        actions = listed.where("rows").select(*PAIR, "action")
        pairs = stage_made_from(listed.drop("action"), pairs_path, inputs)
    current_panel = panel(pairs)
    cumulative = stage(impact.cumulate_periods(current_panel, preset.first_cumulated_week), f"{root}/cumulate_periods")
    stage(impact.sector_impact(cumulative, coverage, preset.total_label), f"{root}/sector_impact")
    stage(impact.geo_impact(cumulative, coverage, preset.display_alias), f"{root}/geo_impact")
    rated = current_panel.join(F.broadcast(coverage.select("sector", "ephi_rate")), "sector")
    sums = rated.groupBy(*PAIR).agg(strict_sum("ic").alias("emp_change"), strict_sum(F.col("ic") * F.col("ephi_rate")).alias("ephi_change"))
    return actions.join(sums, list(PAIR), "left").select(*PAIR, "action", "emp_change", "ephi_change")
