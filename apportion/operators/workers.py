"""Who loses coverage: dependants in the workers' households, and workers by sex and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.config import Preset
from apportion.functions.columns import range_recode, ratio
from apportion.operators.impact import sector_rows
from apportion.operators.survey import rated_workers, universe_condition

AGE_YEARS = 10


def dependants_per_worker(persons: DataFrame, preset: Preset) -> DataFrame:
    """Per sector: members without coverage of their own for each covered worker of a household, weighted.

    A household's uncovered members are shared equally among its covered ones. All members count,
    whether they work or not. The survey is read once: each household becomes one row for each sector of its
    covered workers and one for the rest.
    """
    covered = F.col(preset.outcome_column) == preset.outcome_value
    weight = F.col(preset.weight_column)
    worker = universe_condition(preset) & covered & weight.isNotNull()
    rows = persons.select(
        "h_seq",
        F.when(worker, range_recode("industry", preset.sector_ranges)).alias("sector"),
        F.when(worker, weight).alias("weight"),
        F.coalesce(covered, F.lit(False)).cast("long").alias("covered"),
    )
    parts = rows.groupBy("h_seq", "sector").agg(F.sum("weight").alias("weight"), F.sum("covered").alias("covered"), F.count(F.lit(1)).alias("members"))
    household = Window.partitionBy("h_seq")
    insured = F.sum("covered").over(household)
    parts = parts.withColumn("share", ratio(F.sum("members").over(household) - insured, insured)).where("sector is not null and weight is not null")
    return parts.groupBy("sector").agg(ratio(F.sum(F.col("share") * F.col("weight")), F.sum("weight")).alias("dependants_per_worker"))


def household_impact(cumulative: DataFrame, coverage: DataFrame, dependants: DataFrame, total_label: str) -> DataFrame:
    """Losses by sector and in total with the workers' dependants, who may have other coverage: an upper limit.

    The total adds up the sectors' dependants and skips sectors where they are unknown.
    """
    rows = sector_rows(cumulative, coverage).join(F.broadcast(dependants), "sector", "left")
    rows = rows.withColumn("dependants", F.col("ephi_change") * F.col("dependants_per_worker"))
    rolled = rows.rollup("sector").agg(
        (F.grouping("sector") == 1).alias("is_total"),
        F.min("sectorname").alias("sectorname"),
        F.sum("ephi_change").alias("ephi_change"),
        F.sum("dependants").alias("dependants"),
        F.max("dependants_per_worker").alias("own"),
        F.max("_rated").alias("rated"),
        F.count(F.lit(1)).alias("n"),
    )
    found = rolled.where("(is_total and n > 0) or (not is_total and rated)")
    each = F.when(F.col("is_total"), ratio("dependants", "ephi_change")).otherwise(F.col("own"))
    people = F.col("ephi_change") + F.col("dependants")
    name = F.when(F.col("is_total"), F.lit(total_label)).otherwise(F.col("sectorname"))
    found = found.orderBy("is_total", "sectorname")
    return found.select(name.alias("sectorname"), "ephi_change", each.alias("dependants_per_worker"), "dependants", people.alias("people"))


def impact_by_demographics(cumulative: DataFrame, coverage: DataFrame, persons: DataFrame, preset: Preset) -> DataFrame:
    """National claims and losses by sex and ten-year age group.

    A sector's claims are spread over its respondents by weight. Sectors without claims, rate or weight are left out.
    """
    age = (F.floor(F.col("a_age") / AGE_YEARS) * AGE_YEARS).cast("int").alias("age_from")
    workers = rated_workers(persons, preset, "a_sex", "a_age").select("sector", "a_sex", age, "_weight", "_covered")
    groups = workers.groupBy("sector", "a_sex", "age_from").agg(F.sum("_weight").alias("weight"), F.sum(F.when(F.col("_covered"), F.col("_weight")).otherwise(0.0)).alias("covered"))
    whole = F.sum("weight").over(Window.partitionBy("sector"))
    groups = groups.withColumn("whole", whole).where("whole <> 0")
    claims = sector_rows(cumulative, coverage).where("_rated and emp_change is not null").select("sector", "emp_change")
    part = lambda c: F.sum(F.col("emp_change") * F.col(c) / F.col("whole"))
    return groups.join(F.broadcast(claims), "sector").groupBy("a_sex", "age_from").agg(part("weight").alias("emp_change"), part("covered").alias("ephi_change"))
