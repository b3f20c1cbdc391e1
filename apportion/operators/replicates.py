"""Sampling errors of coverage rates and losses, from replicate weights.

The survey gives every sampling cluster a list of factors. Multiplying the
weights by the factors of one place in the lists makes one replicate of the survey; how
much the results vary over the replicates shows their sampling error.

A cluster's factors are the same for all its respondents. So respondents are summed
per cluster and sector first, in one pass over the survey, and only these
sums are multiplied by the factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.config import Preset
from apportion.functions.columns import ratio, strict_sum
from apportion.operators.survey import rated_workers

REPLICATES = 160
#: The factors move weights by half of the difference between a cluster and its pair, so squares count fourfold.
VARIANCE_SCALE = 4


def replicate_rates(persons: DataFrame, households: DataFrame, clusters: DataFrame, preset: Preset, replicates: int = REPLICATES) -> DataFrame:
    """``(sector, replicate, ephi_rate)``; replicate 0 is the survey with its own weights.

    The factor is 1 for respondents without household or cluster, and where a list is short or has a null.
    """
    covered = F.sum(F.when(F.col("_covered"), F.col("_weight")).otherwise(F.lit(0.0)))
    by_household = rated_workers(persons, preset, "h_seq").groupBy("h_seq", "sector").agg(F.sum("_weight").alias("weight"), covered.alias("covered"))
    cluster_of = households.groupBy("h_seq").agg(F.min("cluster_id").alias("cluster_id"))
    by_cluster = by_household.join(cluster_of, "h_seq", "left").groupBy("cluster_id", "sector").agg(F.sum("weight").alias("weight"), F.sum("covered").alias("covered"))
    factors = clusters.groupBy("cluster_id").agg(F.min("factors").alias("factors"))
    # One expression text with a sum per replicate: building as many columns would take a second.
    factor = [f"coalesce(get(factors, {r}), 1D)" for r in range(replicates)]
    sums = lambda c: F.expr(f"array(sum({c}), {', '.join(f'sum({c} * {f})' for f in factor)})")
    found = by_cluster.join(factors, "cluster_id", "left").groupBy("sector").agg(sums("weight").alias("weights"), sums("covered").alias("covered"))
    flat = found.select("sector", F.posexplode(F.arrays_zip("weights", "covered")).alias("replicate", "sums"))
    return flat.select("sector", "replicate", ratio("sums.covered", "sums.weights").alias("ephi_rate"))


def with_standard_errors(sectors: DataFrame, rates: DataFrame, total_label: str, replicates: int = REPLICATES) -> DataFrame:
    """Coverage rates and losses per sector and in total, with standard errors.

    ``sectors`` has ``sector``, ``sectorname`` and claims ``emp_change``, which are the same in every
    replicate. Sectors without a coverage rate count in the total's claims only. An error is null if the
    result is null in any replicate.
    """
    total = sectors.agg(strict_sum("emp_change").alias("claims"), F.count(F.lit(1)).alias("n")).where("n > 0")
    each = sectors.join(rates, "sector").withColumn("ephi_change", F.col("emp_change") * F.col("ephi_rate"))
    losses = each.groupBy("replicate").agg(F.sum("ephi_change").alias("ephi_change"))
    # Every replicate has a total row, also without any rated sector.
    every = total.select("claims", F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("replicate"))
    whole = every.join(losses, "replicate", "left").select(
        F.lit(None).cast("string").alias("sector"),
        F.lit(total_label).alias("sectorname"),
        "replicate",
        ratio("ephi_change", "claims").alias("ephi_rate"),
        "ephi_change",
        F.lit(True).alias("is_total"),
    )
    rows = each.select("sector", "sectorname", "replicate", "ephi_rate", "ephi_change", F.lit(False).alias("is_total")).unionByName(whole)
    row = Window.partitionBy("is_total", "sector")
    full = lambda c: F.max(F.when(F.col("replicate") == 0, F.col(c))).over(row)
    rows = rows.withColumns({f"full {c}": full(c) for c in ("ephi_rate", "ephi_change")})
    error = lambda c: F.sqrt(F.lit(VARIANCE_SCALE / replicates) * strict_sum((F.col(c) - F.col(f"full {c}")) ** 2))
    found = rows.groupBy("is_total", "sector").agg(
        F.min("sectorname").alias("sectorname"),
        F.max("full ephi_rate").alias("ephi_rate"),
        error("ephi_rate").alias("ephi_rate_se"),
        F.max("full ephi_change").alias("ephi_change"),
        error("ephi_change").alias("ephi_change_se"),
    )
    return found.orderBy("is_total", "sectorname").drop("is_total", "sector")
