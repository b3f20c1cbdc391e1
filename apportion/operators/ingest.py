"""Validation of raw weekly report rows and merging of name-keyed weeks into stored headlines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions.columns import parse_mdy

# columns of the clean weekly table, in order
CLEAN_WEEKLY_COLUMNS = (
    "stateabb", "endweek", "c1", "c3", "c4", "c5", "c7", "c8", "c18", "loaded_at", "ic_headline",
)


def classify_reports(weekly_claims: DataFrame) -> DataFrame:
    """Distinct raw report rows with their parsed week and the reason a row is bad.

    Checks run in order and the first that fails names the reason: ``st``
    (geography empty after trimming), ``rptdate`` (the date does not parse)
    and ``c3`` (initial claims missing). Good rows have a null reason.
    Reports loaded twice are identical rows and count once.
    """
    endweek = parse_mdy("rptdate")
    reason = (
        F.when(F.coalesce(F.trim(F.col("st")), F.lit("")) == "", F.lit("st"))
        .when(endweek.isNull(), F.lit("rptdate"))
        .when(F.col("c3").isNull(), F.lit("c3"))
    )
    return weekly_claims.distinct().withColumn("endweek", endweek).withColumn("reason", reason)


def clean_reports(classified: DataFrame) -> DataFrame:
    """Good rows of ``classify_reports`` as the typed weekly table, every week kept."""
    return classified.where(F.col("reason").isNull()).select(
        F.col("st").alias("stateabb"),
        "endweek", "c1", "c3", "c4", "c5", "c7", "c8", "c18", "loaded_at",
        (F.col("c3") + F.col("c7")).alias("ic_headline"),
    )


def quarantined_reports(classified: DataFrame) -> DataFrame:
    """Bad rows of ``classify_reports``: the raw row as it arrived and its reason."""
    return classified.where(F.col("reason").isNotNull()).drop("endweek")


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``stored`` with every row sharing a key with ``updates`` replaced by the update rows.

    Stored rows of other keys stay unchanged; applying the same updates
    again gives the same table. The anti join on the keys shuffles only
    the key columns of the updates, or broadcasts them when they are small.
    """
    update_keys = updates.select(*keys).distinct()
    kept = stored.join(update_keys, list(keys), "left_anti")
    return kept.unionByName(updates.select(*stored.columns))
