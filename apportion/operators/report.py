"""Display tables: the impact results as formatted text, ready to publish.

Counts are rounded half to even and grouped with ','; fractions become
percentages with one decimal. Formatting happens only here, never in the
numeric results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions.columns import format_count, format_percent


def sector_report(sector_impact: DataFrame, total_label: str) -> DataFrame:
    """Sector result as text (name, claims, rate, losses, share) with the total row marked.

    Row order follows the sector result: sectors by name, the total last.
    """
    is_total = F.col("sectorname") == total_label
    return sector_impact.select(
        "sectorname",
        format_count("emp_change").alias("emp_change"),
        format_percent("ephi_rate").alias("ephi_rate"),
        format_count("ephi_change").alias("ephi_change"),
        format_percent("emp_change_share").alias("emp_change_share"),
        F.coalesce(is_total, F.lit(False)).alias("is_total"),
    ).orderBy("is_total", "sectorname")


def geo_report(geo_impact: DataFrame) -> DataFrame:
    """Geography result as text (name, claims, losses, share), sorted by display name."""
    return geo_impact.select(
        "statename",
        format_count("emp_change").alias("emp_change"),
        format_count("ephi_change").alias("ephi_change"),
        format_percent("emp_change_share").alias("emp_change_share"),
    ).orderBy("statename")
