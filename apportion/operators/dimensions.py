"""Geography and sector dimensions, and the employment (exposure) table.

Dimensions grow with the number of geographies, so joins against them are
left to the planner (adaptive execution turns them into broadcast joins
when the runtime size is small); only the sector list, whose domain is the
fixed set of industry sectors, is broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions.columns import strict_sum, whole_number


def geo_dimension(codes: DataFrame) -> DataFrame:
    """One row per integer geography code with its name and abbreviation.

    ``codes`` is a county-level code list (state, state_code, state_name,
    ...) in which each geography repeats. Codes that are not whole numbers
    are left out; where a code carries several names or abbreviations the
    smallest in byte order wins, so repeated rows change nothing.
    """
    return (
        codes.select(
            whole_number("state_code").alias("statefips"),
            F.col("state_name").alias("statename"),
            F.col("state").alias("stateabb"),
        )
        .where(F.col("statefips").isNotNull())
        .groupBy("statefips")
        .agg(F.min("statename").alias("statename"), F.min("stateabb").alias("stateabb"))
    )


def geo_code_conflicts(codes: DataFrame) -> DataFrame:
    """Geography codes carrying more than one name or abbreviation."""
    return (
        codes.select(whole_number("state_code").alias("statefips"), "state_name", "state")
        .where(F.col("statefips").isNotNull())
        .groupBy("statefips")
        .agg(
            F.count_distinct("state_name").alias("names"),
            F.count_distinct("state").alias("abbreviations"),
        )
        .where((F.col("names") >= 2) | (F.col("abbreviations") >= 2))
    )


def area_code_geo(area_fips: str = "area_fips"):
    """Geography code of an area code: its integer value without the last three characters."""
    a = F.col(area_fips)
    return whole_number(a.substr(F.lit(1), F.length(a) - 3)).alias("statefips")


def exposure_table(area_employment: DataFrame, geos: DataFrame) -> DataFrame:
    """Employment by geography and sector with the geography's names attached.

    The geography code is the area code without its last three characters
    ('06000' -> 6). Rows whose prefix is not a number (national rows) or
    that match no geography are dropped; repeats, zero and absent cells stay
    as they are.
    """
    cells = area_employment.select(
        area_code_geo(),
        F.col("industry_code").alias("sector"),
        "emp",
    ).where(F.col("statefips").isNotNull())
    return cells.join(geos, "statefips", "inner").select(
        "statefips", "stateabb", "statename", "sector", "emp"
    )


def exposure_totals(exposure: DataFrame) -> DataFrame:
    """Total employment per geography abbreviation; null if any cell is null."""
    return exposure.groupBy("stateabb").agg(strict_sum("emp").alias("emp_state_total"))


def exposure_grid_gaps(area_employment: DataFrame, geos: DataFrame) -> DataFrame:
    """Geography-sector cells that are absent, zero or null in the employment table.

    The grid is every geography times every sector code found in the
    employment table. The sector list is a bounded domain (the industry
    sectors), so it is attached to each geography as one small array value
    computed once, rather than through a join.
    """
    sectors = area_employment.select(
        F.array_sort(F.collect_set("industry_code")).alias("sectors")
    ).scalar()
    grid = geos.select("statefips", F.explode(sectors).alias("sector"))
    cells = (
        exposure_table(area_employment, geos)
        .groupBy("statefips", "sector")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("emp").alias("n_known"),
            F.count(F.when(F.col("emp") == 0, True)).alias("n_zero"),
        )
    )
    status = (
        F.when(F.col("n").isNull(), "absent")
        .when(F.col("n_known") < F.col("n"), "null")
        .when(F.col("n_zero") == F.col("n"), "zero")
    )
    return (
        grid.join(cells, ["statefips", "sector"], "left")
        .select("statefips", "sector", status.alias("status"))
        .where(F.col("status").isNotNull())
    )


def sector_dimension(donors: DataFrame, combined_code: str) -> DataFrame:
    """Distinct (sector, sectorname) pairs of the donor panel, without the combined code.

    Text is compared exactly, so a code spelled two ways yields two rows;
    ``sector_name_conflicts`` lists such codes.
    """
    return (
        donors.select("sector", "sectorname")
        .where(F.col("sector") != combined_code)
        .distinct()
    )


def sector_name_conflicts(sectors: DataFrame) -> DataFrame:
    """Sector codes with two or more names, their count and the smallest name."""
    return (
        sectors.groupBy("sector")
        .agg(
            F.count_distinct("sectorname").alias("names"),
            F.min("sectorname").alias("first_name"),
        )
        .where(F.col("names") >= 2)
    )
