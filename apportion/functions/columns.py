"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation and never calls Python per
row.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: ColumnLike) -> Column:
    """Sum that is null as soon as one input is null.

    Spark's ``sum`` skips nulls, which would quietly hand one part's share
    to the others; a total built from an unknown part is itself unknown.
    The two counts combine map-side, so this stays a partial aggregate.
    """
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Quotient that is null, not an error, when the denominator is 0 or null."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def within_tolerance(a: ColumnLike, b: ColumnLike, tolerance: float) -> Column:
    """True when |a - b| <= tolerance * max(1, |b|); null when either is null."""
    a, b = col(a), col(b)
    return F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(b).cast("double"))


# month/day/year text: one- or two-digit month and day, two- or four-digit
# year, each part separated by '/' or '-'
MDY_PATTERN = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$"


def parse_mdy(text: ColumnLike) -> Column:
    """Month-day-year text to a date; null when it is not a valid date.

    Two-digit years 00-68 are read as 20xx and 69-99 as 19xx. Surrounding
    white space is ignored. Impossible dates such as 2/30 give null.
    """
    s = F.regexp_replace(col(text), r"^\s+|\s+$", "")
    month = F.regexp_extract(s, MDY_PATTERN, 1)
    day = F.regexp_extract(s, MDY_PATTERN, 2)
    year_text = F.regexp_extract(s, MDY_PATTERN, 3)
    year = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, year)
        .when(year <= 68, year + 2000)
        .otherwise(year + 1900)
    )
    iso = F.format_string("%04d-%02d-%02d", year, month.try_cast("int"), day.try_cast("int"))
    return F.when(F.length(year_text) > 0, F.try_to_date(iso, "yyyy-MM-dd"))


def whole_number(text: ColumnLike) -> Column:
    """Integer value of text made only of digits (optionally signed and padded)."""
    t = col(text)
    return F.when(t.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(t).try_cast("int"))


def quoted(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def range_recode(name: str, ranges: Iterable[tuple[int, int, str]]) -> Column:
    """Label of the first inclusive (low, high) range holding column ``name``; null if none.

    The ranges become one SQL ``CASE`` expression, so a long range list is
    handed to Spark in a single call rather than one call per branch.
    """
    c = quoted(name)
    branches = [
        f"WHEN {c} BETWEEN {int(low)} AND {int(high)} THEN '{str(label).replace(chr(39), chr(39) * 2)}'"
        for low, high, label in ranges
    ]
    if not branches:
        return F.lit(None).cast("string")
    return F.expr(f"CASE {' '.join(branches)} END")


def date_lit(d: date) -> Column:
    return F.lit(d).cast("date")


def date_array(days: Iterable[date]) -> Column:
    return F.array(*[date_lit(d) for d in days])


def format_count(x: ColumnLike) -> Column:
    """Whole number, rounded half to even, with ',' every three digits."""
    return F.format_number(col(x).cast("double"), 0)


def format_percent(x: ColumnLike) -> Column:
    """Fraction as a percentage with one decimal, rounded half to even, and '%'."""
    return F.concat(F.format_number(col(x).cast("double") * 100, 1), F.lit("%"))
