"""Helpers for the reference SQL kept beside the operators.

Each operator module has a sibling ``*_sql.py`` with DuckDB SQL that states
what its queries return, over the raw tables registered as views under
their own names. Tests run that SQL and compare it with the Spark results.
"""

from __future__ import annotations

from collections.abc import Sequence


def with_ctes(ctes: Sequence[str], final: str) -> str:
    """``WITH`` clause of the given named subqueries, then the final query."""
    seen: list[str] = []
    for c in ctes:
        if c not in seen:
            seen.append(c)
    return "WITH " + ",\n".join(seen) + "\n" + final


def strict_sum(expr: str) -> str:
    """Sum that is null when any input is null."""
    return f"CASE WHEN count({expr}) = count(*) THEN sum({expr}) END"


# month/day/year text as in the weekly report, parsed to a date
_MDY = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$"


def parse_mdy(expr: str) -> str:
    s = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"

    def part(i: int) -> str:
        return f"TRY_CAST(regexp_extract({s}, '{_MDY}', {i}) AS INTEGER)"

    year_text = f"regexp_extract({s}, '{_MDY}', 3)"
    year = (
        f"CASE WHEN length({year_text}) = 4 THEN {part(3)} "
        f"WHEN {part(3)} <= 68 THEN {part(3)} + 2000 ELSE {part(3)} + 1900 END"
    )
    return (
        f"CASE WHEN regexp_full_match({s}, '{_MDY}') THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', {year}, {part(1)}, {part(2)}) AS DATE) END"
    )
