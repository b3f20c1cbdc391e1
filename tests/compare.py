"""Run reference SQL in DuckDB over a folder of Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def rows_match(actual, expected, ordered: bool = False, rel: float = 1e-9):
    """Return a list of differences (empty when the row multisets agree)."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return [f"row count {len(a)} != {len(e)}"]
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    problems = []
    for i, (ra, re) in enumerate(zip(a, e)):
        if len(ra) != len(re):
            return [f"column count {len(ra)} != {len(re)}"]
        for x, y in zip(ra, re):
            if x is None or y is None:
                same = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                same = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12)
            else:
                same = x == y
            if not same:
                problems.append(f"row {i}: {ra} != {re}")
                break
        if len(problems) > 5:
            break
    return problems
