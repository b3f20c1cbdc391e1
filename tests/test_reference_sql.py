"""Every named query against DuckDB SQL that states what it returns.

Run on the smallest tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import duckdb_over, rows_match
from reference_cases import CASES, ORDERED


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}

    def get(folder):
        if folder not in cons:
            cons[folder] = duckdb_over(folder)
        return cons[folder]

    return get


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    query, sql = CASES[name]
    df = query(spark, folder)
    cursor = duck(folder).execute(sql)
    expected_columns = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert df.columns == expected_columns
    problems = rows_match([tuple(r) for r in df.collect()], expected, ordered=name in ORDERED)
    assert not problems, problems
