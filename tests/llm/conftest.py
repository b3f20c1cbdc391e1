"""Small made-up documents that hold the odd cases every operator must take."""

from __future__ import annotations

import pytest

from made_up import DOCUMENTS, prose


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank, letterless and long texts, copies, near copies and repeated rows."""
    first = prose(1, 60)
    texts = [first, first, first + " end", None, "", "   \n ", "1234 !!", prose(2, 9), "Ünï çødé 漢字 🙂 " + prose(3, 30), prose(4, 30_000), "x" * 50_000]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, prose(5, 40), None, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
