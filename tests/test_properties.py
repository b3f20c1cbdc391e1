"""Properties of the allocation on generated inputs, and independence from partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from apportion.operators import allocation
from compare import rows_match

WEEKS = [date(2020, 3, 14), date(2020, 3, 21)]
SECTORS = ["11", "22", "33", "44"]
GEOS = ["AA", "BB", "CC"]

cells = st.dictionaries(
    st.tuples(st.sampled_from(GEOS), st.sampled_from(SECTORS)),
    st.floats(min_value=1.0, max_value=1e6, allow_nan=False),
    min_size=1,
)
rates = st.dictionaries(
    st.tuples(st.sampled_from(WEEKS), st.sampled_from(SECTORS)),
    st.floats(min_value=1e-4, max_value=0.5, allow_nan=False),
    min_size=1,
)
headlines = st.lists(
    st.tuples(st.sampled_from(GEOS), st.sampled_from(WEEKS), st.integers(min_value=0, max_value=10**7)),
    min_size=1,
    max_size=8,
)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, cell_map, rate_map, heads, rate_scale=None):
    exposure = spark.createDataFrame(
        [(g, k, e) for (g, k), e in cell_map.items()], "stateabb string, sector string, emp double"
    )
    scale = rate_scale or {}
    rate_df = spark.createDataFrame(
        [(w, k, b * scale.get(w, 1.0)) for (w, k), b in rate_map.items()],
        "endweek date, sector string, basis_shock_industry double",
    )
    head_df = spark.createDataFrame(heads, "stateabb string, endweek date, ic_headline bigint")
    return head_df, exposure, rate_df


def _allocated(spark, *args):
    df = allocation.allocate_to_totals(*_frames(spark, *args))
    return [tuple(r) for r in df.select("stateabb", "endweek", "sector", "ic_headline", "ic").collect()]


@SLOW
@given(cell_map=cells, rate_map=rates, heads=headlines)
def test_allocation_conserves_each_headline(spark, cell_map, rate_map, heads):
    rows = _allocated(spark, cell_map, rate_map, heads)
    totals = defaultdict(float)
    for g, w, _, h, ic in rows:
        totals[(g, w, h)] += ic
    # every headline row is allocated on its own, so identical rows add up separately
    copies = Counter(heads)
    for (g, w, h), total in totals.items():
        assert total == pytest.approx(h * copies[(g, w, h)], rel=1e-9, abs=1e-6)
    reachable = {(g, w) for (g, k) in cell_map for (w, k2) in rate_map if k == k2}
    assert {(g, w) for g, w, _ in heads if (g, w) in reachable} == {(g, w) for g, w, *_ in rows}


@SLOW
@given(cell_map=cells, rate_map=rates, heads=headlines, factor=st.floats(min_value=0.01, max_value=100))
def test_scaling_a_weeks_rates_changes_nothing(spark, cell_map, rate_map, heads, factor):
    base = sorted(_allocated(spark, cell_map, rate_map, heads), key=str)
    scaled = sorted(_allocated(spark, cell_map, rate_map, heads, {WEEKS[0]: factor}), key=str)
    assert not rows_match(base, scaled, rel=1e-9)


@SLOW
@given(cell_map=cells, heads=headlines)
def test_equal_rates_give_employment_shares(spark, cell_map, heads):
    rate_map = {(w, k): 0.01 for w in WEEKS for k in SECTORS}
    rows = _allocated(spark, cell_map, rate_map, heads)
    geo_emp = defaultdict(float)
    for (g, _), e in cell_map.items():
        geo_emp[g] += e
    for g, _, k, h, ic in rows:
        assert ic == pytest.approx(h * cell_map[(g, k)] / geo_emp[g], rel=1e-9, abs=1e-6)


def test_results_do_not_depend_on_partitioning(spark, small):
    from apportion.plans import queries

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [tuple(r) for r in queries.prediction_panel(spark, small).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [tuple(r) for r in queries.prediction_panel(spark, small).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not rows_match(few, many, rel=1e-12)
