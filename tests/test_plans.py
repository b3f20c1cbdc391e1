"""Physical plans of the named queries: JVM-only, no Cartesian joins, no one-partition windows."""

from __future__ import annotations

import pytest

from apportion.plans.model import ClaimsModel
from reference_cases import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_stays_in_the_jvm_and_scales(spark, small, name):
    query, _ = CASES[name]
    lines = _plan(query(spark, small)).splitlines()
    text = "\n".join(lines)
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in PAIR_JOINS)
    # a single-partition exchange is only acceptable under a final aggregate
    # (one row per group after map-side partial aggregation)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i - 1], lines[i - 1]


def test_survey_and_claims_scans_prune_columns(spark, small):
    query, _ = CASES["coverage_rates"]
    text = _plan(query(spark, small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan
    assert all("h_seq" not in s and "a_sex" not in s for s in scan)


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_parquet_scans(spark, small):
    survey_scan = _formatted(CASES["coverage_rates"][0](spark, small))
    pushed = [line for line in survey_scan.splitlines() if line.startswith("PushedFilters")]
    assert any("In(prpertyp, [2,3])" in p and "GreaterThan(industry,0)" in p and "In(clwk, [1,2])" in p for p in pushed)
    donor_scan = _formatted(CASES["donor_panel"][0](spark, small))
    pushed = [line for line in donor_scan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(endweek,2020-03-14)" in p and "LessThanOrEqual(endweek,2020-05-02)" in p for p in pushed)


def test_folder_inputs_open_only_the_tables_a_query_uses(spark, small):
    model = ClaimsModel.from_folder(spark, small)
    model.headline_series.columns
    assert set(vars(model.inputs)) - {"_spark", "_folder"} == {"weekly_claims"}
    model.exposure.columns
    assert set(vars(model.inputs)) - {"_spark", "_folder"} == {"weekly_claims", "area_employment", "geo_codes"}
    with pytest.raises(AttributeError):
        model.inputs.no_such_table


def test_panel_reads_the_weekly_report_once(spark, small):
    text = _plan(CASES["prediction_panel"][0](spark, small))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "rptdate" in line]
    assert len(scans) == 1
