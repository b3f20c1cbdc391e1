"""Households, demographics, continued claims, two margins, donor employment and name matching against plain versions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import pytest

from apportion.config import DEFAULT, UNITED_STATES
from apportion.operators.series import match_release_names
from apportion.operators.survey import rated_workers
from apportion.plans import queries
from apportion.plans.model import ClaimsModel
from apportion.sources.tables import read_csv_table
from compare import rows_match

def test_dependants_and_demographics_match_plain_sums(spark, small):
    impact = {r.sectorname: r for r in queries.sector_impact(spark, small).collect()}
    model = ClaimsModel.from_folder(spark, small)
    names = {r.sector: r.name for r in model.cumulative.groupBy("sector").agg({"sectorname": "min"}).toDF("sector", "name").collect()}
    covered, others = defaultdict(int), defaultdict(int)
    for row in model.inputs.survey_persons.select("h_seq", "hi").collect():
        (covered if row.hi == 1 else others)[row.h_seq] += 1
    shares, weights = defaultdict(float), defaultdict(float)
    groups, whole = defaultdict(lambda: [0.0, 0.0]), defaultdict(float)
    for row in rated_workers(model.inputs.survey_persons, DEFAULT, "h_seq", "a_sex", "a_age").collect():
        name = names.get(row.sector)
        if name not in impact:
            continue
        whole[name] += row._weight
        groups[name, row.a_sex, row.a_age // 10 * 10][0] += row._weight
        if row._covered:
            groups[name, row.a_sex, row.a_age // 10 * 10][1] += row._weight
            shares[name] += row._weight * others[row.h_seq] / covered[row.h_seq]
            weights[name] += row._weight
    got = {r.sectorname: r for r in queries.household_impact(spark, small).collect()}
    assert got.keys() == impact.keys()
    for name in weights:
        assert math.isclose(got[name].dependants_per_worker, shares[name] / weights[name], rel_tol=1e-9)
    dependants = math.fsum(r.dependants for n, r in got.items() if n != DEFAULT.total_label and r.dependants is not None)
    total = got[DEFAULT.total_label]
    assert math.isclose(total.dependants, dependants) and math.isclose(total.people, total.ephi_change + dependants)

    expected = defaultdict(lambda: [0.0, 0.0])
    for (name, sex, age), sums in groups.items():
        if impact[name].emp_change is not None:
            for k in (0, 1):
                expected[sex, age][k] += impact[name].emp_change * sums[k] / whole[name]
    rows = [tuple(r) for r in queries.impact_by_demographics(spark, small).collect()]
    assert not rows_match(rows, [(*group, *sums) for group, sums in expected.items()])


def test_continued_claims_match_plain_sums(spark, small):
    model = ClaimsModel.from_folder(spark, small)
    rates = {r.sector: r.ephi_rate for r in model.coverage.collect()}
    cells = [r for r in model.allocated.collect() if r.sector in rates and r.endweek >= DEFAULT.first_cumulated_week]
    reports = defaultdict(list)
    for r in queries.series.parsed_reports(model.inputs.weekly_claims).collect():
        if r.endweek:
            reports[r.st, r.endweek].append(r.c8)
    expected = []
    for (geo, week), counts in reports.items():
        if week < DEFAULT.first_cumulated_week:
            continue
        base = reports.get((geo, DEFAULT.first_week))
        still = None if base is None else max(counts) - max(base)
        terms = [(r.ic, None if r.ic is None or rates[r.sector] is None else r.ic * rates[r.sector]) for r in cells if r.stateabb == geo and r.endweek <= week]
        loss = None if not terms or any(t[1] is None for t in terms) else math.fsum(t[1] for t in terms)
        claims = None if loss is None else math.fsum(t[0] for t in terms)
        expected.append((geo, week, still, None if still is None or not claims else still * loss / claims, loss))
    problems = rows_match([tuple(r) for r in queries.continuing_claims_impact(spark, small).collect()], expected)
    assert not problems, problems


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("North Vale", {("NV", 0, "exact")}),
        (" the NORTH vale * *", {("NV", 0, "exact")}),
        ("Noth Vale", {("NV", 1, "near")}),
        ("Nroth Vale", {("NV", 2, "near")}),
        ("East Hil", {("EH", 1, "ambiguous"), ("EM", 1, "ambiguous")}),
        ("National total", {(None, None, "none")}),
        ("", {(None, None, "none")}),
        (None, {(None, None, "none")}),
    ],
)
def test_names_match_their_nearest_geographies(spark, name, expected):
    geos = spark.createDataFrame([("North Vale", "NV"), ("East Hill", "EH"), ("East Hilm", "EM"), (None, "??")], "statename string, stateabb string")
    release = spark.createDataFrame([(name, 5)], "STATE string, asked int")
    rows = match_release_names(release.drop("asked"), geos).collect()
    assert {(r.stateabb, r.distance, r.status) for r in rows} == expected and len(rows) == len(expected)


def test_csv_text_keeps_the_abbreviation_na(spark, tmp_path):
    (tmp_path / "t.csv").write_text("area_fips,industry_code,emp\n01000,NA,NA\n02000,,5\n")
    rows = {tuple(r) for r in read_csv_table(spark, str(tmp_path / "t.csv"), "area_employment").collect()}
    assert rows == {("01000", "NA", None), ("02000", None, 5.0)}
    assert UNITED_STATES.display_alias == (78, "Virgin Islands")
