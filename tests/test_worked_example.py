"""A worked example small enough to check by hand, from survey and claims to the reports.

Three made-up geographies: AA and CC report sector detail (CC under the
combined code 22-23), BB reports only totals. Week 03-28 takes the rates of
03-21, and cumulation starts at 03-21. Sectors are 22, 23 and 72.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from apportion.config import Preset
from apportion.plans.model import ClaimsModel
from apportion.sources.tables import SCHEMAS, ClaimsInputs

W14, W21, W28 = date(2020, 3, 14), date(2020, 3, 21), date(2020, 3, 28)
GEOS = {"AA": (1, "Alder"), "BB": (2, "Birch"), "CC": (3, "Cedar")}
NAMES = {"22": "Utilities", "23": "Construction", "72": "Accommodation", "22-23": "Utilities and Construction"}
EMPLOYMENT = {"AA": (100.0, 200.0, 300.0), "BB": (100.0, 300.0, 100.0), "CC": (100.0, 200.0, 100.0)}
HEADLINES = {"AA": (6, 220, 100), "BB": (5, 60, 120), "CC": (4, 90, 50)}
DONORS = [
    ("AA", W14, "22", 1.0, 100.0), ("AA", W14, "23", 2.0, 200.0), ("AA", W14, "72", 3.0, 300.0),
    ("AA", W21, "22", 10.0, 100.0), ("AA", W21, "23", 40.0, 200.0), ("AA", W21, "72", 170.0, 300.0),
    ("CC", W14, "22-23", 3.0, 300.0), ("CC", W14, "72", 1.0, 100.0),
    ("CC", W21, "22-23", 60.0, 300.0), ("CC", W21, "72", 30.0, 100.0),
]
# made-up respondents: prpertyp, industry, clwk, hi, marsupwt
PERSONS = [
    (2, 570, 1, 1, 300.0), (3, 690, 2, 2, 100.0),
    (2, 770, 1, 1, 50.0), (2, 770, 2, 0, 50.0),
    (2, 8660, 1, 1, 100.0), (2, 8690, 1, 2, 300.0),
    (2, 300, 1, 1, 10.0),
    (1, 770, 1, 1, 999.0), (2, 0, 1, 1, 999.0), (2, 770, 3, 1, 999.0),
]
PRESET = Preset(
    first_week=W14,
    release_week=date(2020, 4, 4),
    supplement_weeks=(),
    donor_start=W14,
    donor_end=W21,
    excluded_donors=(),
    carry_anchor=W21,
    carry_targets=(W28,),
    combined_geo=3,
    first_cumulated_week=W21,
    display_alias=(99, "The {}"),
)


def _inputs(spark, employment=EMPLOYMENT, headlines=HEADLINES, persons=PERSONS):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    weekly = [
        (st, f"{w.month}/{w.day}/{w.year}", 12, h, 0, 0, 0, 0, 1000, datetime(2020, 4, 1))
        for st, hs in headlines.items()
        for w, h in zip((W14, W21, W28), hs)
    ]
    area = [
        (f"{GEOS[st][0]:02d}000", sector, e)
        for st, es in employment.items()
        for sector, e in zip(("22", "23", "72"), es)
    ]
    donors = [
        (st, GEOS[st][1], GEOS[st][0], sector, NAMES[sector], w, ic, None, None, emp, None, 600.0)
        for st, w, sector, ic, emp in DONORS
    ]
    codes = [(st, f"{code:02d}", name, f"{code:02d}00{i}", f"County {i}") for st, (code, name) in GEOS.items() for i in (1, 2)]
    survey = [(i, i, 1, 1, kind, 40, 1, industry, worker, hi, w) for i, (kind, industry, worker, hi, w) in enumerate(persons)]
    return ClaimsInputs(
        weekly_claims=table("weekly_claims", weekly),
        advance_release=table("advance_release", []),
        pua_release=table("pua_release", []),
        donor_claims=table("donor_claims", donors),
        area_employment=table("area_employment", area),
        geo_codes=table("geo_codes", codes),
        survey_persons=table("survey_persons", survey),
    )


@pytest.fixture(scope="module")
def model(spark):
    return ClaimsModel(_inputs(spark), PRESET)


def test_coverage_and_basis_rates(model):
    rates = {r.sector: r.ephi_rate for r in model.coverage.collect()}
    assert rates == {"22": 0.75, "23": 0.5, "72": 0.25, None: 1.0}
    basis = {(r.endweek, r.sector): r.basis_shock_industry for r in model.rates.collect()}
    for sector in ("22", "23", "72", "22-23"):
        assert basis[(W14, sector)] == pytest.approx(0.01)
    for week in (W21, W28):
        assert [basis[(week, s)] for s in ("22", "23", "72", "22-23")] == pytest.approx([0.1, 0.2, 0.5, 0.2])


def test_allocation_split_and_cumulation(model):
    ic = {(r.stateabb, r.endweek, r.sector): r.ic for r in model.allocated.collect()}
    expected = {
        "AA": ((1, 2, 3), (11, 44, 165), (5, 20, 75)),
        "BB": ((1, 3, 1), (5, 30, 25), (10, 60, 50)),
        "CC": ((1, 2, 1), (9, 36, 45), (5, 20, 25)),
    }
    for st, weeks in expected.items():
        for w, values in zip((W14, W21, W28), weeks):
            assert [ic[(st, w, s)] for s in ("22", "23", "72")] == pytest.approx(values)
    split = {(r.endweek, r.sector): r for r in model.split_combined.collect()}
    assert [split[(W14, "22")].ic, split[(W14, "23")].ic] == pytest.approx([1, 2])
    assert [split[(W21, "22")].ic, split[(W21, "23")].ic] == pytest.approx([12, 48])
    assert split[(W21, "22")].ic_share_sumic == pytest.approx(12 / 90)
    cumulative = {(r.stateabb, r.sector): (r.ic, r.emp) for r in model.cumulative.collect()}
    assert cumulative[("AA", "72")] == pytest.approx((240, 300))
    assert cumulative[("BB", "23")] == pytest.approx((90, 300))


def test_impact_tables_and_reports(model):
    sectors = [tuple(r) for r in model.sector_impact.collect()]
    assert [r[0] for r in sectors] == ["Accommodation", "Construction", "Utilities", "All industries"]
    assert sectors[0][1:] == pytest.approx((385, 0.77, 0.25, 96.25))
    assert sectors[1][1:] == pytest.approx((210, 0.3, 0.5, 105))
    assert sectors[2][1:] == pytest.approx((45, 0.15, 0.75, 33.75))
    assert sectors[3][1:] == pytest.approx((640, 640 / 1500, 0.3671875, 235))
    geos = {r.statename: (r.emp_change, r.ephi_change, r.emp_change_share) for r in model.geo_impact.collect()}
    assert geos["Alder"] == pytest.approx((320, 104, 320 / 600))
    assert geos["Birch"] == pytest.approx((180, 75, 0.36))
    assert geos["Cedar"] == pytest.approx((140, 56, 0.35))
    report = [tuple(r) for r in model.sector_report.collect()]
    assert report == [
        ("Accommodation", "385", "25.0%", "96", "77.0%", False),
        ("Construction", "210", "50.0%", "105", "30.0%", False),
        ("Utilities", "45", "75.0%", "34", "15.0%", False),
        ("All industries", "640", "36.7%", "235", "42.7%", True),
    ]


def test_zero_headline_gives_zero_claims(spark):
    heads = dict(HEADLINES, BB=(5, 0, 120))
    m = ClaimsModel(_inputs(spark, headlines=heads), PRESET)
    ic = {(r.stateabb, r.endweek, r.sector): (r.ic, r.ic_share_sumic) for r in m.allocated.collect()}
    assert [ic[("BB", W21, s)][0] for s in ("22", "23", "72")] == [0.0, 0.0, 0.0]
    assert all(ic[("BB", W21, s)][1] is None for s in ("22", "23", "72"))


def test_zero_employment_cell_gets_zero_claims_and_a_rate(spark):
    employment = dict(EMPLOYMENT, BB=(0.0, 300.0, 100.0))
    m = ClaimsModel(_inputs(spark, employment=employment), PRESET)
    rows = {(r.stateabb, r.endweek, r.sector): r for r in m.allocated.collect()}
    assert rows[("BB", W21, "22")].ic == 0.0
    assert rows[("BB", W21, "22")].ic_share_emp == pytest.approx(6 / 110)


def test_missing_coverage_rate_leaves_claims_in_the_total_only(spark):
    persons = [p for p in PERSONS if p[1] not in (8660, 8690)]
    m = ClaimsModel(_inputs(spark, persons=persons), PRESET)
    total = [r for r in m.sector_impact.collect() if r.sectorname == "All industries"][0]
    assert (total.emp_change, total.ephi_change) == pytest.approx((640, 138.75))
    assert sum(r.emp_change for r in m.geo_impact.collect()) == pytest.approx(255)
