"""Operators on small hand-built rows, checked against plain Python computations."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from apportion.config import DEFAULT, INDUSTRY_SECTOR_RANGES, UNITED_STATES
from apportion.functions.columns import (
    format_count,
    format_percent,
    parse_mdy,
    range_recode,
    strict_sum,
)
from apportion.operators import allocation, donors, impact, ingest, report, survey

W1, W2 = date(2020, 3, 14), date(2020, 3, 21)


def _one_column(spark, values, expr, ddl):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def _one_named_column(spark, values, expr, ddl):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(df.columns[0])).collect()]


def test_parse_mdy_layouts_and_bad_text(spark):
    cases = {
        "3/14/2020": date(2020, 3, 14),
        "03/14/2020": date(2020, 3, 14),
        "3/14/20": date(2020, 3, 14),
        "03-14-2020": date(2020, 3, 14),
        " 3/14/2020 ": date(2020, 3, 14),
        "1/2/68": date(2068, 1, 2),
        "1/2/69": date(1969, 1, 2),
        "2/30/2020": None,
        "13/01/2020": None,
        "2020-03-14": None,
        "3/14/202": None,
        "junk": None,
        None: None,
    }
    got = _one_column(spark, list(cases), parse_mdy, "t string")
    assert dict(zip(cases, got)) == cases


def test_range_recode_bounds_are_inclusive_and_gaps_are_null(spark):
    codes = [170, 290, 300, 770, 771, 7570, 7580, 9890, 9920, 0, None]
    expected = ["11", "11", None, "23", None, "55", "56", "92", None, None, None]
    assert _one_named_column(spark, codes, lambda c: range_recode(c, INDUSTRY_SECTOR_RANGES), "c int") == expected


def test_range_recode_first_range_wins_and_quotes_names(spark):
    ranges = ((1, 10, "low"), (5, 20, "it's"), (30, 30, "one"))
    codes = [1, 5, 11, 20, 30, 31, None]
    expected = ["low", "low", "it's", "it's", "one", None, None]
    assert _one_named_column(spark, codes, lambda c: range_recode(c, ranges), "`odd name` int") == expected


def test_formats_round_half_to_even(spark):
    counts = _one_column(spark, [1234567.5, 2.5, 3.5, 0.0, None], format_count, "x double")
    assert counts == ["1,234,568", "2", "4", "0", None]
    percents = _one_column(spark, [0.3671875, 0.0125, 1.0, None], format_percent, "x double")
    assert percents == ["36.7%", "1.2%", "100.0%", None]


def test_strict_sum_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", None)], "k string, v int")
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum("v").alias("s")).collect()}
    assert got == {"a": 3, "b": None}


def _allocation_inputs(spark):
    exposure = spark.createDataFrame(
        [
            ("AA", "11", 100.0), ("AA", "22", 300.0), ("AA", "33", 0.0),
            ("BB", "11", 50.0), ("BB", "22", 50.0),
            # a sector with no rate leaves the allocation
            ("BB", "99", 10.0),
        ],
        "stateabb string, sector string, emp double",
    )
    rates = spark.createDataFrame(
        [(W1, "11", 0.02), (W1, "22", 0.01), (W1, "33", 0.5), (W2, "11", 0.03), (W2, "22", 0.03)],
        "endweek date, sector string, basis_shock_industry double",
    )
    headlines = spark.createDataFrame(
        [
            ("AA", W1, 1000), ("AA", W2, 500),
            # two headline rows for one geography-week are each allocated
            ("BB", W1, 80), ("BB", W1, 20),
            ("BB", W2, None),
        ],
        "stateabb string, endweek date, ic_headline bigint",
    )
    return headlines, exposure, rates


def test_allocation_matches_brute_force_and_adds_up(spark):
    headlines, exposure, rates = _allocation_inputs(spark)
    emp = {(r.stateabb, r.sector): r.emp for r in exposure.collect()}
    rate = {(r.endweek, r.sector): r.basis_shock_industry for r in rates.collect()}
    expected = []
    for h in headlines.collect():
        cells = [(k, e) for (g, k), e in emp.items() if g == h.stateabb and (h.endweek, k) in rate]
        denominator = sum(rate[(h.endweek, k)] * e for k, e in cells)
        for k, e in cells:
            ic = None if h.ic_headline is None else rate[(h.endweek, k)] * h.ic_headline / denominator * e
            expected.append((h.stateabb, h.endweek, k, h.ic_headline, ic))
    got = allocation.allocate_to_totals(headlines, exposure, rates).select(
        "stateabb", "endweek", "sector", "ic_headline", "ic"
    )
    got_rows = sorted(tuple(r) for r in got.collect())

    def key(r):
        return (r[0], r[1], r[2], r[3] if r[3] is not None else -1)

    assert len(got_rows) == len(expected)
    for g, e in zip(sorted(got_rows, key=key), sorted(expected, key=key)):
        assert g[:4] == e[:4]
        assert (g[4] is None and e[4] is None) or g[4] == pytest.approx(e[4], rel=1e-12)
    totals = defaultdict(float)
    for r in got_rows:
        if r[4] is not None:
            totals[(r[0], r[1], r[3])] += r[4]
    for (_, _, headline), total in totals.items():
        assert total == pytest.approx(headline, rel=1e-12)


def test_pooled_rate_is_a_ratio_of_sums(spark):
    panel = spark.createDataFrame(
        [("AA", W1, "11", 10.0, 100.0), ("BB", W1, "11", 30.0, 900.0), ("AA", W1, "22", None, 10.0)],
        "stateabb string, endweek date, sector string, ic double, emp double",
    )
    got = {r.sector: r.basis_shock_industry for r in donors.pooled_rates(panel).collect()}
    assert got["11"] == pytest.approx(40.0 / 1000.0)
    assert got["22"] is None


def test_carry_forward_copies_only_anchor_week_sectors(spark):
    rates = spark.createDataFrame(
        [(W1, "11", 0.1), (W2, "11", 0.2), (W1, "22", 0.3)],
        "endweek date, sector string, basis_shock_industry double",
    )
    targets = (date(2020, 3, 28), date(2020, 4, 4))
    got = sorted(tuple(r) for r in donors.carry_forward(rates, W2, targets).collect())
    assert got == sorted(
        [(W1, "11", 0.1), (W2, "11", 0.2), (W1, "22", 0.3), (targets[0], "11", 0.2), (targets[1], "11", 0.2)]
    )


def test_cumulate_takes_claims_from_first_week_and_employment_once(spark):
    panel = spark.createDataFrame(
        [
            ("AA", "A", 1, "11", "Farm", W1, 5.0, 100.0),
            ("AA", "A", 1, "11", "Farm", W2, 7.0, 100.0),
            ("AA", "A", 1, "11", "Farm", date(2020, 3, 28), 11.0, 100.0),
        ],
        "stateabb string, statename string, statefips int, sector string, sectorname string, "
        "endweek date, ic double, emp double",
    )
    (row,) = impact.cumulate_periods(panel, W2).collect()
    assert (row.ic, row.emp) == (18.0, 100.0)


def test_coverage_rate_is_weighted_share_of_universe_workers(spark):
    # made-up respondents: universe members, people outside it and an unmapped code
    persons = spark.createDataFrame(
        [
            (1, 1, 1, 6, 2, 40, 1, 170, 1, 1, 2.0),
            (2, 1, 2, 6, 2, 41, 2, 290, 2, 2, 6.0),
            (3, 2, 1, 6, 3, 30, 1, 200, 1, 1, 4.0),
            (4, 2, 2, 6, 1, 10, 1, 200, 1, 1, 100.0),
            (5, 3, 1, 6, 2, 50, 1, 200, 3, 1, 100.0),
            (6, 3, 2, 6, 2, 50, 1, 0, 1, 1, 100.0),
            (7, 4, 1, 6, 2, 50, 1, 300, 1, 1, 5.0),
        ],
        "person_id long, h_seq long, pulineno int, gestfips int, prpertyp int, a_age int, a_sex int, "
        "industry int, clwk int, hi int, marsupwt double",
    )
    got = {r.sector: r.ephi_rate for r in survey.coverage_rates(persons, DEFAULT).collect()}
    assert got == {"11": pytest.approx(6.0 / 12.0), None: pytest.approx(1.0)}


def test_classify_reports_reasons_in_order_and_copies_once(spark):
    rows = [
        (" ", "bad", None),
        ("AA", "bad", None),
        ("AA", "3/14/2020", None),
        ("AA", "3/21/2020", 5),
        ("AA", "3/21/2020", 5),
    ]
    raw = spark.createDataFrame(rows, "st string, rptdate string, c3 bigint").withColumn("c7", F.lit(1).cast("bigint"))
    got = sorted((r.st, r.rptdate, r.reason) for r in ingest.classify_reports(raw).collect())
    assert got == sorted(
        [(" ", "bad", "st"), ("AA", "bad", "rptdate"), ("AA", "3/14/2020", "c3"), ("AA", "3/21/2020", None)]
    )


def test_upsert_replaces_every_row_of_a_key_and_is_idempotent(spark):
    stored = spark.createDataFrame(
        [("AA", W1, 1), ("AA", W2, 2), ("AA", W2, 3), ("BB", W2, 4)],
        "stateabb string, endweek date, ic_headline bigint",
    )
    updates = spark.createDataFrame([("AA", W2, 9), ("CC", W2, 7)], "stateabb string, endweek date, ic_headline bigint")
    keys = ("stateabb", "endweek")
    once = ingest.upsert(stored, updates, keys)
    twice = ingest.upsert(once, updates, keys)
    expected = sorted([("AA", W1, 1), ("BB", W2, 4), ("AA", W2, 9), ("CC", W2, 7)])
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def _cumulative_cells(spark, rows):
    return spark.createDataFrame(
        rows,
        "stateabb string, statename string, statefips int, sector string, sectorname string, ic double, emp double",
    )


def test_weekly_geo_impact_runs_losses_to_date_per_geography(spark):
    panel = spark.createDataFrame(
        [
            ("AA", "A", 1, "11", W1, 10.0),
            ("AA", "A", 1, "11", W2, 20.0),
            ("AA", "A", 1, "22", W2, 5.0),
            ("AA", "A", 1, "99", W2, 1000.0),
            ("BB", "B", 2, "11", W2, None),
            ("BB", "B", 2, "11", date(2020, 3, 28), 4.0),
            ("CC", "C", 3, "11", date(2020, 3, 7), 50.0),
        ],
        "stateabb string, statename string, statefips int, sector string, endweek date, ic double",
    )
    coverage = spark.createDataFrame([("11", 0.5), ("22", 0.2), (None, 0.9)], "sector string, ephi_rate double")
    got = {
        (r.stateabb, r.endweek): (r.emp_change, r.ephi_change, r.ephi_change_to_date)
        for r in impact.weekly_geo_impact(panel, coverage, W1).collect()
    }
    # sector 99 has no rate and drops; CC's week lies before the first week; a null week keeps
    # every later running total null
    assert got == {
        ("AA", W1): (10.0, 5.0, 5.0),
        ("AA", W2): (25.0, pytest.approx(11.0), pytest.approx(16.0)),
        ("BB", W2): (None, None, None),
        ("BB", date(2020, 3, 28)): (4.0, 2.0, None),
    }


def test_geo_impact_local_rates_weighs_own_rate_by_respondents(spark):
    cells = _cumulative_cells(
        spark,
        [
            ("AA", "A", 1, "11", "Farm", 100.0, 1000.0),
            ("AA", "A", 1, "22", "Power", 10.0, 50.0),
            ("BB", "B", 2, "11", "Farm", 40.0, 400.0),
            ("BB", "B", 2, "33", "Other", 7.0, 70.0),
        ],
    )
    # per (geography, sector): rated respondents, weight and covered weight
    weights = spark.createDataFrame(
        [
            (1, "11", 30, 10.0, 8.0),
            (1, "22", 29, 10.0, 1.0),
            (2, "11", 50, 10.0, 0.0),
            (2, "22", 40, 0.0, 0.0),
            (3, "11", 5, 20.0, 12.0),
            (3, "22", 5, 10.0, 9.0),
        ],
        "gestfips int, sector string, respondents long, weight double, covered_weight double",
    )
    national_11 = 20.0 / 40.0
    national_22 = 10.0 / 20.0
    got = {r.stateabb: r for r in impact.geo_impact_local_rates(cells, weights, 30).collect()}
    assert set(got) == {"AA", "BB"}
    aa, bb = got["AA"], got["BB"]
    assert aa.emp_change == 110.0
    assert aa.ephi_change == pytest.approx(100.0 * national_11 + 10.0 * national_22)
    # 30 respondents weigh as much as the national rate, 29 slightly less
    local_11, local_22 = (0.8 + national_11) / 2, (29 * 0.1 + 30 * national_22) / 59
    assert aa.ephi_change_local == pytest.approx(100.0 * local_11 + 10.0 * local_22)
    assert aa.ephi_change_difference == pytest.approx(aa.ephi_change_local - aa.ephi_change)
    assert (aa.local_cells, aa.cells) == (2, 2)
    # sector 33 has no national rate and drops; BB's own sector 11 rate is 0 with 50 respondents
    assert bb.emp_change == 40.0
    assert bb.ephi_change == pytest.approx(40.0 * national_11)
    assert bb.ephi_change_local == pytest.approx(40.0 * national_11 * 30 / 80)
    assert (bb.local_cells, bb.cells) == (1, 1)


def test_national_rates_from_geography_weights_match_direct_rates(spark):
    # made-up respondents spread over three geographies, one of them holding most rows
    rows = []
    pid = 0
    for geo, count in ((6, 60), (1, 7), (2, 3)):
        for i in range(count):
            pid += 1
            industry = (170, 4070, 9370, 300)[i % 4]
            rows.append((pid, pid, 1, geo, 2, 40, 1, industry, 1 + i % 2, 1 + (i * geo) % 2, 1.0 + i % 5))
    persons = spark.createDataFrame(
        rows,
        "person_id long, h_seq long, pulineno int, gestfips int, prpertyp int, a_age int, a_sex int, "
        "industry int, clwk int, hi int, marsupwt double",
    )
    direct = {r.sector: r.ephi_rate for r in survey.coverage_rates(persons, DEFAULT).collect()}
    weights = survey.coverage_weights_by_geo(persons, DEFAULT)
    pooled = {r.sector: r.ephi_rate for r in survey.national_rates_from_geo(weights).collect()}
    assert set(direct) == set(pooled)
    for sector, rate in direct.items():
        assert pooled[sector] == pytest.approx(rate, rel=1e-12)


def test_donor_headline_share_uses_the_rate_week_of_carried_weeks(spark):
    anchor, later = date(2020, 5, 2), date(2020, 5, 9)
    headlines = spark.createDataFrame(
        [
            ("AA", W1, 30),
            ("AA", W1, 10),
            ("BB", W1, 60),
            ("CC", W1, None),
            ("AA", later, 5),
            ("BB", later, 15),
        ],
        "stateabb string, endweek date, ic_headline bigint",
    )
    # AA reports detail in W1 and in the anchor week, BB only in W1, CC in W1 with no headline
    panel = spark.createDataFrame(
        [("AA", W1, "11"), ("AA", W1, "22"), ("BB", W1, "11"), ("CC", W1, "11"), ("AA", anchor, "11")],
        "stateabb string, endweek date, sector string",
    )
    got = {r.endweek: tuple(r)[1:] for r in donors.donor_headline_share(headlines, panel, anchor, (later,)).collect()}
    assert got == {
        W1: (100, 100, 1.0, 2, 2),
        later: (20, 5, 0.25, 2, 1),
    }


def test_one_more_respondent_moves_a_local_rate_only_slightly(spark):
    cells = _cumulative_cells(spark, [("AA", "A", 1, "11", "Farm", 1000.0, 5000.0)])
    schema = "gestfips int, sector string, respondents long, weight double, covered_weight double"
    losses = []
    for n in (29, 30, 31):
        weights = spark.createDataFrame([(1, "11", n, 10.0, 1.0), (2, "11", 500, 990.0, 599.0)], schema)
        losses.append(impact.geo_impact_local_rates(cells, weights, 30).first().ephi_change_local)
    assert abs(losses[1] - losses[0]) < 10 and abs(losses[2] - losses[1]) < 10


def test_display_alias_replaces_or_extends_the_name(spark):
    cells = _cumulative_cells(spark, [("VI", "U.S. Virgin Islands", 78, "11", "Farm", 10.0, 50.0)])
    coverage = spark.createDataFrame([("11", 0.5)], "sector string, ephi_rate double")
    name = lambda alias: impact.geo_impact(cells, coverage, alias).first().statename
    assert name(UNITED_STATES.display_alias) == "Virgin Islands"
    assert name((78, "The {}")) == "The U.S. Virgin Islands"
    assert name((1, "Other")) == "U.S. Virgin Islands"


def test_united_states_preset_leaves_out_and_splits_the_right_states():
    assert UNITED_STATES.excluded_donors == (56, 35)
    assert (UNITED_STATES.combined_geo, UNITED_STATES.combined_code) == (36, "22-23")


def test_report_prints_whole_numbers_from_full_values(spark):
    rows = [("Big", 3686912645.0, 0.5, 0.25, 12345679.4996), ("All industries", 3686912645.0, 0.5, 0.25, 12345679.4996)]
    table = spark.createDataFrame(rows, "sectorname string, emp_change double, emp_change_share double, ephi_rate double, ephi_change double")
    printed = report.sector_report(table, "All industries").first()
    assert (printed.emp_change, printed.ephi_change) == ("3,686,912,645", "12,345,679")
