"""Results over many variants at once against one plain run of the whole model for each variant."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from apportion.config import DEFAULT, saturdays
from apportion.operators import donors, series
from apportion.operators.scenarios import corrected_headlines
from apportion.operators.survey import rated_workers
from apportion.plans import queries, runs
from apportion.plans.model import ClaimsModel
from apportion.sources.tables import ClaimsInputs
from compare import rows_match


def _model(spark, folder, **given) -> ClaimsModel:
    """A model in which the ``given`` parts are set from outside."""
    model = ClaimsModel(ClaimsInputs.from_folder(spark, folder))
    model.__dict__.update(given)
    return model


def _total(model) -> tuple:
    rows = model.sector_impact.where(F.col("sectorname") == DEFAULT.total_label).select("emp_change", "ephi_change").collect()
    return tuple(rows[0]) if rows else (None, None)


def _strict_sum(values):
    values = list(values)
    return None if not values or None in values else math.fsum(values)


@pytest.fixture
def folder(small) -> str:
    return small


def test_donor_influence_equals_a_run_without_each_donor(spark, folder):
    full = _model(spark, folder)
    coverage = spark.createDataFrame(full.coverage.collect(), full.coverage.schema)
    before = {r.statename: r.ephi_change for r in full.geo_impact.collect()}
    expected = []
    for (donor,) in full.donor_panel.select("stateabb").distinct().collect()[:3]:
        rates = donors.pooled_rates(full.donor_panel.where(F.col("stateabb") != donor))
        after = {r.statename: r.ephi_change for r in _model(spark, folder, pooled_rates=rates, sectors=full.sectors, coverage=coverage).geo_impact.collect()}
        changes = [after[name] / before[name] for name in after if after[name] is not None and before.get(name)]
        expected.append((donor, _strict_sum(before.values()), _strict_sum(after.values()), min(changes, default=None), max(changes, default=None)))
    got = queries.allocation_rate_sensitivity(spark, folder)
    assert got.count() == full.donor_panel.select("stateabb").distinct().count()
    problems = rows_match([tuple(r) for r in got.collect() if r.stateabb in {e[0] for e in expected}], expected)
    assert not problems, problems


def test_vintages_equal_runs_on_the_reports_loaded_by_then(spark, folder):
    full = _model(spark, folder)
    reports = full.inputs.weekly_claims
    expected = []
    weeks = saturdays(DEFAULT.first_cumulated_week, DEFAULT.last_reported_week)
    for week in weeks[::4]:
        known = reports.where(F.col("loaded_at") < F.lit(str(week + timedelta(days=8))).cast("timestamp_ntz"))
        row = [week]
        for rows in (known, reports):
            headlines = series.headline_series(rows, DEFAULT.headline_components, DEFAULT.first_week).where(F.col("endweek") <= F.lit(week))
            if rows is known:
                row.append(headlines.where((F.col("endweek") == F.lit(week)) & F.col("ic_headline").isNotNull()).select("stateabb").distinct().count())
            row += _total(_model(spark, folder, headlines=headlines))
        expected.append(tuple(row))
    got = [tuple(r) for r in queries.publication_vintages(spark, folder).collect()]
    assert sorted(r[0] for r in got) == list(weeks)
    problems = rows_match([r for r in got if r[0] in weeks[::4]], expected)
    assert not problems, problems


def test_corrections_equal_runs_with_each_fault_mended(spark, folder, tmp_path):
    plain = _model(spark, folder)
    one_name = plain.sectors.groupBy("sector").agg(F.min("sectorname").alias("sectorname"))
    split = donors.pooled_rates(plain.replace_combined)
    cleaned = series.clean_release_names(plain.inputs.advance_release, plain.geos)
    keys = series.release_rows(cleaned, plain.geos, DEFAULT.release_column, DEFAULT.release_week)
    rest = plain.headline_series.join(keys, ["stateabb", "endweek"], "left_anti")
    given = {
        "as_is": {},
        "names": {"headlines": queries.cleaned_release_headlines(spark, folder)},
        "overlap": {"headlines": runs.release_week_upsert(spark, folder, str(tmp_path))},
        "sectors": {"sectors": one_name},
        "split": {"pooled_rates": split, "sectors": plain.sectors},
        "all": {"headlines": rest.unionByName(keys), "sectors": one_name, "pooled_rates": split},
    }
    expected = [(name, *_total(_model(spark, folder, **parts))) for name, parts in given.items()]
    problems = rows_match([tuple(r) for r in queries.correction_effects(spark, folder).collect()], expected)
    assert not problems, problems


def test_a_release_that_overlaps_the_series_is_counted_once_when_mended(spark, small):
    week = date(2020, 5, 9)
    model = ClaimsModel(ClaimsInputs.from_folder(spark, small), replace(DEFAULT, release_week=week))
    release = series.release_rows(model.inputs.advance_release, model.geos, DEFAULT.release_column, week)
    rows = corrected_headlines(model.headline_series, release, release).where(F.col("endweek") == F.lit(week))
    listed = {r.scenario: r["max(count)"] for r in rows.groupBy("scenario", "stateabb").count().groupBy("scenario").max("count").collect()}
    assert listed == {"as_is": 2, "names": 2, "sectors": 2, "split": 2, "overlap": 1, "all": 1}


def test_standard_errors_equal_one_run_for_each_replicate(spark, folder):
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    factors = {r.cluster_id: r.factors for r in table("survey_clusters").collect()}
    households = {r.h_seq: factors.get(r.cluster_id) for r in table("survey_households").collect()}
    full = _model(spark, folder)
    claims = {r.sector: r.claims for r in full.cumulative.groupBy("sector").agg(F.when(F.count("ic") == F.count("*"), F.sum("ic")).alias("claims")).collect()}
    names = {r.sector: r.name for r in full.cumulative.groupBy("sector").agg(F.min("sectorname").alias("name")).collect()}
    sums = {}
    for person in rated_workers(full.inputs.survey_persons, DEFAULT, "h_seq").where("sector is not null").collect():
        of_cluster = households.get(person.h_seq) or []
        row = sums.setdefault(person.sector, [[0.0, 0.0] for _ in range(161)])
        for r in range(161):
            factor = of_cluster[r - 1] if 0 < r <= len(of_cluster) and of_cluster[r - 1] is not None else 1.0
            row[r][0] += person._weight * factor
            row[r][1] += person._weight * factor * person._covered
    rates = {s: [c / w if w else None for w, c in row] for s, row in sums.items() if s in claims}
    losses = {s: [None if claims[s] is None or x is None else claims[s] * x for x in row] for s, row in rates.items()}
    total = _strict_sum(claims.values())
    every = [[row[r] for row in losses.values() if row[r] is not None] for r in range(161)]
    all_losses = [math.fsum(v) if v else None for v in every]

    def error(values):
        return None if None in values else math.sqrt(4 / 160 * math.fsum((v - values[0]) ** 2 for v in values[1:]))

    expected = [(names[s], rates[s][0], error(rates[s]), losses[s][0], error(losses[s])) for s in rates]
    all_rates = [None if v is None or not total else v / total for v in all_losses]
    expected.append((DEFAULT.total_label, all_rates[0], error(all_rates), all_losses[0], error(all_losses)))
    got = [tuple(r) for r in queries.impact_standard_errors(spark, folder).collect()]
    problems = rows_match(got, expected, rel=1e-8)
    assert not problems, problems
    assert got[-1][0] == DEFAULT.total_label
