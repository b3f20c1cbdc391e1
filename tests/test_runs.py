"""Batch runs that write tables: results, stored stages, reruns and exports."""

from __future__ import annotations

import glob
import os
import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.config import DEFAULT
from apportion.operators import allocation_sql, ingest_sql, series_sql, survey_sql
from apportion.operators.series import headline_series
from apportion.plans import queries, runs
from apportion.sources.stores import is_saved, read_csv_file, write_csv_file
from apportion.sources.tables import read_csv_table, read_table
from compare import duckdb_over, rows_match
from reference_cases import RUN_CASES, RUN_ORDERED


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _sql_rows(folder, sql):
    return duckdb_over(folder).execute(sql).fetchall()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(RUN_CASES))
def test_run_matches_sql(spark, data_dir, tmp_path, tables, name):
    folder = os.path.join(data_dir, tables)
    run, sql = RUN_CASES[name]
    df = run(spark, folder, str(tmp_path / "out"))
    problems = rows_match(_rows(df), _sql_rows(folder, sql), ordered=name in RUN_ORDERED)
    assert not problems, problems


def test_ingest_quarantines_bad_rows_with_reason(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    runs.weekly_claims_ingest(spark, odd, out)
    quarantine = spark.read.parquet(f"{out}/weekly_claims_quarantine")
    expected = _sql_rows(odd, ingest_sql.WEEKLY_CLAIMS_QUARANTINE_SQL)
    assert not rows_match(_rows(quarantine), expected)
    assert set(quarantine.columns) >= {"st", "rptdate", "c3", "reason"}


def test_claims_run_writes_side_outputs(spark, small, tmp_path):
    out = str(tmp_path / "out")
    runs.claims_allocation_run(spark, small, out)
    split = spark.read.parquet(f"{out}/replace_combined")
    assert not rows_match(_rows(split), _sql_rows(small, allocation_sql.REPLACE_COMBINED_SQL), rel=1e-8)
    unmatched = spark.read.parquet(f"{out}/unmatched_release_names")
    assert not rows_match(_rows(unmatched), _sql_rows(small, series_sql.UNMATCHED_RELEASE_NAMES_SQL))
    panel = spark.read.parquet(f"{out}/prediction_panel")
    assert panel.count() == len(_sql_rows(small, allocation_sql.PREDICTION_PANEL_SQL))


def test_impact_run_writes_every_table_and_reruns_the_same(spark, small, tmp_path):
    out = str(tmp_path / "out")
    first = _rows(runs.impact_report_run(spark, small, out))
    for table in ("coverage_rates", "prediction_panel", "sector_impact", "geo_impact"):
        assert is_saved(spark, f"{out}/{table}"), table
    counts = {t: spark.read.parquet(f"{out}/{t}").count() for t in ("prediction_panel", "sector_impact", "geo_impact")}
    # a second run over the same inputs (a restart) rewrites, never appends
    second = _rows(runs.impact_report_run(spark, small, out))
    assert first == second
    for table, n in counts.items():
        assert spark.read.parquet(f"{out}/{table}").count() == n
    geo_csv = read_csv_file(spark, f"{out}/geo_report.csv", runs.GEO_REPORT_SCHEMA)
    assert _rows(geo_csv) == _rows(queries.geo_report(spark, small))
    sector_csv = read_csv_file(spark, f"{out}/sector_report.csv", runs.SECTOR_REPORT_SCHEMA)
    assert _rows(sector_csv) == _rows(queries.sector_report(spark, small))


def test_impact_run_reuses_saved_coverage_rates(spark, small, tmp_path):
    out = str(tmp_path / "out")
    saved = runs.coverage_rates_run(spark, small, out)
    assert not rows_match(_rows(saved), _sql_rows(small, survey_sql.COVERAGE_RATES_SQL))
    # replace the saved rates by a flat 50% and check the impact run reads them
    flat = saved.withColumn("ephi_rate", F.lit(0.5))
    flat.write.mode("overwrite").parquet(f"{out}/flat")
    spark.read.parquet(f"{out}/flat").write.mode("overwrite").parquet(f"{out}/coverage_rates")
    result = runs.impact_report_run(spark, small, out)
    rates = {r.sectorname: r.ephi_rate for r in result.collect() if r.sectorname != "All industries"}
    assert rates and all(v == 0.5 for v in rates.values())


def test_impact_run_computes_new_rates_for_other_settings_or_survey_files(spark, small, tmp_path):
    def rates(folder, out, preset=DEFAULT):
        runs.impact_report_run(spark, folder, out, preset)
        return sorted(_rows(spark.read.parquet(f"{out}/coverage_rates")), key=str)

    inputs, out = str(tmp_path / "inputs"), str(tmp_path / "out")
    shutil.copytree(small, inputs, copy_function=shutil.copyfile)
    os.chmod(inputs, 0o755)
    first = rates(inputs, out)
    assert rates(inputs, out) == first
    other = rates(inputs, out, replace(DEFAULT, outcome_value=2))
    assert other != first and other == rates(inputs, str(tmp_path / "fresh"), replace(DEFAULT, outcome_value=2))
    half = spark.read.parquet(f"{small}/survey_persons.parquet").where("person_id % 2 = 0")
    half.toPandas().to_parquet(f"{inputs}/survey_persons.parquet")
    assert rates(inputs, out) != first


def test_stored_and_published_doubles_are_those_of_the_input(spark, small):
    raw = {(r.stateabb, r.sector, r.endweek, r.ic, r.emp) for r in read_table(spark, small, "donor_claims").collect()}
    assert {(r.stateabb, r.sector, r.endweek, r.ic, r.emp) for r in queries.donor_panel(spark, small).collect()} <= raw
    employment = {r.emp for r in read_table(spark, small, "area_employment").collect()}
    assert {r.emp for r in queries.exposure_table(spark, small).collect()} <= employment


def test_second_programme_adds_claims_where_it_has_counts(spark, small, tmp_path):
    out = str(tmp_path / "out")
    rows = runs.second_programme_impact(spark, small, out).collect()
    assert len(rows) == queries.geo_impact(spark, small).count()
    known = [r for r in rows if r.emp_change is not None and r.emp_change_all is not None]
    assert all(r.emp_change_all >= r.emp_change * (1 - 1e-12) and r.ephi_change_all >= r.ephi_change * (1 - 1e-12) for r in known)
    assert any(r.emp_change_all > r.emp_change + 1 for r in known)
    stored = {r.statename: r.emp_change for r in spark.read.parquet(f"{out}/geo_impact_all").collect()}
    assert stored == {r.statename: r.emp_change_all for r in rows}
    before = {r.sectorname: r.emp_change for r in queries.sector_impact(spark, small).collect()}
    sectors = {r.sectorname: r.emp_change for r in spark.read.parquet(f"{out}/sector_impact_all").collect()}
    assert sectors.keys() == before.keys() and sectors[DEFAULT.total_label] > before[DEFAULT.total_label] + 1


def test_weeks_merged_earlier_survive_a_later_merge(spark, small, tmp_path):
    out = str(tmp_path / "out")
    earlier = replace(DEFAULT, release_week=date(2020, 5, 30))
    runs.release_week_upsert(spark, small, out, earlier)
    files = {f for f in glob.glob(f"{out}/headlines/*/*") if "2020-05-23" not in f}
    merged = runs.release_week_upsert(spark, small, out)
    weeks = {str(r.endweek) for r in merged.select("endweek").distinct().collect()}
    assert {"2020-05-23", "2020-05-30"} <= weeks
    assert files == {f for f in glob.glob(f"{out}/headlines/*/*") if "2020-05-23" not in f}


def test_weekly_report_without_load_times_reads_from_csv(spark, small, tmp_path):
    path = str(tmp_path / "weekly.csv")
    table = read_table(spark, small, "weekly_claims")
    table.drop("loaded_at").distinct().write.option("header", "true").option("nullValue", "NA").csv(path)
    back = read_csv_table(spark, path, "weekly_claims")
    series = lambda rows: sorted(_rows(headline_series(rows, DEFAULT.headline_components, DEFAULT.first_week)), key=str)
    assert back.schema == table.schema and series(back) == series(table)


def test_release_upsert_is_idempotent_and_keeps_other_keys(spark, small, tmp_path):
    out = str(tmp_path / "out")
    once = sorted(_rows(runs.release_week_upsert(spark, small, out)), key=str)
    twice = sorted(_rows(runs.release_week_upsert(spark, small, out)), key=str)
    assert once == twice
    series = _rows(queries.headline_series(spark, small))
    release_week = [r for r in once if str(r[1]) == "2020-05-23"]
    kept = [r for r in once if str(r[1]) != "2020-05-23"]
    assert sorted(kept, key=str) == sorted([r for r in series if str(r[1]) != "2020-05-23"], key=str)
    assert release_week


def test_csv_export_round_trips_awkward_fields(spark, tmp_path):
    # made-up rows with separators, quotes and missing values
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
    rows = [("plain", "1"), ("with, comma", "2"), ('with "quote"', None), ("", "4"), ("z last", "5")]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "awkward.csv")
    write_csv_file(df, path, ["name"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0])).read()
    assert '"with ""quote""",NA' in text and '"with, comma",2' in text
    back = _rows(read_csv_file(spark, path, schema))
    assert back == sorted(rows, key=lambda r: r[0])
    # a second export replaces the first
    write_csv_file(df.limit(2), path, ["name"])
    assert len(_rows(read_csv_file(spark, path, schema))) == 2


def test_report_export_reads_back_in_report_order(spark, small, tmp_path):
    back = runs.report_csv_export(spark, small, str(tmp_path / "out"))
    assert _rows(back) == _rows(queries.sector_report(spark, small))
    assert back.schema["is_total"].dataType == T.BooleanType()


def test_csv_scan_types_columns_by_name(spark, small, tmp_path):
    table = read_table(spark, small, "area_employment")
    path = str(tmp_path / "area_employment.csv")
    table.write.mode("overwrite").option("header", "true").option("nullValue", "NA").csv(path)
    back = read_csv_table(spark, path, "area_employment")
    assert back.schema == table.schema
    assert not rows_match(_rows(back), _rows(table))


def test_parquet_read_widens_types_and_reads_missing_columns_as_null(spark, small, tmp_path):
    # a delivery whose employment is stored as float and whose sector column was dropped
    raw = spark.read.parquet(os.path.join(small, "area_employment.parquet"))
    drifted = raw.select("area_fips", F.col("emp").cast("float").alias("emp"))
    drifted.write.parquet(str(tmp_path / "area_employment.parquet"))
    got = read_table(spark, str(tmp_path), "area_employment")
    assert got.schema.simpleString() == "struct<area_fips:string,industry_code:string,emp:double>"
    rows = got.collect()
    assert len(rows) == raw.count()
    assert all(r.industry_code is None for r in rows)
    assert sum(r.emp is not None for r in rows) == raw.where(F.col("emp").isNotNull()).count()
