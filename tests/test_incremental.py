"""Updates of stored results against full runs."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from apportion.plans import queries
from apportion.plans.incremental import CLAIMS_TABLES, PAIR, PANEL_SCHEMA, update_impact
from compare import rows_match


def _panel(spark, out):
    pairs = spark.read.parquet(f"{out}/panel_pairs").where("rows").select(*PAIR)
    stored = spark.read.schema(PANEL_SCHEMA).parquet(f"{out}/panel_by_week").join(pairs, list(PAIR), "left_semi")
    return [tuple(r) for r in stored.select(*PANEL_SCHEMA.names).collect()]


def test_update_writes_only_what_late_rows_change(spark, small, tmp_path):
    earlier, out = str(tmp_path / "earlier"), str(tmp_path / "out")
    for name in CLAIMS_TABLES:
        table = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "weekly_claims":
            table = table.where(F.col("loaded_at") < F.lit("2020-05-01").cast("timestamp_ntz"))
        table.write.parquet(f"{earlier}/{name}.parquet")
    first = update_impact(spark, earlier, out, survey_folder=small).collect()
    assert {r.action for r in first} == {"added"}
    files = set(glob.glob(f"{out}/panel_by_week/*/*/*.parquet"))
    second = update_impact(spark, small, out).collect()
    kept = {(str(r.endweek), r.stateabb) for r in second if r.action == "kept"}
    written = {tuple(part.split("=")[1] for part in path.split("/")[-3:-1]) for path in set(glob.glob(f"{out}/panel_by_week/*/*/*.parquet")) - files}
    assert kept and written and not kept & written
    assert written == {(str(r.endweek), r.stateabb) for r in second if r.action != "kept"}
    assert not rows_match(_panel(spark, out), [tuple(r) for r in queries.prediction_panel(spark, small).select(*PANEL_SCHEMA.names).collect()])
    sectors = [tuple(r) for r in spark.read.parquet(f"{out}/sector_impact").collect()]
    assert not rows_match(sectors, [tuple(r) for r in queries.sector_impact(spark, small).collect()])
    files = set(glob.glob(f"{out}/panel_by_week/*/*/*.parquet"))
    assert {r.action for r in update_impact(spark, small, out).collect()} == {"kept"}
    assert files == set(glob.glob(f"{out}/panel_by_week/*/*/*.parquet"))
    # Fewer reports than before: geography-weeks that no longer occur are left out.
    update_impact(spark, earlier, out, survey_folder=small)
    listed = spark.read.parquet(f"{out}/panel_pairs").where("rows").select(*PAIR).collect()
    assert {tuple(r) for r in listed} == {(r.stateabb, r.endweek) for r in first}
