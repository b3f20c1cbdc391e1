"""Streaming headlines: arrival in batches, restarts and reloaded rows."""

from __future__ import annotations

from datetime import date, datetime

from apportion.config import DEFAULT
from apportion.operators.series import headline_series
from apportion.sources.tables import SCHEMAS
from apportion.streaming.headlines import start_headline_stream


def _report(st, rptdate, c3, c7, loaded):
    return (st, rptdate, 12, c3, 0, 0, c7, 0, 1000, loaded)


# made-up report rows: one reloaded copy, a late week, a week before the
# series starts, an unparseable date and a null work-sharing count
EARLY = [
    _report("AA", "3/14/2020", 10, 1, datetime(2020, 3, 19, 8)),
    _report("AA", "3/7/2020", 9, 0, datetime(2020, 3, 12, 8)),
    _report("BB", "03/14/20", 20, None, datetime(2020, 3, 20, 9)),
]
LATE = [
    _report("AA", "3/21/2020", 30, 2, datetime(2020, 3, 26, 8)),
    _report("BB", "3/14/2020", 25, 0, datetime(2020, 5, 20, 9)),
    _report("CC", "bad date", 5, 0, datetime(2020, 3, 27, 9)),
]


def _land(spark, rows, path):
    spark.createDataFrame(rows, SCHEMAS["weekly_claims"]).coalesce(1).write.mode("overwrite").parquet(path)


def test_stream_equals_batch_after_restart_and_reload(spark, tmp_path):
    landing, table, checkpoint = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    _land(spark, EARLY, str(landing / "b0"))
    start_headline_stream(spark, f"{landing}/*/*.parquet", table, checkpoint).awaitTermination()
    first = spark.read.parquet(table).count()
    # stop, then more rows and a reload of the first batch arrive
    _land(spark, LATE, str(landing / "b1"))
    _land(spark, EARLY, str(landing / "b0_reload"))
    start_headline_stream(spark, f"{landing}/*/*.parquet", table, checkpoint, files_per_batch=1).awaitTermination()
    # a restart with nothing new changes nothing
    start_headline_stream(spark, f"{landing}/*/*.parquet", table, checkpoint).awaitTermination()
    streamed = sorted(
        (tuple(r) for r in spark.read.parquet(table).select("stateabb", "endweek", "ic_headline").collect()), key=str
    )
    batch_input = spark.createDataFrame(EARLY + LATE + EARLY, SCHEMAS["weekly_claims"])
    batch = headline_series(batch_input, DEFAULT.headline_components, DEFAULT.first_week)
    assert streamed == sorted((tuple(r) for r in batch.collect()), key=str)
    assert first == 2
    assert ("BB", date(2020, 3, 14), None) in streamed and ("BB", date(2020, 3, 14), 25) in streamed


def test_hot_reloaded_row_counts_once_within_and_across_batches(spark, tmp_path):
    landing, table, checkpoint = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    hot = _report("AA", "3/14/2020", 10, 1, datetime(2020, 3, 19, 8))
    others = [_report("BB", "3/14/2020", 20, 0, datetime(2020, 3, 19, 9)), LATE[0]]
    _land(spark, [hot] * 300 + others, str(landing / "b0"))
    _land(spark, [hot] * 50, str(landing / "b1"))
    start_headline_stream(spark, f"{landing}/*/*.parquet", table, checkpoint, files_per_batch=1).awaitTermination()
    streamed = sorted(
        (tuple(r) for r in spark.read.parquet(table).select("stateabb", "endweek", "ic_headline").collect()), key=str
    )
    assert streamed == sorted(
        [("AA", date(2020, 3, 14), 11), ("BB", date(2020, 3, 14), 20), ("AA", date(2020, 3, 21), 32)], key=str
    )
