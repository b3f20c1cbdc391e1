"""Continuously maintained headline series from arriving weekly report rows.

Report rows land as Parquet files in a folder and are read as a stream.
Reloaded reports arrive as identical rows (same load time included), so
de-duplication keyed on the whole row, with the load time as event time,
counts each row once. Weeks before the first modelled one are dropped
before any state is kept, and the watermark bounds the de-duplication state to the
rows loaded within the allowed lateness. De-duplication runs in two steps:
first within a few random groups per row, then on the row alone, so that a
row reloaded very often is spread over several tasks before its copies meet. Rows may report a week up to ten
weeks after it ended; as the result is one row per distinct report row and
not a per-week aggregate, late weeks are simply appended when they arrive.

The sink is a Parquet table written by the file sink, which together with
the checkpoint gives exactly-once output: a query stopped at any point and
started again with the same checkpoint continues where it left off without
losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apportion.config import DEFAULT, Preset
from apportion.functions.columns import date_lit, parse_mdy
from apportion.operators.series import headline_series, headline_value
from apportion.sources.tables import SCHEMAS, conform

REPORT_COLUMNS = tuple(f.name for f in SCHEMAS["weekly_claims"].fields)
COPY_GROUP_SEED = 20200314


def report_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming frame of report rows from Parquet files arriving under ``landing``.

    ``landing`` may be a folder or a glob; files are taken in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS["weekly_claims"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return conform(reader.parquet(landing), SCHEMAS["weekly_claims"])


def streaming_headlines(reports: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Headline rows from a stream of report rows, each distinct row once.

    Same result as the batch ``headline_series`` once every row has arrived.
    """
    loaded = F.col("loaded_at").cast("timestamp")
    keys = [*REPORT_COLUMNS, "_loaded"]
    # copies of one row are first de-duplicated within a few random groups,
    # so a row reloaded very often does not send all its copies to one task;
    # the second step then sees at most that many copies of each row. The
    # generator is seeded per partition, so a task run again over the same
    # file split draws the same groups and a retried shuffle loses no row.
    spread = (F.rand(seed=COPY_GROUP_SEED) * preset.stream_copy_groups).cast("int")
    return (
        reports.withColumn("_loaded", loaded)
        .withColumn("endweek", parse_mdy("rptdate"))
        .where(F.col("endweek") >= date_lit(preset.first_week))
        .withWatermark("_loaded", preset.stream_lateness)
        .withColumn("_group", spread)
        .dropDuplicates([*keys, "_group"])
        .dropDuplicates(keys)
        .select(
            F.col("st").alias("stateabb"),
            "endweek",
            headline_value(preset.headline_components).alias("ic_headline"),
        )
    )


def rows_dropped_late(query: StreamingQuery) -> int:
    """Report rows that came too late for the stream, over the query's recent batches.

    If there are any, ``missing_headlines`` finds their headlines.
    """
    return sum(o["numRowsDroppedByWatermark"] for p in query.recentProgress for o in p["stateOperators"])


def missing_headlines(spark: SparkSession, landing: str, table: str, preset: Preset = DEFAULT) -> DataFrame:
    """Headline rows of the landed reports that the streamed table lacks, to be stored beside it."""
    reports = conform(spark.read.schema(SCHEMAS["weekly_claims"]).parquet(landing), SCHEMAS["weekly_claims"])
    landed = headline_series(reports, preset.headline_components, preset.first_week)
    return landed.exceptAll(spark.read.parquet(table).select(landed.columns))


def start_headline_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    preset: Preset = DEFAULT,
    available_now: bool = True,
    files_per_batch: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream from ``landing`` into the Parquet table at ``table``.

    With ``available_now`` the query processes every file present and
    stops (a scheduled catch-up run); otherwise it keeps running with the
    given trigger interval. Restarting with the same ``checkpoint`` resumes
    from the saved progress.
    """
    writer = (
        streaming_headlines(report_stream(spark, landing, files_per_batch), preset)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
