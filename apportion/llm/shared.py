"""Helpers that several training-data operators use: text keys, stored stages, size-checked broadcasts, Python functions of texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.session import shared_folder
from apportion.sources.stores import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
#: Rows that a Python function of texts takes at a time.
SLICE_ROWS = 256
#: Setting under which Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table of the folder, with the columns that its files have."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_ascii(text: Column | str) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def text_key(text: Column) -> Column:
    """128-bit key of a text, so that work on equal texts is done once and joined back; null for null."""
    return F.when(text.isNotNull(), F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder below the cluster's shared folder, and read back.

    Later steps and retried tasks start from the stored files, so losing an
    executor never repeats the work before this point. The files stay until
    the shared folder is cleared, because lazy results may still read them.
    What was shuffled for the table is not needed once it is stored, so Spark
    removes that at the end of the write.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return stage(df, f"{shared_folder(df.sparkSession)}/stages/{name}-{uuid.uuid4().hex}")
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)


def stored_bytes(stored: DataFrame) -> int:
    """Size of a stored table as the planner knows it from the files."""
    return int(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(stored: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """A stored table, hinted for broadcast only if it has at most ``rows`` rows and ``size`` bytes.

    Beyond that the planner joins by shuffle. Counting a stored table reads
    file footers only.
    """
    return F.broadcast(stored) if stored_bytes(stored) <= size and stored.count() <= rows else stored


def in_slices(kind: T.DataType) -> Callable:
    """Decorator that makes a column function of Spark type ``kind`` from one of lists that returns an Arrow array.

    Spark sends thousands of rows to Python at once. Only a few of them are unpacked at a time, and their
    results go back before the next ones, so long texts and what is made of them never fill a worker's memory.
    """

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def sliced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for start in range(0, len(columns[0]), SLICE_ROWS):
                    yield function(*(column.slice(start, SLICE_ROWS).to_pylist() for column in columns))

        return F.arrow_udf(sliced, kind)

    return decorate
