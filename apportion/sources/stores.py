"""Stored tables and exports: Parquet stages, single-file CSV exports, in-place replacement.

Every writer replaces what was at its path, so a job that is stopped and
started again rewrites its outputs instead of adding to them. A Parquet
stage counts as saved only once Spark has committed it (the ``_SUCCESS``
marker of the output committer), so a half-written stage is never reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of the exports: header row, fields quoted only when needed,
# inner quotes doubled, missing values written as NA, blanks around values kept
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# metadata key of a staged table's first column
MADE_FROM = "made_from"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_saved(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    marker, fs = _hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier table there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_saved(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path`` and return the stored table.

    Reading the stored table back ends the lineage there: later steps and
    retried tasks start from the saved files instead of recomputing the
    plan that produced them. The table is read with the schema it was
    written with, so no job is spent inferring it again.
    """
    write_table(df, path)
    return read_saved(df.sparkSession, path, df.schema)


def files_state(spark: SparkSession, path: str) -> str:
    """Text that changes when a file below ``path`` is added, removed, resized or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return f"{state[0]} files, {state[1]}"


def stage_made_from(df: DataFrame, path: str, inputs: str) -> DataFrame:
    """Stage ``df`` together with a text that describes what it was made from.

    The text is metadata of the first column, so it is stored with the rows
    in one step and can never describe other rows.
    """
    first = df.columns[0]
    return stage(df.withColumn(first, F.col(first).alias(first, metadata={MADE_FROM: inputs})), path)


def reuse_or_stage(spark: SparkSession, path: str, inputs: str, build) -> DataFrame:
    """The table saved at ``path`` if it was made from the same ``inputs``, else ``build()`` staged there."""
    if is_saved(spark, path):
        saved = spark.read.parquet(path)
        if saved.schema[0].metadata.get(MADE_FROM) == inputs:
            return saved
    return stage_made_from(build(), path, inputs)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only those partitions of the table at ``path`` that ``df`` has rows for.

    ``df`` may read that table: it is first checkpointed to the session's
    checkpoint folder. Spark moves the new files into place when all are
    written, so a job stopped before that leaves the table as it was.
    """
    writer = df.checkpoint(eager=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def write_csv_file(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a small display table as one CSV file (in folder ``path``) in ``order``.

    Display tables have one row per sector or geography, so a single
    writer task is bounded; the rows are sorted inside that task. Columns of ``order`` that start with an
    underscore are not written.
    """
    rows = df.coalesce(1).sortWithinPartitions(*order).drop(*(c for c in order if c.startswith("_")))
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with the given schema, in file order."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
