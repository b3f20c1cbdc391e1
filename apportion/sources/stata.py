"""Survey microdata delivered as many (optionally zipped) Stata files, read in parallel.

Spark lists the files and loads each one's bytes with the ``binaryFile``
source, which works on any file system Spark can read. Spark's own file
splitting decides the tasks: a file is never split, a file larger than the
split size (``spark.sql.files.maxPartitionBytes``) gets a task of its own,
and small files share a task up to that size. File bytes are therefore read
once where they lie and never shuffled. On the executors
``pandas.read_stata`` decodes each file in bounded chunks, and every chunk
is cast to the declared schema before it returns to the JVM as an Arrow
batch. Stata missing values become nulls.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ZIP_MAGIC = b"PK\x03\x04"
CHUNK_ROWS = 100_000
#: Spark's setting for the number of rows, here files, that it sends to Python at once.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_NULLABLE = {
    T.IntegerType: "Int32",
    T.LongType: "Int64",
    T.ShortType: "Int16",
    T.ByteType: "Int8",
    T.DoubleType: "float64",
    T.FloatType: "float32",
    T.BooleanType: "boolean",
}


def _members(content: bytes) -> Iterator[io.BytesIO]:
    """The Stata streams inside one file: every ``.dta`` member of a zip, or the file itself."""
    if content[:4] == ZIP_MAGIC:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for name in sorted(archive.namelist()):
                if name.lower().endswith(".dta"):
                    yield io.BytesIO(archive.read(name))
    else:
        yield io.BytesIO(content)


def typed_chunk(chunk: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    """Columns of ``schema`` from a decoded chunk, cast by name; absent columns are null.

    Stata stores integers with missing values as doubles; they become
    nullable integers here, so a missing value is a null and not NaN.
    """
    out = {}
    for field in schema.fields:
        if field.name in chunk.columns:
            values = chunk[field.name]
        else:
            values = pd.Series([None] * len(chunk), index=chunk.index, dtype="object")
        dtype = _NULLABLE.get(type(field.dataType))
        if dtype is not None:
            if dtype.startswith("Int"):
                values = pd.to_numeric(values).astype(dtype)
            else:
                values = values.astype(dtype)
        else:
            values = values.astype("object").where(values.notna(), None)
        out[field.name] = values
    return pd.DataFrame(out)


def decode_files(schema: T.StructType, chunk_rows: int = CHUNK_ROWS):
    """``mapInPandas`` function turning batches of file contents into typed row chunks."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for member in _members(bytes(content)):
                    reader = pd.read_stata(member, chunksize=chunk_rows, convert_categoricals=False)
                    with reader:
                        for chunk in reader:
                            yield typed_chunk(chunk, schema)

    return decode


def read_stata_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    glob: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """One typed table from every Stata file under ``path``, decoded where the files are read.

    ``glob`` limits the files read (for example ``*.zip``).
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select("content").mapInPandas(decode_files(schema, chunk_rows), schema)


def ingest_stata_files(
    spark: SparkSession,
    path: str,
    table: str,
    schema: T.StructType,
    glob: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Read every Stata file under ``path`` and store the rows as a Parquet table at ``table``.

    The table is replaced, so a stopped ingest is simply run again. Returns
    the stored table; later jobs read it instead of decoding the files. A task
    holds one file at a time, however many it reads.
    """
    decoded = read_stata_files(spark, path, schema, glob, chunk_rows)
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "1")
    try:
        decoded.write.mode("overwrite").parquet(table)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(schema).parquet(table)
