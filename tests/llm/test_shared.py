"""Python functions of texts hold few texts at a time."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.llm import bpe
from apportion.llm.shared import SLICE_ROWS, in_slices, staged


@in_slices(T.StructType().add("rows", "integer").add("both", "string"))
def joined(ones: list, others: list) -> pa.Array:
    both = [f"{one} {other}" for one, other in zip(ones, others)]
    return pa.StructArray.from_arrays([pa.array([len(ones)] * len(ones), pa.int32()), pa.array(both)], ["rows", "both"])


def test_functions_take_few_rows_at_a_time(spark):
    docs = spark.range(0, 2 * SLICE_ROWS + 5, 1, 1).withColumn("text", F.when(F.col("id") != 3, F.concat(F.lit("t"), "id")))
    found = docs.select("id", joined("id", "text").alias("made")).select("id", "made.*").collect()
    assert [r.both for r in found] == [f"{i} {None if i == 3 else f't{i}'}" for i in range(len(found))]
    assert [r.rows for r in found] == [SLICE_ROWS] * (2 * SLICE_ROWS) + [5] * 5


def test_few_encoded_texts_are_held(spark):
    class Counting:
        """Codec whose tokens tell how many texts were encoded since the last decoding."""

        encoded = 0

        def encode(self, text: str) -> bytes:
            self.encoded += 1
            return self.encoded.to_bytes(4, "little")

        def decode(self, ids: bytes) -> bytes:
            self.encoded = 0
            return b""

    docs = spark.range(0, 3 * SLICE_ROWS, 1, 1).withColumn("text", F.lit("a"))
    rows = bpe.with_checked_tokens(docs, SimpleNamespace(value=Counting())).collect()
    assert max(int.from_bytes(r.encoded.tokens, "little") for r in rows) == SLICE_ROWS


def test_stored_tables_leave_no_shuffle_files(spark, tmp_path):
    folder = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir()))

    def files() -> set[str]:
        return {path.name for path in folder.glob("blockmgr-*/*/shuffle_*")}

    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).count()
    before = files()
    counts.write.parquet(str(tmp_path / "plain"))
    plain = files()
    assert plain - before
    stored = staged(counts, "counts")
    for _ in range(50):  # Spark removes the files in the background.
        if not files() - plain:
            break
        time.sleep(0.1)
    assert not files() - plain
    assert {tuple(r) for r in stored.collect()} == {(key, 100) for key in range(10)}
