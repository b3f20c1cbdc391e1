"""Reading many zipped and plain Stata files into one typed table."""

from __future__ import annotations

import io
import zipfile

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from apportion.sources import stata
from apportion.sources.stata import read_stata_files

SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("hi", T.IntegerType()),
        T.StructField("marsupwt", T.DoubleType()),
        T.StructField("absent", T.IntegerType()),
    ]
)


def _frame(start, n):
    ids = np.arange(start, start + n)
    hi = np.where(ids % 3 == 0, np.nan, ids % 2 + 1)
    weight = np.where(ids % 5 == 0, np.nan, ids * 1.5)
    return pd.DataFrame({"person_id": ids, "hi": hi, "marsupwt": weight})


def _zip(frame, path, member):
    buffer = io.BytesIO()
    frame.to_stata(buffer, write_index=False)
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(member, buffer.getvalue())


def test_reads_every_file_with_nulls_and_declared_types(spark, tmp_path):
    frames = [_frame(1 + 1000 * i, 250 + i) for i in range(4)]
    for i, frame in enumerate(frames[:3]):
        _zip(frame, tmp_path / f"part-{i}.zip", f"part-{i}.dta")
    frames[3].to_stata(tmp_path / "part-3.dta", write_index=False)
    df = read_stata_files(spark, str(tmp_path), SCHEMA, chunk_rows=100)
    assert df.schema == SCHEMA
    got = sorted(tuple(r) for r in df.collect())
    expected = []
    for frame in frames:
        for r in frame.itertuples(index=False):
            hi = None if np.isnan(r.hi) else int(r.hi)
            weight = None if np.isnan(r.marsupwt) else float(r.marsupwt)
            expected.append((int(r.person_id), hi, weight, None))
    assert got == sorted(expected)
    # files are decoded in the tasks that read them: no shuffle of file bytes,
    # and the files are still spread over more than one task
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert df.rdd.getNumPartitions() > 1


def test_glob_limits_files(spark, tmp_path):
    _zip(_frame(1, 10), tmp_path / "a.zip", "a.dta")
    _frame(100, 10).to_stata(tmp_path / "b.dta", write_index=False)
    assert read_stata_files(spark, str(tmp_path), SCHEMA, glob="*.zip").count() == 10


def test_ingest_holds_one_file_at_a_time(spark, tmp_path, monkeypatch):
    def held(schema, chunk_rows):
        return lambda batches: (pd.DataFrame({"files": [len(batch)]}) for batch in batches)

    for i in range(24):
        _frame(1 + 10 * i, 10).to_stata(tmp_path / f"{i}.dta", write_index=False)
    monkeypatch.setattr(stata, "decode_files", held)
    before = spark.conf.get(stata.BATCH_ROWS)
    table = stata.ingest_stata_files(spark, str(tmp_path), str(tmp_path / "table"), T.StructType().add("files", "long"), glob="*.dta")
    assert [r.files for r in table.collect()] == [1] * 24
    assert spark.conf.get(stata.BATCH_ROWS) == before
