"""The corpus pipeline over a small folder."""

from __future__ import annotations

import os

import corpus_pipeline
from made_up import prose


def test_every_stage_takes_odd_rows_and_decides(spark, odd_documents, no_documents, tmp_path):
    folder = str(tmp_path)
    odd_documents.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, prose(5, 40))], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = odd_documents
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, folder)
        assert docs.columns == odd_documents.columns, name
        assert step(spark, no_documents, folder).count() == 0, name
    result = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in result} >= {0, 9} and not {1, 3, 4, 5, 6, None} & {r.doc_id for r in result}
    assert all(r.restored and r.n_tokens for r in result)
