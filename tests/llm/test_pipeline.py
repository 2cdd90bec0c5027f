"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_or_mask(spark, sf001):
    folder = str(Path(sf001).parent / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
        ids = [r.doc_id for r in docs.collect()]
        assert len(set(ids)) == len(ids) and set(ids) <= before, name
        before = set(ids)
    encoded = corpus_pipeline.encode(spark, docs, folder).collect()
    assert {r.doc_id for r in encoded} == before and all(len(r.ids) == r.n_tokens for r in encoded)


def test_stages_on_odd_and_no_documents(spark, tmp_path):
    # Made-up rows: NULLs, blanks, repeats, one very long text and columns named like those of the operators.
    schema = "doc_id long, text string, row_key string, label string, ids string"
    rows = [(1, None, None, None, None), (2, "", "a", None, None), (2, " \n", "b", None, None), (None, "One text.", None, "x", "y"),
            (4, "Words. " * 60_000, None, None, None), (5, "A plain line of words.", None, None, None)] * 2
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    for found, least in ((rows, 3), ([], 0)):
        docs = spark.createDataFrame(found, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder).checkpoint()
            assert kept.columns == docs.columns, name
            docs = kept
        encoded = corpus_pipeline.encode(spark, docs, folder).collect()
        assert len(encoded) == docs.count() >= least
