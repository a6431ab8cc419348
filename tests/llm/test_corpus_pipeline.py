"""The pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_only_known_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns, name
    out = corpus_pipeline.run(spark, sf001).collect()
    ids = [r.doc_id for r in out]
    assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in docs.collect()}
    assert len(ids) > docs.count() / 2 and all(r.ids or not r.decoded for r in out)
