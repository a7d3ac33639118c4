from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import documents, odd_rows


def test_pipeline_keeps_one_of_each_and_encodes_it(spark, data_dir):
    base_dir = f"{data_dir}/sf0.001"
    rows = corpus_pipeline.run(spark, base_dir).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{base_dir}/documents.parquet").collect()}
    assert all(r.decodes_exactly and r.n_tokens == len(r.token_ids) for r in rows)
    texts = [docs[r.doc_id].text for r in rows]
    assert len(set(texts)) == len(texts) > 0.7 * len(docs)


def test_stages_keep_the_columns_on_odd_rows(spark, data_dir):
    docs = documents(spark, odd_rows(), extra=True).selectExpr("*", "if(doc_id > 3, 'en', null) as lang")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} <= {r.doc_id for r in docs.collect()}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, f"{data_dir}/sf0.001").count() == 0
