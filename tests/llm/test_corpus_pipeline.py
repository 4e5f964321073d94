"""The corpus pipeline on a whole small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= before
    result = corpus_pipeline.run(spark, folder)
    assert {*docs.columns} < {*result.columns}
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in kept.collect())
    assert all(r.n_tokens == len(r.token_ids) for r in rows)
