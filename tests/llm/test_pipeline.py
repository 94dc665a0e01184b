"""The corpus pipeline on the smallest tables: each stage's decisions take effect."""

import os

import corpus_pipeline


def test_stages_pass_on_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
    assert 0 < docs.count() < n
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0 and packed.selectExpr("max(size(ids))").first()[0] <= 2048
