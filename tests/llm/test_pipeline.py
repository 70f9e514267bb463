"""The corpus pipeline on the smallest data sets, and on tables without rows."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_shrink_the_corpus(spark, data_root, tmp_path, folder):
    root = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, root).write.parquet(str(tmp_path / str(k)))
        assert stage(spark, docs.limit(0), root).count() == 0
        docs = spark.read.parquet(str(tmp_path / str(k)))
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert 0.7 * before < docs.count() <= before
    assert docs.count() > 0
