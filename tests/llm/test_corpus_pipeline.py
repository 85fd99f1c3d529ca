import os

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "test")
        sizes.append(docs.count())
        assert docs.columns == columns + (["tokens"] if name == "tokenize" else []), name
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] and sizes[4] == sizes[5] > 0
    assert corpus_pipeline.run(spark, base).count() == sizes[-1]


def test_odd_documents(spark, data_root):
    base = os.path.join(data_root, "odd")
    assert corpus_pipeline.run(spark, base).count() > 0
