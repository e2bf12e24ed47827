"""Every stage of the corpus pipeline passes on what it should, over a small table folder."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = corpus_pipeline.drop_poor_text(spark, docs, sf001).checkpoint()
    assert kept.columns == docs.columns and kept.count() < docs.count()
    assert all(labels.get(r.doc_id, 1) for r in kept.collect())
    once = corpus_pipeline.drop_near_duplicates(spark, kept, sf001).checkpoint()
    assert once.schema == kept.schema and once.select("text").distinct().count() == once.count()
    result = corpus_pipeline.run(spark, sf001)
    assert 0 < result.count() <= once.count() and result.where("not lossless").count() == 0
