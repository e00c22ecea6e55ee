"""The pipeline keeps clean documents and passes their columns on."""

import corpus_pipeline


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
        assert 0.5 * before < docs.count() <= before, name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert encoded.where("n_tokens > 0").count() == docs.count()


def test_documents_stay_when_all_their_lines_are_shared(spark, odd):
    docs = spark.range(12).selectExpr("id as doc_id", "'one line' as text", "8L as n_chars")
    assert {tuple(r) for r in corpus_pipeline.lines(spark, docs, odd).collect()} == {(i, "", 0) for i in range(12)}


def test_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
