import corpus_pipeline


def test_stages_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, folder)
        assert after.columns == docs.columns
        assert after.count() <= left.count()
        left = after
    assert 0 < left.count() < docs.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() <= left.count()


def test_empty_corpus(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0
