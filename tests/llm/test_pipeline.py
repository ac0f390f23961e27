import os

import corpus_pipeline


def test_stages_keep_columns_and_only_remove(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0.3 * before < docs.count() <= before
        before = docs.count()


def test_run_on_an_empty_table(spark, data_root, scratch):
    for table in ("documents", "labels", "benchmark"):
        source = os.path.join(data_root, "sf0.001", f"{table}.parquet")
        spark.read.parquet(source).limit(0 if table == "documents" else 50).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
