"""All stages on the documents table: what each hands on, and what is packed at the end."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        docs = spark.createDataFrame(after.collect(), docs.schema)
        assert 0.5 * before < docs.count() <= before, name
        before = docs.count()
    assert docs.where("text like '%AKIA%'").count() == 0
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("n")).agg(F.max("n")).first()[0] <= 2048
