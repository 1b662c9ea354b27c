"""Stages of the training corpus on small rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_of_unknown_language(spark):
    texts = [("the cat and the dog", "en"), ("der hund und die katze", "de"),
             ("кошка", None), ("12 + 3", None), (None, None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)],
                                 "doc_id long, text string, lang string")

    def kept(rows):
        return {r["doc_id"] for r in corpus_pipeline.drop_unknown_languages(spark, rows, "").collect()}

    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {0, 1, 2}
    assert kept(docs) == {0, 1}
