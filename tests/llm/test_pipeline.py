import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_hand_documents_on(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sequences = corpus_pipeline.run(spark, folder)
    kept = docs.join(sequences.select("doc_id").distinct(), "doc_id").select("doc_id", F.lower("text").alias("text"))
    assert 0 < kept.count() < docs.count()
    assert kept.select("text").distinct().count() == kept.count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "exact duplicates", "near duplicates", "mixing", "packing"]
