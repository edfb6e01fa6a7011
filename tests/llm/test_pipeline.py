"""The corpus pipeline from documents to packed sequences."""

import os

import corpus_pipeline


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).toPandas().sort_values(["sequence_id", "offset"])
    ids = {r["doc_id"] for r in documents.select("doc_id").collect()}
    assert 0.5 * len(ids) < pieces["doc_id"].nunique() < len(ids) and set(pieces["doc_id"]) <= ids
    before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    assert (before == pieces["offset"]).all() and (pieces["ids"].str.len() == 4 * pieces["length"]).all()
