"""The corpus pipeline from end to end on the smallest and on odd documents."""

from __future__ import annotations

import corpus_pipeline
from shared import data_dir


def test_stages_keep_columns_and_clean_documents(spark):
    source = data_dir("sf0.01")
    before = spark.read.parquet(f"{source}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{source}/labels.parquet").where("toxic = 1").collect()}
    docs, kept = before, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, source), name)
        assert docs.columns == before.columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    # Forty labelled toxic documents in four languages are few to learn from.
    assert len(toxic & kept["toxicity"]) <= 0.3 * len(toxic)
    assert kept["toxicity"] > kept["near_duplicates"] == kept["decontamination"] == kept["secrets"]
    assert len(kept["secrets"]) > 0.75 * before.count()
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0


def test_run(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert pieces.select("doc_id").distinct().count() > 100
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
