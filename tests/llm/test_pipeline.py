"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

import corpus_pipeline
from boxoffice.config import fresh_location
from boxoffice.llm import secrets
from boxoffice.tables import load


def test_each_stage_takes_odd_rows_and_empty_tables(spark, odd_docs, odd_labels):
    folder = fresh_location(spark, "odd_corpus")
    odd_labels.write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, odd_docs, folder)
        assert name == "packing" or out.columns == odd_docs.columns
        # none of the odd texts is good enough for the first stage
        assert (out.count() > 0) == (name != "quality rules")
        assert stage(spark, odd_docs.where("false"), folder).count() == 0


def test_stages_act_on_the_documents(spark, sf01):
    docs, counts = load(spark, sf01, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, sf01).checkpoint()
        counts.append(docs.count())
    good, single, masked, mixed = counts
    assert load(spark, sf01, "documents").count() > good > single == masked < mixed
    assert not any(secrets.find_secrets(r["text"]) for r in docs.select("text").collect())
    rows = corpus_pipeline.run(spark, sf01)
    assert rows.where("piece = 0").count() == mixed
