"""The corpus pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import common, packing, queries


def test_stages_pass_on_document_columns(spark, odd_dir):
    docs = queries.documents(spark, odd_dir)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test-stage")
        assert after.columns == columns
        assert 0 < after.count() <= docs.count()
        docs = after
    name, stage = corpus_pipeline.STAGES[-1]
    packed = stage(spark, docs, odd_dir)
    assert packed.where("piece = 0").count() == docs.count()
    assert packed.where("length(tokens) = 4 * length").count() == packed.count()


def test_sequences_keep_the_training_order(spark, monkeypatch):
    # Made-up sources whose shares move over training: the first falls, the third rises.
    monkeypatch.setattr(packing, "GROUP_TOKENS", 20_000)
    rows = [(i, "word " * (20 + i % 30), "abc"[i % 3], "en") for i in range(6000)]
    docs = common.stored(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), "test-docs")
    mixed = common.stored(corpus_pipeline.mix_sources(spark, docs, ""), "test-mix")
    packed = common.stored(corpus_pipeline.pack_sequences(spark, mixed, ""), "test-packed")
    assert packed.count() == mixed.count()
    numbered = packed.join(docs.select("doc_id", "source"), "doc_id").select("source", F.percent_rank().over(Window.orderBy("sequence_id")).alias("when"))
    mean = {r.source: r["avg(when)"] for r in numbered.groupBy("source").avg("when").collect()}
    assert mean["a"] < mean["b"] - 0.05 < mean["c"] - 0.1
    tokens = packed.agg(F.sum("length")).first()[0]
    assert packed.select("sequence_id").distinct().count() <= 1.02 * tokens / 2048 + tokens / 20_000 + 1
