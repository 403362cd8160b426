"""The pipeline's stages on rows without or with repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string"


def prose(rng: random.Random) -> str:
    return " ".join(rng.choice(["the river", "a bridge", "old stones", "his field", "their house"]) + f" {rng.randint(0, 999)}" for _ in range(40))


def test_stages_keep_documents_whose_ids_are_null_or_repeat(spark):
    rng = random.Random(2)
    rows = [(n, prose(rng), "en", "ab"[n % 2], 1, "x") for n in range(20)]
    rows += [(None, prose(rng), None, None, None, "x"), (3, prose(rng), "en", "a", 1, "x"), (30, None, "en", "a", 0, "x"), (31, "42 !", "en", "b", 4, "x")]
    docs = spark.createDataFrame(rows + rows[:2] * 2, SCHEMA)
    texts = {r[1] for r in rows[:22]}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), ", ".join(SCHEMA.split(", ")[:5]))
        assert {r["text"] for r in docs.collect()} == texts, name
    assert docs.count() == 22
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    counts = mixed.groupBy("doc_id", "text").count().agg(F.max("count"), F.count("*")).first()
    assert counts[0] == 2 and 15 <= counts[1] <= 22
    assert corpus_pipeline.token_ids(spark, mixed, "").count() == mixed.count()


def test_stages_of_an_empty_table_are_empty(spark):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0, name
