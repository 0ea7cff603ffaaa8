"""The way from documents to a training mix, over tables with odd rows and over none."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sensorflow.llm import language
from sensorflow.sources import read_table


def test_all_stages(spark, odd, scratch_dir):
    docs = read_table(spark, odd, "documents")
    mix = corpus_pipeline.run(spark, odd)
    assert mix.columns == docs.columns
    before, after = {r.doc_id for r in docs.collect()}, {r.doc_id for r in mix.collect()}
    assert after <= before and len(after) > 0.5 * len(before)

    for name in ("documents", "benchmark"):
        read_table(spark, odd, name).limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_only_text_without_a_language_is_rejected(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents").select("doc_id", "text", "lang").where(F.length("text") > 300)
    some, rng = docs.orderBy("doc_id").limit(120).collect(), np.random.default_rng(3)
    # Made up for the test: letters in random order, texts in two languages, and texts to keep or drop whatever the network says.
    noise = [(10**6 + i, language.scrambled(r.text, rng), None) for i, r in enumerate(some)]
    mixed = [(2 * 10**6 + i, f"{a.text[:900]} {b.text[:900]}", None) for i, (a, b) in enumerate(zip(some, some[1:], strict=False))]
    odd = [(-1, None, None), (-2, "", None), (-3, "12 ½ !?", None), (-4, "Yes.", None)]
    more = spark.createDataFrame(noise + mixed + odd, docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.known_languages(spark, docs.unionByName(more), "").collect()}
    assert {r.doc_id for r in docs.collect()} <= kept and {i for i, *_ in mixed} <= kept
    assert len(kept & {i for i, *_ in noise}) <= 2
    assert kept & {-1, -2, -3, -4} == {-4}

    unnamed = more.where("doc_id < 0")
    assert [r.doc_id for r in corpus_pipeline.known_languages(spark, unnamed, "").collect()] == [-4]
