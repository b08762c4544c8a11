"""The stages of the corpus pipeline over the smallest tables, with planted rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, roots):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = roots["sf0.001"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").orderBy("item_id").first().text
    base = " ".join(f"word{i} of{i % 7}" for i in range(200))
    # Made up for this test: a clean text, its copy, a toxic one, one with a benchmark item, and odd rows.
    planted = [(-1, base), (-2, base), (-3, "stupid idiot moron, worthless scum " * 3), (-4, f"{base[::-1]} {item}"), (-5, None), (-6, ""), (None, "no id here")]
    docs = docs.unionByName(spark.createDataFrame(planted, "doc_id long, text string"), allowMissingColumns=True)
    # Names that the operators use themselves, and one with a dot.
    clashing = ["my.col", "n_words", "row", "text_hash", "others", "score"]
    docs = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in clashing])
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert out.count() > 0.5 * docs.select("doc_id").distinct().count()
        ids = {r.doc_id for r in out.select("doc_id").collect()}
        if name != "packing":
            assert out.columns == docs.columns
            assert out.where("doc_id is not null and (n_words <> 'n_words' || doc_id or `my.col` <> 'my.col' || doc_id or others <> 'others' || doc_id or score <> 'score' || doc_id)").count() == 0
        if name == "toxicity":
            assert -3 not in ids and {-1, -2, -4} <= ids
        if name == "near duplicates":
            assert -2 in ids and -1 not in ids
        if name == "decontamination":
            assert -4 not in ids and -2 in ids
        docs = out
    assert {"sequence_id", "offset", "length"} <= set(docs.columns)
