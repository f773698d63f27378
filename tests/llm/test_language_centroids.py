"""Language identification on held-out texts and odd rows. The small texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from measure_lake.llm import language_centroids
from measure_lake.llm.samples import fold

TEXTS = [("en", "the cat and the dog went to the house with three other dogs"), ("fr", "le chat et le chien sont dans la maison avec les autres chiens"), ("ru", "кошка и собака пошли домой вместе с другими собаками")]


def learnt(spark):
    rows = [(lang, " ".join(text.split()[i % 5 :])) for lang, text in TEXTS for i in range(40)] + [(None, "no label"), ("en", None), ("en", "12 34")]
    return language_centroids.learn_languages(spark.createDataFrame(rows, "lang string, text string"))


def test_odd_texts_have_a_defined_language(spark):
    texts = [None, "", "12 ?!", "The DOG and the cat", "собака", "日本語日本語日本語", "the dog " * 40_000]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)] + [(None, "le chien", "other")] * 2, "doc_id long, text string, score string")
    found = sorted(language_centroids.identify_languages(docs, learnt(spark)).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    assert [r["nearest"] for r in found[:5]] == ["und", "und", "und", "en", "ru"]
    assert [r["nearest"] for r in found[6:]] == ["en", "fr", "fr"]
    assert found[5]["lang"] == "und" and found[5]["nearest"] != "und", "a script that no centroid knows is out of reach"
    assert all(0 <= r["score"] <= 1 for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = language_centroids.learn_languages(empty)
    assert model.nearest(["text"]) == [("und", 0.0, False)]
    assert language_centroids.identify_languages(empty, model).collect() == []


def test_clusters_part_two_kinds_of_vectors():
    x = np.zeros((60, language_centroids.BUCKETS), dtype=np.float32)
    x[:40, 0], x[40:, 1], x[:, 2] = 1, 1, 0.1
    centroids, reach = language_centroids.cluster(language_centroids.unit_rows(x), 2)
    assert len(centroids) <= 2 and (reach > 0.6).all()


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language_centroids.identify_languages(docs.where(held_out), language_centroids.learn_languages(docs.where(~held_out)))
    right = found.join(docs.where("lang is not null").select("doc_id", F.col("lang").alias("true_lang")), "doc_id").select(F.avg((F.col("nearest") == F.col("true_lang")).cast("double")))
    assert right.first()[0] > 0.97
