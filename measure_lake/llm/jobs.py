"""The corpus jobs over a folder of tables: one function (spark, tables_dir) for each."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.llm import domain_mix, embedding_duplicates, language_centroids, language_scores, line_crf, line_rules, line_spread, near_duplicates, piece_codec, ring_shards, target_resampling, word_classifier
from measure_lake.llm.samples import fold, labelled_texts

#: Domains of a labelled document: clean, toxic, and poor text.
CLEAN, TOXIC, POOR = range(3)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten sites or more share."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return line_spread.remove_boilerplate(docs).select("doc_id", "text", "n_removed_lines")


def line_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and the verdict of the quality rules for every document."""
    return line_rules.judge_documents(_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards whose row counts differ by one at most."""
    placed = ring_shards.assign_shards(spark, _table(spark, tables_dir, "documents"), n_shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every embedding belongs to."""
    return embedding_duplicates.group_near_vectors(_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _judged(docs: DataFrame, scores: DataFrame, folds: int, held: int) -> DataFrame:
    return scores.select("doc_id", (fold(F.col("doc_id"), folds) == held).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels outside one fold of five."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    field = line_crf.train(docs, labels.where(fold(F.col("doc_id"), 5) != 0), F.col("quality"))
    return _judged(docs, line_crf.score_documents(docs, field), 5, 0)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside one fold of four."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    rows = labelled_texts(docs, labels.where(fold(F.col("doc_id"), 4) != 2), F.col("toxic"), 8000).collect()
    model = word_classifier.fit_classifier([r["text"] for r in rows], np.array([r["label"] for r in rows], dtype=np.int64), 2, counterfactual=1.0)
    scores = word_classifier.score_documents(docs, model).select("doc_id", F.col("scores")[1].alias("score"))
    return _judged(docs, scores, 4, 2)


def domain_scores(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's probability of being clean, toxic or poor, learnt from labelled documents."""
    domain = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, CLEAN)
    return word_classifier.score_documents(docs, word_classifier.learn_classifier(labelled_texts(labelled, labels, domain, 8000), 3))


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates at which documents enter a mix of 90 % clean, 5 % toxic and 5 % poor text."""
    docs = _table(spark, tables_dir, "documents")
    return domain_mix.mix_domains(docs, domain_scores(docs, docs, _table(spark, tables_dir, "labels")), [0.9, 0.05, 0.05])


def piece_codec_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, checked against the other library and by decoding."""
    return piece_codec.encode_texts(_table(spark, tables_dir, "documents"), piece_model())


def attention_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, learnt from the documents outside one fold of seven."""
    found = language_scores.score_texts(_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 7) != 2, piece_model())
    return found.withColumn("held_out", fold(F.col("doc_id"), 7) == 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's nearest language, learnt from the documents outside one fold of four.

    rejected marks texts that lie far from all that the language's centroid stands for.
    """
    docs, held_out = _table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    found = language_centroids.identify_languages(docs, language_centroids.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", (F.col("lang") != F.col("nearest")).alias("rejected"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts; every document with its score."""
    return target_resampling.resample_to_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
