"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams of one to three characters, hashed to
buckets and weighed by TF-IDF, of length 1. Each language has a few centroids,
found by clustering the vectors of a sample; a text gets the language of the
centroid with the highest cosine, unless it lies further from it than nearly all
texts that the centroid stands for.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
UNKNOWN = "und"
MAX_LANGUAGES = 1000
SPACE = 32


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else SPACE for i in range(sys.maxunicode + 1)], dtype=np.uint32)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How many n-grams fall into each bucket; None for a text without letters. Other characters part words."""
    codes = letters()[np.frombuffer((" " + (text or "") + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    codes = codes[(codes != SPACE) | np.append(True, codes[:-1] != SPACE)]
    if len(codes) < 2:
        return None
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
    return np.bincount(np.concatenate([one, two, three]) >> np.uint32(19), minlength=BUCKETS)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageCentroids:
    """languages[i] is the language of centroids[i]; reach[i] is the lowest cosine that counts as near it."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def nearest(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """(language, cosine, near) of each text; language is ``und`` for a text without letters."""
        found = []
        for text in texts:
            counts = ngram_counts(text)
            if counts is None or not self.languages:
                found.append((UNKNOWN, 0.0, False))
                continue
            cosines = self.centroids @ weigh(counts, self.rarity)
            best = int(cosines.argmax())
            found.append((self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= self.reach[best])))
        return found


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts) * rarity).astype(np.float32)


def ngram_rarity(docs: DataFrame, text_col: str) -> np.ndarray:
    """log of the inverse share of all texts that hold each bucket. Tasks send their sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch[0]:
                if (counts := ngram_counts(text.as_py())) is not None:
                    held[:BUCKETS] += counts > 0
                    held[BUCKETS] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(held)], ["bucket", "n"])

    held = np.zeros(BUCKETS + 1)
    for row in docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        held[row["bucket"]] = row["n"]
    return np.log((held[BUCKETS] + 1) / (held[:BUCKETS] + 1)) + 0.01


def cluster(x: np.ndarray, n_clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and for each the cosine that 99 % of its members reach.

    The first centroids are vectors drawn at random, with a fixed seed.
    """
    centroids = x[np.random.default_rng(len(x)).choice(len(x), min(n_clusters, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(axis=1)
        centroids = np.array([unit_rows(x[nearest == k].mean(axis=0)) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
    cosines = x @ centroids.T
    nearest = cosines.argmax(axis=1)
    used = np.unique(nearest)
    return centroids[used], np.array([np.quantile(cosines[nearest == k, k], 0.01) for k in used])


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500, n_clusters: int = 3) -> LanguageCentroids:
    """Centroids learnt from labelled texts; rows with a null text or language are left out.

    N-gram rarity comes from all texts. The centroids of each language come from
    about ``per_language`` of its texts, chosen by a hash of the text, so copies
    count once; one task clusters the vectors of one language, and only
    centroids reach the driver.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna().withColumn("key", F.xxhash64("text"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts")).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: is {lang_col} a language column?")
    if not sizes:
        return LanguageCentroids(np.zeros(BUCKETS), [], np.zeros((0, BUCKETS)), np.zeros(0))
    rarity = ngram_rarity(rows, "text")
    one_in = F.create_map(*[F.lit(v) for r in sizes for v in (r["lang"], max(1, r["texts"] // per_language))])
    sample = rows.where(F.pmod("key", one_in[F.col("lang")]) == 0)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, key, weigh(counts, rarity).tobytes()) for lang, key, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True) if (counts := ngram_counts(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.int64(), pa.binary()))], ["lang", "key", "vector"])

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        found, reach = cluster(np.frombuffer(b"".join(group.sort_values("key")["vector"]), dtype=np.float32).reshape(-1, BUCKETS), n_clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in found], "reach": reach})

    sampled = sample.select("lang", "key", "text").mapInArrow(vectors, "lang string, key long, vector binary").dropDuplicates(["lang", "key"])
    learnt = sorted(sampled.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, reach double").collect())
    return LanguageCentroids(rarity, [r["lang"] for r in learnt], np.array([np.frombuffer(r["centroid"], dtype=np.float32) for r in learnt]).reshape(-1, BUCKETS), np.array([r["reach"] for r in learnt]))


def identify_languages(docs: DataFrame, model: LanguageCentroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each row: doc_id, lang, nearest, score.

    nearest is the language of the nearest centroid and score its cosine, from 0
    to 1. lang is the same, or ``und`` where the text lies out of the centroid's
    reach. Both are ``und`` with score 0 for a null text, one without letters,
    and where nothing was learnt. Texts are read whole, whatever their length;
    repeated rows and null ids stay as they are, and other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, scores, near = zip(*model.nearest(batch["text"].to_pylist()), strict=True) if len(batch) else ((), (), ())
            lang = [n if ok else UNKNOWN for n, ok in zip(nearest, near, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lang, pa.string()), pa.array(nearest, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang", "nearest", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(identify, "doc_id long, lang string, nearest string, score double")
