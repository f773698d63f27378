"""Drawing documents by their likeness to a target, against a plain-Python version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from measure_lake.llm import target_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_draw(docs: list[tuple], target: list[str | None], share: float, least: int) -> dict:
    """id -> (n_features, weight, score, rank)"""
    features = lambda text: [zlib.crc32(w.encode()) % 10_000 for w in WORD.findall((text or "").translate(LOWER))]
    corpus, wanted = (Counter(b for t in texts for b in features(t)) for texts in ([t for _, t in docs], target))
    size, wanted_size = (sum(c.values()) + 10_000 for c in (corpus, wanted))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * wanted_size)))
    found = {}
    for i, text in docs:
        buckets = features(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-found[i][2], i))
    ranks = {i: k for k, i in enumerate(able[: math.floor(len(able) * share + 1e-9)], 1)}
    return {i: (*f, ranks.get(i)) for i, f in found.items()}


def test_draw_matches_plain_python(spark):
    words = "river stone Cloud tax law court été 日本 x9 form".split()
    docs = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, 2 + i % 40))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "law court " * 20_000)]
    target = ["Law, court; law-court", None, "tax"]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("other"))
    for share in (0.1, 0.9, 1.0, 0.0):
        rows = target_resampling.resample_to_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), share).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in rows} == plain_draw(docs, target, share, 20)


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(5, "law " * 30)] * 50 + [(None, "law " * 30)] * 50, "doc_id long, text string")
    drawn = target_resampling.resample_to_target(docs, docs.limit(0)).where("rank is not null")
    assert sorted(r["rank"] for r in drawn.collect()) == list(range(1, 11))
    assert target_resampling.resample_to_target(docs.limit(0), docs).collect() == []


def test_cutoff_is_exact_for_ties_and_any_place(spark):
    values = sorted([k * k % 97 for k in range(3000)] + [50] * 2000, reverse=True)
    scores = spark.createDataFrame([(v,) for v in values], "score long").repartition(7)
    assert [target_resampling.cutoff_score(scores, n, accuracy=20) for n in (1, 700, 2500, 4999, 5000)] == [values[n - 1] for n in (1, 700, 2500, 4999, 5000)]
