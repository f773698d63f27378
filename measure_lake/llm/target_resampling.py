"""Drawing the documents that look most like a target collection.

Each document is weighed by how much more common its words are in the target
than in the corpus, with words counted in hash buckets; noise that depends on the
id alone turns the best scores into a weighted draw without replacement.

The draw needs the score of its last document. A quantile sketch gives a bracket
around it, and exact counts outside the bracket show whether it holds the cutoff;
if not, the bracket grows. Only the scores inside are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from measure_lake.llm.tidy import checkpointed
from measure_lake.llm.word_classifier import FOLD

BUCKETS = 10_000


def feature_buckets(text: str | None, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """The hash bucket of every run of 1 to ``longest`` words; words are lower-cased letters and digits."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()
    runs = words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(crc32, runs), dtype=np.int64, count=len(runs)) % buckets


def count_buckets(texts: DataFrame, text_col: str, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send their sums, at most one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch[0]:
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_features and weight, the mean gain of a document's features (rounded down, 0 without any)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_buckets(text.as_py(), longest, len(gains)) for text in batch["text"]]
            weights = [int(gains[b].sum()) // len(b) if len(b) else 0 for b in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(b) for b in found], pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_features long, weight long")


def cutoff_score(scores: DataFrame, n_drawn: int, accuracy: int = 1000) -> int:
    """The ``n_drawn``-th highest value of the column score.

    A sketch of the quantiles brackets the value. The counts above and inside
    the bracket are exact: while the wanted place lies outside, the bracket
    grows on that side, at last to the end of the column.
    """
    n = scores.count()
    place, slack = 1 - n_drawn / n, 2 / accuracy
    while True:
        low, high = max(0.0, place - slack), min(1.0, place + slack)
        low, high = scores.agg(F.percentile_approx("score", [low, high], accuracy)).first()[0]
        if place - slack <= 0:
            low = None
        if place + slack >= 1:
            high = None
        above = F.lit(False) if high is None else F.col("score") > high
        below = F.lit(False) if low is None else F.col("score") < low
        n_above, n_below = scores.agg(F.count_if(above), F.count_if(below)).first()
        if n_above < n_drawn <= n - n_below:
            break
        slack *= 4
    # Few distinct values stand in the bracket, however many documents share one.
    inside = scores.where(~above & ~below).groupBy("score").count()
    reached = F.sum("count").over(Window.orderBy(F.desc("score")))
    return inside.select("score", reached.alias("reached")).where(F.col("reached") >= n_drawn - n_above).agg(F.max("score")).first()[0]


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    min_features: int = 20,
    longest: int = 1,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document with its place in the draw: doc_id, n_features, weight, score, rank.

    docs: an id and a text; target: a text column of the same name. Of the
    documents with at least ``min_features`` features, the given share with the
    highest scores is drawn; rank counts them from 1, and is null for the
    others. Equal scores go by the smaller id. A null text has no features; a
    null id draws its noise from the seed alone and comes last among equals.
    Repeated rows are drawn one by one. Texts are read whole, whatever their
    length; an empty target leaves only the corpus' own counts. Other columns
    are ignored.
    """
    gains = bucket_gains(count_buckets(docs, text_col, longest), count_buckets(target, text_col, longest))
    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digest, 16, 10).cast("long") + 0.5) / 4294967296
    scored = weigh_documents(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = checkpointed(scored)
    eligible = scored.where(F.col("n_features") >= min_features)
    n_drawn = round(share * 1_000_000) * eligible.count() // 1_000_000
    if not n_drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    in_draw = (F.col("n_features") >= min_features) & (F.col("score") >= cutoff_score(eligible, n_drawn))
    # Scores are whole numbers in a narrow range: places are counted from the documents above each score.
    best = scored.where(in_draw)
    above = best.groupBy("score").agg(F.count("*").alias("n")).select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"))
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    ranked = best.withColumn("within", within).join(above, "score").withColumn("rank", (F.col("above") + F.col("within")).cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return scored.where(~in_draw).withColumn("rank", F.lit(None).cast("long")).select(columns).unionByName(ranked.select(columns))
