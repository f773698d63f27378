"""Mixing documents so that domains get given shares of the tokens, though no document has a sure domain.

A classifier trained on labelled documents gives each document a probability for
each domain. Projected-gradient least squares then finds a rate of 0 or more for
each document such that the expected tokens of every domain meet their target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measure_lake.llm.text import words
from measure_lake.llm.tidy import checkpointed


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-3, max_rounds: int = 100) -> Callable[[Column], Column]:
    """The rate as a function of a document's domain probabilities.

    members: tokens and scores (a probability for each domain). Each round sums
    the expected tokens of each domain over all documents, and moves every
    document's rate against the misses of its domains; rates below 0 become 0.
    Rounds end when the misses no longer change: at 0, or where the targets
    can't be met, at the least squares; an error is raised if they still do after
    max_rounds. All documents start at 1, so the misses so far give a document's rate, and
    nothing but one number for each domain and round passes through the driver.
    """
    domains = range(len(targets))
    misses: list[list[float]] = []

    def rate(scores: Column) -> Column:
        if not misses:
            return F.lit(1.0)
        moved = lambda value, miss: F.greatest(F.lit(0.0), value - sum(scores[k] * miss[k] for k in domains))
        return F.aggregate(F.array(*[F.array(*map(F.lit, miss)) for miss in misses]), F.lit(1.0), moved)

    start, last = None, [float("inf")] * len(targets)
    for _ in range(max_rounds):
        rated = members.select("scores", (F.col("tokens") * rate(F.col("scores"))).alias("taken"))
        sums = rated.agg(*[F.coalesce(F.sum(F.col("taken") * F.col("scores")[k]), F.lit(0.0)) for k in domains]).first()
        start = start or [float(x) for x in sums]
        miss = [(float(x) - t) / s if s else 0.0 for x, t, s in zip(sums, targets, start, strict=True)]
        if max(abs(a - b) for a, b in zip(miss, last, strict=True)) <= tolerance:
            break
        misses.append(miss)
        last = miss
    else:
        raise RuntimeError(f"the rates haven't settled after {max_rounds} rounds: {last}")
    return rate


def mix_domains(
    docs: DataFrame,
    scores: DataFrame,
    shares: list[float],
    room: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """doc_id, tokens, scores and rate for each row of docs.

    scores: doc_id and its probability for each domain. shares: each domain's
    share of the tokens in the mix. The size of the mix is such that the first
    domain keeps its tokens, times room. Null and empty texts have no tokens
    and take the rate of their scores; rows that share an id share a rate.
    """
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.size(words(F.coalesce(F.col(text_col), F.lit("")))).cast("long").alias("tokens"))
    joined = sizes.join(scores.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", "tokens", "scores")
    members = checkpointed(joined)
    first = members.agg(F.coalesce(F.sum(F.col("tokens") * F.col("scores")[0]), F.lit(0.0))).first()[0]
    rate = fit_rates(members, [room * first * s / shares[0] for s in shares])
    return members.withColumn("rate", rate(F.col("scores")))


def draw_documents(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, each as often as its rate says; columns as in docs.

    A document comes once for each whole number in its rate, and once more with
    the probability of the rest, by a hash of its id.
    """
    spot = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    times = (F.floor("rate") + (spot < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    drawn = rates.select(F.col("doc_id").alias("_drawn_id"), times.alias("_times")).where("_times > 0").dropDuplicates(["_drawn_id"])
    joined = docs.join(drawn, docs[id_col].eqNullSafe(drawn["_drawn_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns])
