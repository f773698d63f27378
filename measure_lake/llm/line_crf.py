"""Document quality from lines that a linear-chain conditional random field labels good or bad.

Each line is described by shares of kinds of characters and by its words, and by
the same figures of the lines before and after it. The field's forward-backward
pass gives the probability that each line is good; their mean, weighted by line
length, is the document's quality.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measure_lake.llm.samples import labelled_texts

KINDS = [string.ascii_uppercase.encode(), string.ascii_lowercase.encode(), string.digits.encode(), b"#*$%&|<>@^~_=+\\{}[]", b".,;:!?'\"()-", b" \t"]
WIDTH = len(KINDS) + 5


def describe_line(line: bytes) -> list[float]:
    """Shares of kinds of characters, share of distinct words, word and line lengths."""
    size, words = max(1, len(line)), line.split()
    shares = [1 - len(line.translate(None, kind)) / size for kind in KINDS]
    return [*shares, len(set(words)) / max(1, len(words)), min(2.0, size / max(1, len(words)) / 10), min(1.0, len(words) / 50), float(len(words) < 4), 1.0]


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines that aren't blank, their lengths, and the number of such lines in each text."""
    lines = [[x for x in (t or "").encode("utf-8", "surrogatepass").split(b"\n") if x.strip()] for t in texts]
    counts = np.array([len(x) for x in lines], dtype=np.int64)
    own = np.array([describe_line(x) for doc in lines for x in doc], dtype=np.float64).reshape(-1, WIDTH)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(counts)[counts > 0]
    before[(ends - counts[counts > 0])], after[ends - 1] = 0, 0
    return np.hstack([own, before, after]), np.array([len(x) for doc in lines for x in doc], dtype=np.float64), counts


@dataclass
class LineField:
    """weights: of the features, for good; steps: (2, 2) weights of a line's label after the one before it."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line, and the expected number of each step between labels.

        All chains advance together, one line at a time, the longest first.
        """
        score = np.clip(features @ self.weights, -30, 30)
        fit = np.stack([np.ones_like(score), np.exp(score)], axis=1)
        step = np.exp(self.steps)
        order = np.argsort(-counts, kind="stable")
        first = (np.cumsum(counts) - counts)[order]
        live = [int(np.searchsorted(-counts[order], -t)) for t in range(int(counts.max(initial=0)))]
        ahead, back = np.ones_like(fit), np.ones_like(fit)
        for t, n in enumerate(live):
            at = first[:n] + t
            now = fit[at] * (ahead[at - 1] @ step if t else 1)
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(live) - 1, 0, -1):
            at = first[: live[t]] + t
            now = (fit[at] * back[at]) @ step.T
            back[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = ahead * back
        later = np.ones(len(fit), dtype=bool)
        later[first[counts[order] > 0]] = False
        at = np.flatnonzero(later)
        pairs = ahead[at - 1][:, :, None] * step * (fit[at] * back[at])[:, None, :]
        return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def share_good(self, features: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Mean P(good) of each text's lines, weighted by length; 0 for a text without lines."""
        good, _ = self.marginals(features, counts)
        doc = np.repeat(np.arange(len(counts)), counts)
        return np.bincount(doc, good * lengths, len(counts)) / np.maximum(1, np.bincount(doc, lengths, len(counts)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.share_good(*line_features(texts)) + self.offset, -30, 30)))


def fit_field(features: np.ndarray, lengths: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 150, decay: float = 1e-3) -> LineField:
    """Maximum likelihood by gradient steps; each line starts with its document's label.

    A last logistic step turns the share of good lines into the probability of a good document.
    """
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    lines, line_labels = max(1, len(features)), np.repeat(labels, counts)
    kept = np.zeros((2, 2))
    kept[0, 0], kept[1, 1] = (np.maximum(counts - 1, 0)[labels == k].sum() for k in (0, 1))
    means, squares = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for k in range(1, rounds + 1):
        good, steps = field.marginals(features, counts)
        slope = np.concatenate([features.T @ (line_labels - good), (kept - steps).ravel()]) / lines - decay * np.concatenate([field.weights, field.steps.ravel()])
        means, squares = 0.9 * means + 0.1 * slope, 0.99 * squares + 0.01 * slope**2
        move = 0.1 * (means / (1 - 0.9**k)) / (np.sqrt(squares / (1 - 0.99**k)) + 1e-8)
        field.weights, field.steps = field.weights + move[:-4], field.steps + move[-4:].reshape(2, 2)
    share = np.stack([field.share_good(features, lengths, counts), np.ones(len(counts))], axis=1)
    line = np.zeros(2)
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(share @ line, -30, 30)))
        line += np.linalg.solve((share * (p * (1 - p))[:, None]).T @ share + 0.1 * np.eye(2), share.T @ (labels - p) - 0.1 * line)
    field.slope, field.offset = line.tolist()
    return field


def train(docs: DataFrame, labels: DataFrame, label: Column, size: int = 4000) -> LineField:
    """A field fitted on at most size labelled documents. Without any, all texts score 0.5."""
    rows = labelled_texts(docs, labels, label, size).collect()
    features, lengths, counts = line_features([r["text"] for r in rows])
    return fit_field(features, lengths, counts, np.array([r["label"] for r in rows], dtype=np.int64))


def score_documents(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each row; null and empty texts score as texts without good lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(field.score(part["text"].to_pylist()))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
