"""A classifier over the words of a text, which can be told to treat groups of people alike.

Features are the presence of words that differ most between the classes, and
shares of kinds of characters. For counterfactual training, each labelled
sentence that names a group of people is copied with another group or a neutral
word in its place; a change of score between the two is penalised, so naming a
group neither raises nor lowers a score.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measure_lake.llm.line_crf import WIDTH, describe_line
from measure_lake.llm.tidy import checkpointed

#: Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
FOLD = bytes(ord(chr(i).lower()) if chr(i) in string.ascii_uppercase else 32 if i < 128 and not chr(i).isalnum() else i for i in range(256))

#: Words that name groups of people; in each line, one can stand for another in most sentences.
GROUPS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["black", "white", "asian", "latino", "african", "european", "mexican", "american"],
    ["immigrants", "refugees", "foreigners", "citizens", "natives"],
    ["disabled", "blind", "deaf", "old", "young"],
]
NEUTRAL = "people"


def word_set(text: str | None) -> set[bytes]:
    return set((text or "").encode("utf-8", "surrogatepass").translate(FOLD).split())


@dataclass
class WordClassifier:
    """weights: (features, classes); the features are the vocabulary's words, then the text's shape."""

    vocabulary: dict[bytes, int]
    weights: np.ndarray

    def features(self, texts: list[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.vocabulary) + WIDTH), dtype=np.float32)
        for row, text in enumerate(texts):
            x[row, [self.vocabulary[w] for w in word_set(text) & self.vocabulary.keys()]] = 1
            x[row, -WIDTH:] = describe_line((text or "").encode("utf-8", "surrogatepass"))
        return x

    def score(self, texts: list[str | None]) -> np.ndarray:
        """(texts, classes) probabilities."""
        return softmax(self.features(texts) @ self.weights)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def swapped_sentences(texts: list[str], seed: int = 7) -> list[tuple[str, str]]:
    """Each sentence that names a group of people, with the group swapped for another, and for a neutral word."""
    rng, pairs = np.random.default_rng(seed), []
    others = {w: [o for o in group if o != w] for group in GROUPS for w in group}
    named = {w.encode() for w in others}
    for text in texts:
        if named.isdisjoint(word_set(text)):
            continue
        for sentence in text.replace("\n", ". ").split(". "):
            words = sentence.encode("utf-8", "surrogatepass").translate(FOLD).decode("utf-8", "surrogatepass").split()
            if not others.keys().isdisjoint(words):
                pairs += [(" ".join(words), " ".join(pick(others[w]) if w in others else w for w in words)) for pick in (rng.choice, lambda _: NEUTRAL)]
    return pairs


def fit_classifier(texts: list[str], labels: np.ndarray, n_classes: int, n_words: int = 1000, counterfactual: float = 0.0, rounds: int = 300, decay: float = 1e-4) -> WordClassifier:
    """Multinomial logistic regression by gradient steps; counterfactual weighs the penalty on swapped sentences."""
    seen = [Counter() for _ in range(n_classes)]
    for text, label in zip(texts, labels, strict=True):
        seen[label].update(word_set(text))
    total = Counter()
    for words in seen:
        total.update(words)
    sizes = np.bincount(labels, minlength=n_classes)
    pairs = swapped_sentences(texts) if counterfactual else []
    named = {w for pair in pairs for x in pair for w in word_set(x)} & {w.encode() for group in GROUPS for w in group}
    common = [w for w, n in total.items() if n >= 3]
    counts = np.array([[words[w] for words in seen] for w in common], dtype=np.float64).reshape(-1, n_classes)
    expected = counts.sum(axis=1, keepdims=True) * sizes / max(1, len(texts))
    gain = ((counts - expected) ** 2 / np.maximum(expected, 0.5)).max(axis=1, initial=0)
    best = sorted(zip(-gain, common, strict=True))[:n_words]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys([w for _, w in best] + sorted(named)))}
    model = WordClassifier(vocabulary, np.zeros((len(vocabulary) + WIDTH, n_classes), dtype=np.float32))
    if not texts:
        return model
    change = model.features([a for a, _ in pairs]) - model.features([b for _, b in pairs]) if pairs else None
    model.weights = fit_weights(model.features(texts), labels, n_classes, change, counterfactual, rounds, decay)
    return model


def fit_weights(x: np.ndarray, labels: np.ndarray, n_classes: int, change: np.ndarray | None = None, counterfactual: float = 0.0, rounds: int = 300, decay: float = 1e-4) -> np.ndarray:
    """(features, classes) weights for the rows of x; change holds how the features of swapped sentences differ."""
    y, weights = np.eye(n_classes, dtype=np.float32)[labels], np.zeros((x.shape[1], n_classes), dtype=np.float32)
    means, squares = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        slope = x.T @ (y - softmax(x @ weights)) / len(x) - decay * weights
        if change is not None:
            slope -= counterfactual * change.T @ (change @ weights) / len(change)
        means, squares = 0.9 * means + 0.1 * slope, 0.99 * squares + 0.01 * slope**2
        weights += 0.05 * (means / (1 - 0.9**k)) / (np.sqrt(squares / (1 - 0.99**k)) + 1e-8)
    return weights


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        words = pa.array([list(word_set(t)) for t in texts], pa.list_(pa.binary()))
        shapes = pa.array([describe_line((t or "").encode("utf-8", "surrogatepass")) for t in texts], pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch["label"], words, shapes], ["label", "words", "shape"])


def learn_classifier(rows: DataFrame, n_classes: int, n_words: int = 1000) -> WordClassifier:
    """What fit_classifier learns from the texts and labels of rows, with words counted by Spark.

    The driver gets the chosen words and their places in each text, but no texts.
    """
    classes = range(n_classes)
    described = checkpointed(rows.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(_describe, "label int, words array<binary>, shape array<float>"))
    in_class = [F.count_if(F.col("label") == k).alias(f"n{k}") for k in classes]
    sizes = described.agg(*in_class).first()
    counts = described.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), *in_class).where("n >= 3")
    expected = [F.col("n") * F.lit(float(size)) / F.lit(float(max(1, sum(sizes)))) for size in sizes]
    gains = [(F.col(f"n{k}") - expected[k]) * (F.col(f"n{k}") - expected[k]) / F.greatest(expected[k], F.lit(0.5)) for k in classes]
    best = counts.select("word", F.greatest(*gains).alias("gain")).orderBy(F.desc("gain"), "word").limit(n_words).collect()
    vocabulary = {bytes(r["word"]): i for i, r in enumerate(best)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [[vocabulary[w] for w in words if w in vocabulary] for words in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(places, pa.list_(pa.int32())), batch["shape"]], ["label", "places", "shape"])

    found = described.mapInArrow(place, "label int, places array<int>, shape array<float>").toArrow()
    x = np.zeros((len(found), len(vocabulary) + WIDTH), dtype=np.float32)
    if not len(x):
        return WordClassifier(vocabulary, np.zeros((x.shape[1], n_classes), dtype=np.float32))
    x[np.repeat(np.arange(len(x)), pc.list_value_length(found["places"]).to_numpy()), pc.list_flatten(found["places"]).to_numpy()] = 1
    x[:, -WIDTH:] = pc.list_flatten(found["shape"]).to_numpy().reshape(-1, WIDTH)
    return WordClassifier(vocabulary, fit_weights(x, found["label"].to_numpy(), n_classes))


def score_documents(docs: DataFrame, model: WordClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and scores, the probability of each class, for each row; a null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                scores = model.score(part["text"].to_pylist()).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(list(scores), pa.list_(pa.float64()))], ["doc_id", "scores"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, scores array<double>")
