"""A small causal self-attention model over the subwords that start words, in numpy.

One attention layer reads the window before a word and mixes a few learned
distributions over first subwords. The subwords inside a word follow from the
subword before them, by smoothed counts, so their part of a word's probability
depends on the word alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

WINDOW, STRIDE = 32, 16
BEGIN, END, OTHER = 0, 1, 2
#: A model is fitted in so many steps on so many windows each.
STEPS, BATCH = 400, 192
#: Size of the steps that go over every window once.
PASS_RATE = 0.002
#: Weight of a subword's own count against the equal share.
SMOOTH = 1e-4
MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)


def reuse_memory() -> None:
    """Lets this process keep the memory of freed arrays for the next ones.

    By default, C's allocator gives memory back as soon as the arrays of a step are freed, and
    fetching it anew takes as long as the sums themselves. It keeps more once a large array was freed.
    """
    np.empty(24 << 20, dtype=np.uint8)


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays with size 1; much faster than numpy's own for short rows."""
    return _times(x, np.ones((x.shape[-1], 1), dtype=x.dtype))


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """x @ w as one product of two matrices, however many axes x has."""
    return (x.reshape(-1, x.shape[-1]) @ w).reshape(*x.shape[:-1], w.shape[-1])


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= _sums(x)
    return x


def _neighbours(words: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' sizes, all their subwords, and 1 + the subword after each (0 where the word ends)."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    a = np.fromiter(chain.from_iterable(words), dtype=np.int64, count=sizes.sum())
    b = np.append(a[1:], 0)[: len(a)] + 1
    b[np.cumsum(sizes) - 1] = 0
    return sizes, a, b


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, with the sums of their counts."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


def count_pairs(words: list[list[int]], counts: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the subword pairs in words that occur so many times.

    A pair (a, b) has the key a * (vocabulary + 1) + b + 1; b is -1 where the word
    ends, and a is vocabulary where it begins.
    """
    sizes, a, b = _neighbours(words)
    first = vocabulary * (vocabulary + 1) + a[np.cumsum(sizes) - sizes] + 1
    return add_up(np.concatenate([a * (vocabulary + 1) + b, first]), np.concatenate([np.repeat(counts, sizes), counts]))


def text_windows(firsts: list[int], steps: Iterable[int]) -> list[list[int]]:
    """The windows of a text, given by its words' first subwords, at these steps, each with the place after it.

    -1 stands for the text's begin and for places after its end, -2 for its end.
    """
    text = [-1, *firsts, -2]
    cut = [text[STRIDE * k : STRIDE * k + WINDOW + 1] for k in steps if k == 0 or STRIDE * (k - 1) + WINDOW < len(text) - 1]
    return [x + [-1] * (WINDOW + 1 - len(x)) for x in cut]


def side_by_side(texts: list[np.ndarray]) -> np.ndarray:
    """Windows of texts, given by their classes with the end, in which each place is predicted once."""
    found = [np.empty((0, WINDOW + 1), dtype=np.int64)]
    for text in texts:
        places = np.full(-(-len(text) // WINDOW) * WINDOW + 1, BEGIN)
        places[1 : len(text) + 1] = text
        found.append(np.column_stack([places[:-1].reshape(-1, WINDOW), places[WINDOW::WINDOW]]))
    return np.concatenate(found)


@dataclass
class WordEnds:
    """Probabilities of the subwords after a word's first one, by smoothed counts of a subword after another."""

    keys: np.ndarray  # sorted
    counts: np.ndarray
    before: np.ndarray  # by a: how often it comes, plus the weight of the smoothing
    usual: np.ndarray  # by b + 1: its smoothed share

    @classmethod
    def of_pairs(cls, keys: np.ndarray, counts: np.ndarray, vocabulary: int) -> WordEnds:
        """From what count_pairs returns."""
        inside = keys < vocabulary * (vocabulary + 1)
        keys, n = keys[inside], counts[inside]
        a, b = np.divmod(keys, vocabulary + 1)
        usual = np.bincount(b, n, vocabulary + 1) * SMOOTH + 1 / (vocabulary + 1)
        return cls(keys, n, np.bincount(a, n, vocabulary) + 0.5 * (n.sum() * SMOOTH + 1), 0.5 * usual)

    @classmethod
    def count(cls, words: list[list[int]], vocabulary: int) -> WordEnds:
        return cls.of_pairs(*count_pairs(words, np.ones(len(words), dtype=np.int64), vocabulary), vocabulary)

    def log_probabilities(self, words: list[list[int]]) -> np.ndarray:
        """Natural log of the probability of all subwords of each word but its first."""
        sizes, a, b = _neighbours(words)
        keys = a * len(self.usual) + b
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        counts = np.where(self.keys[at] == keys, self.counts[at], 0) if len(self.keys) else 0
        return np.add.reduceat(np.log((counts + self.usual[b]) / self.before[a]), np.cumsum(sizes) - sizes)


@dataclass
class AttentionModel:
    """starts: class of each subword as a word's first; weights by name; ends: the other subwords of words."""

    starts: np.ndarray
    weights: dict[str, np.ndarray]
    ends: WordEnds | None
    usual: np.ndarray | None  # natural log of each class's share of the training words

    def read_words(self, words: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the class of its first subword and the natural log of the probability of the rest."""
        kinds = self.starts[np.fromiter((w[0] for w in words), dtype=np.int64, count=len(words))]
        return kinds, self.ends.log_probabilities(words) - np.where(kinds == OTHER, math.log(len(self.starts)), 0.0)

    def forward(self, inputs: np.ndarray, since: int = 0) -> dict[str, np.ndarray]:
        """Batched masked attention over (windows, WINDOW) classes, for the places from since on."""
        w = self.weights
        x = w["embed"][inputs] + w["place"]
        late = x[:, since:]
        q, k, v = _times(late, w["query"]), _times(x, w["key"]), _times(x, w["value"])
        a = _softmax(q @ k.transpose(0, 2, 1) + MASK[since:])
        c = a @ v
        h = late + _times(c, w["out"])
        return {"x": x, "q": q, "k": k, "v": v, "a": a, "c": c, "h": h, "mix": _softmax(_times(h, w["topic"]))}

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log of the probability of each class of each text, one after another.

        Windows overlap: the first scores all its places, each later one only
        those that the window before it has not reached, so each is scored once.
        """
        sizes = np.array([len(t) for t in texts])
        flat = np.concatenate([*[np.concatenate([[BEGIN], t]) for t in texts], np.zeros(WINDOW + 1, dtype=np.int64)]).astype(np.int64)
        first = np.cumsum(sizes + 1) - sizes - 1
        n = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
        text = np.repeat(np.arange(len(texts)), n)
        step = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        begin, left = first[text] + STRIDE * step, sizes[text] - STRIDE * step
        out = np.empty(int(sizes.sum()), dtype=np.float32)
        target = np.cumsum(sizes)[text] - sizes[text] + STRIDE * step
        share = np.ascontiguousarray(_softmax(self.weights["words"].copy()).T)  # (classes, topics)
        for since, windows in ((0, np.flatnonzero(step == 0)), (WINDOW - STRIDE, np.flatnonzero(step))):
            for at in range(0, len(windows), 512):
                part = windows[at : at + 512, None]
                spots = np.minimum(begin[part] + np.arange(WINDOW), len(flat) - 2)
                new = np.arange(since, WINDOW) < left[part]
                mix = self.forward(flat[spots], since)["mix"][new]
                chance = np.einsum("ij,ij->i", mix, share[flat[spots[:, since:] + 1][new]])
                out[(target[part] + np.arange(since, WINDOW))[new]] = np.log(chance + 1e-30)
        return out


def train_model(words: list[list[list[int]]], vocabulary: int, **options) -> AttentionModel:
    """Fits a model on all windows of texts given as words of subword ids."""
    every = list(chain.from_iterable(words))
    windows = [x for t in words for x in text_windows([w[0] for w in t], range(len(t) // STRIDE + 1))]
    return fit_model(np.array(windows, dtype=np.int64), count_pairs(every, np.ones(len(every), dtype=np.int64), vocabulary), len(words), vocabulary, **options)


def fit_model(windows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], n_texts: int, vocabulary: int, classes: int = 2048, width: int = 16, topics: int = 32, steps: int = STEPS, seed: int = 3) -> AttentionModel:
    """Fits a model by gradient steps on random ones of windows (as of text_windows).

    pairs: what count_pairs returns for all the words of n_texts texts. The
    commonest first subwords get a class of their own.
    """
    rng = np.random.default_rng(seed)
    begins = vocabulary * (vocabulary + 1) + 1
    first = pairs[0] >= begins
    firsts = np.bincount(pairs[0][first] - begins, pairs[1][first], vocabulary)
    common = np.argsort(-firsts, kind="stable")[: min(classes - 3, np.count_nonzero(firsts))]
    starts = np.full(vocabulary, OTHER)
    starts[common] = np.arange(len(common)) + 3
    shape = {"embed": (classes, width), "place": (WINDOW, width), "query": (width, width), "key": (width, width), "value": (width, width), "out": (width, width), "topic": (width, topics), "words": (topics, classes)}
    weights = {k: rng.normal(scale=0.3, size=s).astype(np.float32) for k, s in shape.items()}
    windows = np.append(starts, [END, BEGIN])[windows.reshape(-1, WINDOW + 1)]
    if not len(windows):
        windows = np.full((1, WINDOW + 1), BEGIN)
    counts = np.bincount(starts, firsts, classes)
    counts[END] = n_texts
    usual = np.log(np.maximum(counts, 1) / max(1, counts.sum())).astype(np.float32)
    counts = counts + 0.1
    weights["words"] += np.log(counts / counts.sum()).astype(np.float32)
    model = AttentionModel(starts, weights, WordEnds.of_pairs(*pairs, vocabulary), usual)
    _descend(model, (windows[rng.integers(0, len(windows), size=BATCH)] for _ in range(steps)), (0.02 * (1 - step / (steps + 1)) for step in range(1, steps + 1)))
    return model


def pass_over(model: AttentionModel, parts: Iterator[np.ndarray]) -> int:
    """Improves the model's weights by steps on all windows (as of side_by_side), each taken once; returns their number."""
    seen = 0

    def batches() -> Iterator[np.ndarray]:
        nonlocal seen
        left = np.empty((0, WINDOW + 1), dtype=np.int64)
        for part in parts:
            seen += len(part)
            left = np.concatenate([left, part])
            full = len(left) // BATCH * BATCH
            yield from left[:full].reshape(-1, BATCH, WINDOW + 1)
            left = left[full:]
        if len(left):
            yield left

    _descend(model, batches(), repeat(PASS_RATE))
    return seen


def _descend(model: AttentionModel, batches: Iterable[np.ndarray], rates: Iterable[float]) -> None:
    """One gradient step for each batch of windows, shorter for a batch that isn't full."""
    reuse_memory()
    weights = model.weights
    means, squares = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step, (drawn, rate) in enumerate(zip(batches, rates), 1):
        slopes = _slopes(model, drawn[:, :-1], drawn[:, 1:])
        for k, g in slopes.items():
            means[k], squares[k] = 0.9 * means[k] + 0.1 * g, 0.99 * squares[k] + 0.01 * g * g
            weights[k] -= rate * len(drawn) / BATCH * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)


def _sum_rows(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For each place below size, the sum of its rows."""
    width = rows.shape[1]
    cells = places[:, None] * width + np.arange(width)
    return np.bincount(cells.ravel(), rows.ravel(), size * width).reshape(size, width).astype(rows.dtype)


def _slopes(model: AttentionModel, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean negative log probability; a text's begin is no target."""
    w, f = model.weights, model.forward(inputs)
    share = _softmax(w["words"].copy())
    blame = f["mix"] * np.ascontiguousarray(share.T)[targets]
    counted = (targets != BEGIN)[:, :, None] / np.float32(targets.size)
    blame *= counted / _sums(blame)
    d_topic = f["mix"] * counted - blame
    flat = blame.reshape(-1, blame.shape[2])
    d_words = -_sum_rows(targets.ravel(), flat, w["words"].shape[1]).T + flat.sum(axis=0)[:, None] * share
    d_h = _times(d_topic, w["topic"].T)
    d_c = _times(d_h, w["out"].T)
    d_a = d_c @ f["v"].transpose(0, 2, 1)
    d_s = f["a"] * (d_a - np.einsum("ijk,ijk->ij", d_a, f["a"])[:, :, None])
    d_q, d_k, d_v = d_s @ f["k"], d_s.transpose(0, 2, 1) @ f["q"], f["a"].transpose(0, 2, 1) @ d_c
    d_x = d_h + _times(d_q, w["query"].T) + _times(d_k, w["key"].T) + _times(d_v, w["value"].T)
    d_embed = _sum_rows(inputs.ravel(), d_x.reshape(-1, d_x.shape[2]), len(w["embed"]))
    over = lambda a, b: a.reshape(-1, a.shape[2]).T @ b.reshape(-1, b.shape[2])
    return {"embed": d_embed, "place": d_x.sum(axis=0), "query": over(f["x"], d_q), "key": over(f["x"], d_k), "value": over(f["x"], d_v), "out": over(f["c"], d_h), "topic": over(f["h"], d_topic), "words": d_words}
