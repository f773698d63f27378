"""Log probabilities of documents under an attention model joined with word counts of the corpus.

A word's probability comes from its count in the training corpus, raised or
lowered by how much likelier its first subword is after the words before it, and
from the attention model alone for words that the corpus lacks. The counts of
words and of subword pairs cover the whole training corpus. The attention model
starts from windows drawn from all of it, then learns from every training text:
each task goes over its texts once, and the tasks' weights are averaged. Common
words, in a fixed number, are looked up where a text is read; the other words are
joined with their counts by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from measure_lake.llm.attention_model import BATCH, END, STEPS, STRIDE, WINDOW, AttentionModel, add_up, count_pairs, fit_model, pass_over, reuse_memory, side_by_side, text_windows
from measure_lake.llm.text import let, lower_words, numbered_words
from measure_lake.llm.tidy import checkpointed

COMMON_WORDS = 1 << 17
#: So many texts are read together, and each distinct word in them once.
TEXTS = 1024
#: Stands for the end of a text among the words' hashes.
END_KEY = 0


def _key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _subwords(processor: SentencePieceProcessor, words: list[bytes]) -> list[list[int]]:
    """Subword ids of each word; the unknown one for a word that the model reads as nothing."""
    return [ids or [processor.unk_id()] for ids in processor.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)]


def count_words(docs: DataFrame, pieces: Broadcast[bytes]) -> DataFrame:
    """(word, pair, n): how often words, and the subword pairs in them, occur in docs (doc_id, text).

    A row has either a word, by its hash, or a pair, by its key in count_pairs.
    The end of a text counts as a word. Each distinct word is split once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, codes, _ = numbered_words(batch["text"])
            n = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array([END_KEY, *map(_key, words)], pa.int64()), pa.array([None, *words], pa.binary()), pa.array(np.append(len(batch), n))], ["word", "letters", "n"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=pieces.value)
        found = [(np.array([], dtype=np.int64),) * 2]
        total = lambda: add_up(*map(np.concatenate, zip(*found, strict=True)))
        for batch in batches:
            words = batch.filter(batch["letters"].is_valid())
            found.append(count_pairs(_subwords(processor, words["letters"].to_pylist()), words["n"].to_numpy(), processor.get_piece_size()))
            if len(found) > 50:
                found = [total()]
            yield pa.RecordBatch.from_arrays([batch["word"], pa.nulls(len(batch), pa.int64()), batch["n"]], ["word", "pair", "n"])
        keys, n = total()
        yield pa.RecordBatch.from_arrays([pa.nulls(len(keys), pa.int64()), pa.array(keys), pa.array(n)], ["word", "pair", "n"])

    words = docs.mapInArrow(run, "word long, letters binary, n long").groupBy("word", "letters").agg(F.sum("n").alias("n")).where("n > 0")
    return words.mapInArrow(split, "word long, pair long, n long")


def draw_windows(docs: DataFrame, pieces: Broadcast[bytes], rate: float) -> np.ndarray:
    """Windows (as of text_windows) of docs (doc_id, text), each drawn with this probability."""
    # A word and the space after it have two bytes at least, so no text has more windows.
    steps = F.sequence(F.lit(0), F.floor((F.octet_length("text") + 1) / (2 * STRIDE)).cast("int"))
    spot = lambda seed, k: F.pmod(F.xxhash64(seed, k), F.lit(1 << 30)) / (1 << 30)
    # At low rates, windows come from fewer texts, several from each, as every text drawn from is split whole.
    texts = min(1.0, 4 * rate)
    some = docs.where(spot(F.xxhash64("doc_id", "text"), F.lit(-1)) < texts)
    chosen = some.select("text", let(F.xxhash64("doc_id", "text"), lambda seed: F.filter(steps, lambda k: spot(seed, k) < rate / texts)).alias("steps")).where(F.size("steps") > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=pieces.value)
        for batch in batches:
            found = []
            for text, steps in zip(batch["text"].to_pylist(), batch["steps"].to_pylist(), strict=True):
                words = lower_words(text)
                near = {i for k in steps for i in range(STRIDE * k - 1, STRIDE * k + WINDOW) if 0 <= i < len(words)}
                firsts = dict(zip(near, (w[0] for w in _subwords(processor, [words[i] for i in near])), strict=True))
                found += text_windows([firsts.get(i, 0) for i in range(len(words))], steps)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["places"])

    table = chosen.mapInArrow(run, "places array<int>").toArrow()
    windows = table["places"].combine_chunks().flatten().to_numpy().reshape(-1, WINDOW + 1)
    return windows[np.lexsort(windows.T)]


def learn_from_all(docs: DataFrame, pieces: Broadcast[bytes], model: AttentionModel) -> AttentionModel:
    """The model after steps on every text of docs: the mean of the tasks' weights, by their numbers of windows."""
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((model.starts, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=pieces.value)
        starts, weights = shared.value
        own = AttentionModel(starts, {k: w.copy() for k, w in weights.items()}, None, None)  # steps need no counts

        def windows() -> Iterator[np.ndarray]:
            for batch in batches:
                for at in range(0, len(batch), TEXTS):
                    words, codes, sizes = numbered_words(batch["text"].slice(at, TEXTS))
                    classes = starts[[w[0] for w in _subwords(processor, words)]] if words else codes
                    yield side_by_side([np.append(part, END) for part in np.split(classes[codes], np.cumsum(sizes)[:-1])])

        seen = pass_over(own, windows())
        flat = np.concatenate([w.ravel() for w in own.weights.values()])
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([flat.tobytes()], pa.binary())], ["seen", "weights"])

    parts = docs.select("text").mapInArrow(run, "seen long, weights binary").where("seen > 0").rdd
    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    seen, total = parts.map(lambda r: (r["seen"], r["seen"] * np.frombuffer(r["weights"], dtype=np.float32).astype(np.float64))).treeAggregate((0, 0.0), add, add)
    if not seen:
        return model
    ends = np.cumsum([w.size for w in model.weights.values()])[:-1]
    means = np.split((total / seen).astype(np.float32), ends)
    return replace(model, weights={k: m.reshape(w.shape) for (k, w), m in zip(model.weights.items(), means, strict=True)})


class TextScorer:
    """Scores texts as far as common words go, and lists the other words with the model's part."""

    def __init__(self, pieces: bytes, model: AttentionModel, common: tuple[np.ndarray, np.ndarray]) -> None:
        self.processor, self.model, self.common = SentencePieceProcessor(model_proto=pieces), model, common
        reuse_memory()

    def read(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """For every word of the texts, then its end: text number, hash, count if common (else 0), the model's log
        probability, and how much likelier, in logs, its first subword is here than elsewhere."""
        words, codes, sizes = numbered_words(texts)
        kinds, logs = self.model.read_words(_subwords(self.processor, words)) if words else (codes, np.array([]))
        keys = np.array([*map(_key, words)], dtype=np.int64)
        known, counts = self.common
        at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
        found = np.where(known[at] == keys, counts[at], 0) if len(known) else np.zeros_like(keys)
        # One more word, the end, stands after each text.
        every, last = np.insert(codes, np.cumsum(sizes), len(words)), np.cumsum(sizes + 1)
        classes = np.append(kinds, END)[every]
        chances = self.model.log_probabilities(np.split(classes, last[:-1]))
        text = np.repeat(np.arange(len(texts)), sizes + 1)
        return text, np.append(keys, END_KEY)[every], np.append(found, -1)[every], chances + np.append(logs, 0.0).astype(np.float32)[every], chances - self.model.usual[classes]


def common_words(counts: DataFrame, size: int) -> DataFrame:
    """The words (word, n) with the highest counts, at most size of them; words with equal counts stand or fall together.

    The least count comes from a table with one row for each distinct count, so only the words above it leave their tasks.
    """
    reached = F.sum("words").over(Window.orderBy(F.desc("n")))
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).select("n", reached.alias("reached"))
    least = sizes.where(F.col("reached") <= size).agg(F.min("n")).first()[0]
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)


def score_texts(docs: DataFrame, training: Column, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all documents, learnt from those that training selects.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by smoothed word
    counts) and score (by the model), which has learnt from every training
    document. A null text counts as empty. Every row of docs gets a row of its own, also where ids are
    shared or null.
    """
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    learnt = rows.where(training)
    sc = docs.sparkSession.sparkContext
    shared_pieces = sc.broadcast(pieces)
    counted = checkpointed(count_words(learnt, shared_pieces))
    counts = counted.where("word is not null").select("word", "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = (counts.where(F.col("word") == END_KEY).first() or {"n": 0})["n"]
    common = common_words(counts.where(F.col("word") != END_KEY), COMMON_WORDS).toPandas().sort_values("word")
    known = (common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64))

    pairs = counted.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toPandas()
    windows = draw_windows(learnt, shared_pieces, STEPS * BATCH / max(1, total / STRIDE + ends))
    vocabulary = SentencePieceProcessor(model_proto=pieces).get_piece_size()
    model = fit_model(windows, (pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64)), ends, vocabulary)
    model = learn_from_all(learnt, shared_pieces, model)
    shared = sc.broadcast((pieces, model, known))

    floor = np.log10(total + distinct + 1)
    mixed = lambda n, log, lift: np.minimum(0, np.log10(n * np.exp(lift.astype(np.float64)) + (distinct + 1) * np.exp(log.astype(np.float64)) + 1e-300) - floor)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                text, keys, n, log, lift = scorer.read(part["text"])
                n = np.where(keys == END_KEY, ends, n)
                here = (n > 0) | (keys == END_KEY)
                add = lambda values: np.bincount(text[here], values[here], len(part))
                rows_of = part["row"].to_numpy()
                sums = [np.bincount(text, minlength=len(part)), add((n > 0).astype(float)).astype(np.int64), add(np.log10(n + 1.0) - floor), add(mixed(n, log, lift))]
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], pa.nulls(len(part), pa.int64()), *map(pa.array, sums)], NAMES)
                rare = np.flatnonzero(~here)
                zeros = pa.array(np.zeros(len(rare), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(rows_of[text[rare]]), pa.nulls(len(rare), pa.int64()), pa.array(keys[rare]), zeros, zeros, pa.array(lift[rare].astype(np.float64)), pa.array(log[rare].astype(np.float64))], NAMES)

    read = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, "row long, doc_id long, word long, n_tokens long, n_known long, base double, score double")
    # Words that aren't common get their counts here, with the model's parts in base and score;
    # rows without a word hold a text's sums over common words.
    joined = read.join(counts, "word", "left")
    n, rare = F.coalesce("n", F.lit(0)), F.col("word").isNotNull()
    chance = F.least(F.lit(0.0), F.log10(n * F.exp("base") + float(distinct + 1) * F.exp("score") + 1e-300) - F.lit(float(floor)))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(rare, (n > 0).cast("long")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(rare, F.log10(n + 1.0) - F.lit(float(floor))).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(rare, chance).otherwise(F.col("score"))).alias("score"),
    )
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


NAMES = ["row", "doc_id", "word", "n_tokens", "n_known", "base", "score"]
