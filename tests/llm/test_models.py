"""Models and codecs against brute force, round trips and held-out cases. All texts are made up for the tests."""

from __future__ import annotations

import os
import resource

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from measure_lake.llm import attention_model, domain_mix, embedding_duplicates, jobs, language_scores, line_crf, piece_codec, tidy, word_classifier
from measure_lake.llm.text import lower_words, numbered_words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "Hello  world", "a\n\n b\t c ", "日本語 🎉 é", "<s> </s> <0x41>", "word " * 3000]


def test_piece_ids_match_the_other_library_and_decode(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = piece_codec.encode_texts(docs, MODEL)
    found = {r["doc_id"]: r for r in encoded.collect()}
    processor = SentencePieceProcessor(model_file=MODEL)
    assert all(found[i]["ids"] == (None if t is None else processor.encode(t)) for i, t in enumerate(TEXTS))
    assert {r["doc_id"]: r["text"] for r in piece_codec.decode_ids(encoded, MODEL).collect()} == dict(enumerate(TEXTS))


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 64))
    x = np.vstack([x, x[:20] + rng.normal(scale=0.2, size=(20, 64)), x[:5], 3 * x[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in range(9):
        group = np.array([group[row].min() for row in near])
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embedding_duplicates.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [(found[i]["n_links"], found[i]["component_id"]) for i in range(len(x))] == [(int(n), int(g)) for n, g in zip(near.sum(axis=1) - 1, group, strict=True)]
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(rng.normal(size=(1500, 64)))
    other = rng.normal(size=x.shape)
    other = unit(other - (other * x).sum(axis=1, keepdims=True) * x)
    cosine = rng.uniform(0.9001, 0.92, size=(len(x), 1))
    near = cosine * x + np.sqrt(1 - cosine**2) * other
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([x, near]))]
    found = embedding_duplicates.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("n_links > 0").count() >= 0.99 * len(rows)


def test_vector_sizes_are_no_matter(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(4, 16))
    rows = [(10 * k + i, (size * v).tolist(), "other") for k, size in enumerate((1e-200, 1.0, 1e200)) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in embedding_duplicates.group_near_vectors(frame).collect()} == {(i, 2, i % 10) for i, _, _ in rows}
    assert embedding_duplicates.group_near_vectors(frame.limit(0)).collect() == []


def test_line_field_marginals_match_all_labellings():
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 1, 4])
    features = rng.normal(size=(8, 5))
    field = line_crf.LineField(rng.normal(size=5), rng.normal(size=(2, 2)))
    good, _ = field.marginals(features, counts)
    at = 0
    for n in counts:
        score, total = features[at : at + n] @ field.weights, 0.0
        share = np.zeros(n)
        for labels in np.ndindex(*[2] * n):
            weight = np.exp(sum(s * k for s, k in zip(score, labels, strict=True)) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:])))
            total, share = total + weight, share + weight * np.array(labels, dtype=float)
        assert np.allclose(good[at : at + n], share / total)
        at += n


def test_swapped_groups_get_equal_scores():
    """Here women are named mostly in hostile texts; a plain model would hold that against all texts that name them."""
    hostile = [f"women are awful fools and text {i}" for i in range(40)]
    neutral = [f"the weather and the market and text {i}" for i in range(40)] + ["men went to the market"] * 10
    labels = np.array([1] * 40 + [0] * 50)
    score = lambda weight, text: word_classifier.fit_classifier([*hostile, *neutral], labels, 2, counterfactual=weight).score([text])[0, 1]
    mention = "women went to the market"
    assert score(20.0, mention) < 0.5 * score(0.0, mention)
    assert score(20.0, "awful fools") > 0.5


def test_domains_are_learnt_without_bringing_texts_to_the_driver(spark, monkeypatch):
    kinds = ["the calm weather and market", "awful fools and pests", "buy cheap pills #### now"]
    texts = [f"{kinds[i % 3]} text {i % 11}" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 2), int(i % 3 == 1)) for i in range(90)], "doc_id long, quality int, toxic int")
    brought, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: brought.append(df.columns) or collect(df))
    scored = jobs.domain_scores(docs, docs, labels)
    monkeypatch.undo()
    assert not any("text" in columns for columns in brought)
    plain = word_classifier.fit_classifier(texts, np.arange(90) % 3, 3).score(texts)
    assert np.allclose([r["scores"] for r in scored.orderBy("doc_id").collect()], plain, atol=1e-3)
    assert (plain.argmax(axis=1) == np.arange(90) % 3).all()
    assert np.allclose(jobs.domain_scores(docs, docs, labels.limit(0)).first()["scores"], 1 / 3)


def test_rates_meet_the_targets(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1] if i % 3 else [0.2, 0.8]) for i in range(300)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, scores array<double>")
    from pyspark.sql import functions as F

    rated = members.withColumn("rate", domain_mix.fit_rates(members, [2000.0, 600.0])(F.col("scores"))).collect()
    sums = [sum(r["rate"] * r["tokens"] * r["scores"][k] for r in rated) for k in (0, 1)]
    assert np.allclose(sums, [2000, 600], rtol=0.02) and min(r["rate"] for r in rated) >= 0


def test_rates_that_do_not_settle_raise_an_error(spark):
    members = spark.createDataFrame([(i, 10, [0.9, 0.1] if i % 3 else [0.2, 0.8]) for i in range(30)], "doc_id long, tokens long, scores array<double>")
    with pytest.raises(RuntimeError, match="settled"):
        domain_mix.fit_rates(members, [200.0, 60.0], max_rounds=1)


def test_common_words_are_those_with_the_highest_counts(spark):
    counts = spark.createDataFrame([(w, n) for w, n in enumerate([9, 7, 7, 5, 5, 5, 1])], "word long, n long")
    found = lambda size: sorted(r["word"] for r in language_scores.common_words(counts, size).collect())
    assert [found(size) for size in (0, 1, 2, 3, 6, 99)] == [[], [0], [0], [0, 1, 2], [0, 1, 2, 3, 4, 5], list(range(7))]


def test_documents_are_repeated_at_rates_above_one(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(2000)], "doc_id long, text string")
    rates = spark.createDataFrame([(i, [0.0, 0.5, 1.0, 2.5][i % 4]) for i in range(2000)], "doc_id long, rate double")
    drawn = domain_mix.draw_documents(docs, rates)
    found = [r["doc_id"] for r in drawn.collect()]
    times = [[found.count(i) for i in range(k, 2000, 4)] for k in range(4)]
    assert drawn.columns == docs.columns and [set(x) for x in times] == [{0}, {0, 1}, {1}, {2, 3}]
    assert np.allclose([np.mean(x) for x in times], [0, 0.5, 1, 2.5], atol=0.1)


def test_base_score_is_the_smoothed_count_model(spark):
    from pyspark.sql import functions as F

    texts = ["the cat sat on the mat", "THE dog sat", None, "a bird", "the zebra"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_scores.score_texts(docs, F.col("doc_id") < 4, MODEL).collect()}
    words = [(t or "").lower().split() + ["\n"] for t in texts]
    seen = [w for t in words[:4] for w in t]
    for i, t in enumerate(words):
        expected = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in t)
        assert np.isclose(found[i]["base_score"], expected) and found[i]["n_tokens"] == len(t)
        assert found[i]["n_known"] == sum(w in seen for w in t) and found[i]["score"] < 0


def test_subword_counts_cover_all_training_texts(spark, monkeypatch):
    """One text of 2,000 has a word of its own; the model must know its subwords and draw from texts everywhere."""
    from pyspark.sql import functions as F

    fitted = {}
    fit = attention_model.fit_model
    monkeypatch.setattr(language_scores, "fit_model", lambda *args: fitted.setdefault("model", fit(*args, steps=2)))
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the cat sat "), F.when(F.col("id") % 2000 == 7, "zyxomma").otherwise("down")).alias("text"))
    language_scores.score_texts(docs, F.lit(True), MODEL)
    processor = SentencePieceProcessor(model_file=MODEL)
    words = [processor.encode(w) for w in ["the", "cat", "sat"] * 2000 + ["down"] * 1999 + ["zyxomma"]]
    expected = attention_model.WordEnds.count(words, processor.get_piece_size())
    assert np.array_equal(fitted["model"].ends.keys, expected.keys) and np.array_equal(fitted["model"].ends.counts, expected.counts)
    assert all(fitted["model"].starts[w[0]] != attention_model.OTHER for w in words)


def test_attention_learns_from_every_text(spark):
    """Only the order of words in the last of 3,000 texts differs."""
    with open(MODEL, "rb") as file:
        pieces = spark.sparkContext.broadcast(file.read())
    processor = SentencePieceProcessor(model_proto=pieces.value)
    model = attention_model.train_model([[processor.encode(w) for w in ("the", "cat", "sat")]], processor.get_piece_size(), steps=2)
    start = {k: w.copy() for k, w in model.weights.items()}
    learnt = []
    for last in ("the cat sat", "sat cat the"):
        docs = spark.createDataFrame([(i, "the cat sat" if i < 2999 else last) for i in range(3000)], "doc_id long, text string")
        learnt.append(language_scores.learn_from_all(docs, pieces, model).weights)
    assert all(np.array_equal(model.weights[k], w) for k, w in start.items())
    assert all(np.abs(learnt[0][k] - learnt[1][k]).max() > 1e-7 for k in ("embed", "words", "query"))


def test_every_place_is_predicted_once_in_a_pass():
    texts = [np.arange(3, 3 + n) for n in (1, 31, 32, 33, 90)]
    windows = attention_model.side_by_side(texts)
    targets = windows[:, 1:].ravel()
    assert targets[targets != attention_model.BEGIN].tolist() == np.concatenate(texts).tolist()
    model = attention_model.train_model([[[1], [2]]], vocabulary=40, classes=120, steps=1)
    assert attention_model.pass_over(model, iter([windows] * 50)) == 50 * len(windows)


def test_gradient_steps_reuse_memory():
    """Else every step fetches some 10 MB anew from the system, page by page."""
    model = attention_model.train_model([[[1], [2]]], vocabulary=40, steps=1)
    windows = np.random.default_rng(1).integers(0, 2048, (20 * attention_model.BATCH, attention_model.WINDOW + 1))
    fetched = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    before = fetched()
    attention_model.pass_over(model, iter([windows]))
    assert fetched() - before < 20 * 1000


def test_numbered_words_are_the_words_of_each_text():
    texts = [" The  the\tCAT ", None, "", "\x0b\x0c", "É é\u00a0x\x1cy\x85", "a\r\nb the"]
    words, codes, sizes = numbered_words(pa.array(["unused", *texts]).slice(1))
    assert len(set(words)) == len(words) and sizes.tolist() == [len(lower_words(t)) for t in texts]
    assert [words[c] for c in codes] == [w for t in texts for w in lower_words(t)]


def test_windows_come_from_all_texts(spark):
    docs = spark.createDataFrame([(i, "a b c " * n) for i, n in enumerate([0, 1, 10, 11, 40])], "doc_id long, text string")
    with open(MODEL, "rb") as file:
        pieces = spark.sparkContext.broadcast(file.read())
    found = language_scores.draw_windows(docs, pieces, 1.0)
    assert len(found) == 1 + 1 + 1 + 2 + 7 and (found[:, 0] == -1).sum() == 5
    assert (found == -2).sum() == 5


def test_each_place_is_scored_once_in_its_window():
    rng = np.random.default_rng(4)
    texts = [[rng.integers(0, 40, size=rng.integers(1, 4)).tolist() for _ in range(n)] for n in (0, 1, 31, 32, 33, 90)]
    model = attention_model.train_model(texts, vocabulary=40, classes=30, steps=3)
    classes = [np.append(model.read_words(t)[0] if t else [], attention_model.END).astype(np.int64) for t in texts]
    share = np.exp(model.weights["words"]) / np.exp(model.weights["words"]).sum(axis=1, keepdims=True)
    expected = []
    for text in classes:
        before = np.concatenate([[attention_model.BEGIN], text, np.zeros(attention_model.WINDOW, dtype=np.int64)])
        for i, target in enumerate(text):
            begin = attention_model.STRIDE * max(0, i // attention_model.STRIDE - 1)
            mix = model.forward(before[None, begin : begin + attention_model.WINDOW])["mix"][0, i - begin]
            expected.append(np.log(mix @ share[:, target]))
    assert np.allclose(model.log_probabilities(classes), expected, atol=1e-4)


def test_subwords_after_the_first_follow_smoothed_counts():
    words, v = [[1, 2], [1, 2, 3], [1], [4]], 6
    found = attention_model.WordEnds.count(words, v).log_probabilities([[1, 2], [5], [1]])
    pairs = [p for w in words for p in zip(w, [*w[1:], -1], strict=True)]

    def chance(a, b):
        usual = attention_model.SMOOTH * sum(y == b for _, y in pairs) + 1 / (v + 1)
        return (pairs.count((a, b)) + usual / 2) / (sum(x == a for x, _ in pairs) + (attention_model.SMOOTH * len(pairs) + 1) / 2)

    assert np.allclose(np.exp(found), [chance(1, 2) * chance(2, -1), chance(5, -1), chance(1, -1)])
    assert np.isclose(sum(chance(1, b) for b in range(-1, v)), 1)


def test_tidy_jobs_put_the_setting_back(spark):
    before = spark.conf.get(tidy.SETTING)
    assert tidy.checkpointed(spark.range(9).groupBy("id").count()).count() == 9
    assert spark.conf.get(tidy.SETTING) == before


def test_language_scores_without_training_texts(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_scores.score_texts(docs, F.lit(False), MODEL).collect()}
    assert {i: (r["n_tokens"], r["n_known"], r["train_tokens"]) for i, r in found.items()} == {1: (3, 0, 0), 2: (1, 0, 0)}
    assert all(np.isfinite(r["score"]) for r in found.values())
    assert language_scores.score_texts(docs.limit(0), F.lit(True), MODEL).count() == 0


def test_rows_that_share_an_id_are_scored_apart(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(1, "a b"), (1, "a rare word"), (None, "a"), (None, None)], "doc_id long, text string")
    found = language_scores.score_texts(docs, F.col("text") == "a b", MODEL).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"]) for r in found) == [(0, 1, 1), (0, 2, 2), (1, 3, 3), (1, 4, 2)]
