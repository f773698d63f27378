"""SentencePiece models run by the tokenizers library, as Spark columns.

The model file's protobuf is parsed here, and its normaliser, word marker,
scores and byte fallback are rebuilt for the other library. Both kinds of model
are covered: unigram models keep their piece scores, BPE models get the merges
that their piece scores imply.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers


MARK = "▁"
#: A run of spaces or marks and what follows it.
WORD = re.compile("[ ▁]+[^ ▁]*")
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message; floats and messages as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


def read_model(data: bytes) -> dict:
    """Pieces (text, score, type), the kind of model, and how it normalises."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return {
        "pieces": pieces,
        "kind": trainer.get(3, UNIGRAM),
        "byte_fallback": bool(trainer.get(35, 0)),
        "charsmap": normaliser.get(2, b""),
        "add_prefix": bool(normaliser.get(3, 1)),
        "squeeze": bool(normaliser.get(4, 1)),
    }


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, in the order in which BPE applies them."""
    scores = {p: s for p, s, kind in pieces if kind in (NORMAL, USER)}
    order = {p: i for i, (p, _, _) in enumerate(pieces)}
    found = [(-s, order[p[:i]], order[p[i:]], p[:i], p[i:]) for p, s in scores.items() for i in range(1, len(p)) if p[:i] in scores and p[i:] in scores]
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(data: bytes) -> Tokenizer:
    """The tokenizer that gives the same ids as the SentencePiece model in data."""
    model = read_model(data)
    pieces = model["pieces"]
    unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
    if model["kind"] == BPE:
        core = models.BPE({p: i for i, (p, _, _) in enumerate(pieces)}, _merges(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=model["byte_fallback"])
    elif model["kind"] == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in pieces], unk_id=unknown, byte_fallback=model["byte_fallback"])
    else:
        raise ValueError(f"model kind {model['kind']} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["squeeze"]:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if model["add_prefix"] else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in p.lstrip(MARK) for p, _, kind in pieces if kind in (NORMAL, USER)):
        # No piece goes on past the end of a word, so words can be encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in pieces if kind == USER])
    ends = [decoders.Strip(" ", 1, 0)] if model["add_prefix"] else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
    return tokenizer


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    Words that aren't remembered are encoded by both libraries in one batch,
    and decoded again. Words where the two differ, or that don't come back, are
    kept apart, and texts that hold one are marked. Models whose normaliser
    changes more than spaces are run on whole texts instead.
    """

    def __init__(self, data: bytes, remember: int = 200_000) -> None:
        model = read_model(data)
        self.tokenizer = build_tokenizer(data)
        self.other = SentencePieceProcessor(model_proto=data)
        self.by_word = self.tokenizer.pre_tokenizer is not None and model["add_prefix"] and not (model["squeeze"] or model["charsmap"])
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Split(MARK, "merged_with_next")
        self.single = Tokenizer(self.tokenizer.model)
        self.starts = np.array([p.startswith(MARK) for p, _, _ in model["pieces"]])
        self.bytes = [bytes([int(p[1:-1], 16)]) if kind == BYTE else p.replace(MARK, " ").encode() for p, _, kind in model["pieces"]]
        self.remember, self.ids, self.odd = remember, {}, set()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words that start with one space each, many words to a text of the batch.

        Only a word's first piece starts with the word marker, so the ids can be told apart again.
        """
        joined = ["".join(words[i : i + 400]).replace(" ", MARK) for i in range(0, len(words), 400)]
        ids = np.array(list(chain.from_iterable(x.ids for x in self.words.encode_batch_fast(joined, add_special_tokens=False))), dtype=np.int32)
        raw = ids.tobytes()
        return [raw[i:j] for i, j in pairwise([*(4 * np.flatnonzero(self.starts[ids])).tolist(), len(raw)])]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.by_word and w[0] == " " and w[1:2] not in ("", " ", MARK)]
        rest = list(set(words).difference(plain))
        encode, texts = (self.single, [w.replace(" ", MARK) for w in rest]) if self.by_word else (self.tokenizer, [w[1:] for w in rest])
        ids = self._encode_words(plain) + [array("i", x.ids).tobytes() for x in encode.encode_batch_fast(texts, add_special_tokens=False)]
        words = plain + rest
        self.ids |= zip(words, ids, strict=True)
        other = self.other.encode([w[1:] for w in plain], num_threads=1)
        if self.by_word:  # after another word, as a text's own end may be spaces only
            first = len(self.other.encode("."))
            other += [i[first:] for i in self.other.encode([f".{w}" for w in rest], num_threads=1)]
        else:
            other += self.other.encode(texts, num_threads=1)
        self.odd |= {w for w, i, j in zip(words, ids, other, strict=True) if i != array("i", j).tobytes() or b"".join(map(self.bytes.__getitem__, j)) != w.encode()}

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray | None, bool | None]]:
        """Each text's ids, and whether the libraries agree on it and the ids give it back."""
        split = [[] if not t else WORD.findall(" " + t) if self.by_word else [" " + t] for t in texts]
        distinct = set(chain.from_iterable(split))
        if len(self.ids) > self.remember:
            self.ids, self.odd = {}, set()
        if new := list(distinct - self.ids.keys()):
            self._learn(new)
        odd = self.odd & distinct
        return [(None, None) if t is None else (np.frombuffer(b"".join(map(self.ids.__getitem__, words)), dtype=np.int32), not odd or odd.isdisjoint(words)) for t, words in zip(texts, split, strict=True)]


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> WordEncoder:
    return WordEncoder(data)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids, n_ids and exact for each row.

    exact: both libraries give these ids, and decoding them gives the text
    back. A null text has null ids and exact is null; an empty text has none.
    """
    with open(model_path, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(data)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = encoder.encode(part["text"].to_pylist())
                ids = [i for i, _ in found]
                sizes = pa.array([None if i is None else len(i) for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32())), sizes, pa.array([e for _, e in found], pa.bool_())], ["doc_id", "ids", "n_ids", "exact"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_ids long, exact boolean")


def decode_ids(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """doc_id and the text that ids stand for; null for null ids."""
    with open(model_path, "rb") as file:
        data = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _encoder(data).tokenizer
        for batch in batches:
            ids = batch["ids"].to_pylist()
            texts = tokenizer.decode_batch([i or [] for i in ids], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([None if i is None else t for i, t in zip(ids, texts, strict=True)], pa.string())], ["doc_id", "text"])

    return encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids")).mapInArrow(run, "doc_id long, text string")
