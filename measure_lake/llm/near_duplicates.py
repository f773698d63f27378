"""Near-duplicate documents: MinHash signatures joined under a Hamming distance.

A signature holds 48 MinHash values of 16 bits each. Two texts whose 5-word
shingle sets have a Jaccard similarity of 0.75 differ in 12 values on average,
and hardly ever in more than 23. The signature is split into 12 chunks of 4
values: by the pigeonhole principle, signatures that differ in 23 values or
fewer agree on all values but one in some chunk. Each chunk therefore gives
four keys, one for each value that may be wrong, and all pairs under the
distance threshold meet at a key.

Of documents that meet at a key, a longer sketch tells apart those that are only
somewhat alike: 1,024 further MinHash values of one bit each, of which a pair at 0.75 has
128 wrong on average and more than 173 about once in 100,000 times. Pairs just
under the threshold pass it, and a large group of near copies has many such pairs
with the texts around it. For them, each set also marks which of 1,024 cells hold
an odd number of its shingles. Where two sets differ in a cell, some shingle there
is in one of them only, so these cells never outnumber the shingles not shared,
and too many of them rule a link out for certain. Links are confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measure_lake.llm.links import link_buckets, shared_buckets
from measure_lake.llm.text import lower_words
from measure_lake.llm.tidy import checkpointed

SHINGLE = 5
CHUNKS, CHUNK = 12, 4
VALUES = CHUNKS * CHUNK
SKETCH, MAX_SKETCH_DISTANCE = 1024, 173
CELL_BITS = 10
PARTS = [f"p{k}" for k in range(SKETCH // 64)]
CELLS = [f"c{k}" for k in range((1 << CELL_BITS) // 64)]

_rng = np.random.default_rng(20240229)
_PLACE = _rng.integers(1 << 62, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TIMES = _rng.integers(1 << 62, size=(VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _rng.integers(1 << 63, size=(VALUES, 1), dtype=np.uint64)
_SKETCH_TIMES = _rng.integers(1 << 31, size=(SKETCH, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH_PLUS = _rng.integers(1 << 32, size=(SKETCH, 1), dtype=np.uint32)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct 5-word shingles; of all words as one if there are fewer."""
    tokens = lower_words(text)
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype=np.uint64, count=len(tokens))
    width = min(SHINGLE, len(keys))
    if not width:
        return keys
    return np.unique(sum(keys[i : len(keys) - width + 1 + i] * _PLACE[i] for i in range(width)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """48 MinHash values, cut to 16 bits."""
    low = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at : at + 4096] * _TIMES + _PLUS).min(axis=1))
    return ((low ^ (low >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int32)


def long_sketch(shingles: np.ndarray) -> np.ndarray:
    """1,024 MinHash values, cut to one bit, 64 of them to an integer."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(SKETCH, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(short), 512):
        low = np.minimum(low, (short[at : at + 512] * _SKETCH_TIMES + _SKETCH_PLUS).min(axis=1))
    return np.packbits(low * np.uint32(0x9E3779B1) >> np.uint32(31)).view(np.int64)


def odd_cells(shingles: np.ndarray) -> np.ndarray:
    """One bit for each cell, set where it holds an odd number of shingles, 64 of them to an integer."""
    cells = (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=1 << CELL_BITS) & 1).view(np.int64)


def _print(shingles: np.ndarray) -> bytes | None:
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, signed = [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            prints.append(_print(shingles))
            signed.append(signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["body"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(signed, pa.list_(pa.int32()))], ["doc_id", "body", "n_shingles", "print", "signature"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch["text"]]
        parts = np.array([np.append(long_sketch(s), odd_cells(s)) for s in sets], dtype=np.int64).reshape(-1, len(PARTS + CELLS))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["text"], pa.array(map(_print, sets), pa.binary()), *map(pa.array, parts.T)], ["id", "text", "print", *PARTS, *CELLS])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs with 100 * intersection >= 75 * union."""
    known = lru_cache(maxsize=64)(shingle_set)
    for batch in batches:
        links = []
        for a, b in zip(batch["a_text"], batch["b_text"], strict=True):
            x, y = known(a.as_py()), shingle_set(b.as_py())
            both = len(x) + len(y) - len(np.union1d(x, y))
            links.append(100 * both >= 75 * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(links, pa.bool_()))


def chunk_keys(values: Column) -> Column:
    """One key for each chunk and each of its values that may be wrong."""
    kept = [(c, [c * CHUNK + i for i in range(CHUNK) if i != wrong]) for c in range(CHUNKS) for wrong in range(CHUNK)]
    return F.array(*[F.xxhash64(F.lit(n), *[F.get(values, F.lit(i)) for i in places]) for n, (_, places) in enumerate(kept)])


def _may_link(a: Column, b: Column) -> Column:
    """Sizes near enough, no more than the allowed distance between the long sketches, and few enough shingles apart.

    At a similarity of 0.75, a seventh of both sets' shingles together is not shared.
    """
    sizes = 100 * F.least(a["n"], b["n"]) >= 75 * F.greatest(a["n"], b["n"])
    wrong, apart = ([F.bit_count(a[part].bitwiseXOR(b[part])) for part in parts] for parts in (PARTS, CELLS))
    return sizes & (sum(wrong[1:], wrong[0]) <= MAX_SKETCH_DISTANCE) & (7 * sum(apart[1:], apart[0]) <= a["n"] + b["n"])


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, body (hash of the text), n_shingles and component_id for each row."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = rows.withColumn("body", F.xxhash64("text")).mapInArrow(_sign, "doc_id long, body long, n_shingles long, print binary, signature array<int>")
    sketches = checkpointed(signed)
    # Documents with equal shingle sets stand or fall together: the row with the smallest id stands for all.
    usable = sketches.where("print is not null and doc_id is not null")
    same = usable.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    firsts = usable.join(same, "print").where("doc_id = first_id").select(F.xxhash64("print").alias("id"), "first_id", "n_shingles", "signature").dropDuplicates(["id"])
    buckets = firsts.select("id", F.explode(chunk_keys(F.col("signature"))).alias("key")).select("key", "id")
    shared = shared_buckets(buckets)
    wanted = firsts.join(shared.select("id").distinct(), "id", "left_semi").select("id", "first_id", F.col("n_shingles").alias("n"))
    texts = rows.join(wanted.select("first_id").distinct(), F.col("doc_id") == F.col("first_id"), "left_semi").select(F.col("doc_id").alias("id"), "text")
    texts = texts.mapInArrow(_sketch, f"id long, text string, print binary, {', '.join(f'{p} long' for p in PARTS + CELLS)}")
    texts = checkpointed(texts.select(F.xxhash64("print").alias("id"), "text", *PARTS, *CELLS))

    def check(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("id").alias(name), F.col("text").alias(f"{name}_text")) for name in "ab")
        return pairs.join(b, "b").join(a, "a").select("a", "b", "a_text", "b_text").mapInArrow(_confirm, "a long, b long")

    facts = texts.drop("text").join(wanted.select("id", "n"), "id").dropDuplicates(["id"]).select("id", F.struct("n", *PARTS, *CELLS).alias("fact"))
    groups = link_buckets(shared, check, facts, _may_link).join(wanted.select("id", "first_id"), "id")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(smallest, "component").select("id", "component_id")
    by_print = same.join(linked, F.xxhash64("print") == F.col("id"), "left").select(F.col("print").alias("_print"), F.coalesce("component_id", "first_id").alias("component_id"))
    found = sketches.join(by_print, F.col("print") == F.col("_print"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "body", "n_shingles", component.alias("component_id"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of each row: doc_id, n_shingles, component_id, kept.

    component_id is the smallest id that links of similarity 0.75 or more lead
    to; kept marks the document with that id. Texts that are null, empty or
    without words link with nothing, nor do rows with a null id, whose group is
    null too. Texts of any length are read whole; rows that share an id are
    grouped by their own texts. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one document of each near-duplicate group, the one with the smallest id; rows equal in id and text count once."""
    gone = _grouped(docs, id_col, text_col).where("doc_id != component_id").select(F.col("doc_id").alias("_gone_id"), F.col("body").alias("_gone_body")).distinct()
    keyed = docs.withColumn("_body", F.xxhash64(text_col))
    left = keyed.join(gone, (keyed[id_col] == gone["_gone_id"]) & (keyed["_body"] == gone["_gone_body"]), "left_anti")
    return left.dropDuplicates([id_col, "_body"]).drop("_body")
