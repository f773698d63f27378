"""Near-duplicate embeddings: lattice hashing on E8, checked by cosine.

Each table projects the unit vectors at random to 16 dimensions, and each half
is rounded to its nearest point of the E8 lattice, the densest packing in eight
dimensions. A vector goes into the cell of its two points, and into the
neighbouring cells that it lies closest to. Vectors that share a cell are
candidates. Of these, the signs of 512 random projections tell apart those that are
only somewhat alike: at a cosine of 0.9 two vectors differ in 74 signs on average,
and in more than 106 about once in 20,000 times. A link needs a cosine of 0.9 or
more in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measure_lake.llm.links import link_buckets, shared_buckets
from measure_lake.llm.tidy import checkpointed

MIN_COSINE = 0.9
TABLES, PROBES, SCALE = 14, 6, 0.6
BLOCK = 2048
SIGNS, MAX_WRONG_SIGNS = 512, 106
PARTS = [f"p{k}" for k in range(SIGNS // 64)]

#: The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs.
NEIGHBOURS = np.array(
    [[s * (k == i) + t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    + [[x / 2 for x in signs] for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0],
    dtype=np.float64,
)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: where the sum is odd, the worst rounding goes the other way."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x - near)[odd].argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def _codes(points: np.ndarray) -> np.ndarray:
    """Each lattice point as one integer: eight doubled coordinates of one byte each."""
    return np.ascontiguousarray((2 * points).astype(np.int8)).view(np.int64)[:, 0]


def cell_keys(unit: np.ndarray, table: int) -> np.ndarray:
    """(rows, 1 + PROBES) cell keys of unit vectors in one table."""
    width = unit.shape[1]
    x = unit @ np.random.default_rng([table, width]).normal(scale=SCALE, size=(width, 16))
    halves, steps = [], []
    for part in (x[:, :8], x[:, 8:]):
        point = nearest_e8(part)
        gain = (part - point) @ NEIGHBOURS.T
        best = np.argpartition(-gain, PROBES // 2, axis=1)[:, : PROBES // 2]
        halves.append(_codes(point))
        steps.append([_codes(point + NEIGHBOURS[best[:, k]]) for k in range(PROBES // 2)])
    mix = lambda a, b: (a * np.int64(0x1E3779B97F4A7C15)) ^ (b * np.int64(0x3F58476D1CE4E5B9)) ^ np.int64(table * 0x2545F4914F6CDD1D % (1 << 62) + width)
    return np.stack([mix(*halves), *[mix(p, halves[1]) for p in steps[0]], *[mix(halves[0], p) for p in steps[1]]], axis=1)


def unit_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, unit vectors) for the vectors of each width; sizes that a square would overflow are no matter."""
    widths, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
    starts = column.offsets.to_numpy()[:-1] - column.offsets[0].as_py()
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        x = values[starts[at, None] + np.arange(width)]
        x = x / np.abs(x).max(axis=1, keepdims=True)
        yield at, x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["id"].to_numpy(zero_copy_only=False)
        for at, unit in unit_vectors(batch["vector"]):
            for table in range(TABLES):
                keys = cell_keys(unit, table)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(ids[at], keys.shape[1]))], ["key", "id"])


def sign_parts(unit: np.ndarray) -> np.ndarray:
    """(rows, 8) integers with the signs of 512 random projections."""
    width = unit.shape[1]
    signs = unit @ np.random.default_rng([SIGNS, width]).normal(size=(width, SIGNS)) > 0
    return np.packbits(signs, axis=1).view(np.int64)


def _add_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = np.zeros((len(batch), len(PARTS)), dtype=np.int64)
        for at, unit in unit_vectors(batch["vector"]):
            parts[at] = sign_parts(unit)
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, parts.T)], [*batch.schema.names, *PARTS])


def _may_link(a: Column, b: Column) -> Column:
    wrong = [F.bit_count(a[part].bitwiseXOR(b[part])) for part in PARTS]
    return sum(wrong[1:], wrong[0]) <= MAX_WRONG_SIGNS


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.zeros(len(batch), dtype=bool)
        others = {x.shape[1]: (at, x) for at, x in unit_vectors(batch["b_vector"])}
        for at, x in unit_vectors(batch["a_vector"]):
            if x.shape[1] in others:
                b_at, y = others[x.shape[1]]
                both, i, j = np.intersect1d(at, b_at, assume_unique=True, return_indices=True)
                linked[both] = np.einsum("ij,ij->i", x[i], y[j]) >= MIN_COSINE
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked))


def _count_links(blocks: pd.DataFrame) -> pd.DataFrame:
    """For each vector of one block, the vectors of another block of its group that it links with."""
    left, right = blocks[blocks["counted"]], blocks[~blocks["counted"]]
    if left.empty or right.empty:
        return pd.DataFrame({"id": [], "n": []})
    ((_, x),), ((_, y),) = (unit_vectors(pa.array(f["vector"], pa.list_(pa.float64()))) for f in (left, right))
    return pd.DataFrame({"id": left["id"], "n": (x @ y.T >= MIN_COSINE) @ right["copies"].to_numpy()})


def group_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The group of each vector: vec_id, n_links, component_id, kept.

    n_links counts the other vectors with a cosine of 0.9 or more, within the
    group; component_id is the smallest id that links lead to. Vectors that are
    null, empty or zero, or hold a null, NaN or infinite component, link with
    nothing, nor do those with a null id; rows that share an id are one vector
    each if they differ, and count once if they're equal.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()
    # Equal vectors have equal links: the smallest id stands for all.
    firsts = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "vector", "copies")
    firsts = checkpointed(firsts.mapInArrow(_add_signs, f"id long, vector array<double>, copies long, {', '.join(f'{p} long' for p in PARTS)}"))
    buckets = firsts.select("id", "vector").mapInArrow(_hash_cells, "key long, id long").distinct()

    def check(pairs: DataFrame) -> DataFrame:
        a, b = (firsts.select(F.col("id").alias(s), F.col("vector").alias(f"{s}_vector")) for s in "ab")
        return pairs.join(a, "a").join(b, "b").select("a", "b", "a_vector", "b_vector").mapInArrow(_confirm, "a long, b long")

    groups = checkpointed(link_buckets(shared_buckets(buckets), check, firsts.select("id", F.struct(*PARTS).alias("fact")), _may_link))
    # Within a group all links are counted, block by block; only counts leave a task.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(firsts, "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    counted = members.select("component", F.col("block").alias("i"), others.alias("j"), "id", "vector", "copies", F.lit(True).alias("counted"))
    against = members.select("component", others.alias("i"), F.col("block").alias("j"), "id", "vector", "copies", F.lit(False).alias("counted"))
    links = counted.unionByName(against).groupBy("component", "i", "j").applyInPandas(_count_links, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    facts = firsts.join(groups, "id", "left").join(links, "id", "left").select("vector", F.coalesce("component", "id").alias("component"), (F.coalesce("n", "copies") - 1).alias("n"))
    by_id = usable.join(facts, "vector").groupBy(F.col("id").alias("member")).agg(F.min("component").alias("component"), F.max("n").alias("n"))
    out = rows.select("id").join(by_id, F.col("id") == F.col("member"), "left")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
