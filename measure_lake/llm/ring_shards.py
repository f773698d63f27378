"""Sharding on a consistent-hash ring whose shards have bounded loads.

The ring has a fixed number of cells. Each shard owns many stretches of it
(virtual nodes), and each row falls in the cell of its key's hash. A shard takes
rows up to its bound; rows of a full shard continue clockwise to the next shard
with room. The bounds add up to the number of rows, so row counts differ by one
at most, and a change in the number of shards moves few rows beyond those that
the new balance needs.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_BITS = 14


def clockwise_shards(n_shards: int, virtual_nodes: int) -> list[list[int]]:
    """For each cell of the ring, all shards in the order in which they follow clockwise."""
    spot = lambda shard, node: int.from_bytes(blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) >> (64 - CELL_BITS)
    nodes = sorted({spot(s, v): s for v in range(virtual_nodes) for s in range(n_shards)}.items())
    ends, owners = [e for e, _ in nodes], [s for _, s in nodes]
    orders = [list(dict.fromkeys(owners[i:] + owners[:i] + list(range(n_shards)))) for i in range(len(owners))]
    return [orders[bisect_left(ends, cell) % len(ends)] for cell in range(1 << CELL_BITS)]


def place_cells(counts: dict[int, int], n_shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, rank after the last, shard, first slot): where each cell's rows go.

    Every shard first takes from its own cells, in ring order, up to its bound.
    What is left of a cell goes on clockwise.
    """
    share, more = divmod(sum(counts.values()), n_shards)
    bound = [share + (s < more) for s in range(n_shards)]
    orders = clockwise_shards(n_shards, virtual_nodes)
    used, taken, pieces = [0] * n_shards, dict.fromkeys(counts, 0), []

    def put(cell: int, shard: int) -> None:
        if take := min(counts[cell] - taken[cell], bound[shard] - used[shard]):
            pieces.append((cell, taken[cell], taken[cell] + take, shard, used[shard]))
            taken[cell] += take
            used[shard] += take

    for cell in sorted(counts):
        put(cell, orders[cell][0])
    for cell in sorted(counts):
        for shard in orders[cell][1:]:
            put(cell, shard)
    return pieces


def assign_shards(spark: SparkSession, docs: DataFrame, n_shards: int = 8, virtual_nodes: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of each row, with the size and checksum of its text.

    Slots run from 0 without gaps in each shard. Only the row count of each
    ring cell (16,384 at most) reaches the driver, and rows are ranked within
    their cell, so no task holds a whole shard. Equal rows each get a slot of
    their own; a null text counts as empty, null ids share a cell.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - CELL_BITS).cast("int").alias("cell"),
    )
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    places = spark.createDataFrame(place_cells(counts, n_shards, virtual_nodes), "cell int, first long, after long, shard int, first_slot long")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")) - 1)
    within = (ranked["cell"] == places["cell"]) & (ranked["rank"] >= places["first"]) & (ranked["rank"] < places["after"])
    return ranked.join(F.broadcast(places), within).select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
