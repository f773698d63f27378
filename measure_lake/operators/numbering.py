"""Row numbers within groups that may be very large.

A plain ``row_number()`` window puts a whole group in one task; one export's
rows for one year may be a large share of all rows.  ``number_rows`` splits each
group into blocks of consecutive positions, counts the rows of each block (a
small aggregate), turns the counts into starting offsets with a window over the
block counts, and numbers rows inside each bounded block.  No task ever holds
more than one block of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def number_rows(
    df: DataFrame,
    group_by: list[str],
    position: str,
    out: str = "row_index",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the 0-based rank of ``position`` within ``group_by`` (NULL keys group).

    ``position`` must be a non-negative integer, unique within a group (such as
    the position of a row in its source document).
    """
    block = F.floor(F.col(position) / F.lit(block_size)).cast("long")
    with_block = df.withColumn("_block", block)
    keys = group_by + ["_block"]
    counts = with_block.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_by).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("long")
    ).drop("_n")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    joined = with_block.alias("l").join(offsets.alias("r"), cond, "inner").select(
        "l.*", F.col("r._offset")
    )
    inner = Window.partitionBy(*keys).orderBy(position)
    return joined.withColumn(
        out, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long")
    ).drop("_block", "_offset")
