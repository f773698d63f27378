"""Extremes with all ties kept, total orders and top-n.

``extreme_rows`` answers "which group holds the largest (smallest) value" by
comparing each row with its partition's extreme.  When the partition is
global, the extreme is a scalar subquery evaluated once and compared as a
value, so no step ever gathers the whole input into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def extreme_rows(
    df: DataFrame,
    value: str,
    partition_by: list[str] | None = None,
    largest: bool = True,
    bounded_groups: bool = False,
) -> DataFrame:
    """Rows whose ``value`` equals the largest (or smallest) in their partition.

    NULL values never win; a partition with only NULL values gives no rows.
    With ``partition_by`` the extreme is computed per group by an aggregate
    and joined back on the group keys (NULL keys match each other); with
    ``bounded_groups`` (groups known to be small) a window computes it in
    the same pass instead.
    """
    agg = F.max if largest else F.min
    present = df.where(F.col(value).isNotNull())
    if not partition_by:
        # A scalar subquery: the extreme is computed once and compared as a value.
        return present.where(F.col(value) == present.select(agg(value)).scalar())
    if bounded_groups:
        # Each group is known to be small (already aggregated rows), so one
        # window pass replaces a second aggregate and join over the input.
        w = Window.partitionBy(*partition_by)
        best = present.withColumn("_best", agg(value).over(w))
        return best.where(F.col(value) == F.col("_best")).drop("_best")
    best = present.groupBy(*partition_by).agg(agg(value).alias("_best"))
    keys = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in partition_by]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    cond = cond & (F.col(f"l.{value}") == F.col("r._best"))
    return present.alias("l").join(best.alias("r"), cond, "left_semi")


def sort_keys(order: list[tuple[str, bool]]) -> list[Column]:
    """Sort columns with NULLs last in both directions: ``[(name, ascending)]``."""
    return [
        F.asc_nulls_last(c) if ascending else F.desc_nulls_last(c)
        for c, ascending in order
    ]


def top_n(df: DataFrame, order: list[tuple[str, bool]], n: int) -> DataFrame:
    """The first ``n`` rows of a total order with a 1-based ``rank`` column.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition, so only ``n`` rows per task move.
    """
    keys = sort_keys(order)
    head = df.orderBy(*keys).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
