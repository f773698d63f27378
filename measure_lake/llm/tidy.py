"""Jobs whose shuffle files are removed when they end.

A search that follows links runs many small jobs. Spark keeps the shuffle files of
each until the driver happens to collect garbage, which fills the executors' disks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_tidily[T](df: DataFrame, action: Callable[[DataFrame], T]) -> T:
    """action(df), without the shuffle files that it leaves; the session's own setting is put back."""
    conf = df.sparkSession.conf
    before = conf.get(SETTING)
    conf.set(SETTING, "true")
    try:
        return action(df.select("*"))  # a new query, which takes up the setting
    finally:
        conf.set(SETTING, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """df as a checkpoint in the session's shared folder."""
    return run_tidily(df, lambda d: d.checkpoint())
