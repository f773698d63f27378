"""Snapshot semantics: which export's rows stand for each report year.

Exports are full snapshots of the years they hold.  For each year the rows of
the newest valid export (by ``fetched_at``, ties by the higher ``export_id``)
replace every older snapshot of that year.

The winner of a year is found with a small aggregate: one ``max(struct)`` per
year, partially aggregated before the shuffle.  A year is four digits or NULL,
so the winners table has at most 10,001 rows and is broadcast to select the
winning rows without shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on distinct years (four-digit text or NULL): the broadcast bound.
MAX_YEARS = 10_001


def version(fetched_at: str = "fetched_at", export_id: str = "export_id"):
    """Comparable snapshot version: later fetch wins, then the higher export id."""
    return F.struct(F.col(fetched_at).alias("fetched_at"), F.col(export_id).alias("export_id"))


def year_winners(rows: DataFrame, year: str = "year") -> DataFrame:
    """Per year, the newest export holding it: ``year, win_fetched_at, win_export_id``."""
    return (
        rows.groupBy(year)
        .agg(F.max(version()).alias("_v"))
        .select(
            F.col(year),
            F.col("_v.fetched_at").alias("win_fetched_at"),
            F.col("_v.export_id").alias("win_export_id"),
        )
    )


def latest_export(docs: DataFrame) -> DataFrame:
    """The single newest valid export (one row), for loads of only the latest fetch."""
    best = docs.where(F.col("valid")).agg(F.max(version()).alias("_v"))
    return docs.join(
        F.broadcast(best), F.col("export_id") == F.col("_v.export_id"), "left_semi"
    )
