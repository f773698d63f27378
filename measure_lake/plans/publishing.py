"""Publishing years only when they keep most of their data.

Every export is checked year by year against the version that is published at
that moment: a version with far fewer usable values is held back, and later
exports are still compared with the published one.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.operators.numbering import number_rows
from measure_lake.operators.sizes import small_side
from measure_lake.plans.loads import load_rows, select_winning_rows
from measure_lake.schema import LOADED_COLUMNS, LOADED_DDL
from measure_lake.sinks.files import read_if_exists, replace_partitions, staged_rows
from measure_lake.sinks.year_table import YearTable

DECISIONS_DDL = "export_id bigint, fetched_at timestamp, year int, usable_rows bigint, published boolean, previous_export_id bigint"


def published_table(spark: SparkSession, root: str) -> YearTable:
    return YearTable(spark, f"{root}/published", LOADED_DDL, "win_fetched_at timestamp, win_export_id bigint, usable_rows bigint")


def held_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all years that were held back, by export."""
    return read_if_exists(spark, f"{root}/held", LOADED_DDL)


def decide_versions(versions: DataFrame, min_share: float) -> DataFrame:
    """Which versions of each year pass, in the order they were fetched.

    versions: export_id, fetched_at, year, usable_rows, and the published
    version to start from (win_export_id, win_usable_rows), NULL if none. A
    year's versions are one small row per export.
    """

    def decide(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values(["fetched_at", "export_id"])
        first = year.iloc[0]
        last, usable = (None, 0) if pd.isna(first["win_export_id"]) else (int(first["win_export_id"]), int(first["win_usable_rows"]))
        previous, published = [], []
        for export_id, rows in zip(year["export_id"], year["usable_rows"], strict=True):
            previous.append(last)
            published.append(last is None or rows >= min_share * usable)
            if published[-1]:
                last, usable = int(export_id), int(rows)
        return year.assign(published=published, previous_export_id=pd.array(previous, dtype="Int64"))[["export_id", "fetched_at", "year", "usable_rows", "published", "previous_export_id"]]

    return versions.groupBy("year").applyInPandas(decide, DECISIONS_DDL)


def publish_checked_years(spark: SparkSession, docs: DataFrame, root: str, min_share: float = 0.5) -> DataFrame:
    """Publish the years of new exports that pass the check; returns the decision for every export and year.

    A year passes if nothing of it is published, or if it has at least
    ``min_share`` times as many usable values as the published version. Exports
    no newer than a year's published version are left out, so a repeated run
    changes nothing. All passing years are published at once; rows of those
    held back go to a table of their own.
    """
    table = published_table(spark, root)
    with staged_rows(load_rows(docs), f"{root}/_staged") as rows:
        versions = rows.groupBy("export_id", "fetched_at", "year").agg(F.count("value").alias("usable_rows")).alias("v")
        now = table.current().select("year", "win_fetched_at", "win_export_id", F.col("usable_rows").alias("win_usable_rows")).alias("c")
        newer = F.col("win_export_id").isNull() | (F.struct("v.fetched_at", "v.export_id") > F.struct(F.col("win_fetched_at").alias("fetched_at"), F.col("win_export_id").alias("export_id")))
        versions = versions.join(F.broadcast(now), F.col("v.year").eqNullSafe(F.col("c.year")), "left").where(newer).select("v.*", "win_export_id", "win_usable_rows")
        path = f"{root}/decisions/run={uuid.uuid4().hex}"
        decide_versions(versions, min_share).write.parquet(path)
        decisions = spark.read.schema(DECISIONS_DDL).parquet(path)

        held = small_side(decisions.where("not published").select("export_id", "year").alias("h"))
        same = (F.col("r.export_id") == F.col("h.export_id")) & F.col("r.year").eqNullSafe(F.col("h.year"))
        numbered = lambda df: number_rows(df, ["export_id", "year"], "row_pos").select(*LOADED_COLUMNS, "fetched_at")
        replace_partitions(numbered(rows.alias("r").join(held, same, "left_semi")), f"{root}/held", partition_by="export_id")

        last = F.max_by(F.struct("fetched_at", "export_id", "usable_rows"), F.struct("fetched_at", "export_id")).alias("last")
        winners = decisions.where("published").groupBy("year").agg(last)
        winners = winners.select("year", F.col("last.fetched_at").alias("win_fetched_at"), F.col("last.export_id").alias("win_export_id"), F.col("last.usable_rows").alias("usable_rows"))
        table.publish(table.stage(numbered(select_winning_rows(rows, winners))), winners)
    return decisions
