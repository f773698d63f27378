"""Loading exports into the typed, year-partitioned measurement table.

A load applies exports as snapshots: for every report year, the rows of the
newest valid export holding it replace whatever the table held for that
year, and a year is only ever replaced by a newer snapshot.  The
table's log names the export that each year comes from, so loads can run in any
order, be repeated, or be interrupted and rerun: rows are written aside, and the
years they replace are switched to them in one step at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.functions import parse_number, parse_year
from measure_lake.operators.numbering import number_rows
from measure_lake.operators.snapshots import year_winners
from measure_lake.schema import FIELDS, LOADED_COLUMNS, LOADED_DDL, ROW_WIDTH
from measure_lake.sinks.files import append_partitions, read_if_exists, staged_rows
from measure_lake.sinks.year_table import YearTable
from measure_lake.sources.envelopes import classify_exports, export_rows


def load_rows(docs: DataFrame) -> DataFrame:
    """Typed 22-cell rows of valid exports with ``fetched_at``, before any replacement.

    ``value_raw`` is the value text, ``value`` its number (NULL when not a
    number) and ``year`` the four-digit report year (NULL otherwise).
    """
    rows = export_rows(
        docs.select("export_id", "fetched_at", "http_status", "body"), keep=["fetched_at"]
    ).where(F.col("n_cells") == ROW_WIDTH)
    return (
        rows.withColumnRenamed("value", "value_raw")
        .withColumn("value", parse_number("value_raw"))
        .withColumn("year", parse_year("report_year"))
        .withColumn("row_pos", F.col("row_pos").cast("int"))
    )


def checked_rows(docs: DataFrame) -> DataFrame:
    """Every data element of exports as a typed row, and why rows or whole exports are set aside, in one parse.

    ``docs`` holds exports with ``n_columns``, the number of cells in a row, and
    ``places``, the cell position of each field (NULL if unknown); its other
    columns are carried along. ``reason`` is that of an invalid export,
    ``columns`` for an export without places, ``width`` for a row of another
    number of cells, else NULL. An export that is set aside has one row.
    """
    carried = [c for c in docs.columns if c not in ("export_id", "http_status", "body", "source_url", "landed_at", "n_columns", "places")]
    refused = F.coalesce("reason", F.when(F.col("places").isNull(), F.lit("columns")))
    known = classify_exports(docs).withColumn("refused", refused).withColumn("rows", F.when(refused.isNull(), F.col("rows")))
    rows = known.select("export_id", *carried, "n_columns", "places", "refused", F.posexplode_outer("rows").alias("row_pos", "cells")).where("row_pos is not null or refused is not null")
    fits = F.coalesce(F.array_size("cells") == F.col("n_columns"), F.lit(False))
    fields = [F.when(fits, F.get("cells", F.get("places", F.lit(i)))).alias("value_raw" if f == "value" else f) for i, f in enumerate(FIELDS)]
    named = rows.select("export_id", *carried, F.col("row_pos").cast("int").alias("row_pos"), F.coalesce("refused", F.when(~fits, F.lit("width"))).alias("reason"), *fields)
    return named.withColumn("value", parse_number("value_raw")).withColumn("year", parse_year("report_year"))


def loaded_table(spark: SparkSession, table_root: str, carried: str = "") -> YearTable:
    """The loaded table, with further columns if ``carried`` names them; its log keeps the export that each year comes from."""
    columns = LOADED_DDL + (f", {carried}" if carried else "")
    return YearTable(spark, table_root, columns, "win_fetched_at timestamp, win_export_id bigint")


def newer_years(spark: SparkSession, rows: DataFrame, table_root: str | None) -> DataFrame:
    """Per year, the newest snapshot in ``rows`` that is newer than what the table holds.

    Both the winners and the current versions have at most one row per year
    (a year is four digits or NULL: at most 10,001 rows).
    """
    winners = year_winners(rows)
    if table_root is None:
        return winners
    cur = loaded_table(spark, table_root).current().alias("c")
    w = winners.alias("w")
    return (
        w.join(F.broadcast(cur), F.col("w.year").eqNullSafe(F.col("c.year")), "left")
        .where(
            F.col("c.win_export_id").isNull()
            | (
                F.struct(F.col("w.win_fetched_at"), F.col("w.win_export_id"))
                > F.struct(F.col("c.win_fetched_at"), F.col("c.win_export_id"))
            )
        )
        .select("w.*")
    )


def select_winning_rows(rows: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows of the winning export of each year in ``newer`` (broadcast: bounded by years)."""
    cond = F.col("r.year").eqNullSafe(F.col("l.year")) & (
        F.col("l.export_id") == F.col("r.win_export_id")
    )
    return rows.alias("l").join(F.broadcast(newer.alias("r")), cond, "left_semi")


def apply_exports(
    spark: SparkSession,
    docs: DataFrame,
    table_root: str,
    after_replace: Callable[[DataFrame, DataFrame], None] | None = None,
) -> DataFrame:
    """Apply a set of exports to the table at ``table_root``; returns the years replaced."""
    return apply_rows(spark, load_rows(docs), table_root, after_replace)


def apply_rows(
    spark: SparkSession,
    rows: DataFrame,
    table_root: str,
    after_replace: Callable[[DataFrame, DataFrame], None] | None = None,
) -> DataFrame:
    """Apply typed export rows to the table at ``table_root``; returns the years replaced.

    Repeating the same load, or loading an older snapshot after a newer one,
    changes nothing.  ``after_replace`` gets the replaced years and their new
    rows and refreshes what is derived from them.  The years are switched last,
    so a load that was interrupted anywhere before does all its work when it is
    run again.
    """
    # Parsed once, into files that outlive an executor: the winners and the selected rows are read from them.
    with staged_rows(rows, f"{table_root}/_staged") as staged:
        return apply_staged(spark, staged, table_root, after_replace)


def apply_staged(
    spark: SparkSession,
    rows: DataFrame,
    table_root: str,
    after_replace: Callable[[DataFrame, DataFrame], None] | None = None,
    carried: str = "",
) -> DataFrame:
    """:func:`apply_rows` for rows that are cheap to read several times; ``carried`` declares further columns to keep."""
    table = loaded_table(spark, table_root, carried)
    newer = spark.createDataFrame(
        newer_years(spark, rows, table_root).select(F.col("year").cast("int"), "win_fetched_at", "win_export_id").collect(),
        "year int, win_fetched_at timestamp, win_export_id bigint",
    )
    numbered = number_rows(select_winning_rows(rows, newer), ["export_id", "year"], "row_pos")
    version = table.stage(numbered.select(*table.names))
    if after_replace is not None:
        after_replace(newer, table.staged(version))
    table.publish(version, newer)
    return newer


def read_loaded(spark: SparkSession, table_root: str, carried: str = "") -> DataFrame:
    """The loaded measurement table as it stands now."""
    return loaded_table(spark, table_root, carried).read()


def read_appended(spark: SparkSession, table_root: str) -> DataFrame:
    """The rows that :func:`append_exports` has written."""
    return read_if_exists(spark, table_root, LOADED_DDL)


def latest_snapshot_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """What a load of ``docs`` into an empty table holds, computed without writing."""
    rows = load_rows(docs)
    selected = select_winning_rows(rows, newer_years(spark, rows, None))
    return number_rows(selected, ["export_id", "year"], "row_pos")


def append_exports(docs: DataFrame, table_root: str) -> None:
    """Append every 22-cell row of every valid export under fresh file names.

    Nothing is replaced; loading the same exports twice doubles their rows.
    """
    with staged_rows(load_rows(docs), f"{table_root}/_staged") as rows:
        numbered = number_rows(rows, ["export_id", "year"], "row_pos")
        append_partitions(numbered.select(*LOADED_COLUMNS, "fetched_at"), table_root)


_KEYED_SCHEMA = (
    "measure_id string, measure_name string, county_fips string, report_year string, "
    "data_origin string, state_name string, county_name string, value_raw string, "
    "value double, export_id bigint, fetched_at timestamp"
)


def read_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a keyed table (the newest generation folder)."""
    return read_if_exists(spark, _current_generation(spark, root), _KEYED_SCHEMA)


def _generations(spark: SparkSession, root: str, finished: bool = False) -> list[str]:
    """Generation folders in order; with ``finished``, only those whose write succeeded."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    whole = lambda n: not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS"))
    return sorted(n for n in names if n.startswith("generation=") and whole(n))


def _current_generation(spark: SparkSession, root: str) -> str:
    gens = _generations(spark, root, finished=True)
    return f"{root}/{gens[-1]}" if gens else f"{root}/generation=000000"


def merge_into_keyed(spark: SparkSession, updates: DataFrame, root: str) -> None:
    """Merge keyed rows into the table at ``root``: per key, the newest snapshot wins.

    Each merge writes a new generation folder from the current one plus the
    updates, so a failed merge leaves the current generation intact and a
    repeated merge of the same updates yields the same rows.
    """
    from measure_lake.plans.exports import latest_by_key

    gens = _generations(spark, root)
    current = read_keyed(spark, root)
    merged = latest_by_key(current.unionByName(updates.select(*current.columns)))
    n = int(gens[-1].split("=")[1]) + 1 if gens else 1
    merged.write.parquet(f"{root}/generation={n:06d}")
