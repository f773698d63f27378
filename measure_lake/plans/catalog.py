"""Catalog jobs: register stored files as a partitioned table, sync partitions, run SQL.

Partitions are registered from the file listing: only ``year=<digits>``
directories count, which leaves out attempt folders, markers and directories
whose year is blank or not a whole number.  SQL runs with bound parameters,
never with values pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.functions import is_header_line
from measure_lake.schema import FIELDS

STORED_TABLE_DDL = (
    "source_file string, row_index string, "
    + ", ".join(f"{f} string" for f in FIELDS)
    + ", year int"
)


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    columns_ddl: str = STORED_TABLE_DDL,
    fmt: str = "parquet",
) -> str:
    """Create the database and a ``year``-partitioned table over ``location`` if absent.

    Registering again changes nothing.  Returns the qualified table name.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})
    name = f"{database}.{table}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING {fmt} "
        f"PARTITIONED BY (year) LOCATION {_quote_path(location)}",
        args={"name": name},
    )
    return name


def discover_partitions(spark: SparkSession, table: str, location: str, root_listing: DataFrame | None = None) -> DataFrame:
    """Register every ``year=<digits>`` directory under ``location`` as a partition.

    With ``root_listing`` (``file_path`` relative to ``location``) the
    directories come from that listing; otherwise Spark lists the location.
    A directory keeps its own spelling of the year (``year=02008`` is 2008);
    two directories of one year raise an error, as a partition has one location.
    Returns the registered years.
    """
    if root_listing is None:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location).select(
            F.col("path").alias("file_path")
        )
        prefix = location.rstrip("/") + "/"
        files = files.select(F.expr(f"substring_index(file_path, {_quote_path(prefix)}, -1)").alias("file_path"))
    else:
        files = root_listing
    pattern = r"(^|/)year=([0-9]+)/[^/._][^/]*$"
    years = (
        files.where(F.col("file_path").rlike(pattern))
        .where(~F.col("file_path").rlike(r"(^|/)[._][^/]*/"))
        .select(F.regexp_extract("file_path", pattern, 2).alias("text"))
        .select(F.col("text").try_cast("int").alias("year"), "text")
        .where("year is not null")
        .groupBy("year")
        .agg(F.array_sort(F.collect_set("text")).alias("texts"))
        .orderBy("year")
    )
    found = {r["year"]: r["texts"] for r in years.collect()}
    if double := [texts for texts in found.values() if len(texts) > 1]:
        raise ValueError(f"several directories for one year: {double}")
    for y, (text,) in found.items():
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS PARTITION (year={int(y)}) "
            f"LOCATION {_quote_path(location.rstrip('/') + f'/year={text}')}",
            args={"name": table},
        )
    return spark.createDataFrame([(y,) for y in found], "year int")


def registered_rows(spark: SparkSession, table: str) -> DataFrame:
    """What the registered table reads, header lines skipped."""
    return spark.table(table).where(~is_header_line())


def run_sql(spark: SparkSession, text: str, args: dict | None = None, database: str | None = None) -> DataFrame:
    """Run a caller's SQL with bound ``:name`` parameters, optionally in ``database``.

    The session's current database is restored afterwards.
    """
    previous = spark.catalog.currentDatabase()
    if database:
        spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(text, args=args or {})
    finally:
        spark.catalog.setCurrentDatabase(previous)
