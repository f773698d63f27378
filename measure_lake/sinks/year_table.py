"""Year-partitioned tables whose years are replaced atomically.

Rows are first written to a directory of their own, ``version=<name>/year=<y>``,
which no reader looks at. A log under ``_years`` then names the directory that
holds each replaced year from now on. Every replacement adds one small file to the
log, which appears whole or not at all: readers see a year's old rows or its new
ones, and all years of one replacement change together. A write that stops halfway
leaves the table as it was.

Superseded directories stay, so a query that has started can finish; they can be
deleted by age. A table takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from measure_lake.sinks.files import read_if_exists

LOG_DDL = "year int, version string, seq bigint"
NULL_YEAR = "__HIVE_DEFAULT_PARTITION__"


class YearTable:
    """The table at ``root``; ``columns`` is its schema (``year`` included), ``facts`` what its log keeps about a year."""

    def __init__(self, spark: SparkSession, root: str, columns: str, facts: str = ""):
        self.spark, self.root, self.columns = spark, root.rstrip("/"), columns
        self.log_root = f"{self.root}/_years"
        self.names = spark.createDataFrame([], columns).columns
        self.log_ddl = LOG_DDL + (f", {facts}" if facts else "")

    def current(self) -> DataFrame:
        """Per year, the log's newest entry. A year is four digits or NULL: 10,001 rows at most."""
        newest = Window.partitionBy("year").orderBy(F.desc("seq"))
        log = read_if_exists(self.spark, self.log_root, self.log_ddl)
        return log.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")

    def _read(self, places: list[tuple[str, int | None]]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.columns)
        paths = [f"{self.root}/version={version}/year={NULL_YEAR if year is None else year}" for version, year in places]
        return self.spark.read.schema(self.columns).option("basePath", self.root).parquet(*paths).select(*self.names, "_metadata")

    def read(self, with_files: bool = False) -> DataFrame:
        """The rows of all years as they stand now; ``with_files`` adds ``_file``, the file of each row."""
        rows = self._read([(r["version"], r["year"]) for r in self.current().collect()])
        if "_metadata" not in rows.columns:
            return rows.withColumn("_file", F.lit(None).cast("string")) if with_files else rows
        return (rows.withColumn("_file", F.col("_metadata.file_path")) if with_files else rows).drop("_metadata")

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a directory of their own, unseen by readers; returns its name."""
        version = f"v-{uuid.uuid4().hex}"
        rows.write.partitionBy("year").parquet(f"{self.root}/version={version}")
        return version

    def staged(self, version: str) -> DataFrame:
        """The rows of one staged directory."""
        return read_if_exists(self.spark, f"{self.root}/version={version}", self.columns)

    def publish(self, version: str, years: DataFrame | None = None) -> None:
        """Let the staged rows stand for their years; ``years`` holds some of them, with the table's facts."""
        if years is None:
            years = self.staged(version).select("year").distinct()
        last = read_if_exists(self.spark, self.log_root, self.log_ddl).agg(F.max("seq")).first()[0] or 0
        names = self.spark.createDataFrame([], self.log_ddl).columns
        entries = years.withColumn("version", F.lit(version)).withColumn("seq", F.lit(last + 1).cast("bigint"))
        entries.select(names).coalesce(1).write.mode("append").parquet(self.log_root)

    def replace(self, rows: DataFrame) -> None:
        """Replace exactly the years that rows hold."""
        self.publish(self.stage(rows))
