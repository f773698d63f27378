"""Structured Streaming loads of landed exports.

Exports land as files (the ``export_docs`` columns, one or more exports per
file) in a landing folder.  The streaming load reads them in arrival order
and, per micro-batch:

1. writes the batch's rejects (invalid exports, failing rows) to a quarantine
   table partitioned by batch id, replacing that batch's partition;
2. applies the batch's exports as snapshots to the year-partitioned table
   (:func:`measure_lake.plans.loads.apply_exports`): a year is replaced only
   by a newer snapshot, so late, older exports change nothing;
3. recomputes per-(year, state) totals of the watched measure for exactly the
   years that were replaced, replacing those year partitions;
4. optionally keeps partial results of the seven reports, for the replaced years
   only, and stores the reports that follow from those of all years.

Every step replaces what it writes, keyed by batch or by year, so a batch
that is run again after a failure or restart leaves the same state: the
file source's offset log replays exactly the same files for a batch id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from measure_lake.plans import reports as R
from measure_lake.plans.exports import _reasons
from measure_lake.plans.loads import apply_exports, read_loaded
from measure_lake.schema import EXPORT_DOCS_DDL, OZONE_DAYS
from measure_lake.sinks.files import read_if_exists, replace_partitions
from measure_lake.sinks.year_table import YearTable
from measure_lake.sources.envelopes import classify_exports, name_cells, unnest_rows

QUARANTINE_DDL = (
    "export_id bigint, row_pos int, reason string, raw string, landed_at timestamp, batch_id bigint"
)
TOTALS_DDL = "state_name string, total_value double, rows bigint, year int"


def read_landed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed export files as a stream, oldest first, with a fixed schema."""
    return (
        spark.readStream.schema(EXPORT_DOCS_DDL)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def quarantine_rows(docs: DataFrame) -> DataFrame:
    """Rejects of a set of exports: one row per invalid export and per failing row and reason."""
    classified = classify_exports(docs)
    bad_exports = classified.where(~F.col("valid")).select(
        "export_id",
        F.lit(None).cast("int").alias("row_pos"),
        "reason",
        F.lit(None).cast("string").alias("raw"),
        "landed_at",
    )
    rows = name_cells(unnest_rows(classified, keep=["landed_at"]))
    bad_rows = _reasons(rows).select("export_id", "row_pos", "reason", "raw", "landed_at")
    return bad_exports.unionByName(bad_rows)


class ExportLoad:
    """The per-batch work of the streaming load, with the locations it writes."""

    def __init__(self, out_root: str, measure: str = OZONE_DAYS, refresh_reports: bool = True):
        self.table_root = f"{out_root}/table"
        self.quarantine_root = f"{out_root}/quarantine"
        self.totals_root = f"{out_root}/year_state_totals"
        self.partials_root = f"{out_root}/partial_results"
        self.reports_root = f"{out_root}/reports"
        self.measure = measure
        self.refresh_reports = refresh_reports

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            replace_partitions(
                quarantine_rows(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                self.quarantine_root,
                partition_by="batch_id",
            )
            apply_exports(spark, batch, self.table_root, self._refresh_derived)
        finally:
            batch.unpersist()
        if self.refresh_reports:
            R.store_reports(spark, self.partials(spark).read(), self.reports_root)

    def partials(self, spark: SparkSession) -> YearTable:
        """What the reports need of each year."""
        return YearTable(spark, self.partials_root, R.PARTIALS_DDL)

    def _refresh_derived(self, replaced: DataFrame, rows: DataFrame) -> None:
        """Recompute what is kept per year, for the replaced years only, from their new rows."""
        self._refresh_totals(replaced, rows)
        if self.refresh_reports:
            self.partials(rows.sparkSession).replace(R.partial_results(rows))

    def _refresh_totals(self, replaced: DataFrame, rows: DataFrame) -> None:
        """Recompute (year, state) totals of the watched measure for the replaced years from their new rows."""
        years = replaced.select("year")
        totals = (
            rows.where(F.col("measure_name") == F.lit(self.measure))
            .groupBy("year", "state_name")
            .agg(F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("rows"))
        )
        # A replaced year may no longer hold the measure: keep an empty marker row
        # so its partition is replaced too.
        marker = years.select(
            F.lit(None).cast("string").alias("state_name"),
            F.lit(None).cast("double").alias("total_value"),
            F.lit(0).cast("long").alias("rows"),
            F.col("year"),
        )
        replace_partitions(
            totals.select("state_name", "total_value", "rows", "year").unionByName(marker),
            self.totals_root,
        )


def start_export_load(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    checkpoint_dir: str,
    measure: str = OZONE_DAYS,
    refresh_reports: bool = True,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the streaming load; ``available_now`` processes what has landed and stops."""
    writer = (
        read_landed(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(ExportLoad(out_root, measure, refresh_reports))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def loaded_table(spark: SparkSession, out_root: str) -> DataFrame:
    return read_loaded(spark, f"{out_root}/table")


def quarantine_table(spark: SparkSession, out_root: str) -> DataFrame:
    return read_if_exists(spark, f"{out_root}/quarantine", QUARANTINE_DDL)


def state_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Current per-state totals of the watched measure, from the per-year totals."""
    per_year = read_if_exists(spark, f"{out_root}/year_state_totals", TOTALS_DDL).where(
        F.col("rows") > 0
    )
    return per_year.groupBy("state_name").agg(F.sum("total_value").alias("total_value"))


def stored_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """The seven reports as stored after the last batch, in long form."""
    return R.stored_reports(spark, f"{out_root}/reports")


# --- Landing windows -----------------------------------------------------------


def landing_counts(docs: DataFrame) -> DataFrame:
    """Exports, valid exports and data rows per one-hour window of landing time."""
    classified = classify_exports(docs)
    return classified.groupBy(F.window("landed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("exports"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_exports"),
        F.sum(F.coalesce(F.array_size("rows"), F.lit(0))).cast("long").alias("data_rows"),
    )


def _write_windows(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "exports",
        "valid_exports",
        "data_rows",
    ).write.mode("overwrite").parquet(path)


def start_landing_windows(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Stateful hourly counts of landed exports; every export counts in its own hour.

    No watermark is set, so a late arrival still updates its window; the
    state holds one row per hour that has seen an export.  Each batch
    rewrites the full, current result (complete mode).
    """
    counts = landing_counts(read_landed(spark, landing_dir, max_files_per_trigger))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda b, i: _write_windows(b, i, out_path))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
