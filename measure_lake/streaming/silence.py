"""Warnings about sources that have gone too long without a valid export.

For each source a wait starts with its first export, and anew with every valid one.
A wait that isn't ended within the time limit gives one warning, as soon as any
source's export lands after its end. The landing time is the only clock.

After each batch the open waits, one row per source, are stored under the batch's
number, and so are its warnings. A batch that runs again starts from the waits
before it and replaces both, so nothing is lost or told twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from measure_lake.sinks.files import read_if_exists, replace_partitions, staged_rows
from measure_lake.sources.envelopes import classify_exports
from measure_lake.streaming.exports import read_landed

WAITS_DDL = "source_url string, silent_since timestamp, failures bigint, warned boolean, batch_id bigint"
WARNINGS_DDL = "source_url string, silent_since timestamp, due_at timestamp, failures bigint, batch_id bigint"


def follow_waits(waits: DataFrame, landed: DataFrame, max_hours: int) -> DataFrame:
    """Every wait that is open or that landed exports start: source_url, silent_since, due_at, failures, warned, next_start.

    waits: the open waits so far; landed: source_url, landed_at, valid. The
    exports must land after all that the waits have seen, or at the same time.
    """
    limit = max_hours * 3_600_000_000
    events = landed.groupBy("source_url", "landed_at").agg(F.bool_or("valid").alias("starts"), F.count_if(~F.col("valid")).alias("failures"))
    events = events.withColumn("known", F.lit(False)).withColumn("warned", F.lit(False))
    known = waits.select("source_url", F.col("silent_since").alias("landed_at"), F.lit(True).alias("starts"), "failures", F.lit(True).alias("known"), "warned")
    # A wait and exports that land the moment it starts are one.
    rows = events.unionByName(known).groupBy("source_url", "landed_at").agg(*[f(c).alias(c) for f, c in ((F.bool_or, "starts"), (F.sum, "failures"), (F.bool_or, "known"), (F.bool_or, "warned"))])
    rows = rows.withColumn("at", F.unix_micros("landed_at"))
    by_source = Window.partitionBy("source_url").orderBy("at")
    within = by_source.rangeBetween(Window.currentRow, limit)
    first = F.row_number().over(by_source) == 1
    rows = rows.withColumn("n", F.sum("failures").over(within)).withColumn("starts", F.col("starts") | first)
    return rows.where("starts").select(
        "source_url",
        F.col("landed_at").alias("silent_since"),
        F.timestamp_micros(F.col("at") + limit).alias("due_at"),
        F.col("n").alias("failures"),
        "warned",
        F.lead("landed_at").over(by_source).alias("next_start"),
    )


class SilenceWatch:
    """The work of one batch, with the locations it writes."""

    def __init__(self, out_root: str, max_hours: int = 24):
        self.waits_root, self.warnings_root, self.max_hours = f"{out_root}/waits", f"{out_root}/warnings", max_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_if_exists(spark, self.waits_root, WAITS_DDL).where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        landed = classify_exports(batch.select("source_url", "landed_at", "http_status", "body")).select("source_url", "landed_at", "valid")
        with staged_rows(landed, f"{self.waits_root}/_staged") as landed:
            now = landed.agg(F.max("landed_at")).first()[0]
            if now is None:
                return
            waits = follow_waits(earlier.where(F.col("batch_id") == F.lit(last)), landed, self.max_hours)
            due = (F.col("due_at") < F.lit(now)) & (F.col("next_start").isNull() | (F.col("next_start") > F.col("due_at")))
            numbered = waits.withColumn("due", due).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            replace_partitions(numbered.where("due and not warned").select("source_url", "silent_since", "due_at", "failures", "batch_id"), self.warnings_root, "batch_id")
            still_open = numbered.where("next_start is null")
            replace_partitions(still_open.select("source_url", "silent_since", "failures", (F.col("warned") | F.col("due")).alias("warned"), "batch_id"), self.waits_root, "batch_id")


def start_silence_watch(spark: SparkSession, landing_dir: str, out_root: str, checkpoint_dir: str, max_hours: int = 24, available_now: bool = True, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Watch a folder where exports land; every batch must hold exports that land after those before it."""
    writer = read_landed(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(SilenceWatch(out_root, max_hours)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def warnings(spark: SparkSession, out_root: str) -> DataFrame:
    """All warnings so far: source_url, silent_since, due_at, failures."""
    return read_if_exists(spark, f"{out_root}/warnings", WARNINGS_DDL).drop("batch_id")
