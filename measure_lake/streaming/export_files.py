"""Loading a folder of published export files into the measurement table, at once or as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from measure_lake.plans.loads import apply_staged, checked_rows, read_loaded
from measure_lake.schema import FIELDS, ROW_WIDTH, SKIPPED_CELLS
from measure_lake.sinks.files import read_if_exists, replace_partitions, staged_rows
from measure_lake.sources.export_files import empty_files, read_export_files

CARRIED = "file_name string"
SET_ASIDE_DDL = "file_name string, export_id bigint, row_pos int, reason string, batch_id bigint"
WHOLE_FOLDER = -1


def load_files(exports: DataFrame, batch_id: int, out_root: str) -> None:
    """Apply some files to the table under ``out_root``; invalid files and rows are set aside with a reason.

    Loading files again, or in another order, leaves the same table.
    """
    places = F.array(*[F.lit(SKIPPED_CELLS + i) for i in range(len(FIELDS))])
    rows = checked_rows(exports.withColumn("n_columns", F.lit(ROW_WIDTH)).withColumn("places", places))
    with staged_rows(rows, f"{out_root}/_staged") as staged:
        aside = staged.where("reason is not null").select("file_name", "export_id", "row_pos", "reason", F.lit(batch_id).cast("bigint").alias("batch_id"))
        replace_partitions(aside, f"{out_root}/set_aside", partition_by="batch_id")
        apply_staged(exports.sparkSession, staged.where("reason is null").drop("reason"), f"{out_root}/table", carried=CARRIED)


def load_folder(spark: SparkSession, folder: str, out_root: str) -> None:
    """Load all files of a folder at once. Empty files are set aside too."""
    load_files(read_export_files(spark, folder), WHOLE_FOLDER, out_root)
    empty = empty_files(spark, folder).select("file_name", F.lit(None).cast("bigint").alias("export_id"), F.lit(None).cast("int").alias("row_pos"), F.lit("empty").alias("reason"))
    replace_partitions(empty.withColumn("batch_id", F.lit(WHOLE_FOLDER - 1).cast("bigint")), f"{out_root}/set_aside", partition_by="batch_id")


def start_file_load(spark: SparkSession, folder: str, out_root: str, checkpoint_dir: str, available_now: bool = True, processing_time: str = "1 minute", max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Load files as they land, each once, also after a restart from the checkpoint."""
    files = read_export_files(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger)
    writer = files.writeStream.foreachBatch(lambda batch, batch_id: load_files(batch, batch_id, out_root)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def loaded_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The table, with the name of the file that each row comes from."""
    return read_loaded(spark, f"{out_root}/table", CARRIED)


def set_aside(spark: SparkSession, out_root: str) -> DataFrame:
    return read_if_exists(spark, f"{out_root}/set_aside", SET_ASIDE_DDL)
