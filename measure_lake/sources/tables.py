"""Reading the input tables and choosing where jobs write intermediate files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from measure_lake.schema import STORED_COLUMNS

TABLE_NAMES = ("export_docs", "export_columns", "stored_files", "stored_rows")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored text table, as rows with its file, directory year and fields."""
    return read_table(spark, tables_dir, "stored_rows").select(*STORED_COLUMNS)


def export_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched exports, spread over tasks by their id.

    A file may hold hundreds of large bodies in one piece. The task that reads it
    hands them on, so that no task has to hold that piece beside a parsed body.
    """
    return read_table(spark, tables_dir, "export_docs").repartition("export_id")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or staging files put them under this
    folder, never on a machine-local path.  The setting is read from the
    session; a checkpoint folder set on the ``SparkContext`` also serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write files need a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"
