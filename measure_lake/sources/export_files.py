"""Export files as the publisher delivers them: whole JSON documents in a folder.

A file's name says when it was fetched and which export it is, such as
``20240131T235959123456Z-17.json``. Files may fill any number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAME_PATTERN = r"^([0-9]{8}T[0-9]{12})Z-([0-9]+)[.]json$"


def read_export_files(spark: SparkSession, folder: str, stream: bool = False, max_files_per_trigger: int = 1000) -> DataFrame:
    """The folder's JSON files as exports, with ``file_name``; as a stream that takes each file once, or all at once.

    ``export_id`` and ``fetched_at`` come from the name, ``landed_at`` is the
    file's time of change. A file whose name doesn't tell both has a NULL status,
    so that no load takes it. Spark's readers skip files of no bytes at all:
    :func:`empty_files` lists them.
    """
    if stream:
        files = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).schema("value string")
    else:
        files = spark.read.schema("value string")
    rows = files.option("wholetext", "true").option("pathGlobFilter", "*.json").format("text").load(folder)
    rows = rows.select(F.col("value").alias("body"), F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at"))
    time = F.regexp_extract("file_name", NAME_PATTERN, 1)
    # Digits only: date and time to the second, then microseconds.
    fetched = F.try_to_timestamp(F.concat(F.substring(time, 1, 15), F.lit("."), F.substring(time, 16, 6), F.lit("Z")), F.lit("yyyyMMdd'T'HHmmss.SSSSSSX"))
    export_id = F.regexp_extract("file_name", NAME_PATTERN, 2).try_cast("bigint")
    named = rows.withColumn("fetched_at", fetched).withColumn("export_id", export_id)
    return named.withColumn("http_status", F.when(F.col("fetched_at").isNotNull() & F.col("export_id").isNotNull(), 200))


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` of the folder's JSON files without any bytes."""
    files = spark.read.schema("value string").option("wholetext", "true").option("pathGlobFilter", "*.json").format("text").load(folder)
    listed = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in files.inputFiles()], "file_name string")
    return listed.join(files.select("_metadata.file_name"), "file_name", "left_anti")
