"""Writers for year-partitioned tables and CSV files.

CSV options are shared by writer and reader so text survives a round trip:
quotes escape by doubling, outer spaces are kept, and quoted fields may hold
commas and line breaks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Options for quote-aware CSV, used for both writing and reading.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def replace_partitions(df: DataFrame, root: str, partition_by: str = "year", fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Dynamic partition overwrite stages the output and swaps each touched
    partition directory at job commit; partitions the data does not hold are
    left untouched, so repeating a write is harmless.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .format(fmt)
        .save(root)
    )


def append_partitions(df: DataFrame, root: str, partition_by: str = "year", fmt: str = "parquet") -> None:
    """Append ``df`` under fresh, uniquely named files; earlier files stay untouched."""
    df.write.mode("append").partitionBy(partition_by).format(fmt).save(root)


@contextmanager
def staged_rows(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """rows as files in a new directory under ``folder``, which is removed at the end of the block."""
    spark, path = rows.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        made_here = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made_here.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made_here, True)


def schema_ddl(df: DataFrame) -> str:
    """The columns of df, for reading back what was written from it even if that is nothing."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def read_if_exists(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` when nothing is there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def write_csv(df: DataFrame, path: str, header: bool = True, partition_by: str | None = None, **options: str) -> None:
    """Quote-aware UTF-8 CSV with the shared options, and others where given."""
    w = df.write.mode("overwrite").options(**CSV_OPTIONS | options).option("header", str(header).lower())
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True, multi_line: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a fixed schema, never inferring.

    ``multi_line`` keeps quoted line breaks inside a field; it makes each file
    one split, so turn it off for large files known to hold no line breaks.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )
