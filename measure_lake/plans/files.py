"""File-level jobs: CSV staging, positional scans, per-year files, conversion and compaction.

Every job writes through Spark's writers and commit protocol. Years of a stored
table are replaced atomically (:mod:`measure_lake.sinks.year_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.functions import is_header_line, is_shifted, parse_number
from measure_lake.operators.snapshots import latest_export
from measure_lake.plans.loads import load_rows, newer_years, select_winning_rows
from measure_lake.schema import FIELDS, ROW_WIDTH
from measure_lake.sinks.files import read_csv, read_if_exists, schema_ddl, write_csv
from measure_lake.sinks.year_table import YearTable
from measure_lake.sources.envelopes import classify_exports, export_rows

_STAGING_SCHEMA = "row_pos bigint, " + ", ".join(f"{f} string" for f in FIELDS)
_POSITIONAL_SCHEMA = "row_index string, " + ", ".join(f"{f} string" for f in FIELDS)


def named_rows(docs: DataFrame) -> DataFrame:
    """22-cell rows of valid exports with their fourteen named fields."""
    return export_rows(docs.select("export_id", "http_status", "body")).where(
        F.col("n_cells") == ROW_WIDTH
    )


def csv_staging_roundtrip(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write rows as quoted UTF-8 CSV (header, index column, fourteen fields), read back.

    Each export's rows go to their own ``export_id=`` folder; the index column
    is the row's position in its export.
    """
    rows = named_rows(docs).select("export_id", F.col("row_pos").cast("long"), *FIELDS)
    write_csv(rows, path, header=True, partition_by="export_id")
    back = read_csv(spark, path, _STAGING_SCHEMA + ", export_id bigint", header=True)
    return back.select(
        "export_id",
        F.col("row_pos").cast("int").alias("row_pos"),
        "measure_id", "measure_name", "state_fips", "state_name", "county_fips", "county_name",
        "report_year", "value", "unit",
    )


def read_positional(spark: SparkSession, path: str) -> DataFrame:
    """Comma-delimited text read by position: quotes are ordinary characters.

    Missing fields read as NULL, extra fields are dropped and empty fields
    read as NULL, as a delimited-text table definition reads them.
    """
    return (
        spark.read.schema(_POSITIONAL_SCHEMA)
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def positional_scan(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write rows as quoted CSV lines without header, then read them by position.

    Empty text is written as nothing: a reader by position would take quotes for text.
    """
    rows = named_rows(docs).select(F.col("row_pos").cast("string").alias("row_index"), *FIELDS)
    write_csv(rows, path, header=False, emptyValue="")
    back = read_positional(spark, path)
    return back.select(
        "row_index", "measure_id", "measure_name", "state_name", "county_name", "report_year",
        "value", "unit", "monitor_only",
    )


def year_buckets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write the newest valid export's rows as exactly one CSV file (with header) per report year.

    Hash partitioning on the report year puts each year in exactly one task,
    and each task writes one file per year it holds.  The folder name carries
    the year text behind a ``y`` so blank and NULL years stay apart.
    """
    newest = load_rows(latest_export(classify_exports(docs)).select(docs.columns))
    out = newest.select(
        F.concat(F.lit("y"), F.col("report_year")).alias("bucket"),
        F.col("row_pos").cast("long").alias("row_pos"),
        *[F.col("value_raw").alias("value") if f == "value" else F.col(f) for f in FIELDS],
    )
    write_csv(out.repartition("bucket"), path, header=True, partition_by="bucket")
    back = read_csv(spark, path, _STAGING_SCHEMA + ", bucket string", header=True).withColumn(
        "_file", F.col("_metadata.file_path")
    )
    return back.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_file").alias("files")
    ).select(
        F.expr("substring(bucket, 2)").alias("report_year"), "rows", "files"
    )


_OVERWRITE_COLUMNS = ["export_id", "year", "measure_name", "state_name", "county_name", "report_year", "value"]
_OVERWRITE_SCHEMA = "export_id bigint, year int, measure_name string, state_name string, county_name string, report_year string, value string"


def partition_overwrite(
    spark: SparkSession, stored: DataFrame, docs: DataFrame, root: str
) -> DataFrame:
    """Replace, in a stored table, exactly the years held by the newest valid export."""
    table = YearTable(spark, root, _OVERWRITE_SCHEMA)
    kept = stored.where(~is_header_line()).withColumn("export_id", F.lit(None).cast("bigint")).select(*_OVERWRITE_COLUMNS)
    # A task sorts its rows by year before it writes them, and a small file may hold very many.
    table.replace(kept.hint("rebalance", "year"))
    newest = load_rows(latest_export(classify_exports(docs)).select(docs.columns))
    table.replace(newest.withColumn("value", F.col("value_raw")).select(*_OVERWRITE_COLUMNS))
    return table.read()


def parquet_conversion(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """Rewrite stored text rows as a typed Parquet table by year; comma-split rows set aside.

    ``rebalance`` lets adaptive execution split a large year over several
    writers instead of funnelling it through one task.
    """
    rows = stored.where(~is_header_line())
    good = rows.where(~is_shifted())
    typed = good.select(
        "source_file",
        F.col("row_index").try_cast("bigint").alias("row_index"),
        "measure_id", "measure_name", "state_fips", "state_name", "county_fips", "county_name",
        "report_year",
        F.col("value").alias("value_raw"),
        parse_number("value").alias("value"),
        "unit", "data_origin", "year",
    )
    typed.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(
        f"{root}/table"
    )
    rows.where(is_shifted()).write.mode("overwrite").parquet(f"{root}/_set_aside")
    return read_if_exists(spark, f"{root}/table", schema_ddl(typed)).select(
        "source_file", "row_index", "measure_id", "measure_name", "state_fips", "state_name",
        "county_fips", "county_name", "report_year", "value_raw", "value", "unit", "data_origin",
        "year",
    )


def compact_years(table: YearTable, rows_per_file: int = 1_000_000) -> None:
    """Rewrite each year of a table into fewer, larger files.

    A year gets at most as many files as it had, and about one per
    ``rows_per_file`` rows. The new files are written aside, then all years are
    switched to them at once; until then readers see the old ones.
    """
    rows = table.read(with_files=True)
    plan = rows.groupBy("year").agg(
        F.countDistinct("_file").alias("_files"), F.count(F.lit(1)).alias("_rows")
    )
    target = F.least(F.col("_files"), F.ceil(F.col("_rows") / F.lit(rows_per_file))).cast("int")
    plan = plan.select("year", F.greatest(target, F.lit(1)).alias("_target")).alias("p")
    dealt = (
        rows.alias("t")
        .join(F.broadcast(plan), F.col("t.year").eqNullSafe(F.col("p.year")))
        .select("t.*", F.pmod(F.xxhash64(*[c for c in rows.columns if c not in ("year", "_file")]), F.col("p._target")).alias("_bucket"))
    )
    table.replace(dealt.repartition("year", "_bucket").drop("_bucket", "_file"))


_COMPACTED_SCHEMA = "year int, row_index string, measure_name string, state_name string, county_name string, value string"


def file_compaction(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """Store the non-header rows as a year-partitioned table, compact it, read it back."""
    table = YearTable(spark, root, _COMPACTED_SCHEMA)
    columns = ["year", "row_index", "measure_name", "state_name", "county_name", "value"]
    table.replace(stored.where(~is_header_line()).repartition("source_file").select(*columns))
    compact_years(table)
    return table.read(with_files=True).select(F.col("_file").alias("source_file"), *columns)


def stored_vs_export_reconcile(spark: SparkSession, stored: DataFrame, docs: DataFrame) -> DataFrame:
    """Per year: rows the newest exports load against rows the stored table holds."""
    rows = load_rows(docs)
    loaded = select_winning_rows(rows, newer_years(spark, rows, None))
    export_side = loaded.groupBy("year").agg(F.count(F.lit(1)).alias("export_rows"))
    data = stored.where(~is_header_line())
    s = (
        data.groupBy("year", *FIELDS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("year")
        .agg(
            F.sum("_copies").alias("stored_rows"),
            F.count(F.lit(1)).alias("stored_distinct"),
        )
        .alias("s")
    )
    e = export_side.alias("e")
    joined = s.join(e, F.col("s.year").eqNullSafe(F.col("e.year")), "full_outer")
    export_rows_ = F.coalesce(F.col("e.export_rows"), F.lit(0)).cast("long")
    stored_rows_ = F.coalesce(F.col("s.stored_rows"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col("s.year"), F.col("e.year")).alias("year"),
        export_rows_.alias("export_rows"),
        stored_rows_.alias("stored_rows"),
        F.coalesce(F.col("s.stored_distinct"), F.lit(0)).cast("long").alias("stored_distinct"),
        (export_rows_ == stored_rows_).alias("match"),
    )
