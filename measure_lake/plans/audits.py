"""Audits of the stored text table and its file listing.

Each audit is a filter or a grouped aggregate over the stored rows; none
needs the rows of a group together in one task.  File-level checks work on
per-file fingerprints, not on pairs of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measure_lake.functions import (
    first_shifted_field,
    is_bad_number,
    is_blank,
    is_header_line,
    is_shifted,
    normal_name,
    parse_number,
    parse_year,
)
from measure_lake.schema import FIELDS, STORED_COLUMNS

DATA_ROOT = "measurements"


def typed_values(stored: DataFrame) -> DataFrame:
    """Usable rows with value and report year as numbers under the null-on-error policy."""
    usable = stored.where(~is_header_line() & ~is_shifted())
    return usable.select(
        "source_file",
        "row_index",
        F.col("value").alias("value_raw"),
        parse_number("value").alias("value"),
        "report_year",
        parse_year("report_year").alias("report_year_int"),
    )


def measure_filter(
    stored: DataFrame,
    measure: str,
    state: str | None = None,
    from_year: int | None = None,
) -> DataFrame:
    """Usable rows of one measure (optionally one state and a first year), text unchanged."""
    out = stored.where(~is_header_line() & ~is_shifted()).where(F.col("measure_name") == measure)
    if state is not None:
        out = out.where(F.col("state_name") == state)
    if from_year is not None:
        out = out.where(F.col("year") >= from_year)
    return out.select(
        "source_file", "row_index", "year", "measure_name", "state_name", "county_name", "value"
    )


def dedupe_stored_rows(stored: DataFrame) -> DataFrame:
    """Distinct data rows per year with the number of copies each stands for."""
    return (
        stored.where(~is_header_line())
        .groupBy("year", *FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def _file_dir(path: str = "source_file"):
    return F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)


def duplicate_load_audit(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose whole content repeats an earlier file in the same directory.

    A file's content is summarised by an order-independent fingerprint: its
    row count and two sums of 64-bit row hashes with different seeds.  Files
    with equal directory and fingerprint form a group; the earliest file by
    ``modified_at`` (then path) is the original.
    """
    # The hash skips NULLs, so each column also says whether it is NULL.
    names = [c for c in STORED_COLUMNS if c != "source_file"]
    cols = [x for c in names for x in (F.col(c), F.col(c).isNull())]
    row_hash_a = F.xxhash64(*cols).cast("decimal(38,0)")
    row_hash_b = F.xxhash64(F.lit("b"), *cols).cast("decimal(38,0)")
    per_file = stored.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(row_hash_a).alias("_ha"),
        F.sum(row_hash_b).alias("_hb"),
        F.count(F.when(~is_header_line(), 1)).alias("rows"),
        F.max("year").alias("year"),
    )
    meta = files.select(F.col("file_path").alias("source_file"), "modified_at")
    fp = per_file.join(meta, "source_file", "left").withColumn("_dir", _file_dir())
    group = ["_dir", "_n", "_ha", "_hb"]
    first = fp.groupBy(*group).agg(
        F.min(F.struct(F.col("modified_at"), F.col("source_file"))).alias("_first"),
        F.count(F.lit(1)).alias("_files"),
    ).where(F.col("_files") >= 2)
    return (
        fp.join(first, group)
        .where(F.col("source_file") != F.col("_first.source_file"))
        .select(
            "source_file",
            F.col("_first.source_file").alias("original_file"),
            "year",
            "rows",
        )
    )


def year_mismatch_audit(stored: DataFrame) -> DataFrame:
    """Rows whose directory year disagrees with their report year text."""
    rows = stored.where(~is_header_line())
    agree = F.trim(F.col("report_year")) == F.col("year").cast("string")
    return rows.where(
        F.col("year").isNull() | F.col("report_year").isNull() | ~agree
    ).select("source_file", "row_index", "year", "report_year")


def shifted_row_audit(stored: DataFrame) -> DataFrame:
    """Rows an unquoted comma split, with the first field that starts with a quote."""
    return stored.where(is_shifted()).select(
        "source_file", "row_index", "year", first_shifted_field().alias("first_field")
    )


def invalid_values(stored: DataFrame) -> DataFrame:
    """Usable rows whose non-blank value text is not a number."""
    usable = stored.where(~is_header_line() & ~is_shifted())
    return usable.where(is_bad_number("value")).select(
        "source_file", "row_index", "measure_name", "value"
    )


def _usable(stored: DataFrame) -> DataFrame:
    return stored.where(~is_header_line() & ~is_shifted())


def measure_name_variants(stored: DataFrame) -> DataFrame:
    """Exact measure names sharing a normal form with another exact name."""
    per_name = (
        _usable(stored)
        .where(F.col("measure_name").isNotNull())
        .groupBy("measure_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normal_name", normal_name("measure_name"))
    )
    multi = per_name.groupBy("normal_name").agg(F.count(F.lit(1)).alias("_names")).where(
        F.col("_names") >= 2
    )
    return per_name.join(multi, "normal_name", "left_semi").select(
        "normal_name", "measure_name", "rows"
    )


def county_name_conflicts(stored: DataFrame) -> DataFrame:
    """County codes stored under more than one (county name, state name) pair."""
    pairs = (
        _usable(stored)
        .where(F.col("county_fips").isNotNull())
        .groupBy("county_fips", "county_name", "state_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    multi = pairs.groupBy("county_fips").agg(F.count(F.lit(1)).alias("_pairs")).where(
        F.col("_pairs") >= 2
    )
    return pairs.join(multi, "county_fips", "left_semi")


def unit_conflicts(stored: DataFrame) -> DataFrame:
    """Measures stored with more than one (measure type, unit, unit name) triple."""
    triples = (
        _usable(stored)
        .groupBy("measure_name", "measure_type", "unit", "unit_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    multi = triples.groupBy("measure_name").agg(F.count(F.lit(1)).alias("_t")).where(
        F.col("_t") >= 2
    )
    cond = F.col("l.measure_name").eqNullSafe(F.col("r.measure_name"))
    return triples.alias("l").join(multi.alias("r"), cond, "left_semi")


def null_value_profile(stored: DataFrame) -> DataFrame:
    """Share of missing or unusable values per measure and year."""
    agg = _usable(stored).groupBy("measure_name", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_blank("value"), 1)).alias("null_values"),
        F.count(F.when(is_bad_number("value"), 1)).alias("bad_values"),
    )
    return agg.withColumn(
        "null_share", (F.col("null_values") + F.col("bad_values")) / F.col("rows")
    )


def measure_catalog(stored: DataFrame) -> DataFrame:
    """Every stored measure: year span, counties, rows and units."""
    return _usable(stored).groupBy("measure_id", "measure_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("county_fips").alias("counties"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("unit").alias("units"),
    )


def partition_manifest(stored: DataFrame) -> DataFrame:
    """Per stored year: data rows (headers excluded) and distinct files."""
    return stored.groupBy("year").agg(
        F.count(F.when(~is_header_line(), 1)).alias("rows"),
        F.countDistinct("source_file").alias("files"),
    )


def _path_parts(path: str = "file_path"):
    return F.split(F.col(path), "/")


def orphan_files(files: DataFrame) -> DataFrame:
    """Objects the table never reads, or that hold nothing, with the reason."""
    parts = _path_parts()
    hidden = F.exists(parts, lambda p: p.startswith(".") | p.startswith("_"))
    parent = F.when(F.size(parts) >= 2, F.get(parts, F.size(parts) - 2))
    proper_dir = F.coalesce(parent.rlike(r"^year=[0-9]+$"), F.lit(False))
    reason = (
        F.when(hidden, F.lit("hidden"))
        .when(~proper_dir, F.lit("bad_partition"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
    )
    return (
        files.select("file_path", reason.alias("reason"), "size_bytes")
        .where(F.col("reason").isNotNull())
    )


def partition_discovery(files: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """Year partitions under ``root`` found from the file listing, with files and bytes."""
    pattern = "^" + root.rstrip("/").replace(".", "[.]") + r"/year=([0-9]+)/[^/._][^/]*$"
    data = files.where(F.col("file_path").rlike(pattern)).withColumn(
        "year", F.regexp_extract("file_path", pattern, 1).try_cast("int")
    )
    return data.groupBy("year").agg(
        F.count(F.lit(1)).alias("data_files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
    )
