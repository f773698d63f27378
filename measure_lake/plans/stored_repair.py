"""Turning the append-only stored text into a clean, typed table.

Stored lines were read without regard to quotes, so a comma inside a quoted field
split it. The pieces of such a row are joined again by a fold over its fields;
rows without a quote skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.functions import is_header_line, is_shifted, parse_number
from measure_lake.operators.sizes import small_side
from measure_lake.schema import FIELDS
from measure_lake.sinks.year_table import YearTable

REPAIRED_COLUMNS = ["source_file", "row_index", *["value_raw" if f == "value" else f for f in FIELDS], "value", "year"]
REPAIRED_DDL = ", ".join(f"{c} {dict(value='double', year='int').get(c, 'string')}" for c in REPAIRED_COLUMNS)


def newest_files(data_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """The newest file of each directory (``source_file``), by the listing; unlisted files count as oldest."""
    times = listing.groupBy(F.col("file_path").alias("source_file")).agg(F.max("modified_at").alias("modified_at"))
    files = data_rows.select("source_file").distinct().join(times, "source_file", "left")
    folder = F.regexp_replace("source_file", "[^/]*$", "")
    return files.groupBy(folder.alias("folder")).agg(F.max(F.struct("modified_at", "source_file")).alias("newest")).select("newest.source_file")


def rejoin_fields(fields: Column) -> Column:
    """``whole``, the fields with split ones joined, and ``open``, the text behind a quote that nothing closes.

    A quote opens a field where it comes first, and an odd number of quotes ends
    it; inside, two quotes stand for one.
    """
    closes = lambda piece: (F.length(piece) - F.length(F.rtrim(piece, F.lit('"')))) % 2 == 1
    state = lambda whole, open_: F.struct(whole.alias("whole"), open_.cast("string").alias("open"))

    def put(found: Column, text: Column, piece: Column) -> Column:
        unquoted = F.replace(F.substring(text, F.lit(1), F.length(text) - 1), F.lit('""'), F.lit('"'))
        return F.when(closes(piece), state(F.array_append(found["whole"], unquoted), F.lit(None))).otherwise(state(found["whole"], text))

    def step(found: Column, field: Column) -> Column:
        text, behind_quote = F.coalesce(field, F.lit("")), F.substring(field, 2, 1 << 30)
        return (
            F.when(found["open"].isNotNull(), put(found, F.concat(found["open"], F.lit(","), text), text))
            .when(F.coalesce(field.startswith('"'), F.lit(False)), put(found, behind_quote, behind_quote))
            .otherwise(state(F.array_append(found["whole"], field), F.lit(None)))
        )

    return F.aggregate(fields, state(F.array().cast("array<string>"), F.lit(None)), step)


def repaired_rows(rows: DataFrame) -> DataFrame:
    """Stored rows with split fields joined, empty text as NULL and the value's number; ``unclosed`` marks rows beyond repair."""
    fields = F.array(*FIELDS)
    as_is = F.struct(fields.alias("whole"), F.lit(None).cast("string").alias("open"))
    joined = rows.withColumn("_r", F.when(is_shifted(), rejoin_fields(fields)).otherwise(as_is))
    named = [F.nullif(F.get("_r.whole", F.lit(i)), F.lit("")).alias("value_raw" if f == "value" else f) for i, f in enumerate(FIELDS)]
    out = joined.select("source_file", "row_index", *named, "year", F.col("_r.open").isNotNull().alias("unclosed"))
    return out.withColumn("value", parse_number("value_raw"))


def repair_stored_table(spark: SparkSession, stored: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Write the newest load of each stored directory as a typed table by year, and return it.

    Rows with an unclosed quote go to ``<root>/set_aside``, as they were stored.
    The stored files aren't touched.
    """
    data = stored.where(~is_header_line())
    newest = small_side(newest_files(data, listing))
    current = data.join(newest, "source_file", "left_semi")
    table = YearTable(spark, f"{root}/table", REPAIRED_DDL)
    table.replace(repaired_rows(current).where(~F.col("unclosed")).select(*REPAIRED_COLUMNS))
    beyond = current.where(is_shifted() & rejoin_fields(F.array(*FIELDS))["open"].isNotNull())
    beyond.write.mode("overwrite").parquet(f"{root}/set_aside")
    return table.read()
