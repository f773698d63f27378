"""Loading exports by the column names sent with them.

Each export's metadata gives a map from field to cell position. Extra and moved
columns are then no matter; an export whose metadata doesn't name every field
exactly once is set aside whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.operators.sizes import small_side
from measure_lake.plans.loads import apply_staged, checked_rows, read_loaded
from measure_lake.schema import EXPORT_FIELD_NAMES, FIELDS
from measure_lake.sinks.files import staged_rows


def column_maps(columns: DataFrame) -> DataFrame:
    """Per export with complete metadata: ``n_columns`` and ``places``, the cell position of each field.

    Display names are compared without case and outer spaces.
    """
    name = F.lower(F.trim("display_name"))
    named = columns.select("export_id", "position", name.alias("name")).distinct()
    places = [F.collect_list(F.when(F.col("name") == field, F.col("position"))).alias(f"_{i}") for i, field in enumerate(EXPORT_FIELD_NAMES)]
    found = named.groupBy("export_id").agg(F.sort_array(F.collect_list("position")).alias("_all"), F.count(F.lit(1)).cast("int").alias("n_columns"), *places)
    whole = F.col("_all") == F.sequence(F.lit(0), F.col("n_columns") - 1)
    for i in range(len(FIELDS)):
        whole &= F.array_size(f"_{i}") == 1
    return found.where(whole).select("export_id", "n_columns", F.flatten(F.array(*[f"_{i}" for i in range(len(FIELDS))])).alias("places"))


def named_rows(docs: DataFrame, maps: DataFrame) -> DataFrame:
    """Every data element of exports with its fields named by the exports' maps (:func:`checked_rows`)."""
    return checked_rows(docs.join(small_side(maps), "export_id", "left"))


def ingest_by_column_name(spark: SparkSession, docs: DataFrame, columns: DataFrame, root: str) -> DataFrame:
    """Load exports by column name into the table under ``root`` and return it.

    Years are replaced as in every load, by mapped exports only. What is set
    aside goes to ``<root>/set_aside`` with its reason.
    """
    with staged_rows(named_rows(docs, column_maps(columns)), f"{root}/_staged") as staged:
        staged.where("reason is not null").select("export_id", "row_pos", "reason").write.mode("overwrite").parquet(f"{root}/set_aside")
        apply_staged(spark, staged.where("reason is null").drop("reason"), f"{root}/table")
    return read_loaded(spark, f"{root}/table")
