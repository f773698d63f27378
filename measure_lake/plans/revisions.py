"""Which load changed which figure of the seven reports, and from what to what.

Exports are taken as loads in the order they were fetched; each replaces the years
it holds. A report row with a year stands until the year is replaced; one without
is made anew at every load from the versions in force. Every row then meets the
one that it replaces in a single grouping, with no load run one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from measure_lake.operators.sizes import small_side
from measure_lake.plans.reports import LONG_COLUMNS, SUITE, SUITE_ROWS, merge_partials, partial_results, to_long_form
from measure_lake.sinks.files import staged_rows

TOLERANCE = 1e-9


def year_versions(partials: DataFrame) -> DataFrame:
    """Per export and year: ``load``, the export's place among all, and ``until``, the load that replaces the year (NULL: none)."""
    held = partials.select("export_id", "fetched_at", "year").distinct()
    order = Window.orderBy("fetched_at", "export_id")  # a row for each export, without its data
    loads = held.select("export_id", "fetched_at").distinct().withColumn("load", F.row_number().over(order))
    replaced = F.lead("load").over(Window.partitionBy("year").orderBy("load"))
    return held.join(loads.select("export_id", "load"), "export_id").select("export_id", "year", "load", replaced.alias("until"))


def _differs(old: Column, new: Column) -> Column:
    apart = F.abs(old - new) > TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return F.when(old.isNull() | new.isNull(), old.isNull() != new.isNull()).otherwise(apart)


def report_revisions(rows: DataFrame, work_dir: str) -> DataFrame:
    """One row per load and report figure that the load added, removed or changed.

    rows: typed export rows (:func:`measure_lake.plans.loads.load_rows`).
    Columns: export_id, report and its keys, change, old_value, new_value.
    """
    spark = rows.sparkSession
    with staged_rows(partial_results(rows, ["export_id", "fetched_at"]), f"{work_dir}/_partials") as partials:
        versions = year_versions(partials)
        last = versions.agg(F.max("load")).first()[0] or 0
        same = (F.col("p.export_id") == F.col("v.export_id")) & F.col("p.year").eqNullSafe(F.col("v.year"))
        placed = partials.alias("p").join(small_side(versions).alias("v"), same).select("p.*", "v.load", F.coalesce("v.until", F.lit(last + 1)).alias("until"))
        figures = None
        for name, _, value_column in SUITE:
            if "year" in SUITE_ROWS[name][0]:
                report = merge_partials(name, placed, value_column, ["load", "until"])
            else:
                # One small row per version, state and measure, then one for each load it is in force.
                sums = [F.sum(c).alias(c) for c in ("total_value", "n_values")] + [F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")]
                in_force = placed.groupBy("load", "until", "state_name", "measure_name").agg(*sums).withColumn("load", F.explode(F.sequence("load", F.col("until") - 1)))
                report = merge_partials(name, in_force, value_column, ["load"]).withColumn("until", F.col("load") + 1)
            long = to_long_form(name, report, value_column, ["load", "until"])
            figures = long if figures is None else figures.unionByName(long)
        side = lambda at, is_new: F.struct(F.col(at).alias("load"), F.lit(is_new).alias("is_new"))
        both = figures.select("report", *LONG_COLUMNS, "value", F.explode(F.array(side("load", True), side("until", False))).alias("at"))
        new, old = F.col("at.is_new"), ~F.col("at.is_new")
        met = both.where(F.col("at.load") <= last).groupBy(F.col("at.load").alias("load"), "report", *LONG_COLUMNS).agg(
            F.bool_or(new).alias("has_new"), F.bool_or(old).alias("has_old"), F.max(F.when(new, F.col("value"))).alias("new_value"), F.max(F.when(old, F.col("value"))).alias("old_value")
        )
        change = F.when(~F.col("has_old"), "added").when(~F.col("has_new"), "removed").when(_differs(F.col("old_value"), F.col("new_value")), "changed")
        exports = small_side(versions.select("load", "export_id").distinct())
        found = met.withColumn("change", change).where("change is not null").join(exports, "load")
        path = f"{work_dir}/revisions"
        found.select("export_id", "report", *LONG_COLUMNS, "change", "old_value", "new_value").write.mode("overwrite").parquet(path)
    return spark.read.schema("export_id long, report string, year int, state_name string, county_name string, measure_name string, change string, old_value double, new_value double").parquet(path)
