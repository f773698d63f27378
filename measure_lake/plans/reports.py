"""Parameterised reports over measurement rows.

Every report takes a *typed measurements* frame: one row per usable stored row
with text keys (``measure_name``, ``state_name``, ``county_name``,
``county_fips``, ...), an ``int`` ``year`` and a ``double`` ``value``.  Build it
from the stored text table with :func:`typed_measurements`, or use the loaded
table, which already has these columns.

Aggregates follow SQL rules: NULL values are skipped, a group of only NULL
values gives NULL, NULL keys form one group, and every repeated row counts.
Each report is one partial and one final hash aggregate; the measure filter
reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.functions import is_usable, parse_number
from measure_lake.operators.ranking import extreme_rows, sort_keys, top_n
from measure_lake.schema import (
    DEFAULT_FROM_YEAR,
    DEFAULT_STATE,
    OZONE_DAYS,
    OZONE_PERSON_DAYS,
    PM25_PERSON_DAYS,
)
from measure_lake.sinks.files import staged_rows


def typed_measurements(stored: DataFrame) -> DataFrame:
    """Usable stored rows with ``value_raw`` text and its parsed ``value``.

    Header lines and comma-split rows are dropped; unparsable value text
    becomes NULL.
    """
    return (
        stored.where(is_usable())
        .withColumnRenamed("value", "value_raw")
        .withColumn("value", parse_number("value_raw"))
    )


def select_rows(
    m: DataFrame,
    measure: str,
    state: str | None = None,
    from_year: int | None = None,
) -> DataFrame:
    """Rows of one measure, optionally one state and a first year (exact text match)."""
    out = m.where(F.col("measure_name") == F.lit(measure))
    if state is not None:
        out = out.where(F.col("state_name") == F.lit(state))
    if from_year is not None:
        out = out.where(F.col("year") >= F.lit(from_year))
    return out


def yearly_total(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Sum of one measure's values per year."""
    return (
        select_rows(m, measure)
        .groupBy("year", "measure_name")
        .agg(F.sum("value").alias("total_value"))
    )


def yearly_max_since(
    m: DataFrame, measure: str = OZONE_DAYS, from_year: int = DEFAULT_FROM_YEAR
) -> DataFrame:
    """Largest single value of one measure in each year from ``from_year`` on."""
    return (
        select_rows(m, measure, from_year=from_year)
        .groupBy("year", "measure_name")
        .agg(F.max("value").alias("max_value"))
    )


def state_max(m: DataFrame) -> DataFrame:
    """Largest single value per state across all measures, whatever their units."""
    return m.groupBy("state_name").agg(F.max("value").alias("max_value"))


def year_state_average(m: DataFrame, measure: str = PM25_PERSON_DAYS) -> DataFrame:
    """Mean of one measure per year and state, ascending by the mean (NULLs last)."""
    return (
        select_rows(m, measure)
        .groupBy("year", "state_name")
        .agg(F.avg("value").alias("avg_value"))
        .orderBy(*sort_keys([("avg_value", True), ("year", True), ("state_name", True)]))
    )


def state_totals(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Every state's total of one measure over all years, descending (NULLs last).

    A maximum over one row per state changes nothing, so it is not computed.
    """
    return (
        select_rows(m, measure)
        .groupBy("state_name")
        .agg(F.sum("value").alias("total_value"))
        .orderBy(*sort_keys([("total_value", False), ("state_name", True)]))
    )


def state_average(
    m: DataFrame, measure: str = OZONE_PERSON_DAYS, state: str = DEFAULT_STATE
) -> DataFrame:
    """Mean of one measure over all rows of one state; no row when none match."""
    return (
        select_rows(m, measure, state=state)
        .groupBy("state_name")
        .agg(F.avg("value").alias("avg_value"))
    )


def county_min(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Smallest value of one measure per year, state and county name."""
    return (
        select_rows(m, measure)
        .groupBy("year", "state_name", "county_name")
        .agg(F.min("value").alias("min_value"))
    )


def nested_aggregate(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Per state, the largest of its yearly totals: an aggregate of an aggregate."""
    yearly = (
        select_rows(m, measure)
        .groupBy("state_name", "year")
        .agg(F.sum("value").alias("yearly_total"))
    )
    return yearly.groupBy("state_name").agg(F.max("yearly_total").alias("max_yearly_total"))


def report_top_n(m: DataFrame, n: int = 10, measure: str = PM25_PERSON_DAYS) -> DataFrame:
    """The first ``n`` rows of the year-and-state mean report in its total order."""
    averages = (
        select_rows(m, measure)
        .groupBy("year", "state_name")
        .agg(F.avg("value").alias("avg_value"))
    )
    ranked = top_n(averages, [("avg_value", True), ("year", True), ("state_name", True)], n)
    return ranked.select("rank", "year", "state_name", "avg_value").orderBy("rank")


def peak_year(
    m: DataFrame, measure: str = OZONE_DAYS, from_year: int = DEFAULT_FROM_YEAR
) -> DataFrame:
    """The year or years from ``from_year`` on holding the highest value; ties kept."""
    return extreme_rows(yearly_max_since(m, measure, from_year), "max_value")


def state_measure_max(m: DataFrame) -> DataFrame:
    """Largest single value of each measure in each state."""
    return m.groupBy("state_name", "measure_name").agg(F.max("value").alias("max_value"))


def top_state(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """The state or states with the highest total of one measure; ties kept.

    The totals are summed once and compared in one pass: sums of doubles may
    differ in the last digit when they are computed again.
    """
    totals = (
        select_rows(m, measure).groupBy("state_name").agg(F.sum("value").alias("total_value"))
    )
    one_group = totals.withColumn("_all", F.lit(0))
    return extreme_rows(one_group, "total_value", ["_all"], bounded_groups=True).drop("_all")


def lowest_county(m: DataFrame, measure: str = OZONE_DAYS) -> DataFrame:
    """Per year and state, the county or counties with the lowest value; ties kept.

    After the per-county aggregate a (year, state) group holds at most one
    row per county name of the state, so the group minimum is a window.
    """
    return extreme_rows(
        county_min(m, measure), "min_value", ["year", "state_name"], largest=False,
        bounded_groups=True,
    )


def measure_year_stats(m: DataFrame) -> DataFrame:
    """Count, sum, extremes and mean of every measure per year."""
    return m.groupBy("measure_name", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("total_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


# The seven fixed reports of the report suite, in their run order, with the
# grouping columns each carries and its aggregate column.
SUITE = [
    ("yearly_total", yearly_total, "total_value"),
    ("yearly_max_since", yearly_max_since, "max_value"),
    ("state_max", state_max, "max_value"),
    ("year_state_average", year_state_average, "avg_value"),
    ("state_totals", state_totals, "total_value"),
    ("state_average", state_average, "avg_value"),
    ("county_min", county_min, "min_value"),
]

LONG_COLUMNS = ["year", "state_name", "county_name", "measure_name"]


def to_long_form(name: str, report: DataFrame, value_column: str, carried: list[str] | None = None) -> DataFrame:
    """One report's rows as ``report, year, state_name, county_name, measure_name, value``, behind ``carried`` columns."""
    cols = [*(carried or []), F.lit(name).alias("report")]
    types = {"year": "int"}
    for c in LONG_COLUMNS:
        if c in report.columns:
            cols.append(F.col(c).cast(types.get(c, "string")).alias(c))
        else:
            cols.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    cols.append(F.col(value_column).cast("double").alias("value"))
    return report.select(*cols)


# What the seven reports group by and select, and the measure's partial results they merge.
SUITE_ROWS = {
    "yearly_total": (["year", "measure_name"], {"measure": OZONE_DAYS}),
    "yearly_max_since": (["year", "measure_name"], {"measure": OZONE_DAYS, "from_year": DEFAULT_FROM_YEAR}),
    "state_max": (["state_name"], None),
    "year_state_average": (["year", "state_name"], {"measure": PM25_PERSON_DAYS}),
    "state_totals": (["state_name"], {"measure": OZONE_DAYS}),
    "state_average": (["state_name"], {"measure": OZONE_PERSON_DAYS, "state": DEFAULT_STATE}),
    "county_min": (["year", "state_name", "county_name"], {"measure": OZONE_DAYS}),
}

PARTIALS_DDL = (
    "year int, state_name string, county_name string, measure_name string, "
    "total_value double, n_values bigint, min_value double, max_value double"
)


def partial_results(m: DataFrame, more_keys: list[str] | None = None) -> DataFrame:
    """Sum, count and extremes per year, state, county and measure: all that the seven reports need of ``m``."""
    return m.groupBy(*(more_keys or []), *LONG_COLUMNS).agg(
        F.sum("value").alias("total_value"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def merge_partials(name: str, partials: DataFrame, value_column: str, more_keys: list[str] | None = None) -> DataFrame:
    """One of the seven reports from partial results. A mean over years is a mean over rows."""
    keys, wanted = SUITE_ROWS[name]
    merged = {
        "total_value": F.sum("total_value"),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
        "avg_value": F.try_divide(F.sum("total_value"), F.sum("n_values")),
    }[value_column]
    rows = partials if wanted is None else select_rows(partials, **wanted)
    return rows.groupBy(*(more_keys or []), *keys).agg(merged.alias(value_column))


def store_reports(spark: SparkSession, partials: DataFrame, out_root: str) -> DataFrame:
    """Store the seven reports, in order, under ``out_root/<name>`` and return them in long form.

    Each report is written before the next one starts, so a failure stops the
    suite and leaves nothing stored after it.
    """
    for name, _, value_column in SUITE:
        to_long_form(name, merge_partials(name, partials, value_column), value_column).write.mode("overwrite").parquet(f"{out_root}/{name}")
    return stored_reports(spark, out_root)


def stored_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """The seven reports as they are stored, in long form."""
    return spark.read.schema("report string, year int, state_name string, county_name string, measure_name string, value double").parquet(*[f"{out_root}/{name}" for name, _, _ in SUITE])


def run_report_suite(spark: SparkSession, m: DataFrame, out_root: str) -> DataFrame:
    """Run and store the seven reports over ``m``, which is read once."""
    with staged_rows(partial_results(m), f"{out_root}/_partials") as partials:
        return store_reports(spark, partials, out_root)
