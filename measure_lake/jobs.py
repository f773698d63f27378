"""Entry points: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as
``<name>.parquet`` (``export_docs``, ``export_columns``, ``stored_files``,
``stored_rows``).  Each function returns a lazy DataFrame; jobs that write
tables do so under the shared folder named by ``spark.checkpoint.dir`` and
return what they wrote, read back.  Optional keyword arguments carry the
report parameters with their defaults.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from measure_lake.plans import analytics as N
from measure_lake.plans import audits as A
from measure_lake.plans import catalog as C
from measure_lake.plans import exports as X
from measure_lake.plans import files as FL
from measure_lake.plans import loads as L
from measure_lake.plans import named_columns, publishing, revisions, stored_repair
from measure_lake.plans import reports as R
from measure_lake.schema import (
    DEFAULT_FROM_YEAR,
    DEFAULT_STATE,
    OZONE_DAYS,
    OZONE_PERSON_DAYS,
    LOADED_COLUMNS,
    PM25_DAYS,
    PM25_PERSON_DAYS,
)
from measure_lake.sources.tables import export_docs, new_work_dir, read_table, stored_rows


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.typed_measurements(stored_rows(spark, tables_dir))


# --- The seven fixed reports -------------------------------------------------


def yearly_total(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return R.yearly_total(_measurements(spark, tables_dir), measure)


def yearly_max_since(
    spark: SparkSession,
    tables_dir: str,
    measure: str = OZONE_DAYS,
    from_year: int = DEFAULT_FROM_YEAR,
) -> DataFrame:
    return R.yearly_max_since(_measurements(spark, tables_dir), measure, from_year)


def state_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.state_max(_measurements(spark, tables_dir))


def year_state_average(
    spark: SparkSession, tables_dir: str, measure: str = PM25_PERSON_DAYS
) -> DataFrame:
    return R.year_state_average(_measurements(spark, tables_dir), measure)


def state_totals(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return R.state_totals(_measurements(spark, tables_dir), measure)


def state_average(
    spark: SparkSession,
    tables_dir: str,
    measure: str = OZONE_PERSON_DAYS,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    return R.state_average(_measurements(spark, tables_dir), measure, state)


def county_min(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return R.county_min(_measurements(spark, tables_dir), measure)


# --- The questions the fixed reports leave open ------------------------------


def peak_year(
    spark: SparkSession,
    tables_dir: str,
    measure: str = OZONE_DAYS,
    from_year: int = DEFAULT_FROM_YEAR,
) -> DataFrame:
    return R.peak_year(_measurements(spark, tables_dir), measure, from_year)


def state_measure_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.state_measure_max(_measurements(spark, tables_dir))


def top_state(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return R.top_state(_measurements(spark, tables_dir), measure)


def lowest_county(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return R.lowest_county(_measurements(spark, tables_dir), measure)


def nested_aggregate(
    spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS
) -> DataFrame:
    return R.nested_aggregate(_measurements(spark, tables_dir), measure)


def report_top_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return R.report_top_n(_measurements(spark, tables_dir), n)


def measure_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.measure_year_stats(_measurements(spark, tables_dir))


# --- Export checks and change tracking ---------------------------------------


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_docs(spark, tables_dir)


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.parse_envelopes(_docs(spark, tables_dir))


def unnest_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.unnest_export_rows(_docs(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows with reasons, written to their own table and read back."""
    path = new_work_dir(spark, "quarantine")
    X.quarantine_bad_rows(_docs(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def row_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.row_numbering(_docs(spark, tables_dir))


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.export_summary(_docs(spark, tables_dir))


def export_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.export_freshness(_docs(spark, tables_dir))


def late_export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.late_export_audit(_docs(spark, tables_dir))


def export_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.export_schema_check(
        _docs(spark, tables_dir), read_table(spark, tables_dir, "export_columns")
    )


def export_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.export_diff(_docs(spark, tables_dir))


def value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.value_history(_docs(spark, tables_dir))


def upsert_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every valid export into a keyed table and return the table."""
    path = new_work_dir(spark, "upsert")
    L.merge_into_keyed(spark, X.upsert_rows(_docs(spark, tables_dir)), path)
    return L.read_keyed(spark, path).select(*X.UPSERT_COLUMNS)


# --- Loads --------------------------------------------------------------------


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every valid export into a fresh year-partitioned table and return it."""
    root = new_work_dir(spark, "measurements")
    L.apply_exports(spark, _docs(spark, tables_dir), root)
    return L.read_loaded(spark, root).select(*LOADED_COLUMNS)


def reload_idempotence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all exports twice into the same table; the table after the second load."""
    root = new_work_dir(spark, "measurements")
    docs = _docs(spark, tables_dir)
    L.apply_exports(spark, docs, root)
    L.apply_exports(spark, docs, root)
    return L.read_loaded(spark, root).select(
        "export_id", "row_pos", "measure_name", "state_name", "county_name", "value", "year"
    )


def ingest_by_column_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load exports by the column names sent with them, so moved and extra columns do no harm."""
    table = named_columns.ingest_by_column_name(
        spark, _docs(spark, tables_dir), read_table(spark, tables_dir, "export_columns"), new_work_dir(spark, "named-columns")
    )
    return table.select(*[c for c in LOADED_COLUMNS if c != "row_index"])


def publish_checked_years(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Publish each export's years unless they lost much of their data; the decision for every export and year."""
    decisions = publishing.publish_checked_years(spark, _docs(spark, tables_dir), new_work_dir(spark, "checked-years"), min_share)
    return decisions.select("export_id", "year", "usable_rows", "published", "previous_export_id")


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of the seven reports that a load changed, with its value before and after."""
    return revisions.report_revisions(L.load_rows(_docs(spark, tables_dir)), new_work_dir(spark, "revisions"))


def append_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every valid export's rows under fresh file names and return the table."""
    root = new_work_dir(spark, "appended")
    L.append_exports(_docs(spark, tables_dir), root)
    return L.read_appended(spark, root).select(
        "export_id", "row_pos", "row_index", "measure_id", "measure_name", "state_name",
        "county_fips", "county_name", "report_year", "value_raw", "value", "year",
    )


def as_of_snapshot(
    spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01 00:00:00Z"
) -> DataFrame:
    """The loaded table as it stood at ``as_of``: only exports fetched by then count.

    ``as_of`` is timestamp text with an explicit offset, so the result does not
    depend on the session time zone.
    """
    docs = _docs(spark, tables_dir).where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    return L.latest_snapshot_rows(spark, docs).select(
        "export_id", "row_pos", "measure_name", "state_name", "county_name", "value", "year"
    )


# --- Audits of the stored table -----------------------------------------------


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_rows(spark, tables_dir)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_files")


def repair_stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest load of each stored directory as a typed table, with comma-split fields joined again."""
    return stored_repair.repair_stored_table(spark, _stored(spark, tables_dir), _files(spark, tables_dir), new_work_dir(spark, "repaired"))


def typed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.typed_values(_stored(spark, tables_dir))


def measure_filter(
    spark: SparkSession,
    tables_dir: str,
    measure: str = OZONE_DAYS,
    state: str | None = None,
    from_year: int | None = None,
) -> DataFrame:
    return A.measure_filter(_stored(spark, tables_dir), measure, state, from_year)


def dedupe_stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dedupe_stored_rows(_stored(spark, tables_dir))


def duplicate_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_load_audit(_stored(spark, tables_dir), _files(spark, tables_dir))


def year_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.year_mismatch_audit(_stored(spark, tables_dir))


def shifted_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.shifted_row_audit(_stored(spark, tables_dir))


def invalid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.invalid_values(_stored(spark, tables_dir))


def measure_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.measure_name_variants(_stored(spark, tables_dir))


def county_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.county_name_conflicts(_stored(spark, tables_dir))


def unit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unit_conflicts(_stored(spark, tables_dir))


def null_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.null_value_profile(_stored(spark, tables_dir))


def measure_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.measure_catalog(_stored(spark, tables_dir))


def partition_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.partition_manifest(_stored(spark, tables_dir))


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orphan_files(_files(spark, tables_dir))


def partition_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.partition_discovery(_files(spark, tables_dir))


# --- Analytics -------------------------------------------------------------------


def approx_state_median(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.approx_state_median(_measurements(spark, tables_dir), measure)


def approx_distinct_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.approx_distinct_counties(_measurements(spark, tables_dir))


def trend_slope(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.trend_slope(_measurements(spark, tables_dir), measure)


def cross_measure_correlation(
    spark: SparkSession, tables_dir: str, a: str = OZONE_DAYS, b: str = PM25_DAYS
) -> DataFrame:
    return N.cross_measure_correlation(_measurements(spark, tables_dir), a, b)


def value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.value_outliers(_measurements(spark, tables_dir))


def missing_year_fill(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.missing_year_fill(_measurements(spark, tables_dir), measure)


def value_forecast(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.value_forecast(_measurements(spark, tables_dir), measure)


def county_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return N.county_clusters(_measurements(spark, tables_dir), k=k)


def state_year_pivot(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.state_year_pivot(_measurements(spark, tables_dir), measure)


def county_coverage(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.county_coverage(_measurements(spark, tables_dir), measure)


def year_over_year_change(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.year_over_year_change(_measurements(spark, tables_dir), measure)


def rolling_three_year_mean(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.rolling_three_year_mean(_measurements(spark, tables_dir), measure)


def state_rollup(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.state_rollup(_measurements(spark, tables_dir), measure)


def county_rank_within_state(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.county_rank_within_state(_measurements(spark, tables_dir), measure)


def top_counties_by_total(
    spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS, k: int = 20
) -> DataFrame:
    return N.top_counties_by_total(_measurements(spark, tables_dir), measure, k)


def exceedance_streaks(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.exceedance_streaks(_measurements(spark, tables_dir), measure)


def state_share_of_year(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.state_share_of_year(_measurements(spark, tables_dir), measure)


def cumulative_state_totals(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.cumulative_state_totals(_measurements(spark, tables_dir), measure)


def state_median_exact(spark: SparkSession, tables_dir: str, measure: str = OZONE_DAYS) -> DataFrame:
    return N.state_median_exact(_measurements(spark, tables_dir), measure)


def monitor_vs_modeled(spark: SparkSession, tables_dir: str, measure: str = PM25_PERSON_DAYS) -> DataFrame:
    return N.monitor_vs_modeled(_measurements(spark, tables_dir), measure)


# --- Files, catalog and the report suite ---------------------------------------


def csv_staging_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.csv_staging_roundtrip(spark, _docs(spark, tables_dir), new_work_dir(spark, "staging-csv"))


def positional_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.positional_scan(spark, _docs(spark, tables_dir), new_work_dir(spark, "positional"))


def year_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.year_buckets(spark, _docs(spark, tables_dir), new_work_dir(spark, "year-buckets"))


def partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.partition_overwrite(
        spark, _stored(spark, tables_dir), _docs(spark, tables_dir), new_work_dir(spark, "overwrite")
    )


def parquet_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.parquet_conversion(spark, _stored(spark, tables_dir), new_work_dir(spark, "converted"))


def file_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.file_compaction(spark, _stored(spark, tables_dir), new_work_dir(spark, "compaction"))


def stored_vs_export_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.stored_vs_export_reconcile(spark, _stored(spark, tables_dir), _docs(spark, tables_dir))


# The default caller query of ``catalog_sql``: yearly row counts and totals
# of one measure, with the measure and first year as bound parameters.
CATALOG_SQL_TEXT = (
    "SELECT year, count(*) AS rows, sum(value) AS total_value "
    "FROM IDENTIFIER(:table) WHERE measure_name = :measure AND year >= :from_year "
    "GROUP BY year"
)


def catalog_sql(
    spark: SparkSession,
    tables_dir: str,
    text: str = CATALOG_SQL_TEXT,
    args: dict | None = None,
    database: str = "measurements",
    store_at: str | None = None,
) -> DataFrame:
    """Run a caller's parameterised SQL on the stored rows; write the result to ``store_at`` if given.

    ``:stored`` names the registered table of all rows as text, ``:table`` a
    view of its usable rows with numeric values.  Each folder has its own two.
    """
    location = f"{tables_dir.rstrip('/')}/stored_rows.parquet"
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})
    suffix = hashlib.blake2b(location.encode(), digest_size=8).hexdigest()
    stored, usable = f"{database}.stored_rows_{suffix}", f"usable_rows_{suffix}"
    if not spark.catalog.tableExists(stored):
        spark.catalog.createTable(stored, path=location, source="parquet")
    R.typed_measurements(spark.table(stored)).createOrReplaceTempView(usable)
    bound = {"table": usable, "stored": stored, "measure": OZONE_DAYS, "from_year": DEFAULT_FROM_YEAR}
    result = C.run_sql(spark, text, bound | (args or {}))
    if store_at is None:
        return result
    result.write.parquet(store_at)
    return spark.read.parquet(store_at)


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover partitions, run and store the seven reports, return them in long form."""
    out_root = new_work_dir(spark, "reports")
    partitions = A.partition_discovery(_files(spark, tables_dir))
    partitions.write.parquet(f"{out_root}/_partitions")
    return R.run_report_suite(spark, _measurements(spark, tables_dir), out_root)
