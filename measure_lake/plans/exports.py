"""Checks and change tracking over fetched exports.

Per-export facts (validity, row counts, years held) are computed inside each
export's own row with higher-order array functions on the parsed ``data``
list, so they need no explode and no shuffle.  Per-row outputs explode the
list once; comparisons between snapshots aggregate per measurement key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from measure_lake.functions import is_bad_number, is_bad_year, is_blank, parse_number, parse_year
from measure_lake.operators.numbering import number_rows
from measure_lake.operators.snapshots import version
from measure_lake.schema import EXPORT_FIELD_NAMES, FIELDS, ROW_WIDTH, SKIPPED_CELLS
from measure_lake.sources.envelopes import classify_exports, export_rows, name_cells, unnest_rows

# Measurement key of a row: one value per measure, county, report year and origin.
KEY = ["measure_id", "measure_name", "county_fips", "report_year", "data_origin"]

_VALUE_CELL = SKIPPED_CELLS + FIELDS.index("value")
_YEAR_CELL = SKIPPED_CELLS + FIELDS.index("report_year")


def parse_envelopes(docs: DataFrame) -> DataFrame:
    """Every export classified: ``export_id, valid, reason, data_rows``."""
    c = classify_exports(docs.select("export_id", "http_status", "body"))
    return c.select(
        "export_id",
        "valid",
        "reason",
        F.when(F.col("valid"), F.size("rows")).cast("long").alias("data_rows"),
    )


def unnest_export_rows(docs: DataFrame) -> DataFrame:
    """One row per data element of valid exports with the fourteen fields named."""
    rows = export_rows(docs.select("export_id", "http_status", "body"))
    return rows.select(
        "export_id",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.col("n_cells").cast("int").alias("n_cells"),
        *FIELDS,
    )


def _reasons(rows: DataFrame) -> DataFrame:
    """Failing rows with ``reason`` and ``raw``: width, then value and year checks."""
    wide = F.coalesce(F.col("n_cells") == ROW_WIDTH, F.lit(False))
    entry = lambda reason, raw: F.struct(F.lit(reason).alias("reason"), raw.alias("raw"))
    checks = F.array(
        F.when(~wide, entry("width", F.lit(None).cast("string"))),
        F.when(wide & is_bad_number("value"), entry("value", F.col("value"))),
        F.when(wide & is_bad_year("report_year"), entry("year", F.col("report_year"))),
    )
    failed = F.filter(checks, lambda x: x.isNotNull())
    others = [c for c in rows.columns if c not in ("export_id", "row_pos")]
    return rows.select(
        "export_id",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.inline(failed),
        *others,
    )


def quarantine_bad_rows(docs: DataFrame) -> DataFrame:
    """Every data row of valid exports that fails a load check, once per reason."""
    rows = export_rows(docs.select("export_id", "http_status", "body"))
    return _reasons(rows).select("export_id", "row_pos", "reason", "raw")


def row_numbering(docs: DataFrame) -> DataFrame:
    """0-based position of each 22-cell row among its export's rows of the same report year."""
    rows = export_rows(docs.select("export_id", "http_status", "body")).where(
        F.col("n_cells") == ROW_WIDTH
    )
    numbered = number_rows(rows.select("export_id", "row_pos", "report_year"),
                           ["export_id", "report_year"], "row_pos")
    return numbered.select(
        "export_id", F.col("row_pos").cast("int").alias("row_pos"), "report_year", "row_index"
    )


def _cell(r: Column, i: int) -> Column:
    return F.get(r, i)


def export_summary(docs: DataFrame) -> DataFrame:
    """One line per export: validity, row counts, rejected rows and years held.

    Computed within each export's row from its parsed list; no shuffle.
    """
    c = classify_exports(docs.select("export_id", "http_status", "body"))
    rows = F.coalesce(F.col("rows"), F.array().cast("array<array<string>>"))
    good = F.filter(rows, lambda r: F.coalesce(F.size(r) == ROW_WIDTH, F.lit(False)))
    years = F.filter(
        F.transform(good, lambda r: parse_year(_cell(r, _YEAR_CELL))), lambda y: y.isNotNull()
    )
    return c.select(
        "export_id",
        "valid",
        F.size(rows).cast("long").alias("data_rows"),
        F.size(good).cast("long").alias("good_rows"),
        (F.size(rows) - F.size(good)).cast("long").alias("width_rejects"),
        F.size(F.filter(good, lambda r: is_blank(_cell(r, _VALUE_CELL)))).cast("long").alias(
            "null_values"
        ),
        F.size(F.filter(good, lambda r: is_bad_number(_cell(r, _VALUE_CELL)))).cast("long").alias(
            "bad_values"
        ),
        F.array_min(years).alias("min_year"),
        F.array_max(years).alias("max_year"),
        F.size(F.array_distinct(years)).cast("long").alias("years"),
    )


def export_freshness(docs: DataFrame) -> DataFrame:
    """Per source URL: fetches, failures, newest valid snapshot and its age in hours.

    The age is measured to the newest fetch of any URL, a scalar subquery
    evaluated once rather than a join.
    """
    c = classify_exports(docs.select("export_id", "source_url", "fetched_at", "http_status", "body"))
    meta = c.select("export_id", "source_url", "fetched_at", "valid")
    newest_any = meta.select(F.max("fetched_at")).scalar()
    per_url = meta.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(~F.col("valid"), 1)).alias("failures"),
        F.max(F.when(F.col("valid"), version())).alias("_latest"),
    )
    latest_at = F.col("_latest.fetched_at")
    age = (F.unix_micros(newest_any) - F.unix_micros(latest_at)) / F.lit(3_600_000_000.0)
    return per_url.select(
        "source_url",
        "fetches",
        "failures",
        latest_at.alias("latest_valid_at"),
        F.col("_latest.export_id").alias("latest_export_id"),
        age.alias("age_hours"),
    )


def late_export_audit(docs: DataFrame) -> DataFrame:
    """Exports that landed after a newer snapshot of the same URL had landed.

    Per URL, ordered by landing time, a running maximum of the snapshot
    version over the exports that landed strictly earlier; an export is late
    when that maximum is newer than its own.  Only export metadata (no body)
    enters the window.
    """
    meta = docs.select("export_id", "source_url", "fetched_at", "landed_at")
    earlier = (
        Window.partitionBy("source_url")
        .orderBy(F.unix_micros("landed_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_max = meta.withColumn("_newest_before", F.max(version()).over(earlier))
    late = with_max.where(F.col("_newest_before") > version())
    return late.select(
        "export_id",
        "source_url",
        F.col("_newest_before.export_id").alias("newer_export_id"),
        (F.unix_seconds("landed_at") - F.unix_seconds("fetched_at")).alias("delay_seconds"),
    )


def export_schema_check(docs: DataFrame, columns: DataFrame) -> DataFrame:
    """Each export's column metadata against the expected 22-column layout.

    One aggregate per export collects the checked positions (at most 14) that
    match and those that do not; the first bad position is the smallest
    checked position that is missing or mismatched.
    """
    expected = F.create_map(
        *[x for i, n in enumerate(EXPORT_FIELD_NAMES) for x in (F.lit(SKIPPED_CELLS + i), F.lit(n))]
    )
    checked = F.col("position").between(SKIPPED_CELLS, ROW_WIDTH - 1)
    matched = F.coalesce(
        F.element_at(expected, F.col("position")) == F.col("field_name"), F.lit(False)
    )
    stats = columns.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_set(F.when(checked & matched, F.col("position"))).alias("_good"),
        F.collect_set(F.when(checked & ~matched, F.col("position"))).alias("_bad"),
    )
    first_missing = F.array_min(
        F.filter(
            F.sequence(F.lit(SKIPPED_CELLS), F.lit(ROW_WIDTH - 1)),
            lambda p: ~F.array_contains(F.col("_good"), p),
        )
    )
    first_bad = F.least(first_missing, F.array_min("_bad"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    ok = (n == ROW_WIDTH) & first_bad.isNull()
    return (
        docs.select("export_id")
        .join(stats, "export_id", "left")
        .select(
            "export_id",
            n.cast("int").alias("n_columns"),
            ok.alias("ok"),
            F.when(ok | (n == 0), F.lit(None))
            .otherwise(F.coalesce(first_bad, F.lit(ROW_WIDTH)))
            .cast("int")
            .alias("first_bad_position"),
        )
    )


def keyed_rows(docs: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """22-cell rows of valid exports, one per measurement key per export.

    Within one export the row with the highest ``row_pos`` stands for its key.
    The pick is a ``max`` over a struct led by ``row_pos``, so it aggregates
    partially before the shuffle.  ``fields`` names what is kept besides the key.
    """
    rows = export_rows(
        docs.select("export_id", "source_url", "fetched_at", "http_status", "body"),
        keep=["source_url", "fetched_at"],
    ).where(F.col("n_cells") == ROW_WIDTH)
    payload = [c for c in fields if c not in KEY]
    best = rows.groupBy("export_id", "source_url", "fetched_at", *KEY).agg(
        F.max(F.struct("row_pos", *payload)).alias("_r")
    )
    return best.select(
        "export_id",
        "source_url",
        "fetched_at",
        *KEY,
        F.col("_r.row_pos").alias("row_pos"),
        *[F.col(f"_r.{c}").alias(c) for c in payload],
    ).withColumnRenamed("value", "value_raw")


def _key_match(left: str, right: str) -> Column:
    cond = None
    for k in KEY:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def export_diff(docs: DataFrame) -> DataFrame:
    """Rows added, removed and changed between consecutive valid exports of a URL.

    Only report years held by both exports are compared (a missing year is a
    year too).  The predecessor of each export comes from a window over the
    metadata of all valid exports, empty ones included; rows are compared with
    a full outer join on (export pair, measurement key).
    """
    keyed = keyed_rows(docs, ["value"])
    meta = classify_exports(docs).where("valid").select("export_id", "source_url", "fetched_at")
    order = Window.partitionBy("source_url").orderBy("fetched_at", "export_id")
    pairs = meta.withColumn("previous_export_id", F.lag("export_id").over(order)).where(
        F.col("previous_export_id").isNotNull()
    ).select("export_id", "previous_export_id")
    years = keyed.select(F.col("export_id").alias("_holder"), F.col("report_year").alias("_year")).distinct()

    def held_by(rows: DataFrame, other: str) -> DataFrame:
        held = (F.col(other) == F.col("_holder")) & F.col("report_year").eqNullSafe(F.col("_year"))
        return rows.join(years, held, "left_semi")

    later = held_by(keyed.join(pairs, "export_id"), "previous_export_id")
    earlier_rows = keyed.withColumnRenamed("export_id", "previous_export_id").join(
        pairs, "previous_export_id"
    )
    earlier = held_by(earlier_rows, "export_id")

    l = later.select("export_id", "previous_export_id", *KEY, "value_raw").alias("n")
    r = earlier.select("export_id", "previous_export_id", *KEY, "value_raw").alias("o")
    cond = (F.col("n.export_id") == F.col("o.export_id")) & _key_match("n", "o")
    joined = l.join(r, cond, "full_outer")
    change = (
        F.when(F.col("o.export_id").isNull(), F.lit("added"))
        .when(F.col("n.export_id").isNull(), F.lit("removed"))
        .when(~F.col("n.value_raw").eqNullSafe(F.col("o.value_raw")), F.lit("changed"))
    )
    side = lambda k: F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}"))
    both_null = lambda k: F.when(F.col("n.export_id").isNotNull(), F.col(f"n.{k}")).otherwise(
        F.col(f"o.{k}")
    )
    return joined.select(
        side("export_id").alias("export_id"),
        side("previous_export_id").alias("previous_export_id"),
        *[both_null(k).alias(k) for k in KEY],
        change.alias("change"),
        F.col("o.value_raw").alias("old_value"),
        F.col("n.value_raw").alias("new_value"),
    ).where(F.col("change").isNotNull())


def value_history(docs: DataFrame) -> DataFrame:
    """Each measurement's value versions across snapshots, with the span each was current."""
    keyed = keyed_rows(docs)
    order = Window.partitionBy(*KEY).orderBy("fetched_at", "export_id")
    prev = F.lag(F.struct("value_raw")).over(order)
    starts = keyed.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_prev.value_raw").eqNullSafe(F.col("value_raw"))
    )
    return starts.select(
        *KEY,
        "value_raw",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        "export_id",
    )


def latest_by_key(keyed: DataFrame) -> DataFrame:
    """Per measurement key, the row of the newest export holding it.

    ``max`` over a struct led by the snapshot version keeps one candidate per
    key per partition before the shuffle, so a hot key never piles up.
    """
    payload = [c for c in keyed.columns if c not in KEY]
    best = keyed.groupBy(*KEY).agg(
        F.max(F.struct(version().alias("_v"), *payload)).alias("_r")
    )
    return best.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in payload])


def upsert_rows(docs: DataFrame) -> DataFrame:
    """Keyed rows of all valid exports, ready to merge: key, payload and version."""
    keyed = keyed_rows(docs)
    return keyed.select(
        *KEY,
        "state_name",
        "county_name",
        "value_raw",
        parse_number("value_raw").alias("value"),
        "export_id",
        "fetched_at",
    )


UPSERT_COLUMNS = KEY + ["state_name", "county_name", "value_raw", "value", "export_id"]
