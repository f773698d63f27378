"""JSON export envelopes: validity, the ``data`` list, and its positional rows.

An export body is one JSON object whose ``data`` member is a list of rows, each
a list of cells.  Bodies arrive as a string column (``export_docs.body``) or as
files; either way the parse is Spark's JSON reader with a fixed schema, never
inference.  The common case is parsed exactly once; only bodies that fail the
strict schema are parsed again to tell a broken document from a ``data``
member of the wrong shape.

Scale note: one body is one row, so a single export is parsed by one task and
its whole ``data`` list must fit in that task's memory.  Work spreads over
exports, and the rows are redistributed after the unnest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measure_lake.schema import FIELDS, ROW_WIDTH, SKIPPED_CELLS

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse(docs: DataFrame, text: str, needed: Column, types: dict[str, str]) -> DataFrame:
    """Add, for each name in ``types``, the struct in ``text`` with ``data`` as that type, NULL unless it is one complete object.

    Spark's reader ignores text after the first value, so the body is read as
    the only element of a list that something follows.  The parse comes out of
    an explode, which the optimizer doesn't repeat for every later use.
    """
    wrapped = F.concat(F.lit('{"b":['), F.col(text), F.lit('],"end":1}'))
    read = [F.from_json(wrapped, f"b array<struct<data: {t}>>, end int, _corrupt string", _OPTIONS).alias(name) for name, t in types.items()]
    parsed = docs.select("*", F.explode(F.array(F.when(needed, F.struct(*read)))).alias("_p"))
    whole = lambda name: F.col(f"_p.{name}._corrupt").isNull() & (F.col(f"_p.{name}.end") == 1) & (F.size(f"_p.{name}.b") == 1)
    return parsed.select(*docs.columns, *[F.when(whole(name), F.get(f"_p.{name}.b", F.lit(0))).alias(name) for name in types])


def classify_exports(docs: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` and ``rows`` (``array<array<string>>``) to export docs.

    ``reason`` is ``'status'`` unless ``http_status`` is 200, ``'parse'`` when the
    body is NULL or not one complete JSON object, ``'no_data'`` when the object
    has no list-valued ``data`` member, else NULL.  JSON strings keep their
    exact text, JSON null becomes NULL, other cells keep their JSON text.
    A ``data`` element that is not itself a list becomes a NULL row.
    """
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    parsed = _parse(docs, "body", status_ok, {"_rows": "array<array<string>>"})
    # Only bodies that this schema rejects are carried on and read again: each is large, and so are its rows.
    rejected = parsed.withColumn("_left", F.when(status_ok & F.col("_rows").isNull(), F.col("body")))
    parsed = _parse(rejected, "_left", F.col("_left").isNotNull(), {"_list": "array<string>", "_any": "string"})
    rows = F.coalesce("_rows.data", F.transform("_list.data", lambda e: F.from_json(e, "array<string>")))
    reason = (
        F.when(~status_ok, F.lit("status"))
        .when(F.col("_rows").isNull() & F.col("_list").isNull() & F.col("_any").isNull(), F.lit("parse"))
        .when(F.col("_rows.data").isNull() & F.col("_list.data").isNull(), F.lit("no_data"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("rows", rows)
        .drop("_rows", "_list", "_any", "_left")
    )


def unnest_rows(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``rows`` of valid exports: ``row_pos``, ``cells``, ``n_cells``.

    ``keep`` names export columns carried onto every row (``export_id`` always).
    The explode is narrow, so rows of one export stay in its task.
    """
    carried = ["export_id"] + [c for c in (keep or []) if c != "export_id"]
    return (
        classified.where(F.col("valid"))
        .select(*carried, F.posexplode("rows").alias("row_pos", "cells"))
        .withColumn("n_cells", F.size("cells"))
        .withColumn("n_cells", F.when(F.col("cells").isNotNull(), F.col("n_cells")))
    )


def name_cells(rows: DataFrame, value_name: str = "value") -> DataFrame:
    """Name cells 8 to 21 as the fourteen fields; all NULL unless the row has 22 cells."""
    wide = F.coalesce(F.col("n_cells") == ROW_WIDTH, F.lit(False))
    named = []
    for i, name in enumerate(FIELDS):
        out = value_name if name == "value" else name
        named.append(F.when(wide, F.get(F.col("cells"), SKIPPED_CELLS + i)).alias(out))
    return rows.select(*[c for c in rows.columns if c != "cells"], *named)


def export_rows(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid exports' data elements with fields named: the unnested export table."""
    return name_cells(unnest_rows(classify_exports(docs), keep))
