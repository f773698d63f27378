"""Plain-Python versions of the export rules, for checking the Spark jobs row by row.

They read the export table with pandas and parse each body with the standard
JSON module; they are slow and only meant for small test tables.
"""

from __future__ import annotations

import json
import re

import pandas as pd

NUMBER = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")
YEAR = re.compile(r"^[0-9]{4}$")
FIELDS = [
    "measure_id", "measure_name", "measure_type", "stratification_level", "state_fips",
    "state_name", "county_fips", "county_name", "report_year", "value", "unit", "unit_name",
    "data_origin", "monitor_only",
]


def docs(tables_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/export_docs.parquet")


def classify(status, body):
    """(reason, data list or None) for one export."""
    if status is None or pd.isna(status) or int(status) != 200:
        return "status", None
    if body is None:
        return "parse", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "parse", None
    if not isinstance(obj, dict):
        return "parse", None
    data = obj.get("data")
    if not isinstance(data, list):
        return "no_data", None
    return None, data


def _text(cell):
    return cell if (cell is None or isinstance(cell, str)) else json.dumps(cell)


def rows(tables_dir: str):
    """Every data element of valid exports: dicts with export_id, row_pos, n_cells and fields."""
    out = []
    for d in docs(tables_dir).itertuples():
        reason, data = classify(d.http_status, d.body)
        if reason is not None:
            continue
        for pos, cells in enumerate(data):
            n = len(cells) if isinstance(cells, list) else None
            r = {"export_id": d.export_id, "row_pos": pos, "n_cells": n,
                 "fetched_at": d.fetched_at}
            for i, f in enumerate(FIELDS):
                r[f] = _text(cells[8 + i]) if n == 22 else None
            out.append(r)
    return out


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if NUMBER.match(t) else None


def year(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if YEAR.match(t) else None


def is_blank(text):
    return text is None or text.strip(" ") == ""


def quarantine(tables_dir: str):
    out = []
    for r in rows(tables_dir):
        if r["n_cells"] != 22:
            out.append((r["export_id"], r["row_pos"], "width", None))
            continue
        if not is_blank(r["value"]) and not NUMBER.match(r["value"].strip(" ")):
            out.append((r["export_id"], r["row_pos"], "value", r["value"]))
        if not is_blank(r["report_year"]) and not YEAR.match(r["report_year"].strip(" ")):
            out.append((r["export_id"], r["row_pos"], "year", r["report_year"]))
    return out


def ingest(tables_dir: str, as_of=None):
    """Rows the snapshot load keeps: (export_id, row_pos, row_index, year, value)."""
    good = [r for r in rows(tables_dir) if r["n_cells"] == 22]
    if as_of is not None:
        good = [r for r in good if r["fetched_at"] <= as_of]
    for r in good:
        r["year"] = year(r["report_year"])
    best = {}
    for r in good:
        v = (r["fetched_at"], r["export_id"])
        if r["year"] not in best or v > best[r["year"]]:
            best[r["year"]] = v
    kept = [r for r in good if (r["fetched_at"], r["export_id"]) == best[r["year"]]]
    counters = {}
    out = []
    for r in sorted(kept, key=lambda r: (r["export_id"], r["row_pos"])):
        k = (r["export_id"], r["year"])
        counters[k] = counters.get(k, -1) + 1
        out.append((r["export_id"], r["row_pos"], counters[k], r["year"], number(r["value"])))
    return out
