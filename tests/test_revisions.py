"""Changes of report figures against reports that are computed again after every load, in plain Python."""

from __future__ import annotations

import math

import pytest

from measure_lake import jobs
from measure_lake.plans.reports import SUITE_ROWS
from tests import brute_exports as B
from tests.compare import rows_equal
from tests.conftest import data_dir

KEYS = ["year", "state_name", "county_name", "measure_name"]
MERGE = {"total": lambda v: sum(v), "max": max, "min": min, "average": lambda v: sum(v) / len(v)}
AGGREGATES = {"yearly_total": "total", "yearly_max_since": "max", "state_max": "max", "year_state_average": "average", "state_totals": "total", "state_average": "average", "county_min": "min"}


def plain_reports(rows: list[dict]) -> dict:
    groups = {}
    for r in rows:
        for name, (keys, wanted) in SUITE_ROWS.items():
            wanted = wanted or {}
            if r["measure_name"] != wanted.get("measure", r["measure_name"]) or r["state_name"] != wanted.get("state", r["state_name"]):
                continue
            if "from_year" in wanted and (r["year"] is None or r["year"] < wanted["from_year"]):
                continue
            groups.setdefault((name, *[r[k] if k in keys else None for k in KEYS]), []).append(r["number"])
    return {k: MERGE[AGGREGATES[k[0]]](found) if (found := [v for v in values if v is not None]) else None for k, values in groups.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_changed_figures(spark, sf):
    tables, exports = data_dir(sf), {}
    for r in B.rows(tables):
        if r["n_cells"] == 22:
            exports.setdefault((r["fetched_at"], r["export_id"]), []).append(r | {"year": B.year(r["report_year"]), "number": B.number(r["value"])})
    years, before, expected = {}, {}, []
    for _, export_id in sorted(exports):
        rows = next(v for k, v in exports.items() if k[1] == export_id)
        for year in {r["year"] for r in rows}:
            years[year] = [r for r in rows if r["year"] == year]
        after = plain_reports([r for rows in years.values() for r in rows])
        for key in before.keys() | after.keys():
            old, new = before.get(key), after.get(key)
            change = "added" if key not in before else "removed" if key not in after else "changed"
            same = old == new or None not in (old, new) and math.isclose(old, new, rel_tol=1e-9)
            if change != "changed" or not same:
                expected.append((export_id, *key, change, old, new))
        before = after
    found = [tuple(r) for r in jobs.report_revisions(spark, tables).collect()]
    assert rows_equal(found, expected) and len({r[6] for r in found}) > 1
