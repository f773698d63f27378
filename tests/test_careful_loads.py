"""Loads by column name, checked publishing and the repaired stored table, against plain-Python versions.

The small exports and stored rows are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import re
from collections import defaultdict

import pandas as pd
import pytest

from measure_lake import jobs
from measure_lake.plans import named_columns, publishing, stored_repair
from measure_lake.schema import EXPORT_DOCS_DDL, EXPORT_FIELD_NAMES, STORED_COLUMNS
from tests import brute_exports as B
from tests.compare import rows_equal
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def plain_maps(tables: str) -> dict:
    """export_id -> (number of columns, position of each field)"""
    found = defaultdict(set)
    for c in pd.read_parquet(f"{tables}/export_columns.parquet").itertuples():
        found[c.export_id].add((c.position, c.display_name.strip(" ").lower() if isinstance(c.display_name, str) else None))
    maps = {}
    for export_id, columns in found.items():
        places = [[p for p, name in columns if name == field] for field in EXPORT_FIELD_NAMES]
        if sorted(p for p, _ in columns) == list(range(len(columns))) and all(len(p) == 1 for p in places):
            maps[export_id] = (len(columns), [p[0] for p in places])
    return maps


@pytest.mark.parametrize("sf", SCALES)
def test_loads_by_column_name(spark, sf):
    tables = data_dir(sf)
    maps, rows, newest = plain_maps(tables), [], {}
    for d in B.docs(tables).itertuples():
        reason, data = B.classify(d.http_status, d.body)
        if reason is None and d.export_id in maps:
            n, places = maps[d.export_id]
            for pos, cells in enumerate(data):
                if isinstance(cells, list) and len(cells) == n:
                    text = [B._text(cells[p]) for p in places]
                    year = B.year(text[8])
                    rows.append(((d.fetched_at, d.export_id), (d.export_id, pos, *text, B.number(text[9]), year)))
                    newest[year] = max(newest.get(year, rows[-1][0]), rows[-1][0])
    expected = [row for version, row in rows if version == newest[row[-1]]]
    assert rows_equal([tuple(r) for r in jobs.ingest_by_column_name(spark, tables).collect()], expected)


def export(export_id: int, data: list, status: int = 200) -> tuple:
    at = datetime.datetime(2024, 1, export_id)
    return (export_id, "u", at, at, status, json.dumps({"data": data}))


def cells(county: str, year: str | None, value: str | None) -> list:
    return ["83", "Days", "Counts", "", "48", "Texas", "1", county, year, value, "", "Days", "", "1"]


def test_a_moved_column_changes_nothing_and_unmapped_exports_are_set_aside(spark, tmp_path):
    names, row = ["id", *EXPORT_FIELD_NAMES], ["x", *cells("A", "2001", "5")]
    moved = lambda items: items[::-1]
    metadata = [(i, p, name.upper() + " ") for i, order in ((1, names), (2, moved(names)), (3, names[:-1]), (4, names)) for p, name in enumerate(order)]
    columns = spark.createDataFrame(metadata, "export_id long, position int, display_name string")
    load = lambda name, *docs: [tuple(r)[1:] for r in named_columns.ingest_by_column_name(spark, spark.createDataFrame(list(docs), EXPORT_DOCS_DDL), columns, str(tmp_path / name)).drop("fetched_at").collect()]
    straight = load("a", export(1, [row]))
    assert len(straight) == 1 and load("b", export(2, [moved(row)])) == straight
    assert load("c", export(1, [row]), export(3, [row]), export(4, [row[1:], row[1:]]), export(5, [row], 500)) == straight
    aside = {(r["export_id"], r["row_pos"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "c" / "set_aside")).collect()}
    assert aside == {(3, None, "columns"), (4, 0, "width"), (4, 1, "width"), (5, None, "status")}


def plain_decisions(tables: str, min_share: float = 0.5) -> list:
    usable, published, found = defaultdict(int), {}, []
    for r in B.rows(tables):
        if r["n_cells"] == 22:
            usable[r["fetched_at"], r["export_id"], B.year(r["report_year"])] += B.number(r["value"]) is not None
    for (_, export_id, year), n in sorted(usable.items(), key=lambda item: item[0][:2]):
        last = published.get(year)
        passes = last is None or n >= min_share * last[1]
        found.append((export_id, year, n, passes, last and last[0]))
        if passes:
            published[year] = (export_id, n)
    return found


@pytest.mark.parametrize("sf", SCALES)
def test_only_years_that_keep_their_data_are_published(spark, sf):
    assert rows_equal([tuple(r) for r in jobs.publish_checked_years(spark, data_dir(sf)).collect()], plain_decisions(data_dir(sf)))


def test_held_years_leave_the_published_ones_in_place(spark, tmp_path):
    rows = lambda n, year="2001": [[None] * 8 + cells(f"C{i}", year, str(i)) for i in range(n)]
    docs = [export(1, rows(4) + rows(1, None)), export(2, rows(1) + rows(2, None)), export(3, rows(2))]
    root, frame = str(tmp_path / "t"), lambda *d: spark.createDataFrame(list(d), EXPORT_DOCS_DDL)
    publish = lambda *d: {tuple(r)[0:1] + tuple(r)[2:] for r in publishing.publish_checked_years(spark, frame(*d), root).collect()}
    table = lambda: sorted((r["export_id"], r["year"] or 0, r["county_name"]) for r in publishing.published_table(spark, root).read().collect())
    assert publish(*docs[:2]) == {(1, 2001, 4, True, None), (1, None, 1, True, None), (2, 2001, 1, False, 1), (2, None, 2, True, 1)}
    assert table() == [(1, 2001, f"C{i}") for i in range(4)] + [(2, 0, "C0"), (2, 0, "C1")]
    assert [(r["export_id"], r["year"], r["county_name"]) for r in publishing.held_rows(spark, root).collect()] == [(2, 2001, "C0")]
    assert publish(*docs) == {(2, 2001, 1, False, 1), (3, 2001, 2, True, 1)}
    assert publish(*docs) == set() and table()[:2] == [(2, 0, "C0"), (2, 0, "C1")] and len(table()) == 4


def plain_repair(fields: list) -> list | None:
    """The fields with split ones joined, or None behind a quote that nothing closes."""
    whole, at = [], 0
    while at < len(fields):
        text = fields[at]
        if text is not None and text.startswith('"'):
            text, piece = text[1:], text[1:]
            while len(re.search('"*$', piece)[0]) % 2 == 0:
                at += 1
                if at == len(fields):
                    return None
                piece = fields[at] or ""
                text += "," + piece
            text = text[:-1].replace('""', '"')
        whole.append(text or None)
        at += 1
    return whole + [None] * (len(fields) - len(whole))


@pytest.mark.parametrize("sf", SCALES)
def test_stored_table_repair(spark, sf):
    tables = data_dir(sf)
    rows = [r.asDict() for r in spark.read.parquet(f"{tables}/stored_rows.parquet").collect()]
    times = {}
    for f in spark.read.parquet(f"{tables}/stored_files.parquet").collect():
        times[f["file_path"]] = max(times.get(f["file_path"], f["modified_at"]), f["modified_at"])
    data, newest = [r for r in rows if r["measure_name"] != "MeasureName"], {}
    for file in {r["source_file"] for r in data}:
        folder = file.rpartition("/")[0]
        age = (file in times, times.get(file, 0), file)
        newest[folder] = max(newest.get(folder, age), age)
    expected = []
    for r in data:
        if newest[r["source_file"].rpartition("/")[0]][2] == r["source_file"] and (whole := plain_repair([r[f] for f in B.FIELDS])):
            expected.append((r["source_file"], r["row_index"], *whole, B.number(whole[9]), r["year"]))
    assert rows_equal([tuple(r) for r in jobs.repair_stored_table(spark, tables).collect()], expected)


def test_quotes_of_all_kinds(spark):
    cases = [["a", '"b', ' c"', "d"], ['"a""', 'b"', "c"], ['"', '"', "c"], ['""', "b"], ['"a', None, '"'], ['"a""b"', "c"], ['"a', "b"], ['a"b', 'c"'], ['"a', 'b""', '"""', '"d,', 'e"'], ["", '"a"', '"']]
    rows = [dict.fromkeys(STORED_COLUMNS) | dict(zip(B.FIELDS, case)) | {"row_index": str(i)} for i, case in enumerate(cases)]
    stored = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in STORED_COLUMNS))
    fields = ["value_raw" if f == "value" else f for f in B.FIELDS]
    found = {int(r["row_index"]): None if r["unclosed"] else [r[f] for f in fields] for r in stored_repair.repaired_rows(stored).collect()}
    assert found == {i: plain_repair(case + [None] * (len(B.FIELDS) - len(case))) for i, case in enumerate(cases)}
