"""Loads must survive bad exports, interruptions and odd bodies. All exports here are made up for the tests."""

from __future__ import annotations

import datetime
import json

import pytest

from measure_lake.plans import analytics, audits, loads, reports
from measure_lake.schema import EXPORT_DOCS_DDL, OZONE_DAYS
from measure_lake.sources.envelopes import classify_exports
from measure_lake.streaming.exports import ExportLoad, state_totals


def export(export_id: int, body: str | None, status: int = 200):
    at = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=export_id)
    return {"export_id": export_id, "source_url": "u", "fetched_at": at, "landed_at": at, "http_status": status, "body": body}


def body(value: str, year: str = "2001") -> str:
    fields = ["83", OZONE_DAYS, "Counts", "State x County", "48", "Texas", "48001", "Anderson", year, value, "", "Days", "", "1"]
    return json.dumps({"meta": {}, "data": [[None] * 8 + fields]})


def frame(spark, *exports):
    return spark.createDataFrame(list(exports), EXPORT_DOCS_DDL)


BODIES = {
    '{"data": []}': None,
    '{"data": [["a", null, 1.50]]}\n': None,
    ' \n{"data": [[]], "x": {"y": [1]}}\r\n': None,
    '{"data": 3}': "no_data",
    '{"error": true}': "no_data",
    "{'data': []}": "parse",
    '{"data": []} {"x": 1}': "parse",
    '{"data": []}, {"data": []}': "parse",
    '{"data": [NaN]}': "parse",
    '{"data": []}}': "parse",
    '{"data": []} junk }': "parse",
    '{"data": [["a"': "parse",
    "": "parse",
    "<html></html>": "parse",
}


def test_only_one_complete_object_is_valid(spark):
    docs = frame(spark, *[export(i, b) for i, b in enumerate(BODIES)])
    found = {r["body"]: r["reason"] for r in classify_exports(docs).collect()}
    assert found == BODIES


def test_loads_start_with_an_invalid_export(spark, tmp_path):
    load = ExportLoad(str(tmp_path), refresh_reports=False)
    load(frame(spark, export(1, "<html>", 500)), 0)
    assert loads.read_loaded(spark, load.table_root).count() == 0
    load(frame(spark, export(2, body("5"))), 1)
    assert [r["total_value"] for r in state_totals(spark, str(tmp_path)).collect()] == [5.0]


def test_totals_follow_a_batch_that_was_interrupted(spark, tmp_path, monkeypatch):
    load = ExportLoad(str(tmp_path), refresh_reports=False)
    load(frame(spark, export(1, body("5"))), 0)
    with monkeypatch.context() as broken:
        broken.setattr(load, "_refresh_totals", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            load(frame(spark, export(2, body("50"))), 1)
    load(frame(spark, export(2, body("50"))), 1)
    assert [r["total_value"] for r in state_totals(spark, str(tmp_path)).collect()] == [50.0]


def test_an_unfinished_merge_loses_no_keys(spark, tmp_path):
    keyed = "measure_id string, measure_name string, county_fips string, report_year string, data_origin string, state_name string, county_name string, value_raw string, value double, export_id bigint, fetched_at timestamp"
    row = lambda county, i: ("83", OZONE_DAYS, county, "2001", "", "Texas", "A", "1", 1.0, i, datetime.datetime(2024, 1, i))
    root = str(tmp_path / "keyed")
    loads.merge_into_keyed(spark, spark.createDataFrame([row("1", 1)], keyed), root)
    (tmp_path / "keyed" / "generation=000002").mkdir()
    loads.merge_into_keyed(spark, spark.createDataFrame([row("2", 2)], keyed), root)
    assert {r["county_fips"] for r in loads.read_keyed(spark, root).collect()} == {"1", "2"}


def measured(spark, rows):
    return spark.createDataFrame(rows, "measure_name string, state_name string, county_fips string, value double")


def test_one_county_makes_one_cluster(spark):
    assert analytics.county_clusters(measured(spark, [(OZONE_DAYS, "A", "1", 2.0)])).count() == 1


def test_clusters_are_stable_however_many_steps_they_take(spark):
    rows = [(OZONE_DAYS, "A", str(i), float(i % 97)) for i in range(300)]
    found = {r["mean_1"]: r["cluster"] for r in analytics.county_clusters(measured(spark, rows)).collect()}
    centres = {c: sum(v for v in found if found[v] == c) / sum(1 for v in found if found[v] == c) for c in set(found.values())}
    assert sum(min(centres, key=lambda c: abs(v - centres[c])) != found[v] for v in found) <= 2


def test_duplicate_files_must_agree_on_which_cell_is_null(spark):
    from measure_lake.schema import STORED_COLUMNS

    text = [c for c in STORED_COLUMNS if c not in ("source_file", "year")]
    ddl = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in STORED_COLUMNS)
    row = lambda file, at: {"source_file": file, "year": 2001} | {c: "d" if c == text[at] else None for c in text}
    files = [f"measurements/year=2001/{x}.csv" for x in "ab"]
    stored = spark.createDataFrame([row(files[0], 1), row(files[1], 2)], ddl)
    listing = spark.createDataFrame([(f, datetime.datetime(2024, 1, 1 + i)) for i, f in enumerate(files)], "file_path string, modified_at timestamp")
    assert audits.duplicate_load_audit(stored, listing).count() == 0
