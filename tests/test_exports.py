"""Export parsing, quarantine, numbering and loads against plain-Python versions."""

from __future__ import annotations

import pytest

from measure_lake import jobs
from tests import brute_exports as B
from tests.compare import rows_equal
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SCALES)
def test_parse_envelopes(spark, sf):
    tables = data_dir(sf)
    expected = []
    for d in B.docs(tables).itertuples():
        reason, data = B.classify(d.http_status, d.body)
        expected.append((d.export_id, reason is None, reason, len(data) if reason is None else None))
    got = [tuple(r) for r in jobs.parse_envelopes(spark, tables).collect()]
    assert rows_equal(got, expected)


@pytest.mark.parametrize("sf", SCALES)
def test_unnest_export_rows(spark, sf):
    tables = data_dir(sf)
    expected = [(r["export_id"], r["row_pos"], r["n_cells"], *[r[f] for f in B.FIELDS])
                for r in B.rows(tables)]
    got = [tuple(r) for r in jobs.unnest_export_rows(spark, tables).collect()]
    assert rows_equal(got, expected)


@pytest.mark.parametrize("sf", SCALES)
def test_quarantine_bad_rows(spark, sf):
    tables = data_dir(sf)
    got = [tuple(r) for r in jobs.quarantine_bad_rows(spark, tables).collect()]
    assert rows_equal(got, B.quarantine(tables))


@pytest.mark.parametrize("sf", SCALES)
def test_ingest_exports_keeps_newest_snapshot_per_year(spark, sf):
    tables = data_dir(sf)
    got = [tuple(r) for r in jobs.ingest_exports(spark, tables)
           .select("export_id", "row_pos", "row_index", "year", "value").collect()]
    assert rows_equal(got, B.ingest(tables))


def test_reload_changes_nothing(spark):
    tables = data_dir("sf0.01")
    once = [tuple(r) for r in jobs.ingest_exports(spark, tables)
            .select("export_id", "row_pos", "measure_name", "state_name", "county_name", "value", "year").collect()]
    twice = [tuple(r) for r in jobs.reload_idempotence(spark, tables).collect()]
    assert rows_equal(once, twice)


def test_append_keeps_every_row(spark):
    tables = data_dir("sf0.01")
    n_good = sum(1 for r in B.rows(tables) if r["n_cells"] == 22)
    assert jobs.append_ingest(spark, tables).count() == n_good


def test_row_numbering_restarts_per_export_and_year(spark):
    tables = data_dir("odd")
    got = jobs.row_numbering(spark, tables).collect()
    groups = {}
    for r in got:
        groups.setdefault((r.export_id, r.report_year), []).append((r.row_pos, r.row_index))
    for members in groups.values():
        members.sort()
        assert [i for _, i in members] == list(range(len(members)))


def test_upsert_repeat_merge_changes_nothing(spark):
    from measure_lake.plans import exports as X
    from measure_lake.plans import loads as L
    from measure_lake.sources.tables import export_docs, new_work_dir

    tables = data_dir("odd")
    path = new_work_dir(spark, "upsert-test")
    updates = X.upsert_rows(export_docs(spark, tables))
    L.merge_into_keyed(spark, updates, path)
    first = [tuple(r) for r in L.read_keyed(spark, path).collect()]
    L.merge_into_keyed(spark, updates, path)
    second = [tuple(r) for r in L.read_keyed(spark, path).collect()]
    assert rows_equal(first, second)
