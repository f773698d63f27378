"""Files, catalog tables and export comparison in odd cases. All exports here are made up for the tests."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from measure_lake import jobs
from measure_lake.plans import catalog, exports, files, reports
from measure_lake.schema import EXPORT_DOCS_DDL, OZONE_DAYS, STORED_COLUMNS
from measure_lake.sinks.year_table import YearTable
from tests.conftest import data_dir


def export(export_id, rows, url="u"):
    """rows: (county, report year, value)."""
    at = datetime.datetime(2024, 1, export_id)
    cells = [[None] * 8 + ["83", OZONE_DAYS, "Counts", "", "48", "Texas", c, "Anderson", y, v, "", "Days", "", "1"] for c, y, v in rows]
    return (export_id, url, at, at, 200, json.dumps({"data": cells}))


def changes(spark, *found):
    rows = exports.export_diff(spark.createDataFrame(list(found), EXPORT_DOCS_DDL)).collect()
    return {(r["export_id"], r["previous_export_id"], r["county_fips"], r["report_year"], r["change"], r["old_value"], r["new_value"]) for r in rows}


def test_an_empty_export_is_a_predecessor_too(spark):
    assert changes(spark, export(1, [("1", "2001", "5")]), export(2, []), export(3, [("1", "2001", "6")])) == set()


def test_rows_without_a_year_are_compared(spark):
    first = export(1, [("1", None, "5"), ("2", None, "5"), ("4", "2001", "1")])
    second = export(2, [("1", None, "6"), ("3", None, "5"), ("4", "2002", "1")])
    assert changes(spark, first, second, export(3, [("1", None, "9")], url="other")) == {
        (2, 1, "1", None, "changed", "5", "6"),
        (2, 1, "2", None, "removed", "5", None),
        (2, 1, "3", None, "added", None, "5"),
    }


def test_empty_text_is_an_empty_piece(spark, tmp_path):
    docs = spark.createDataFrame([export(1, [("1", "2001", ""), ("1", "2001", "a,b")])], EXPORT_DOCS_DDL)
    plain, split = sorted(files.positional_scan(spark, docs, str(tmp_path / "lines")).collect(), key=lambda r: r["row_index"])
    assert (plain["county_name"], plain["value"], plain["unit"], plain["monitor_only"]) == ("Anderson", None, None, "1")
    assert (split["value"], split["unit"]) == ('"a', 'b"')


def test_a_year_directory_keeps_its_spelling(spark, tmp_path):
    spark.createDataFrame([("a", "02008"), ("b", "2009"), ("c", "2010.0")], "measure_name string, year string").write.partitionBy("year").parquet(str(tmp_path / "t"))
    name = catalog.register_table(spark, "measurements", f"spelled_{tmp_path.name}".replace("-", "_"), str(tmp_path / "t"), "measure_name string, year int")
    catalog.discover_partitions(spark, name, str(tmp_path / "t"))
    assert {tuple(r) for r in catalog.registered_rows(spark, name).collect()} == {("a", 2008), ("b", 2009)}
    spark.createDataFrame([("d", "2008")], "measure_name string, year string").write.partitionBy("year").mode("append").parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError, match="several directories"):
        catalog.discover_partitions(spark, name, str(tmp_path / "t"))


def test_sql_reads_the_folder_that_it_is_given(spark, tmp_path):
    for sf in ("sf0.001", "sf0.01"):
        every = jobs.catalog_sql(spark, data_dir(sf), "SELECT count(*) AS n FROM IDENTIFIER(:stored)").first()["n"]
        assert every == spark.read.parquet(f"{data_dir(sf)}/stored_rows.parquet").count()
        totals = {r["year"]: r["total_value"] for r in jobs.catalog_sql(spark, data_dir(sf), args={"from_year": 0}, store_at=str(tmp_path / sf)).collect()}
        assert totals == pytest.approx({r["year"]: r["total_value"] for r in jobs.yearly_total(spark, data_dir(sf)).collect() if r["year"] is not None})


def test_compaction_adds_no_file_and_changes_no_row(spark, tmp_path):
    table = YearTable(spark, str(tmp_path / "t"), "id bigint, year int, text string")
    rows = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, null, cast(2000 + id % 3 as int)) as year", "repeat(cast(id as string), 9) as text")
    table.replace(rows.repartition(3))
    count = lambda: Counter({r["year"]: r["n"] for r in table.read(with_files=True).groupBy("year").agg(F.countDistinct("_file").alias("n")).collect()})
    before = count()
    files.compact_years(table, rows_per_file=4000)
    after = count()
    assert after.keys() == before.keys() and all(after[y] <= before[y] for y in before) and after != before
    assert table.read().count() == 20_000 and table.read().exceptAll(rows).count() == 0


def test_years_change_at_once_or_not_at_all(spark, tmp_path):
    table = YearTable(spark, str(tmp_path / "t"), "year int, text string")
    frame = lambda *rows: spark.createDataFrame(list(rows), "year int, text string")
    found = lambda df: {tuple(r) for r in df.collect()}
    assert found(table.read()) == set()
    table.replace(frame((2001, "a"), (None, "b"), (2002, "c")))
    open_query = table.read()
    version = table.stage(frame((2001, "x"), (None, "y")))
    assert found(table.read()) == {(2001, "a"), (None, "b"), (2002, "c")}, "rows that are only staged, as after a stopped write, don't count"
    table.publish(version)
    assert found(table.read()) == {(2001, "x"), (None, "y"), (2002, "c")}
    assert found(open_query) == {(2001, "a"), (None, "b"), (2002, "c")}, "a query that has started can finish"
    table.replace(frame())
    assert found(table.read()) == {(2001, "x"), (None, "y"), (2002, "c")}


def test_jobs_on_empty_tables_return_nothing(spark, tmp_path):
    stored, docs = stored_table(spark, []), spark.createDataFrame([], EXPORT_DOCS_DDL)
    assert files.parquet_conversion(spark, stored, str(tmp_path / "a")).collect() == []
    assert files.file_compaction(spark, stored, str(tmp_path / "b")).collect() == []
    assert files.partition_overwrite(spark, stored, docs, str(tmp_path / "c")).collect() == []


def stored_table(spark, rows):
    """rows: (year, county, value)."""
    ddl = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in STORED_COLUMNS)
    return spark.createDataFrame([{"year": y, "report_year": str(y), "measure_name": OZONE_DAYS, "state_name": "Texas", "county_name": c, "value": v} for y, c, v in rows], ddl)


def test_only_the_newest_export_replaces_years(spark, tmp_path):
    stored = stored_table(spark, [(2001, "A", "1"), (2002, "A", "2")])
    older, newer, empty = export(1, [("1", "2001", "8")]), export(2, [("1", "2002", "9"), ("1", " 2002 ", "7")]), export(3, [])
    after = lambda name, *found: {(r["export_id"], r["year"], r["value"]) for r in files.partition_overwrite(spark, stored, spark.createDataFrame(list(found), EXPORT_DOCS_DDL), str(tmp_path / name)).collect()}
    assert after("two", older, newer) == {(None, 2001, "1"), (2, 2002, "9"), (2, 2002, "7")}
    assert after("empty", older, newer, empty) == {(None, 2001, "1"), (None, 2002, "2")}


def test_one_file_for_each_year_of_the_newest_export(spark, tmp_path):
    older, newer = export(1, [("1", "1999", "8")]), export(2, [("1", "2001", "1"), ("2", "2001", "2"), ("1", None, "3"), ("1", "", "4")])
    buckets = lambda name, *found: {tuple(r) for r in files.year_buckets(spark, spark.createDataFrame(list(found), EXPORT_DOCS_DDL), str(tmp_path / name)).collect()}
    assert buckets("two", older, newer) == {("2001", 2, 1), (None, 1, 1), ("", 1, 1)}
    assert buckets("empty", older, newer, export(3, [])) == set()


def test_all_states_with_the_highest_total(spark):
    rows = [("A", 0.1), ("A", 0.2), ("B", 0.2), ("B", 0.1), ("C", 0.05), ("D", None)]
    found = reports.top_state(spark.createDataFrame([(OZONE_DAYS, s, v) for s, v in rows], "measure_name string, state_name string, value double"))
    assert {r["state_name"] for r in found.collect()} == {"A", "B"}
