"""Large exports and tables: work is spread, and what is sent around is small."""

from __future__ import annotations

import datetime
import io
import tracemalloc

import pytest
from pyspark.sql import functions as F

from measure_lake.plans.analytics import value_outliers
from measure_lake.plans.exports import export_diff
from measure_lake.plans.files import partition_overwrite
from measure_lake.schema import EXPORT_DOCS_DDL, STORED_COLUMNS
from measure_lake.sources.tables import export_docs
from measure_lake.sources.urls import fetch


@pytest.fixture
def setting(spark):
    before = {}

    def change(name: str, value: str) -> None:
        before.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def test_exports_of_one_file_are_parsed_by_several_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    when = datetime.datetime(2024, 1, 1)
    rows = [(i, "u", when, when, 200, '{"data": []}') for i in range(50)]
    schema = "export_id long, source_url string, fetched_at timestamp, landed_at timestamp, http_status int, body string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/export_docs.parquet")
    docs = export_docs(spark, str(tmp_path))
    assert docs.select(F.spark_partition_id()).distinct().count() > 1
    assert docs.count() == 50


def test_outliers_send_the_quartiles_to_the_rows(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [("f", str(i), "Days", 2001, "1", float(v)) for i, v in enumerate([1, 2, 2, 3, 90])]
    found = value_outliers(spark.createDataFrame(rows, "source_file string, row_index string, measure_name string, year int, county_fips string, value double"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert [(r["value"], r["q1"], r["q3"]) for r in found.collect()] == [(90.0, 2.0, 3.0)]


class LargeAnswer(io.BytesIO):
    status, headers = 200, {}

    def open(self, url: str, timeout: float) -> io.BytesIO:
        return self


def test_large_answers_wait_outside_memory():
    answer = LargeAnswer(b"x" * (1 << 24))
    tracemalloc.start()
    try:
        status, body, error = fetch(answer, "http://example.org", 60.0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (status, error) == (200, None) and peak < 1 << 22
    with body:
        assert body.tell() == 1 << 24


def test_stored_years_are_written_by_several_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ddl = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in STORED_COLUMNS)
    stored = spark.createDataFrame([{"year": y, "report_year": str(y), "measure_name": "Days", "value": "1"} for y in range(2000, 2020)], ddl).coalesce(1)
    table = partition_overwrite(spark, stored, spark.createDataFrame([], EXPORT_DOCS_DDL), str(tmp_path / "table"))
    assert table.count() == 20
    assert len({path.rsplit("/", 1)[-1].split("-")[1] for path in table.inputFiles()}) > 1


def test_comparing_exports_carries_only_what_is_compared(spark):
    plan = export_diff(spark.createDataFrame([], EXPORT_DOCS_DDL))._jdf.queryExecution().executedPlan().toString()
    assert "value" in plan and "state_name" not in plan
