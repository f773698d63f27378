"""Every job that has reference SQL, against DuckDB on the same tables.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from measure_lake import jobs
from measure_lake.plans import analytics_sql, audits_sql, reports_sql
from tests.compare import assert_same
from tests.conftest import data_dir

ORDERED = {"year_state_average", "state_totals", "report_top_n"}
CASES = sorted({**reports_sql.ORACLE, **audits_sql.ORACLE, **analytics_sql.ORACLE}.items())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf, name, sql):
    tables = data_dir(sf)
    assert_same(getattr(jobs, name)(spark, tables), tables, sql, ordered=name in ORDERED)
