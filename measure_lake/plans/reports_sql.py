"""Reference SQL for the reports, in the DuckDB dialect, over tables named as inputs.

Tests run these statements in DuckDB against the same Parquet tables and
compare the rows with the Spark reports.  They state the reports' meaning in
plain SQL with default parameters; the library never executes them.
"""

from __future__ import annotations

from measure_lake.schema import (
    OZONE_DAYS,
    OZONE_PERSON_DAYS,
    PM25_PERSON_DAYS,
)

NUMBER_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_FIELDS = (
    "measure_id, measure_name, measure_type, stratification_level, state_fips, "
    "state_name, county_fips, county_name, report_year, value, unit, unit_name, "
    "data_origin, monitor_only"
)

# Usable stored rows (no header lines, no comma-split rows) with the parsed value.
USABLE_ROWS_SQL = f"""
SELECT source_file, row_index, year, measure_id, measure_name, measure_type,
       stratification_level, state_fips, state_name, county_fips, county_name,
       report_year, value AS value_raw, unit, unit_name, data_origin, monitor_only,
       CASE WHEN regexp_matches(trim(value), '{NUMBER_RE}')
            THEN TRY_CAST(trim(value) AS DOUBLE) END AS value
FROM stored_rows
WHERE (measure_name IS NULL OR measure_name <> 'MeasureName')
  AND NOT list_bool_or([coalesce(starts_with(x, '"'), false) FOR x IN
        [{_FIELDS}]])
"""


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


YEARLY_TOTAL_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT year, measure_name, sum(value) AS total_value
FROM u WHERE measure_name = {_q(OZONE_DAYS)} GROUP BY year, measure_name
"""

YEARLY_MAX_SINCE_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT year, measure_name, max(value) AS max_value
FROM u WHERE measure_name = {_q(OZONE_DAYS)} AND year >= 2008
GROUP BY year, measure_name
"""

STATE_MAX_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT state_name, max(value) AS max_value FROM u GROUP BY state_name
"""

YEAR_STATE_AVERAGE_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT year, state_name, avg(value) AS avg_value
FROM u WHERE measure_name = {_q(PM25_PERSON_DAYS)} GROUP BY year, state_name
ORDER BY avg_value ASC NULLS LAST, year ASC NULLS LAST, state_name ASC NULLS LAST
"""

STATE_TOTALS_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
per_state AS (
  SELECT state_name, sum(value) AS total_value
  FROM u WHERE measure_name = {_q(OZONE_DAYS)} GROUP BY state_name)
SELECT state_name, max(total_value) AS total_value FROM per_state GROUP BY state_name
ORDER BY total_value DESC NULLS LAST, state_name ASC NULLS LAST
"""

STATE_AVERAGE_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT state_name, avg(value) AS avg_value
FROM u WHERE measure_name = {_q(OZONE_PERSON_DAYS)} AND state_name = 'Florida'
GROUP BY state_name
"""

COUNTY_MIN_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT year, state_name, county_name, min(value) AS min_value
FROM u WHERE measure_name = {_q(OZONE_DAYS)} GROUP BY year, state_name, county_name
"""

NESTED_AGGREGATE_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
yearly AS (
  SELECT state_name, year, sum(value) AS t
  FROM u WHERE measure_name = {_q(OZONE_DAYS)} GROUP BY state_name, year)
SELECT state_name, max(t) AS max_yearly_total FROM yearly GROUP BY state_name
"""

REPORT_TOP_N_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
a AS (
  SELECT year, state_name, avg(value) AS avg_value
  FROM u WHERE measure_name = {_q(PM25_PERSON_DAYS)} GROUP BY year, state_name)
SELECT CAST(row_number() OVER (ORDER BY avg_value ASC NULLS LAST, year ASC NULLS LAST,
           state_name ASC NULLS LAST) AS INTEGER) AS rank, year, state_name, avg_value
FROM a ORDER BY rank LIMIT 10
"""

PEAK_YEAR_SQL = f"""
WITH y AS ({YEARLY_MAX_SINCE_SQL})
SELECT * FROM y WHERE max_value = (SELECT max(max_value) FROM y)
"""

STATE_MEASURE_MAX_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT state_name, measure_name, max(value) AS max_value
FROM u GROUP BY state_name, measure_name
"""

TOP_STATE_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
t AS (SELECT state_name, sum(value) AS total_value
      FROM u WHERE measure_name = {_q(OZONE_DAYS)} GROUP BY state_name)
SELECT * FROM t WHERE total_value = (SELECT max(total_value) FROM t)
"""

LOWEST_COUNTY_SQL = f"""
WITH c AS ({COUNTY_MIN_SQL})
SELECT c.* FROM c
WHERE c.min_value = (SELECT min(d.min_value) FROM c d
                     WHERE d.year IS NOT DISTINCT FROM c.year
                       AND d.state_name IS NOT DISTINCT FROM c.state_name)
"""

MEASURE_YEAR_STATS_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT measure_name, year, count(*) AS n_rows, count(value) AS n_values,
       sum(value) AS total_value, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value
FROM u GROUP BY measure_name, year
"""

REPORT_SUITE_SQL = f"""
SELECT 'yearly_total' AS report, year, NULL::VARCHAR AS state_name,
       NULL::VARCHAR AS county_name, measure_name, total_value AS value
FROM ({YEARLY_TOTAL_SQL})
UNION ALL
SELECT 'yearly_max_since', year, NULL, NULL, measure_name, max_value
FROM ({YEARLY_MAX_SINCE_SQL})
UNION ALL
SELECT 'state_max', NULL, state_name, NULL, NULL, max_value FROM ({STATE_MAX_SQL})
UNION ALL
SELECT 'year_state_average', year, state_name, NULL, NULL, avg_value
FROM ({YEAR_STATE_AVERAGE_SQL})
UNION ALL
SELECT 'state_totals', NULL, state_name, NULL, NULL, total_value FROM ({STATE_TOTALS_SQL})
UNION ALL
SELECT 'state_average', NULL, state_name, NULL, NULL, avg_value FROM ({STATE_AVERAGE_SQL})
UNION ALL
SELECT 'county_min', year, state_name, county_name, NULL, min_value FROM ({COUNTY_MIN_SQL})
"""

ORACLE = {
    "yearly_total": YEARLY_TOTAL_SQL,
    "yearly_max_since": YEARLY_MAX_SINCE_SQL,
    "state_max": STATE_MAX_SQL,
    "year_state_average": YEAR_STATE_AVERAGE_SQL,
    "state_totals": STATE_TOTALS_SQL,
    "state_average": STATE_AVERAGE_SQL,
    "county_min": COUNTY_MIN_SQL,
    "nested_aggregate": NESTED_AGGREGATE_SQL,
    "report_top_n": REPORT_TOP_N_SQL,
    "peak_year": PEAK_YEAR_SQL,
    "state_measure_max": STATE_MEASURE_MAX_SQL,
    "top_state": TOP_STATE_SQL,
    "lowest_county": LOWEST_COUNTY_SQL,
    "measure_year_stats": MEASURE_YEAR_STATS_SQL,
    "report_suite": REPORT_SUITE_SQL,
}
