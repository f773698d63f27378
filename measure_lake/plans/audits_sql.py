"""Reference SQL for the stored-table audits, in the DuckDB dialect.

Tests run these statements in DuckDB over the same Parquet tables and compare
the rows with the Spark audits; the library never executes them.
"""

from __future__ import annotations

from measure_lake.plans.reports_sql import NUMBER_RE, USABLE_ROWS_SQL, _q
from measure_lake.schema import OZONE_DAYS

_FIELD_LIST = (
    "measure_id, measure_name, measure_type, stratification_level, state_fips, state_name, "
    "county_fips, county_name, report_year, value, unit, unit_name, data_origin, monitor_only"
)
_NOT_HEADER = "(measure_name IS NULL OR measure_name <> 'MeasureName')"
_SHIFTED = f"list_bool_or([coalesce(starts_with(x, '\"'), false) FOR x IN [{_FIELD_LIST}]])"
_BAD_NUMBER = (
    f"(value IS NOT NULL AND trim(value) <> '' AND NOT regexp_matches(trim(value), '{NUMBER_RE}'))"
)

TYPED_VALUES_SQL = f"""
SELECT source_file, row_index, value AS value_raw,
       CASE WHEN regexp_matches(trim(value), '{NUMBER_RE}') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
       report_year,
       CASE WHEN regexp_matches(trim(report_year), '^[0-9]{{4}}$') THEN CAST(trim(report_year) AS INTEGER) END
         AS report_year_int
FROM stored_rows WHERE {_NOT_HEADER} AND NOT {_SHIFTED}
"""

MEASURE_FILTER_SQL = f"""
SELECT source_file, row_index, year, measure_name, state_name, county_name, value
FROM stored_rows WHERE {_NOT_HEADER} AND NOT {_SHIFTED} AND measure_name = {_q(OZONE_DAYS)}
"""

DEDUPE_STORED_ROWS_SQL = f"""
SELECT year, {_FIELD_LIST}, count(*) AS copies
FROM stored_rows WHERE {_NOT_HEADER} GROUP BY ALL
"""

YEAR_MISMATCH_AUDIT_SQL = f"""
SELECT source_file, row_index, year, report_year FROM stored_rows
WHERE {_NOT_HEADER}
  AND (year IS NULL OR report_year IS NULL OR trim(report_year) <> CAST(year AS VARCHAR))
"""

SHIFTED_ROW_AUDIT_SQL = f"""
SELECT source_file, row_index, year,
  CASE {" ".join(f"WHEN starts_with({f}, '\"') THEN '{f}'" for f in _FIELD_LIST.split(", "))} END
    AS first_field
FROM stored_rows WHERE {_SHIFTED}
"""

INVALID_VALUES_SQL = f"""
SELECT source_file, row_index, measure_name, value
FROM stored_rows WHERE {_NOT_HEADER} AND NOT {_SHIFTED} AND {_BAD_NUMBER}
"""

MEASURE_NAME_VARIANTS_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
n AS (SELECT trim(regexp_replace(lower(measure_name), '\\s+', ' ', 'g')) AS normal_name,
             measure_name, count(*) AS rows
      FROM u WHERE measure_name IS NOT NULL GROUP BY measure_name)
SELECT normal_name, measure_name, rows FROM n
WHERE normal_name IN (SELECT normal_name FROM n GROUP BY normal_name HAVING count(*) >= 2)
"""

COUNTY_NAME_CONFLICTS_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
p AS (SELECT county_fips, county_name, state_name, count(*) AS rows
      FROM u WHERE county_fips IS NOT NULL GROUP BY ALL)
SELECT * FROM p WHERE county_fips IN (SELECT county_fips FROM p GROUP BY 1 HAVING count(*) >= 2)
"""

UNIT_CONFLICTS_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
t AS (SELECT measure_name, measure_type, unit, unit_name, count(*) AS rows FROM u GROUP BY ALL),
m AS (SELECT measure_name FROM t GROUP BY 1 HAVING count(*) >= 2)
SELECT t.* FROM t WHERE EXISTS (SELECT 1 FROM m WHERE m.measure_name IS NOT DISTINCT FROM t.measure_name)
"""

NULL_VALUE_PROFILE_SQL = f"""
SELECT measure_name, year, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL OR trim(value) = '') AS null_values,
       count(*) FILTER (WHERE {_BAD_NUMBER}) AS bad_values,
       (count(*) FILTER (WHERE value IS NULL OR trim(value) = '')
        + count(*) FILTER (WHERE {_BAD_NUMBER})) / count(*) AS null_share
FROM stored_rows WHERE {_NOT_HEADER} AND NOT {_SHIFTED} GROUP BY measure_name, year
"""

MEASURE_CATALOG_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT measure_id, measure_name, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT county_fips) AS counties, count(*) AS rows, count(DISTINCT unit) AS units
FROM u GROUP BY measure_id, measure_name
"""

PARTITION_MANIFEST_SQL = f"""
SELECT year, count(*) FILTER (WHERE {_NOT_HEADER}) AS rows, count(DISTINCT source_file) AS files
FROM stored_rows GROUP BY year
"""

ORPHAN_FILES_SQL = """
WITH f AS (SELECT file_path, size_bytes, string_split(file_path, '/') AS parts FROM stored_files),
r AS (SELECT file_path, size_bytes,
        CASE WHEN list_bool_or([starts_with(p, '.') OR starts_with(p, '_') FOR p IN parts]) THEN 'hidden'
             WHEN len(parts) < 2 OR NOT regexp_matches(parts[len(parts) - 1], '^year=[0-9]+$')
               THEN 'bad_partition'
             WHEN size_bytes = 0 THEN 'empty' END AS reason
      FROM f)
SELECT file_path, reason, size_bytes FROM r WHERE reason IS NOT NULL
"""

PARTITION_DISCOVERY_SQL = """
SELECT CAST(regexp_extract(file_path, '^measurements/year=([0-9]+)/[^/._][^/]*$', 1) AS INTEGER) AS year,
       count(*) AS data_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM stored_files WHERE regexp_matches(file_path, '^measurements/year=([0-9]+)/[^/._][^/]*$')
GROUP BY 1
"""

DUPLICATE_LOAD_AUDIT_SQL = f"""
WITH c AS (
  SELECT source_file, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS dir, max(year) AS year,
         count(*) FILTER (WHERE {_NOT_HEADER}) AS rows,
         list_sort(list(to_json(struct_pack(year := year, row_index := row_index,
            measure_id := measure_id, measure_name := measure_name, measure_type := measure_type,
            stratification_level := stratification_level, state_fips := state_fips,
            state_name := state_name, county_fips := county_fips, county_name := county_name,
            report_year := report_year, value := value, unit := unit, unit_name := unit_name,
            data_origin := data_origin, monitor_only := monitor_only)))) AS content
  FROM stored_rows GROUP BY source_file),
m AS (SELECT c.*, f.modified_at FROM c LEFT JOIN stored_files f ON f.file_path = c.source_file),
g AS (SELECT dir, content, arg_min(source_file, (modified_at, source_file)) AS original_file,
             count(*) AS n FROM m GROUP BY dir, content HAVING count(*) >= 2)
SELECT m.source_file, g.original_file, m.year, m.rows
FROM m JOIN g ON m.dir = g.dir AND m.content = g.content
WHERE m.source_file <> g.original_file
"""

ORACLE = {
    "typed_values": TYPED_VALUES_SQL,
    "measure_filter": MEASURE_FILTER_SQL,
    "dedupe_stored_rows": DEDUPE_STORED_ROWS_SQL,
    "year_mismatch_audit": YEAR_MISMATCH_AUDIT_SQL,
    "shifted_row_audit": SHIFTED_ROW_AUDIT_SQL,
    "invalid_values": INVALID_VALUES_SQL,
    "measure_name_variants": MEASURE_NAME_VARIANTS_SQL,
    "county_name_conflicts": COUNTY_NAME_CONFLICTS_SQL,
    "unit_conflicts": UNIT_CONFLICTS_SQL,
    "null_value_profile": NULL_VALUE_PROFILE_SQL,
    "measure_catalog": MEASURE_CATALOG_SQL,
    "partition_manifest": PARTITION_MANIFEST_SQL,
    "orphan_files": ORPHAN_FILES_SQL,
    "partition_discovery": PARTITION_DISCOVERY_SQL,
    "duplicate_load_audit": DUPLICATE_LOAD_AUDIT_SQL,
}
