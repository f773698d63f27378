"""Column lists, measure names and fixed schemas shared by every job.

The measurement data set is a long-format fact table: one value per measure,
county and report year.  Exports carry each row as a list of 22 positional
cells; the first eight are bookkeeping and the last fourteen are the fields
below, in this order.
"""

from __future__ import annotations

# The fourteen text fields of a measurement row, in export and file order.
FIELDS = [
    "measure_id",
    "measure_name",
    "measure_type",
    "stratification_level",
    "state_fips",
    "state_name",
    "county_fips",
    "county_name",
    "report_year",
    "value",
    "unit",
    "unit_name",
    "data_origin",
    "monitor_only",
]

# Expected machine names of export columns 8 to 21, as listed in the column
# metadata sent with each export.
EXPORT_FIELD_NAMES = [
    "measureid",
    "measurename",
    "measuretype",
    "stratificationlevel",
    "statefips",
    "statename",
    "countyfips",
    "countyname",
    "reportyear",
    "value",
    "unit",
    "unitname",
    "dataorigin",
    "monitoronly",
]

# Width of a well-formed export row and the number of leading bookkeeping cells.
ROW_WIDTH = 22
SKIPPED_CELLS = 8

# The measure name that marks a stored header line read back as data.
HEADER_MEASURE_NAME = "MeasureName"

# Measure names used as report defaults (compared as whole, exact strings).
OZONE_DAYS = "Days with 8-hour ozone above the ambient limit"
OZONE_PERSON_DAYS = "Person-days with 8-hour ozone above the ambient limit"
PM25_PERSON_DAYS = (
    "Person-days with fine particles above the ambient limit (monitor and modeled)"
)
PM25_DAYS = "Days with fine particles above the daily limit (monitor and modeled)"

DEFAULT_STATE = "Florida"
DEFAULT_FROM_YEAR = 2008

# Data origin labels compared by the monitor-versus-modeled report.
MONITOR_ONLY_ORIGIN = "Monitor Only"
MODELED_ORIGIN = "Modeled"

# Columns of the stored text table as read back from its files.
STORED_COLUMNS = ["source_file", "year", "row_index"] + FIELDS

EXPORT_DOCS_DDL = (
    "export_id bigint, source_url string, fetched_at timestamp, "
    "landed_at timestamp, http_status int, body string"
)

# Typed, year-partitioned measurement table written by the loaders.
LOADED_COLUMNS = [
    "export_id",
    "row_pos",
    "row_index",
    "measure_id",
    "measure_name",
    "measure_type",
    "stratification_level",
    "state_fips",
    "state_name",
    "county_fips",
    "county_name",
    "report_year",
    "value_raw",
    "unit",
    "unit_name",
    "data_origin",
    "monitor_only",
    "value",
    "year",
]

_LOADED_TYPES = {"export_id": "bigint", "row_pos": "int", "row_index": "bigint", "value": "double", "year": "int"}
#: The loaded table as stored, for reading it before it holds any file.
LOADED_DDL = ", ".join(f"{c} {_LOADED_TYPES.get(c, 'string')}" for c in LOADED_COLUMNS) + ", fetched_at timestamp"
