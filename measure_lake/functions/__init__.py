"""Column expressions: number and year parsing, row checks, name normalising."""

from measure_lake.functions.values import (
    NUMBER_PATTERN,
    YEAR_PATTERN,
    first_shifted_field,
    is_bad_number,
    is_bad_year,
    is_blank,
    is_header_line,
    is_number_text,
    is_shifted,
    is_usable,
    normal_name,
    parse_number,
    parse_year,
)

__all__ = [
    "NUMBER_PATTERN",
    "YEAR_PATTERN",
    "first_shifted_field",
    "is_bad_number",
    "is_bad_year",
    "is_blank",
    "is_header_line",
    "is_number_text",
    "is_shifted",
    "is_usable",
    "normal_name",
    "parse_number",
    "parse_year",
]
