"""Column expressions that turn measurement text into typed values.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from measure_lake.schema import FIELDS, HEADER_MEASURE_NAME

# A decimal number: optional sign, digits with an optional point and digits
# (or a point and digits), then an optional exponent.  Text such as 'NaN',
# 'Infinity', '1d', '1_000' or '1,204' does not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A report year: exactly four digits.
YEAR_PATTERN = r"^[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True when the text is NULL or only spaces."""
    t = _col(text)
    return t.isNull() | (F.trim(t) == F.lit(""))


def is_number_text(text: str | Column) -> Column:
    """True when the trimmed text is a decimal number; NULL for NULL text."""
    return F.trim(_col(text)).rlike(NUMBER_PATTERN)


def is_bad_number(text: str | Column) -> Column:
    """True for non-blank text that is not a number (what a strict cast rejects)."""
    t = _col(text)
    return F.coalesce(~is_blank(t) & ~is_number_text(t), F.lit(False))


def parse_number(text: str | Column) -> Column:
    """Trimmed decimal text as double; anything else, blank or NULL gives NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_year(text: str | Column) -> Column:
    """Trimmed text of exactly four digits as int; anything else gives NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(YEAR_PATTERN), t.try_cast("int"))


def is_bad_year(text: str | Column) -> Column:
    """True for non-blank year text that is not exactly four digits."""
    t = _col(text)
    return F.coalesce(~is_blank(t) & ~F.trim(t).rlike(YEAR_PATTERN), F.lit(False))


def is_header_line(measure_name: str | Column = "measure_name") -> Column:
    """A stored file's header line read back as a data row."""
    return F.coalesce(_col(measure_name) == F.lit(HEADER_MEASURE_NAME), F.lit(False))


def starts_with_quote(c: str | Column) -> Column:
    return F.coalesce(_col(c).startswith('"'), F.lit(False))


def is_shifted(fields: list[str] = FIELDS) -> Column:
    """A row that an unquoted comma split: some field starts with a double quote."""
    return reduce(lambda a, b: a | b, [starts_with_quote(f) for f in fields])


def first_shifted_field(fields: list[str] = FIELDS) -> Column:
    """Name of the first field, in column order, that starts with a double quote."""
    expr = F.when(starts_with_quote(fields[0]), F.lit(fields[0]))
    for f in fields[1:]:
        expr = expr.when(starts_with_quote(f), F.lit(f))
    return expr


def is_usable(fields: list[str] = FIELDS) -> Column:
    """Stored rows that reports read: neither a header line nor comma-split."""
    return ~is_header_line() & ~is_shifted(fields)


def normal_name(text: str | Column) -> Column:
    """Lower-cased, trimmed, runs of white space collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(_col(text)), r"\s+", " "))

