"""Column expressions for parsing unquoted delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.missing import finite_or_null

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_lines(text: Column) -> Column:
    """Strip any leading byte-order mark and split `text` on LF or CRLF."""
    body = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")


def parse_header(lines: Column, separator: str) -> Column:
    return F.transform(F.split(F.get(lines, 0), separator), lambda name: F.trim(name))


def column_index(header: Column, name: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of `name` in `header`, or -1 if absent."""
    return (F.array_position(header, name) - 1).cast("int")


def field_at(fields: Column, index: Column) -> Column:
    """Return the trimmed field at `index`, or null if the index is -1 or out of bounds."""
    return F.trim(F.get(fields, index))


def parse_decimal(field: Column) -> Column:
    """Parse `field` as a finite double, returning null if it is invalid."""
    return F.when(field.rlike(DECIMAL_NUMBER), finite_or_null(field.try_cast("double")))
