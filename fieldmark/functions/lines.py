"""Column expressions for extracting fields from comma-separated lines.

Most jobs need only a few of a wide line's 1,657 fields. Extracting them with ``substring_index`` is
about five times faster than splitting the line, which allocates one string per field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    repeat,
    rtrim,
    split,
    substring_index,
)

from fieldmark.functions.values import as_column
from fieldmark.layout import HEADER_TOKEN


def first_field(line: Column | str) -> Column:
    """Extract field 0, which is the event id of a record."""
    return substring_index(line, ",", 1)


def field_span(line: Column | str, first: int, last: int) -> Column:
    """Extract fields ``first`` through ``last`` as text, padding short lines with empty fields."""
    padded = concat(line, repeat(lit(","), last))
    return substring_index(
        substring_index(padded, ",", last + 1), ",", first - last - 1
    )


def field(line: Column | str, position: int) -> Column:
    """Extract the field at ``position``, or an empty string if the line is too short."""
    return field_span(line, position, position)


def field_array(line: Column | str, first: int, last: int) -> Column:
    """Extract fields ``first`` through ``last`` as a fixed-length array."""
    return split(field_span(line, first, last), ",")


def has_field(line: Column | str, position: int) -> Column:
    """Check whether the line has a field, even an empty one, at ``position`` (must be >= 1)."""
    return octet_length(substring_index(line, ",", position)) < octet_length(line)


def is_header(line: Column | str) -> Column:
    """Check for a header line, which can appear anywhere in concatenated files. Never null."""
    return first_field(line).eqNullSafe(HEADER_TOKEN)


def is_blank(line: Column | str) -> Column:
    """Check whether the line is null or contains only spaces and control characters. Never null."""
    line = as_column(line)
    return line.isNull() | (~line.contains(",") & ~line.rlike(r"[^\x00-\x20]"))


def is_record(line: Column | str) -> Column:
    """Check whether the line is neither blank nor a header."""
    return ~is_blank(line) & ~is_header(line)


def strip_whitespace(line: Column | str) -> Column:
    """Remove all ASCII whitespace from the line, including whitespace inside fields."""
    return regexp_replace(line, r"\s+", "")


def result_fields(line: Column | str) -> Column:
    """Split a result or ground truth line, dropping whitespace and trailing empty fields."""
    content = rtrim(strip_whitespace(line), lit(","))
    return coalesce(split(nullif(content, lit("")), ","), array().cast("array<string>"))
