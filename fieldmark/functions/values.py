"""Parsing and validation of checklist field values.

A field is *missing* (null, empty, ``?`` or ``X`` after trimming), *numeric* (a finite ASCII
decimal) or *invalid* (anything else). These expressions never fail on malformed text, with or
without ANSI mode.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    octet_length,
    rint,
    unix_seconds,
    when,
)

# Characters removed by trimming: U+0000 to U+0020.
TRIM_CHARS = "".join(map(chr, range(0x21)))

INT32_RANGE = range(-(2**31), 2**31)
VALID_YEARS = range(1900, 2101)

_PADDING_PATTERN = r"[\x00-\x20]*+"
_MISSING_PATTERN = rf"^{_PADDING_PATTERN}[?X]?+{_PADDING_PATTERN}\z"
_DECIMAL_PATTERN = rf"^{_PADDING_PATTERN}[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+{_PADDING_PATTERN}\z"
_UNPADDED_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"^[+-]?+\d++\z"
_SECONDS_PER_DAY = 86_400


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def trim_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(TRIM_CHARS))


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null, blank or a sentinel value. Never null."""
    return coalesce(as_column(text).rlike(_MISSING_PATTERN), lit(True))


def fill_missing(text: Column | str, replacement: str) -> Column:
    """Return the trimmed text, or ``replacement`` if it is missing."""
    return when(is_missing(text), replacement).otherwise(trim_text(text))


def parse_double(text: Column | str, limit: float = math.inf) -> Column:
    """Parse text as a double, returning null unless it is a number from ``-limit`` to ``limit``."""
    text = as_column(text)
    value = text.try_cast("double")
    in_range = F.abs(value) < limit if math.isinf(limit) else F.abs(value) <= limit
    return when(text.rlike(_DECIMAL_PATTERN) & in_range, value)


def parse_doubles_arrow(texts: pa.Array) -> pa.Array:
    """Parse an Arrow string array within a task, using the same rules as ``parse_double``."""
    trimmed = pc.ascii_trim(texts, TRIM_CHARS)
    values = pc.if_else(
        pc.match_substring_regex(trimmed, _UNPADDED_DECIMAL_PATTERN), trimmed, None
    ).cast("double")
    return pc.if_else(pc.is_finite(values), values, None)


def parse_feature_value(text: Column | str, fill_value: float | None = 0.0) -> Column:
    """Parse a numeric feature, returning ``fill_value`` if missing and NaN if invalid."""
    return coalesce(
        parse_double(text), when(is_missing(text), fill_value).otherwise(math.nan)
    )


def to_exact_int(value: Column, valid_range: range = INT32_RANGE) -> Column:
    """Cast a double to an int, returning null if it is fractional or outside ``valid_range``."""
    is_valid = value.between(valid_range[0], valid_range[-1]) & (rint(value) == value)
    return when(is_valid, value.try_cast("int"))


def parse_int(text: Column | str, valid_range: range = INT32_RANGE) -> Column:
    """Parse a whole number (``03``, ``3.0``) in ``valid_range`` as an int, or return null."""
    text = as_column(text)
    return when(
        text.rlike(_DECIMAL_PATTERN), to_exact_int(text.try_cast("double"), valid_range)
    )


def parse_species_count(count_text: Column | str) -> Column:
    """Parse a species count as an int. Null for ``X``, ``?``, ``3.0``, padded or invalid text."""
    count_text = as_column(count_text)
    is_integer = when(
        octet_length(count_text) == 1, count_text.between("0", "9")
    ).otherwise(count_text.rlike(_INTEGER_PATTERN))
    return when(is_integer, count_text.try_cast("int"))


def presence_label(count_text: Column | str) -> Column:
    """Return 1 for a positive count, 0 for any other count, and null if it cannot be parsed."""
    return (parse_species_count(count_text) > 0).cast("int")


def parse_observation_date(year_text: Column | str, day_text: Column | str) -> Column:
    """Parse a year and a day of year into a date, returning null if the date is invalid."""
    year = parse_int(year_text, VALID_YEARS)
    day = parse_int(day_text, range(1, 367))
    date = date_add(make_date(year, lit(1), lit(1)), day - 1)
    return when((day <= 365) | (F.year(date) == year), date)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
