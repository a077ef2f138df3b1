"""Parse string cells into typed values, returning null for invalid input.

Spark's built-in casts are too lenient: they accept '3d' and 'NaN' as numbers and '1994' as a
date. Each value is therefore validated against a regex first. Surrounding spaces are ignored.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, lit, timestamp_add, when

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Largest epoch offset that fits in a 64-bit nanosecond timestamp, so that any client can read it.
MAX_EPOCH_SECONDS = 9_223_372_036
SECONDS_PER_DAY = 86_400


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Null input returns null."""
    return F.abs(number.cast("double")) < math.inf


def round_estimate(estimate: Column) -> Column:
    """Round an estimate to remove floating-point noise that depends on summation order."""
    return F.round(estimate, 5)


def whole_number(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = text.try_cast("double")
    return when(_matches_pattern(text, DECIMAL_PATTERN) & is_finite(number), number)


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(_matches_pattern(text, ISO_DATE_PATTERN), text.try_cast("date"))


_PARSERS_BY_TYPE = {
    "bigint": whole_number,
    "double": decimal_number,
    "date": iso_date,
    "string": lambda text: text,
}


def cast_cell(text: Column, data_type: str) -> Column:
    """Cast a string cell to 'bigint', 'double', 'date' or 'string'."""
    if data_type not in _PARSERS_BY_TYPE:
        raise ValueError(
            f"cannot read cells as {data_type!r}; choose from {sorted(_PARSERS_BY_TYPE)}"
        )
    return _PARSERS_BY_TYPE[data_type](text)


def to_utc_time(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``, or null if out of range."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return when(in_range, timestamp_add("SECOND", seconds, epoch))


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
