"""Parse running times from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

from filmyard.functions.patterns import contains, to_spark_regex

# Supported running time formats: '1 hour 42 minutes' and '102 minutes'.
DURATION_PATTERNS = (r"(\d+)\s*ho?u?r?s?\s*(\d*)", r"(\d+)\s*m")


def minutes_in(text: Column) -> Column:
    """Extract the first running time in minutes; 0 if there is no match, null for null input."""
    pattern = to_spark_regex(DURATION_PATTERNS)
    hours, extra_minutes, standalone_minutes = (
        concat(lit("0"), regexp_extract(text, pattern, group)).cast("double")
        for group in (1, 2, 3)
    )
    return hours * 60 + extra_minutes + standalone_minutes


def duration_pitfall(text: Column, minutes: Column) -> Column:
    """Return a reason code if ``minutes`` was probably misparsed from the text, otherwise null.

    The codes are 'read_as_zero' (e.g. '102 Minutes'), 'decimal_hours' (e.g. '1.5 hours') and
    'minutes_dropped' (e.g. '1 hour, 42 minutes').
    """
    is_whole_hours = minutes % 60 == 0
    has_separated_minutes = contains(text, r"\d\s*ho?u?r?s?(?:[,.]|\sand)\s*\d")
    return (
        when((minutes == 0) & contains(text, "[1-9]"), "read_as_zero")
        .when(is_whole_hours & contains(text, r"\d[.,]\d+\s*h"), "decimal_hours")
        .when(is_whole_hours & has_separated_minutes, "minutes_dropped")
    )
