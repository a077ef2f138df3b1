"""Parse dates from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    split,
    substring,
    when,
)

from filmyard.functions.patterns import contains

# English month names, in calendar order.
MONTH_PATTERN = "January|February|March|April|May|June|July|August|September|October|November|December"

# Supported date formats: 'July 11, 1990', '1990-07-11', 'July 1990' and '1990'.
# Days before the 10th match neither full-date format, so those dates are parsed as year only.
MONTH_DAY_YEAR = 1
YEAR_MONTH_DAY = 2
MONTH_YEAR = 3
YEAR = 4
DATE_PATTERNS = {
    MONTH_DAY_YEAR: rf"(?:{MONTH_PATTERN})\s[123]\d,\s\d{{4}}",
    YEAR_MONTH_DAY: r"\d{4}.[01]\d.[123]\d",
    MONTH_YEAR: rf"(?:{MONTH_PATTERN})\s\d{{4}}",
    YEAR: r"\d{4}",
}


def date_form(written: Column) -> Column:
    """Return the key of the ``DATE_PATTERNS`` entry that matches the entire text, or null."""
    matches = {
        fmt: contains(written, rf"\A{pattern}\z")
        for fmt, pattern in DATE_PATTERNS.items()
    }
    return coalesce(*(when(is_match, fmt) for fmt, is_match in matches.items()))


def date_value(written: Column) -> Column:
    """Parse text that matches one of ``DATE_PATTERNS`` into a date.

    A missing month or day defaults to 1. Invalid calendar dates return null.
    """
    is_numeric_format = written.rlike(r"(?s)\A\d{4}.")
    month_name = regexp_extract(written, "[A-Za-z]+", 0)
    month_number = array_position(split(lit(MONTH_PATTERN), r"\|"), month_name)
    year = regexp_extract(written, r"\d{4}", 0)
    month = when(is_numeric_format, substring(written, 6, 2)).otherwise(
        greatest(month_number, lit(1)).cast("string")
    )
    day = (
        when(is_numeric_format, substring(written, 9, 2))
        .when(written.contains(","), regexp_extract(written, r"\d\d", 0))
        .otherwise("1")
    )
    return when(year != "0000", concat_ws("-", year, month, day).try_cast("date"))
