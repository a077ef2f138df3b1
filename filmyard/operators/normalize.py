"""Parse free-text columns into ids, dollar amounts, dates and durations."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from filmyard.functions import dates, durations, json_values, money
from filmyard.functions.patterns import Patterns, first_match, replace_all
from filmyard.operators.columns import column, compute_once, derive_columns


def flatten_lists(
    table: DataFrame, names: Collection[str], separator: str = " "
) -> DataFrame:
    """Convert JSON columns to text: keep strings, join string lists and set the rest to null."""
    return table.withColumns(
        {name: json_values.flatten_to_text(column(name), separator) for name in names}
    )


def collapse_ranges(table: DataFrame, names: Collection[str]) -> DataFrame:
    """Reduce dollar ranges to their last bound: '$10–12 million' becomes '$12 million'.

    The last dash of a line ends the range, so a later span of years takes the amount with it.
    """
    return table.withColumns(
        {
            name: replace_all(column(name), money.RANGE_START_PATTERN, "$")
            for name in names
        }
    )


def strip_citations(table: DataFrame, names: Collection[str]) -> DataFrame:
    """Remove citation markers such as '[3]' and the whitespace after them."""
    return table.withColumns(
        {name: replace_all(column(name), money.CITATION_PATTERN) for name in names}
    )


def extract_first_match(
    table: DataFrame,
    name: str,
    patterns: Patterns,
    into: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Extract the leftmost match of any pattern into column ``into``; null if none matches."""
    return table.withColumn(into, first_match(column(name), patterns, ignore_case))


def extract_key(table: DataFrame, name: str, pattern: str, into: str) -> DataFrame:
    """Extract the first id matching ``pattern`` from a URL or text into ``into``; null if absent.

    The regex is evaluated once, regardless of how many downstream filters and joins use the id.
    """
    return compute_once(table, into, first_match(column(name), pattern))


def normalize_money(table: DataFrame, name: str, into: str) -> DataFrame:
    """Parse the first dollar amount in a text column; null if there is none."""
    matched_df = extract_first_match(
        table, name, money.AMOUNT_PATTERNS.values(), into, ignore_case=True
    )
    return derive_columns(matched_df, {into: (into, money.dollar_value)})


def normalize_date(table: DataFrame, name: str, into: str) -> DataFrame:
    """Parse the first date in a text column; null if it is missing or invalid."""
    matched_df = extract_first_match(table, name, dates.DATE_PATTERNS.values(), into)
    return derive_columns(matched_df, {into: (into, dates.date_value)})


def normalize_duration(table: DataFrame, name: str, into: str) -> DataFrame:
    """Parse the first running time in a text column as minutes; 0 if the text contains none."""
    return derive_columns(table, {into: (name, durations.minutes_in)})
