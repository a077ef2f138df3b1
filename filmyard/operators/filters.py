"""Row filters with explicit null handling.

In SQL a comparison with null is neither true nor false, so a negated filter silently drops those
rows. Here a null never satisfies a predicate, and always satisfies its negation.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from filmyard.functions.json_values import get_value_kind
from filmyard.functions.patterns import Patterns, contains
from filmyard.operators.columns import column

Bounds = Mapping[str, tuple[object | None, object | None]]


def drop_rows_where(table: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true; rows where it is null are kept."""
    return table.filter(~condition.eqNullSafe(True))


def filter_equals(table: DataFrame, name: str, value: object) -> DataFrame:
    """Keep rows where the column equals ``value``."""
    return table.filter(column(name) == value)


def filter_not_null(table: DataFrame, *names: str) -> DataFrame:
    """Keep rows where all the named columns are non-null."""
    return table.filter(reduce(and_, (column(name).isNotNull() for name in names)))


def is_within_bounds(bounds: Bounds) -> Column:
    """Return whether each column is strictly inside its ``(low, high)``; ``None`` is unbounded."""
    conditions = [
        column(name) > low for name, (low, _) in bounds.items() if low is not None
    ]
    conditions += [
        column(name) < high for name, (_, high) in bounds.items() if high is not None
    ]
    return reduce(and_, conditions, lit(True))


def filter_range(table: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep rows that are strictly within all bounds."""
    return table.filter(is_within_bounds(bounds))


def is_missing(value: Column, blank: bool = False) -> Column:
    """Return whether a value is null or, if ``blank`` is set, an empty string."""
    return value.isNull() | (value.cast("string") == "") if blank else value.isNull()


def find_missing(table: DataFrame, name: str, blank: bool = False) -> DataFrame:
    """Return rows where the column is null or, if ``blank`` is set, an empty string."""
    return table.filter(is_missing(column(name), blank))


def find_out_of_domain(table: DataFrame, name: str, allowed: Collection) -> DataFrame:
    """Return rows whose value is null or not in ``allowed``."""
    return drop_rows_where(table, column(name).isin(list(allowed)))


def find_mismatches(table: DataFrame, left: str, right: str) -> DataFrame:
    """Return rows where two columns differ; a null on either or both sides is a mismatch."""
    return drop_rows_where(table, column(left) == column(right))


def find_non_strings(table: DataFrame, name: str) -> DataFrame:
    """Return rows whose JSON value is neither a string nor null."""
    return table.filter(get_value_kind(column(name)).isin("list", "other"))


def find_unmatched(
    table: DataFrame, name: str, patterns: Patterns, ignore_case: bool = True
) -> DataFrame:
    """Return rows with a string that matches none of ``patterns``."""
    return table.filter(~contains(column(name), patterns, ignore_case))
