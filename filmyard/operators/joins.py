"""Null-safe and skew-aware joins for overlapping sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filmyard.operators.columns import column, rename_columns, select_columns
from filmyard.operators.skew import SALT_COLUMN, HotKeys


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    never_null: bool = False,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left key columns.

    Set ``never_null`` if one side is guaranteed to have no null keys. Plain equality then gives the
    same rows, and lets the join share its shuffle with aggregations on those keys.
    """
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    key_pairs = ((column(key), column(alias)) for key, alias in right_aliases.items())
    condition = [
        key == right_key if never_null else key.eqNullSafe(right_key)
        for key, right_key in key_pairs
    ]
    return left.join(rename_columns(right, right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_sources(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner join two sources on a key, adding ``suffixes`` to other shared column names.

    Null keys match nothing unless ``null_safe``. ``hot`` holds the skewed keys of ``right``.
    """
    shared_columns = (set(left.columns) & set(right.columns)) - {on}
    left, right = (
        rename_columns(side, {name: name + suffix for name in shared_columns})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    keys = [on]
    if hot is not None and hot.lanes:
        left, right, keys = hot.copy(left), hot.deal(right), [on, SALT_COLUMN]
    return (
        join_null_safe(left, right, keys) if null_safe else left.join(right, keys)
    ).drop(SALT_COLUMN)


def join_lookup(
    table: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join a lookup table with one row per key; unmatched rows get nulls.

    ``hot`` holds the skewed keys of ``table``.
    """
    lookup = rename_columns(lookup, {right_on: left_on})
    if hot is None:
        joined = table.join(lookup, left_on, "left")
    else:
        joined = hot.under(left_on).join(table, lookup, "left")
    lookup_columns = [name for name in lookup.columns if name != left_on]
    return select_columns(joined, table.columns + lookup_columns)
