"""Deduplication, counting and pivoting.

All of these are plain aggregations, so they use partial aggregation before the shuffle and a
skewed key costs no more than any other.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from filmyard.operators.columns import column, quoted, select_columns
from filmyard.operators.filters import filter_not_null
from filmyard.workspace import materialize

MAX_COLUMNS_SETTING = "spark.filmyard.maxColumns"
DEFAULT_MAX_COLUMNS = 10_000
MIN_CELLS_PER_TASK = 500_000
MAX_CELLS_PER_TASK = 30_000_000


def collect_distinct_values(table: DataFrame, name: str) -> list:
    """Collect a column's sorted distinct non-null values, to iterate over or use as dimensions."""
    distinct_values = filter_not_null(table, name).select(column(name)).distinct()
    return sorted(value for (value,) in distinct_values.collect())


def collect_pivot_values(table: DataFrame, name: str) -> list:
    """Collect a column's sorted distinct non-null values, to use as pivot columns.

    Raises ``ValueError`` rather than truncating if there are more than the session's column limit.
    """
    max_columns = int(
        table.sparkSession.conf.get(MAX_COLUMNS_SETTING, str(DEFAULT_MAX_COLUMNS))
    )
    distinct_values = (
        filter_not_null(table, name)
        .select(column(name))
        .distinct()
        .take(max_columns + 1)
    )
    if len(distinct_values) > max_columns:
        raise ValueError(
            f"{name!r} has more than {max_columns} values; raise {MAX_COLUMNS_SETTING}"
        )
    return sorted(value for (value,) in distinct_values)


def dedupe_first(
    table: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` (must not be null).

    Null keys form one group. ``aggregates`` adds or replaces columns with per-group aggregates.
    Each column is aggregated separately, so Spark can prune the unused ones.
    """
    sort_key = column(order_by)
    exprs = {
        name: min_by(quoted(name), sort_key)
        for name in table.columns
        if name not in keys
    }
    exprs |= aggregates or {}
    aliased = (expr.alias(name) for name, expr in exprs.items())
    deduped = table.groupBy(*map(quoted, keys)).agg(*aliased)
    return select_columns(deduped, list(dict.fromkeys([*table.columns, *exprs])))


def dedupe_last(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by the ``order_by`` columns.

    Null keys form one group. ``aggregates`` adds or replaces columns with per-group aggregates.
    """
    aggregates = aggregates or {}
    sort_key = struct(*map(quoted, order_by))
    value_columns = [name for name in table.columns if name not in (*keys, *aggregates)]
    if set(value_columns) == set(order_by):
        last_row = F.max(sort_key)
    else:
        last_row = max_by(struct(*map(quoted, value_columns)), sort_key)
    deduped = table.groupBy(*map(quoted, keys)).agg(
        last_row.alias("_last"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    names = list(dict.fromkeys([*table.columns, *aggregates]))
    return select_columns(deduped.select("*", "_last.*"), names)


def group_count(
    table: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Count the non-null values in each of ``names`` per group, excluding rows with null keys."""
    groups = filter_not_null(table, *keys).groupBy(*map(quoted, keys))
    return groups.agg(*(count(column(name)).alias(name) for name in names))


def value_label(value: object) -> str:
    """Format a value as a column name; floats use fixed-point with at least one decimal place."""
    if not isinstance(value, float):
        return str(value)
    digits = format(Decimal(repr(value + 0.0)), "f")
    return digits if "." in digits else f"{digits}.0"


def pivot_counts(
    table: DataFrame,
    index: str,
    pivot: str,
    count_column: str,
    values: Sequence | None = None,
) -> DataFrame:
    """Count ``count_column`` with one row per ``index`` and one column per value of ``pivot``.

    A cell is null if no row has that pair, and 0 if ``count_column`` is null in all that do. A
    short list of explicit ``values`` is aggregated in one shuffle. By default all values are
    collected and sorted, and pairs are pre-aggregated so the per-row cost does not grow with the
    number of values.
    """
    rows = filter_not_null(table, index, pivot)
    if values is None:
        pair_counts = group_count(table, [index, pivot], [count_column])
        return _pivot_wide(
            materialize(pair_counts.toDF("row", "value", "n"), "pair-counts"), index
        )
    if not values:
        return rows.select(column(index)).distinct()
    key = column(pivot)
    weight = column(count_column).isNotNull().cast("long")
    exprs = (
        F.sum(when(key == value, weight)).alias(value_label(value)) for value in values
    )
    return rows.groupBy(column(index)).agg(*exprs)


def _to_dense_array(entries: Column) -> Column:
    """Expand sorted sparse entries into an array with each ``n`` at its 1-based ``place``."""

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        gap = entry["place"] - coalesce(get(entries, index - 1)["place"], lit(0)) - 1
        return concat(array_repeat(lit(None).cast("long"), gap), array(entry["n"]))

    return flatten(transform(entries, pad_with_nulls))


def _pivot_wide(pair_counts: DataFrame, index: str) -> DataFrame:
    """Pivot via null-padded arrays, so wide outputs need little generated code and no lookups."""
    values = collect_pivot_values(pair_counts, "value")
    # Spark sizes tasks by shuffle bytes, which does not account for the width of the output rows.
    n_cells = pair_counts.count() * len(values)
    n_cores = pair_counts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        n_cells // MAX_CELLS_PER_TASK + 1, min(n_cells // MIN_CELLS_PER_TASK, n_cores)
    )
    position = array_position(lit(values), col("value")).cast("int").alias("place")
    entries = sort_array(collect_list(struct(position, "n"))).alias("entries")
    groups = pair_counts.repartition(n_tasks, "row").groupBy("row").agg(entries)
    rows = groups.select("row", _to_dense_array(col("entries")).alias("cells"))
    exprs = (f"get(cells, {position})" for position in range(len(values)))
    return rows.selectExpr("`row`", *exprs).toDF(index, *map(value_label, values))
