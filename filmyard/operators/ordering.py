"""Row numbers, ranks and quantiles that avoid sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from filmyard.operators.columns import column
from filmyard.operators.joins import join_null_safe
from filmyard.workspace import materialize


def _with_row_numbers(
    limited_df: DataFrame, order_by: str, start_pos: Column
) -> DataFrame:
    """Number the rows of a small, already limited DataFrame, starting at ``start_pos``."""
    entry = struct(column(order_by).alias("order"), struct("*").alias("row"))

    def compare(left: Column, right: Column) -> Column:
        is_less = left["order"] < right["order"]
        is_greater = left["order"] > right["order"]
        return when(is_less, -1).when(is_greater, 1).otherwise(0)

    sorted_df = limited_df.agg(
        array_sort(collect_list(entry), compare).alias("entries")
    )
    indexed_df = sorted_df.select(posexplode("entries").alias("place", "entry"))
    return indexed_df.select(
        (start_pos + col("place")).cast("long").alias("pos"), "entry.row.*"
    )


def slice_rows(df: DataFrame, order_by: str, start: int, stop: int) -> DataFrame:
    """Return the rows in the range [``start``, ``stop``), with the zero-based index as ``pos``."""
    if not 0 <= start <= stop:
        raise ValueError(f"need 0 <= start <= stop, got {start} and {stop}")
    limited_df = df.orderBy(column(order_by)).offset(start).limit(stop - start)
    return _with_row_numbers(limited_df, order_by, lit(start))


def head_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, with their zero-based index as ``pos``."""
    return slice_rows(df, order_by, 0, n)


def tail_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows, with their zero-based index as ``pos``."""
    start_pos = df.agg(greatest(count("*") - n, lit(0))).scalar()
    return _with_row_numbers(
        df.orderBy(column(order_by).desc()).limit(n), order_by, start_pos
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number as ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so no task emits more
    than ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum as ``weight_before`` and total as ``weight_total``.

    The data is range-partitioned. Each partition computes a local running sum and offsets it by the
    subtotal of the preceding partitions, so a single group can be as large as the whole table.
    """
    # The constant ``_whole`` gives the windows below a partition key when ``group_cols`` is empty.
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumns(
        {"_range": spark_partition_id(), "_weight": weight, "_whole": lit(0)}
    )
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned_df = materialize(partitioned_df, "ranges")
    keys = ["_whole", *group_cols, "_range"]

    def sum_preceding(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_weight").over(running_window) - col("_weight")

    group_window = Window.partitionBy("_whole", *group_cols)
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            sum_preceding(group_window.orderBy("_range")).alias("_start"),
            F.sum("_weight").over(group_window).alias("weight_total"),
        )
    )
    weight_before = col("_start") + sum_preceding(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return join_null_safe(partitioned_df, offsets_df, keys).select(
        *map(column, df.columns), weight_before.alias("weight_before"), "weight_total"
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a one-based row number within each group as ``place``."""
    totals_df = with_running_totals(df, group_cols, order_by, lit(1))
    return totals_df.select(
        *map(column, df.columns), (col("weight_before") + 1).alias("place")
    )


def rank_by_count(
    counts_df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add the rank as ``place``: 1 plus the number of rows in the group with a higher count.

    Only distinct counts are sorted; counts that sum to N have fewer than sqrt(2N) distinct values.
    """
    ties_df = counts_df.groupBy(*group_cols, count_col).agg(count("*").alias("_ties"))
    running_count = F.sum("_ties").over(
        Window.partitionBy(*group_cols).orderBy(desc(count_col))
    )
    ranks_df = ties_df.select(
        *group_cols, count_col, (running_count - col("_ties") + 1).alias("place")
    )
    return join_null_safe(counts_df, broadcast(ranks_df), [*group_cols, count_col])


def exact_quantiles(
    frequencies_df: DataFrame, group_cols: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group from a frequency table of ``value`` and count ``n``.

    ``shares`` maps output column names to probabilities. Each quantile is linearly interpolated at
    zero-based position probability * (total - 1). Unlike Spark's ``percentile``, this never
    collects all of a group's values in a single task.
    """
    cumulative_df = with_running_totals(
        frequencies_df, group_cols, [col("value")], col("n")
    )
    start_pos = col("weight_before")

    def value_at(position: Column) -> Column:
        return F.max(when(start_pos <= position, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("weight_total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        fraction = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)

    return cumulative_df.groupBy(*group_cols).agg(
        *(quantile(p).alias(name) for name, p in shares.items())
    )
