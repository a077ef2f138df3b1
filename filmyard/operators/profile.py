"""Data profiling: completeness, value frequencies, distributions and column comparisons."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from filmyard.functions import json_values
from filmyard.functions.cells import is_finite
from filmyard.functions.patterns import contains
from filmyard.operators.columns import column, is_nested, stack
from filmyard.operators.filters import filter_not_null
from filmyard.operators.ordering import exact_quantiles
from filmyard.workspace import materialize, create_small_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MAX_GRID_CELL = 1_000_000

_FLOAT_TYPES = (DoubleType, FloatType)


def stage_counts(
    stages: Mapping[str, DataFrame | tuple[DataFrame, Column]],
) -> DataFrame:
    """Return ``stage_no``, ``stage`` and ``n_rows`` for each stage, numbered in the order given.

    A stage is either a DataFrame or a tuple of a DataFrame and an aggregate that counts a subset of
    its rows. Stages that share a DataFrame are counted in a single pass.
    """
    stages_by_df: dict[DataFrame, dict[str, dict[str, Column]]] = {}
    for stage_no, (name, stage) in enumerate(stages.items(), start=1):
        df, n_rows = stage if isinstance(stage, tuple) else (stage, count("*"))
        stages_by_df.setdefault(df, {})[name] = {
            "stage_no": lit(stage_no),
            "n_rows": n_rows,
        }
    count_dfs = (
        df.select(stack("stage", stage_exprs))
        for df, stage_exprs in stages_by_df.items()
    )
    return reduce(DataFrame.union, count_dfs).select("stage_no", "stage", "n_rows")


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's type and its null, non-null and empty-string counts in a single pass.

    NaN counts as null.
    """

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        nan_as_null = (
            when(~isnan(value), value)
            if isinstance(field.dataType, _FLOAT_TYPES)
            else value
        )
        is_string = isinstance(field.dataType, StringType)
        return {
            "data_type": lit(field.dataType.simpleString()),
            "n_filled": count(nan_as_null),
            "n_empty": count_if(value == "") if is_string else lit(0).cast("long"),
        }

    metrics_by_field = {field.name: build_metrics(field) for field in df.schema}
    return df.select(
        count("*").alias("n_rows"), stack("field", metrics_by_field)
    ).select(
        "field",
        "data_type",
        "n_rows",
        (col("n_rows") - col("n_filled")).alias("n_null"),
        "n_filled",
        "n_empty",
    )


def value_counts(df: DataFrame, col_name: str, dropna: bool = True) -> DataFrame:
    """Return each distinct ``value`` of a column with its count ``n``, most frequent first."""
    filtered_df = filter_not_null(df, col_name) if dropna else df
    counts_df = filtered_df.groupBy(column(col_name).alias("value")).agg(
        count("*").alias("n")
    )
    return counts_df.orderBy(desc("n"), asc_nulls_last("value"))


def value_counts_nested(
    df: DataFrame, col_name: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each JSON value, treating a list as a single value.

    ``kind`` is 'missing', 'list' or 'text' and ``items`` holds the value as a list, so the string
    'French' and the list ['French'] are counted separately.
    """
    kind = json_values.get_value_kind(column(col_name))
    label = (
        when(kind == "null", "missing").when(kind == "list", "list").otherwise("text")
    )
    items = coalesce(json_values.as_list(column(col_name)), array())
    grouped = df.groupBy(*group_cols, label.alias("kind"), items.alias("items"))
    return grouped.agg(count("*").alias("n"))


def _column_names_df(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    return create_small_df(
        df.sparkSession, [(name,) for name in col_names], "column_name string"
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact distinct count per ``column_name``, counting null as a value."""

    def cast_to_string(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, StringType):
            return value
        if isinstance(field.dataType, _FLOAT_TYPES):
            return (value + 0.0).cast("string")  # Adding zero normalizes -0.0 to 0.0.
        return to_json(value) if is_nested(field.dataType) else value.cast("string")

    unpivoted_df = df.select(posexplode(array(*map(cast_to_string, df.schema))))
    counts_df = unpivoted_df.distinct().groupBy("pos").agg(count("*").alias("n_values"))
    named_counts_df = counts_df.select(
        lit(df.columns)[col("pos")].alias("column_name"), "n_values"
    )
    return (
        _column_names_df(df, df.columns)
        .join(named_counts_df, "column_name", "left")
        .fillna(0)
    )


def low_cardinality_columns(df: DataFrame, n: int) -> DataFrame:
    """Return the columns that have exactly ``n`` distinct values."""
    return distinct_counts(df).filter(col("n_values") == n)


def describe_numeric(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    Non-finite values are ignored. The input is scanned once to build a frequency table, from which
    all statistics are derived.
    """
    unpivot_expr = stack(
        "column_name",
        {name: {"value": column(name).cast("double")} for name in col_names},
    )
    value, n = col("value"), col("n")
    grouped = (
        df.select(unpivot_expr).filter(is_finite(value)).groupBy("column_name", "value")
    )
    frequencies_df = materialize(grouped.agg(count("*").alias("n")), "frequencies")
    means_df = frequencies_df.groupBy("column_name").agg(
        (F.sum(value * n) / F.sum(n)).alias("mean")
    )
    sum_of_squares = F.sum(n * (value - col("mean")) ** 2)
    stats_df = (
        frequencies_df.join(
            broadcast(means_df), "column_name"
        )  # One row per profiled column.
        .groupBy("column_name", "mean")
        .agg(
            F.sum(n).alias("n"),
            sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    return (
        _column_names_df(df, col_names)
        .join(stats_df, "column_name", "left")
        .join(
            exact_quantiles(frequencies_df, ["column_name"], QUARTILES),
            "column_name",
            "left",
        )
        .fillna({"n": 0})
        .select("column_name", "n", "mean", "std", "min", *QUARTILES, "max")
    )


def histogram(df: DataFrame, col_name: str, bins: int = 10) -> DataFrame:
    """Count finite values in equal-width bins between their min and max, including empty bins.

    Each bin includes its lower edge; only the last also includes its upper edge. If all values are
    equal, the range is padded by 0.5 on each side. If there are no values, the result is empty.
    """
    value, bin_no = col("value"), col("bin")
    values_df = df.select(column(col_name).cast("double").alias("value")).filter(
        is_finite(value)
    )
    low, high = values_df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return create_small_df(
            df.sparkSession, [], "bin int, bin_lo double, bin_hi double, n long"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    assigned_bin = least(
        floor(try_divide(bins * (value - low), lit(high - low))) + 1, lit(bins)
    )
    counts_df = values_df.groupBy(assigned_bin.cast("int").alias("bin")).agg(
        count("*").alias("n")
    )
    bins_df = create_small_df(
        df.sparkSession, [(k,) for k in range(1, bins + 1)], "bin int"
    )
    return bins_df.join(counts_df, "bin", "left").select(
        bin_no,
        (low + (bin_no - 1) * (high - low) / bins).alias("bin_lo"),
        (low + bin_no * (high - low) / bins).alias("bin_hi"),
        coalesce("n", lit(0)).alias("n"),
    )


def pattern_coverage(
    df: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the values matching each of ``{column: {pattern name: pattern}}``, ignoring case."""
    count_structs = (
        struct(
            lit(col_name).alias("field"),
            lit(pattern_name).alias("pattern_name"),
            count(column(col_name)).alias("n_texts"),
            count_if(contains(column(col_name), pattern, ignore_case=True)).alias(
                "n_matched"
            ),
        )
        for col_name, col_patterns in patterns.items()
        for pattern_name, pattern in col_patterns.items()
    )
    coverage_df = df.select(inline(array(*count_structs)))
    return coverage_df.withColumn("share", try_divide("n_matched", "n_texts"))


def compare_numeric(
    df: DataFrame,
    x: str,
    y: str,
    bin_width: float | Column,
    x_max: float | Column | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute a 2D histogram of two numeric columns as ``x_cell``, ``y_cell`` and ``n``.

    Values are rounded to integers, and cell k covers ((k - 1) * bin_width, k * bin_width]. Missing
    values (null or 0) therefore fall in cell 0. If ``x_max`` is set, only rows whose ``x`` is
    non-null and below it are counted.
    """

    def cell_index(col_name: str) -> Column:
        scaled = (
            F.round(coalesce(column(col_name).cast("double"), lit(0.0))) / bin_width
        )
        return ceil(greatest(least(scaled, lit(MAX_GRID_CELL)), lit(-MAX_GRID_CELL)))

    upper_bound = lit(x_max)
    filtered_df = df.filter(upper_bound.isNull() | (column(x) < upper_bound))
    grouped = filtered_df.groupBy(
        *group_cols, cell_index(x).alias("x_cell"), cell_index(y).alias("y_cell")
    )
    return grouped.agg(count("*").alias("n"))


def compare_dates(df: DataFrame, x: str, y: str) -> DataFrame:
    """Cross-tabulate two date columns by year, with same-day counts and the maximum gap in days."""
    gap_days = F.abs(datediff(column(x), column(y)))
    return (
        filter_not_null(df, x, y)
        .groupBy(year(column(x)).alias("x_year"), year(column(y)).alias("y_year"))
        .agg(
            count("*").alias("n"),
            count_if(gap_days == 0).alias("n_same_day"),
            F.max(gap_days).alias("max_gap_days"),
        )
    )
