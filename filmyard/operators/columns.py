"""Selecting, renaming and filling columns.

Names are treated literally, so 'rating_4.5' and 'No. of reels' need no quoting. An unknown name
raises an error where Spark would silently ignore it.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType

SPARSE_NULL_THRESHOLD = 0.9


def quoted(name: str) -> str:
    """Quote a name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is nested, and so must be serialized as JSON in text output."""
    return data_type.typeName() in ("array", "map", "struct", "variant")


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` unless the table has all ``names``."""
    missing = sorted(set(names) - set(table.columns))
    if missing:
        raise KeyError(f"no such columns: {missing}")


def select_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the columns in ``names``, in that order."""
    require_columns(table, names)
    return table.selectExpr(*map(quoted, names))


def drop_columns(table: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the columns in ``names``."""
    require_columns(table, names)
    return table.drop(*names)


def rename_columns(table: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so two of them may swap names."""
    require_columns(table, new_names)
    return table.toDF(*(new_names.get(name, name) for name in table.columns))


def prefix_columns(
    table: DataFrame, prefix: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Add ``prefix`` to every column name not in ``exclude``."""
    require_columns(table, exclude)
    return table.toDF(
        *(name if name in exclude else prefix + name for name in table.columns)
    )


def derive_columns(
    table: DataFrame, rules: Mapping[str, tuple[str, Callable[[Column], Column]]]
) -> DataFrame:
    """Add columns from ``{name: (source, function)}``, propagating nulls from each source."""
    return table.withColumns(
        {
            name: when(column(source).isNotNull(), function(column(source)))
            for name, (source, function) in rules.items()
        }
    )


def compute_once(table: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add or replace an expensive column so that it is evaluated once per row.

    Predicate pushdown inlines a column's expression into every later filter on it. A generator
    blocks that optimization, and exploding a one-element array leaves the rows unchanged.
    """
    return table.withColumn(name, explode(array(expression)))


def fill_nulls(table: DataFrame, value: object, names: Collection[str]) -> DataFrame:
    """Replace nulls in ``names`` with a constant."""
    return table.withColumns(
        {name: coalesce(column(name), lit(value)) for name in names}
    )


def fill_from_fallback(
    table: DataFrame, primary: str, fallback: str, sentinel: object = 0
) -> DataFrame:
    """Replace the 'unknown' sentinel in ``primary`` with ``fallback``, then drop ``fallback``.

    Nulls in ``primary`` stay null, and a sentinel is replaced even if the fallback is null.
    """
    filled = when(column(primary) == sentinel, column(fallback)).otherwise(
        column(primary)
    )
    return table.withColumn(primary, filled).drop(fallback)


def is_dense(
    n_null: Column, n_rows: Column, threshold: float = SPARSE_NULL_THRESHOLD
) -> Column:
    """Return whether the null ratio is strictly below ``threshold``, using exact arithmetic."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    return n_null * ratio.denominator < n_rows * ratio.numerator


def drop_sparse_columns(
    table: DataFrame,
    threshold: float = SPARSE_NULL_THRESHOLD,
    keep: Collection[str] = (),
) -> DataFrame:
    """Drop columns whose null ratio is at least ``threshold``, except those in ``keep``."""
    require_columns(table, keep)
    dense_flags = table.agg(
        *(
            is_dense(count_if(column(name).isNull()), count("*"), threshold)
            for name in table.columns
        )
    ).first()
    selected = [
        name for name, dense in zip(table.columns, dense_flags) if dense or name in keep
    ]
    return select_columns(table, selected)


def stack(label: str, rows: Mapping[object, Mapping[str, Column]]) -> Column:
    """Return a generator with one row per entry of ``{label value: {column name: value}}``."""
    return inline(
        array(
            *(
                struct(
                    lit(key).alias(label),
                    *(expr.alias(name) for name, expr in row.items()),
                )
                for key, row in rows.items()
            )
        )
    )


def union_with_label(label: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union the tables in ``{label value: table}``, adding ``label`` as the first column."""
    labelled = (
        table.select(lit(key).alias(label), "*") for key, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)
