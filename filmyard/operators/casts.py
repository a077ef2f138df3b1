"""Casting string columns, with three ways to handle invalid values.

``cast_or_null`` replaces the value with null, ``cast_or_keep`` leaves the whole column as strings,
and ``cast_strict`` raises an error.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, min_by, struct, when

from filmyard.functions.cells import cast_cell, to_utc_time
from filmyard.operators.columns import column

ColumnTypes = Mapping[str, str]


@dataclass(frozen=True)
class CastCheck:
    """The result of validating one column's cast, including its first invalid value."""

    name: str
    n_rows: int
    n_bad: int
    first_bad_position: int | None
    first_bad_value: str | None


class CastError(ValueError):
    """Raised when a value cannot be cast to its column's target type."""

    def __init__(self, check: CastCheck):
        super().__init__(
            f"cannot cast {check.first_bad_value!r} in column {check.name!r} "
            f"of row {check.first_bad_position}"
        )
        self.check = check


def cast_or_null(table: DataFrame, types: ColumnTypes) -> DataFrame:
    """Cast string columns according to ``{name: type}``; invalid values become null."""
    return table.withColumns(
        {name: cast_cell(column(name), dtype) for name, dtype in types.items()}
    )


def coerce_numeric(
    table: DataFrame, names: Collection[str], whole: bool = False
) -> DataFrame:
    """Cast string columns to finite doubles (integers if ``whole``); invalid values become null."""
    return cast_or_null(table, dict.fromkeys(names, "bigint" if whole else "double"))


def cast_iso_date(table: DataFrame, name: str) -> DataFrame:
    """Cast a yyyy-MM-dd string column to dates; invalid values become null."""
    return cast_or_null(table, {name: "date"})


def cast_flag(table: DataFrame, name: str, true_value: str = "True") -> DataFrame:
    """Cast a string column to booleans: true for exactly ``true_value``, otherwise false."""
    return table.withColumn(name, column(name).eqNullSafe(true_value))


def cast_epoch_seconds(
    table: DataFrame, name: str, into: str | None = None
) -> DataFrame:
    """Convert epoch seconds to UTC timestamps; invalid values become null."""
    return table.withColumn(into or name, to_utc_time(column(name)))


def check_casts(
    table: DataFrame, types: ColumnTypes, position: str, required: Collection[str] = ()
) -> list[CastCheck]:
    """Validate all casts in one pass. Nulls are invalid only in ``required`` columns."""
    summaries = []
    for name, dtype in types.items():
        value = column(name)
        is_invalid = cast_cell(value, dtype).isNull()
        if name not in required:
            is_invalid &= value.isNotNull()
        invalid_position = when(is_invalid, column(position))
        summaries.append(
            struct(
                count("*"),
                count_if(is_invalid),
                F.min(invalid_position),
                min_by(value, invalid_position),
            )
        )
    return [
        CastCheck(name, *stats)
        for name, stats in zip(types, table.agg(*summaries).first())
    ]


def cast_or_keep(
    table: DataFrame, types: ColumnTypes, position: str, required: Collection[str] = ()
) -> tuple[DataFrame, list[CastCheck]]:
    """Cast only the columns with no invalid values, and return the checks for all of them."""
    checks = check_casts(table, types, position, required)
    valid_types = {check.name: types[check.name] for check in checks if not check.n_bad}
    return cast_or_null(table, valid_types), checks


def cast_strict(
    table: DataFrame, types: ColumnTypes, position: str, required: Collection[str] = ()
) -> DataFrame:
    """Cast all columns, or raise ``CastError`` for the first invalid value by ``position``.

    Validation is eager, so a cast cannot fail halfway through a later write.
    """
    failures = [
        check for check in check_casts(table, types, position, required) if check.n_bad
    ]
    if failures:
        raise CastError(min(failures, key=lambda check: check.first_bad_position))
    return cast_or_null(table, types)
