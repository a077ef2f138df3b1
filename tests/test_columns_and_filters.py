"""Column operators, row filters and casts."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from filmyard.operators import casts, columns, filters
from filmyard.workspace import create_small_df
from tests.comparing import collect_rows


def make_string_df(spark, *values):
    return create_small_df(spark, enumerate(values), "n bigint, cell string")


def collect_cells(df):
    return [row.cell for row in df.orderBy("n").collect()]


def test_column_names_with_dots_are_treated_literally(spark):
    df = create_small_df(spark, [(1, None, 3)], "id int, `4.5` int, `5.0` int")
    df = columns.prefix_columns(df, "rating_", exclude=["id"])
    df = columns.fill_nulls(df, 0, ["rating_4.5"])
    df = columns.drop_columns(df, ["rating_5.0"])
    assert collect_rows(columns.select_columns(df, ["rating_4.5", "id"])) == [(0, 1)]


def test_rename_columns_can_swap_names(spark):
    swapped_df = columns.rename_columns(
        make_string_df(spark, "a"), {"n": "cell", "cell": "n"}
    )
    assert swapped_df.first().asDict() == {"cell": 0, "n": "a"}


@pytest.mark.parametrize(
    "operator", [columns.select_columns, columns.drop_columns, columns.rename_columns]
)
def test_unknown_column_raises_key_error(spark, operator):
    with pytest.raises(KeyError, match="cel"):
        operator(make_string_df(spark), {"cel": "other"})


def test_fill_from_fallback_replaces_only_sentinel_values(spark):
    df = create_small_df(
        spark, [(0, 5), (3, 5), (None, 5), (0, None)], "own int, other int"
    )
    assert collect_rows(columns.fill_from_fallback(df, "own", "other")) == [
        (5,),
        (3,),
        (None,),
        (None,),
    ]


def test_derive_columns_propagates_nulls(spark):
    rules = {"cell": ("cell", lambda col: concat_ws("", col, lit("!")))}
    assert collect_cells(
        columns.derive_columns(make_string_df(spark, "a", None), rules)
    ) == ["a!", None]


def test_sparse_columns_are_dropped_unless_in_keep_list(spark):
    rows = [(1, 1, None, None), (1, None, None, None), *[(None,) * 4] * 8]
    df = create_small_df(spark, rows, "eight int, nine int, ten int, needed int")
    assert columns.drop_sparse_columns(df, keep=["needed"]).columns == [
        "eight",
        "needed",
    ]


def test_null_fails_predicate_and_passes_its_negation(spark):
    df = make_string_df(spark, "False", "True", "junk", "", None)
    assert collect_cells(filters.filter_equals(df, "cell", "False")) == ["False"]
    assert collect_cells(filters.filter_not_null(df, "cell")) == [
        "False",
        "True",
        "junk",
        "",
    ]
    assert collect_cells(filters.find_out_of_domain(df, "cell", ["True", "False"])) == [
        "junk",
        "",
        None,
    ]
    assert collect_cells(filters.drop_rows_where(df, F.col("cell") != "junk")) == [
        "junk",
        None,
    ]
    assert collect_cells(filters.find_missing(df, "cell")) == [None]
    assert collect_cells(filters.find_missing(df, "cell", blank=True)) == ["", None]
    assert collect_cells(filters.find_unmatched(df, "cell", ["true", "false"])) == [
        "junk",
        "",
    ]


def test_find_mismatches_treats_two_nulls_as_mismatch(spark):
    df = create_small_df(
        spark, [("a", "a"), ("a", "A"), ("a", None), (None, None)], "x string, y string"
    )
    assert collect_rows(filters.find_mismatches(df, "x", "y")) == [
        ("a", "A"),
        ("a", None),
        (None, None),
    ]


def test_filter_range_bounds_are_exclusive(spark):
    df = make_string_df(spark, *"abcd")
    assert collect_cells(filters.filter_range(df, {"n": (0, 3)})) == ["b", "c"]
    assert collect_cells(
        filters.filter_range(df, {"n": (None, 3), "cell": ("b", None)})
    ) == ["c"]


def test_cast_or_null_returns_null_for_invalid_integers(spark):
    df = make_string_df(
        spark, " +7 ", str(-(2**63)), str(2**63), "2.5", "1,200", "\t4", "4\n", "٣", ""
    )
    assert collect_cells(casts.cast_or_null(df, {"cell": "bigint"})) == [
        7,
        -(2**63),
        *[None] * 7,
    ]


def test_coerce_numeric_accepts_only_finite_decimals(spark):
    df = make_string_df(
        spark, "1", " .5", "-2.e1", "NaN", "inf", "3d", "0x1p3", "1e999", "x"
    )
    assert collect_cells(casts.coerce_numeric(df, ["cell"])) == [
        1.0,
        0.5,
        -20.0,
        *[None] * 6,
    ]


def test_cast_iso_date_returns_null_for_invalid_dates(spark):
    df = make_string_df(
        spark,
        " 2000-02-29 ",
        "1900-02-29",
        "1994",
        "1994-2-3",
        "1994-02-03 x",
        "0000-01-01",
    )
    assert collect_cells(casts.cast_iso_date(df, "cell")) == [
        date(2000, 2, 29),
        *[None] * 5,
    ]


def test_cast_flag_requires_exact_match(spark):
    df = make_string_df(spark, "True", "true", "yes", None)
    assert collect_cells(casts.cast_flag(df, "cell")) == [True, False, False, False]


def test_cast_epoch_seconds_ignores_session_time_zone(spark):
    df = create_small_df(
        spark, enumerate([-1, 86_400, 1_700_000_000_000, None]), "n int, cell bigint"
    )
    expected = [datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 2), None, None]
    assert collect_cells(casts.cast_epoch_seconds(df, "cell")) == expected


def test_cast_or_keep_leaves_only_invalid_columns_as_strings(spark):
    df = create_small_df(
        spark, [(1, "1", "1"), (2, "x", None)], "n bigint, a string, b string"
    )
    typed_df, checks = casts.cast_or_keep(df, {"a": "bigint", "b": "bigint"}, "n")
    assert collect_rows(typed_df) == [(1, "1", 1), (2, "x", None)]
    assert checks == [
        casts.CastCheck("a", 2, 1, 2, "x"),
        casts.CastCheck("b", 2, 0, None, None),
    ]


def test_cast_strict_reports_first_invalid_value(spark):
    df = make_string_df(spark, "1", None, "x")
    with pytest.raises(casts.CastError, match="'x' in column 'cell' of row 2"):
        casts.cast_strict(df, {"cell": "bigint"}, "n")
    with pytest.raises(casts.CastError, match="None in column 'cell' of row 1"):
        casts.cast_strict(df, {"cell": "bigint"}, "n", required=["cell"])
    assert collect_cells(
        casts.cast_strict(df.filter("n < 2"), {"cell": "bigint"}, "n")
    ) == [1, None]
