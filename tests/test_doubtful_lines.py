"""Check that the fast prefilter for malformed CSV lines has no false negatives."""

from itertools import product

import pytest

from filmyard.sources.csv_files import check_lines, filter_suspect_lines, parse_lines
from filmyard.workspace import create_small_df
from tests.comparing import assert_rows_equal

TYPES = {"one": "bigint", "other": "bigint", "real": "double"}
# Synthetic valid and invalid boundary values for each type.
CELLS = [
    "",
    "0",
    "007",
    "-1",
    "4.5",
    "4.",
    "1e999",
    "٣",
    "x",
    *("9" * n for n in (9, 10, 18, 19)),
]


def make_lines_df(spark, lines):
    return create_small_df(
        spark, [("file", line) for line in lines], "file string, value string"
    )


@pytest.mark.parametrize("judge", [check_lines, parse_lines])
def test_prefilter_keeps_every_malformed_line(spark, judge):
    suffixes = "", "\r", "\r\r", ",", "\x85"
    df = make_lines_df(
        spark,
        [
            ",".join(fields) + suffix
            for fields in product(CELLS, repeat=3)
            for suffix in suffixes
        ],
    )
    malformed_rows = judge(df, TYPES).filter("status != 'ok'").collect()
    actual_df = judge(filter_suspect_lines(df, TYPES), TYPES).filter("status != 'ok'")
    assert malformed_rows
    assert_rows_equal(actual_df, list(map(tuple, malformed_rows)))


def test_prefilter_skips_well_formed_lines_only_for_supported_types(spark):
    df = make_lines_df(spark, ["1,2,3.5", "1,2,3\r", "1,2"])
    assert_rows_equal(filter_suspect_lines(df, TYPES), [("file", "1,2")])
    assert filter_suspect_lines(df, TYPES | {"real": "date"}).count() == 3
