"""Parsing of amounts, dates, running times and IDs from free text, with hand-computed cases."""

from datetime import date

import pytest

from filmyard.operators.normalize import extract_first_match, flatten_lists
from filmyard.plans.pages import with_film_columns, with_film_id
from filmyard.workspace import create_small_df
from tests.building import record_table
from tests.comparing import collect_rows

AMOUNTS = [
    ("$21.5 million", 21_500_000),
    ("$ 7 Million", 7_000_000),
    ("$4.5 millon", 4_500_000),
    ("$1.250 billion", 1_250_000_000),
    ("$3\xa0million", 3_000_000),
    ("$1,234,567", 1_234_567),
    ("$1,234.56", 1_234),
    (["$8 million", "[2]"], 8_000_000),
    ("$10–12 million", 12_000_000),
    ("$10–$12 million", 12_000_000),
    ("$3 million (re-release)", 3_000_000),
    ("$5 million (1990–1991)", None),
    ("$5 million\n(1990–1991)", 5_000_000),
    ("$2 million (US) $9 million", 2_000_000),
    ("HK$3 million", 3_000_000),
    ("£3 million", None),
    ("$950", None),
    ("$1234567", None),
    ("$1,234 million", None),
    ("$1,234,567 million", 1_234),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("note " * 4000 + "$6 million", 6_000_000),
    (["$8 million", 2], None),
    (8_000_000, None),
    (None, None),
]
DATES = [
    ("July 11, 1990", date(1990, 7, 11)),
    ("July\xa011,\xa01990", date(1990, 7, 11)),
    ("1990-07-11", date(1990, 7, 11)),
    ("1990/07/11", date(1990, 7, 11)),
    ("July 1990", date(1990, 7, 1)),
    ("11 July 1990", date(1990, 7, 1)),
    ("1990", date(1990, 1, 1)),
    ("July 4, 1990", date(1990, 1, 1)),
    ("1990-07-04", date(1990, 1, 1)),
    ("july 11, 1990", date(1990, 1, 1)),
    (["July 11, 1990", "(", "1990-07-11", ")"], date(1990, 7, 11)),
    ("1989 (festival) March 16, 1990", date(1989, 1, 1)),
    ("February 30, 1991", None),
    ("0000", None),
    ("TBA", None),
    (None, None),
]
DURATIONS = [
    ("102 minutes", 102),
    ("102\xa0min", 102),
    ("1 hour 42 minutes", 102),
    ("1h 42m", 102),
    ("2 hours", 120),
    ("1 hour, 42 minutes", 60),
    ("1.5 hours", 300),
    ("90–95 minutes", 95),
    (["88 minutes", "120 minutes"], 88),
    ("102 Minutes", 0),
    ("unknown", 0),
    ([], 0),
    (102, None),
    (None, None),
]


def parse_field_values(spark, source_key, output_column, values):
    pages_df = record_table(spark, *({source_key: value} for value in values))
    films_df = with_film_columns(with_film_id(pages_df))
    return [
        value for (value,) in films_df.orderBy("rec_no").select(output_column).collect()
    ]


@pytest.mark.parametrize(
    ("key", "name", "cases"),
    [
        ("Box office", "box_office", AMOUNTS),
        ("Budget", "budget", AMOUNTS),
        ("Release date", "release_date", DATES),
        ("Running time", "running_time", DURATIONS),
    ],
)
def test_parses_free_text_fields(spark, key, name, cases):
    raw_values, expected = zip(*cases)
    assert parse_field_values(spark, key, name, raw_values) == list(expected)


def test_inline_citations_are_stripped_only_from_budget(spark):
    assert parse_field_values(spark, "Budget", "budget", ["$20[1] million"]) == [
        20_000_000
    ]
    assert parse_field_values(
        spark, "Box office", "box_office", ["$20[1] million"]
    ) == [None]


def test_film_id_uses_first_seven_digits(spark):
    links = [
        "/title/tt12345678/tt7654321",
        "/name/nm1/",
        "TT1234567",
        ["tt1234567"],
        None,
    ]
    assert parse_field_values(spark, "imdb_link", "imdb_id", links) == [
        "tt1234567",
        None,
        None,
        None,
        None,
    ]


def test_extract_first_match_prefers_leftmost_match_then_pattern_order(spark):
    df = create_small_df(spark, [("b ab",), ("abc",), ("-",)], "text string")
    matches_df = extract_first_match(df, "text", ["ab", "abc", "b"], into="text")
    assert collect_rows(matches_df) == [("b",), ("ab",), (None,)]


def test_flatten_lists_joins_elements_with_separator(spark):
    df = record_table(spark, {"v": ["a", "b"]}, {"v": '["a"]'}).selectExpr(
        "record['v'] AS v"
    )
    assert collect_rows(flatten_lists(df, ["v"], "|")) == [("a|b",), ('["a"]',)]
