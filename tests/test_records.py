"""Test parsing and reshaping of semi-structured records. The malformed JSON is synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import to_json

from filmyard.jobs.pages import clean_wiki_films, drop_sparse_fields, widen_wiki_records
from filmyard.operators import records
from filmyard.plans.page_keys import ALIASES
from filmyard.plans.pages import FILM_COLUMNS
from tests.building import (
    make_film_record,
    make_page_row,
    record_table,
    write_data_folder,
)
from tests.comparing import collect_rows


def collect_dicts(df):
    json_rows = df.orderBy("rec_no").select(to_json("record")).collect()
    return [None if text is None else json.loads(text) for (text,) in json_rows]


def reference_parse(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


TOKENS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"a"',
    '"A"',
    "'a'",
    '"\\u00e9"',
    "1 ",
    "null",
    " ",
    "x",
    '"',
]
NEAR_JSON_STRATEGY = st.builds(
    lambda text, start, length, tokens: text[:start]
    + "".join(tokens)
    + text[start + length :],
    st.sampled_from(
        ['{"a": ["b", null], "A": {"c": true}, "a": "d"}', '{"a": "b"}', "{}"]
    ),
    st.integers(0, 48),
    st.sampled_from([0, 0, 1, 2, 99]),
    st.lists(st.sampled_from(TOKENS), max_size=3),
)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(texts=st.lists(NEAR_JSON_STRATEGY, min_size=60, max_size=60))
def test_parsing_matches_strict_json_parser(spark, texts):
    assert collect_dicts(record_table(spark, *texts)) == [
        reference_parse(text) for text in texts
    ]


@pytest.mark.parametrize(
    "text", ['{"a": 1},{"b": 2}', '{"a": 1}]', '{"a": 1}, "b": 2', '{"a": NaN}']
)
def test_trailing_content_or_nonstandard_json_parses_to_null(spark, text):
    assert collect_dicts(record_table(spark, text)) == [None]


def test_key_with_null_value_counts_as_present(spark):
    df = record_table(
        spark,
        {"a": None, "b": 1},
        {"A": 1, "b": 1},
        {"a": 1},
        {"a": 1, "b": 1, "c": None},
        "{",
    )
    filtered_df = records.filter_by_keys(
        df, any_of=["a", "z"], all_of=["b"], none_of=["c"]
    )
    assert collect_rows(filtered_df.select("rec_no")) == [(0,)]
    assert records.filter_by_keys(df, none_of=["z"]).count() == 4


def test_gather_keys_nests_only_present_keys(spark):
    df = record_table(spark, {"fr": "a", "ko": None, "url": "u"}, {"url": "u"}, "{")
    assert collect_dicts(
        records.gather_keys(df, ["fr", "ko", "ja"], into="titles")
    ) == [
        {"url": "u", "titles": {"fr": "a", "ko": None}},
        {"url": "u"},
        None,
    ]


def test_merge_aliases_keeps_highest_priority_alias_even_if_null(spark):
    df = record_table(
        spark,
        {"Writer(s)": "a", "Screenplay by": "b", "Story by": "c", "story by": "d"},
        {"Release date": "a", "Release Date": "b", "Released": None},
    )
    assert collect_dicts(records.merge_aliases(df, ALIASES)) == [
        {"Writer(s)": "c", "story by": "d"},
        {"Release date": None},
    ]


def test_colliding_keys_get_unique_column_names(spark):
    df = record_table(spark, {"Budget": "a", "budget": ["b"], "rec no": None, "": 1})
    wide_df = records.records_to_table(df)
    assert records.get_key_columns(wide_df) == {
        "": "field",
        "Budget": "budget",
        "budget": "budget_2",
        "rec no": "rec_no_2",
    }
    assert collect_rows(wide_df.select(*map(to_json, wide_df.columns[1:]))) == [
        ("1", '"a"', '["b"]', None)
    ]


def test_wide_table_is_written_with_column_mapping(spark, awkward_dir, tmp_path):
    widen_wiki_records(spark, awkward_dir, str(tmp_path))
    mapping = dict(collect_rows(spark.read.parquet(f"{tmp_path}/wide_page_columns")))
    assert mapping == records.get_key_columns(
        spark.read.parquet(f"{tmp_path}/wide_pages")
    )
    assert {"Budget", "Budget ", "budget", "a.b`c"} <= set(mapping)


def test_drops_field_that_is_exactly_90_percent_null(spark, tmp_path):
    extra_fields = {
        0: {"Once": "x", "Twice": "x", "Budget": "$1 million"},
        1: {"Twice": [], "Once": None},
    }
    data_dir = write_data_folder(
        tmp_path,
        [make_page_row(n, make_film_record(n, extra_fields.get(n))) for n in range(10)],
    )

    drop_sparse_fields(spark, data_dir, f"{data_dir}/out")
    dense_df = spark.read.parquet(f"{data_dir}/out/dense_films")
    assert set(records.get_key_columns(dense_df)) == {
        "Director",
        "Twice",
        "imdb_id",
        "imdb_link",
    }

    clean_wiki_films(spark, data_dir, f"{data_dir}/out")
    assert spark.read.parquet(f"{data_dir}/out/wiki_films").columns == [
        *FILM_COLUMNS,
        "twice",
    ]
