"""Test row positions, ranks, quantiles and profiles against plain Python references."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from filmyard.jobs.pages import preview_wiki_records
from filmyard.operators import ordering, profile
from filmyard.statements import load_sql
from filmyard.workspace import create_small_df
from tests.comparing import assert_matches_sql, assert_rows_equal, connect, collect_rows


def make_double_df(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "x double")


def test_slices_follow_order_column(spark):
    df = spark.range(0, 70, 10).repartition(3)
    assert_rows_equal(ordering.head_rows(df, "id", 2), [(0, 0), (1, 10)])
    assert_rows_equal(ordering.tail_rows(df, "id", 2), [(5, 50), (6, 60)])
    assert_rows_equal(ordering.slice_rows(df, "id", 6, 9), [(6, 60)])
    assert_rows_equal(ordering.tail_rows(df, "id", 9), [(n, 10 * n) for n in range(7)])


def test_preview_of_large_scrape_includes_middle_section(spark, large_sample_dir):
    preview_df = preview_wiki_records(spark, large_sample_dir)
    assert_matches_sql(
        preview_df, connect(large_sample_dir), load_sql("preview_wiki_records")
    )
    assert preview_df.filter("section = 'middle'").count() == 5


@pytest.fixture
def many_ranges(spark):
    """Disable AQE coalescing so small data spans several range partitions, as large data would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_are_numbered_across_range_partitions(spark, many_ranges):
    rng = Random(0)
    rows = [(rng.choice(["big", "big", "big", "small", None]), n) for n in range(500)]
    df = create_small_df(spark, rows, "team string, score int")
    expected = [
        (
            team,
            score,
            sum(
                other_team == team and other_score >= score
                for other_team, other_score in rows
            ),
        )
        for team, score in rows
    ]
    assert_rows_equal(ordering.number_rows(df, ["team"], [desc("score")]), expected)


def test_quantiles_are_exact_across_range_partitions(spark, many_ranges):
    rng = Random(1)
    values = [float(rng.randrange(150)) for _ in range(402)]
    summary = profile.describe_numeric(make_double_df(spark, *values), ["x"]).first()
    assert [summary.q1, summary.median, summary.q3] == list(
        np.quantile(values, [0.25, 0.5, 0.75])
    )


def test_tied_counts_get_same_rank(spark):
    counts_df = create_small_df(
        spark, zip("abcd", [5, 3, 3, 1]), "value string, n bigint"
    )
    ranked_df = ordering.rank_by_count(
        counts_df.withColumn("team", lit("t")), ["team"], "n"
    )
    assert_rows_equal(ranked_df.select("value", "place"), zip("abcd", [1, 2, 2, 4]))


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    values=st.lists(
        st.integers(-9, 9).map(lambda n: 1e9 + n / 4), min_size=2, max_size=30
    )
)
def test_describe_numeric_matches_numpy(spark, values):
    df = make_double_df(spark, *values, None, math.nan, -math.inf)
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    expected = (len(values), np.mean(values), np.std(values, ddof=1), *quantiles)
    assert profile.describe_numeric(df, ["x"]).first()[1:] == pytest.approx(
        expected, rel=1e-12
    )


def test_stddev_of_single_value_is_null(spark):
    summary_df = profile.describe_numeric(make_double_df(spark, 2.0), ["x"])
    assert_rows_equal(summary_df, [("x", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0)])


@pytest.mark.parametrize("values", [[0.0, 1.0, 1.0, 2.0, 8.0], [3.0, 3.0]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = (array.tolist() for array in np.histogram(values, bins=4))
    expected = zip(range(1, 5), edges, edges[1:], counts)
    assert_rows_equal(
        profile.histogram(make_double_df(spark, *values, None), "x", bins=4), expected
    )


def test_cardinality_counts_nulls_and_whole_arrays_as_values(spark):
    rows = [("a", "", ["x, y"], 0.0), ("a", None, ["x", "y"], -0.0)]
    df = create_small_df(
        spark, rows, "same string, blank string, list array<string>, zero double"
    )
    assert_rows_equal(
        profile.low_cardinality_columns(df, 1), [("same", 1), ("zero", 1)]
    )
    assert_rows_equal(
        profile.low_cardinality_columns(df, 2), [("blank", 2), ("list", 2)]
    )


def test_value_counts_are_sorted_by_descending_frequency(spark):
    df = make_double_df(spark, 1.0, None, 2.0, 2.0)
    assert collect_rows(profile.value_counts(df, "x")) == [(2.0, 2), (1.0, 1)]
    assert collect_rows(profile.value_counts(df, "x", dropna=False)) == [
        (2.0, 2),
        (1.0, 1),
        (None, 1),
    ]
