"""Joins with hot keys, deduplication and pivots."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmyard.operators import aggregates
from filmyard.operators.joins import join_lookup, join_sources
from filmyard.operators.skew import SALT_COLUMN, HotKeys, join_both_skewed
from filmyard.session import setting
from filmyard.workspace import create_small_df
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def skewed(spark, as_if_large):
    keys = [7] * 300 + [None] * 100 + list(range(100, 200))
    return create_small_df(spark, enumerate(keys), "n bigint, key bigint")


@pytest.fixture
def labels(spark):
    rows = [(7, "hot"), (7, "again"), (100, "rare"), (999, "unused"), (None, "none")]
    return create_small_df(spark, rows, "key bigint, label string")


def test_hot_keys_are_spread_evenly_across_salt_buckets(skewed):
    hot_keys = HotKeys.measure(skewed, "key", spread_by=["n"])
    assert hot_keys.lanes == {7: 64, None: 16}
    assert (
        max(
            Counter(
                collect_rows(hot_keys.deal(skewed).select("key", SALT_COLUMN))
            ).values()
        )
        <= 16
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, labels, how):
    hot_keys = HotKeys.measure(skewed, "key", spread_by=["n"])
    assert_rows_equal(
        hot_keys.join(skewed, labels, how),
        collect_rows(skewed.join(labels, "key", how)),
    )


def test_salted_join_rejects_join_type_that_would_duplicate_rows(skewed, labels):
    with pytest.raises(ValueError, match="'full'"):
        HotKeys("key", ("n",), {}).join(skewed, labels, "full")


def test_join_both_skewed_matches_unsalted_join(skewed):
    right_df = skewed.filter("n < 30 OR n > 450").withColumnRenamed("n", "m")
    left_hot_keys = HotKeys.measure(skewed, "key", ["n"])
    right_hot_keys = HotKeys.measure(right_df, "key", ["m"])
    joined_df = join_both_skewed(skewed, left_hot_keys, right_df, right_hot_keys)
    assert_rows_equal(joined_df, collect_rows(skewed.join(right_df, "key")))


@pytest.mark.parametrize("lanes", [None, {"a": 4, None: 2}])
def test_join_sources_matches_null_keys_only_when_null_safe(spark, lanes):
    hot_keys = lanes and HotKeys("id", ("title_r",), lanes)
    left_df = create_small_df(
        spark, [("a", "L1"), (None, "L2")], "id string, title string"
    )
    right_df = create_small_df(
        spark, [("a", "R1"), ("a", "R2"), (None, "R3")], "id string, title string"
    )

    def run_join(null_safe):
        joined_df = join_sources(
            left_df, right_df, "id", ("_l", "_r"), null_safe, hot_keys
        )
        assert joined_df.columns == ["id", "title_l", "title_r"]
        return joined_df

    non_null_matches = [("a", "L1", "R1"), ("a", "L1", "R2")]
    assert_rows_equal(run_join(null_safe=False), non_null_matches)
    assert_rows_equal(run_join(null_safe=True), [*non_null_matches, (None, "L2", "R3")])


def test_join_lookup_preserves_rows_and_column_order(spark, skewed):
    lookup_df = create_small_df(
        spark, [(7, "hot"), (999, "unused")], "id bigint, label string"
    )
    joined_df = join_lookup(
        skewed, lookup_df, "key", "id", HotKeys.measure(skewed, "key", ["n"])
    )
    assert_rows_equal(
        joined_df,
        [(n, key, "hot" if key == 7 else None) for n, key in collect_rows(skewed)],
    )


def test_dedupe_first_keeps_entire_first_row_regardless_of_partitioning(spark):
    rows = [(1, "x", "later"), (0, "x", None), (3, None, "later"), (2, None, "first")]
    df = create_small_df(spark, rows, "n int, id string, note string").repartition(3)
    deduped_df = aggregates.dedupe_first(df, ["id"], "n")
    assert_rows_equal(deduped_df, [(0, "x", None), (2, None, "first")])
    assert_rows_equal(
        aggregates.dedupe_first(deduped_df, ["id"], "n"), collect_rows(deduped_df)
    )


def test_dedupe_last_keeps_last_row_with_group_aggregates(spark):
    rows = [("x", 1, 9, "a", 1), ("x", 2, 1, None, 2), ("x", 2, 0, "c", 4)]
    df = create_small_df(
        spark, rows, "id string, major int, minor int, note string, n bigint"
    )
    deduped_df = aggregates.dedupe_last(
        df, ["id"], ["major", "minor"], {"n": F.sum("n")}
    )
    assert_rows_equal(deduped_df, [("x", 2, 1, None, 7)])


@pytest.fixture
def votes(spark):
    rows = [
        (7, 1, 4.0),
        (7, 1, 4.0),
        (None, 1, 10.0),
        (8, 9, 0.5),
        (8, None, 1.0),
        (8, 9, None),
    ]
    return create_small_df(spark, rows, "user int, film int, rating double")


def test_group_count_counts_non_null_values_and_skips_null_keys(votes):
    counts_df = aggregates.group_count(votes, ["film", "rating"], ["user"])
    assert_rows_equal(counts_df, [(1, 4.0, 2), (1, 10.0, 0), (9, 0.5, 1)])


def test_pivot_distinguishes_missing_groups_from_zero_counts(votes):
    pivot_df = aggregates.pivot_counts(votes, "film", "rating", "user")
    assert pivot_df.columns == ["film", "0.5", "4.0", "10.0"]
    assert_rows_equal(pivot_df, [(1, None, 2, 0), (9, 1, None, None)])


def test_sparse_pivot_puts_counts_in_correct_columns(spark):
    counts_by_film = {
        1: {0: 1},
        2: {299: 2},
        3: {0: 3, 1: 1, 150: 2},
        4: dict.fromkeys(range(300), 1),
    }
    rows = [
        (film, rating)
        for film, counts in counts_by_film.items()
        for rating, n in counts.items()
        for _ in range(n)
    ]
    df = create_small_df(spark, rows, "film int, rating int").selectExpr(
        "*", "1 AS user"
    )
    expected = [
        (film, *map(counts.get, range(300))) for film, counts in counts_by_film.items()
    ]
    assert_rows_equal(aggregates.pivot_counts(df, "film", "rating", "user"), expected)


def test_value_labels_use_plain_decimal_notation():
    labels = map(aggregates.value_label, [3.7, -0.0, 1e-7, 1e17, "x"])
    assert list(labels) == ["3.7", "0.0", "0.0000001", "100000000000000000.0", "x"]


def test_too_many_pivot_values_raises_instead_of_truncating(spark):
    with setting(spark, aggregates.MAX_COLUMNS_SETTING, "3"):
        assert aggregates.collect_distinct_values(spark.range(4), "id") == [0, 1, 2, 3]
        with pytest.raises(ValueError, match="more than 3"):
            aggregates.collect_pivot_values(spark.range(4), "id")
