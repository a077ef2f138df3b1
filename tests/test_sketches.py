"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest

from filmyard.jobs import profiles
from filmyard.statements import resolve_dependencies
from tests.building import make_rating_row, write_data_folder
from tests.comparing import connect, collect_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return connect(data_dir).sql(resolve_dependencies(sql)).fetchall()


def test_distinct_raters(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        "SELECT movie_id, count(*), count(DISTINCT delivery), count(DISTINCT user_id) FROM ratings "
        "WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1 ORDER BY 1",
    )
    actual = sorted(collect_rows(profiles.approx_distinct_raters(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_rater_estimate_is_unaffected_by_duplicates_and_row_order(spark, tmp_path):
    rows = [make_rating_row(user, 1) for user in range(50_000)]
    redelivered_rows = rows[::-1] + [{**row, "delivery": 2} for row in rows[:30_000]]
    baseline, with_duplicates = (
        profiles.approx_distinct_raters(
            spark, write_data_folder(tmp_path / name, ratings=rating_rows)
        ).first()
        for name, rating_rows in (("once", rows), ("again", redelivered_rows))
    )
    assert baseline.approx_users == with_duplicates.approx_users


def test_new_delivery_is_merged_into_stored_sketches(spark, tmp_path):
    first_batch = [make_rating_row(1, 9), make_rating_row(2, 9)]
    second_batch = [make_rating_row(user, 9, delivery=2) for user in (2, 3)]
    for name, rows in (
        ("first", first_batch),
        ("second alone", second_batch),
        ("both again", first_batch + second_batch),
    ):
        input_dir = write_data_folder(tmp_path / name, ratings=rows)
        estimates_df = profiles.approx_distinct_raters(
            spark, input_dir, f"{tmp_path}/out"
        )
    assert collect_rows(estimates_df) == [(9, 4, 2, 3)]


def test_column_cardinality(spark, data_dir):
    rows = profiles.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 28
    for source, field, n_non_null, estimate in rows:
        table_name = "ratings" if source == "ratings" else "film_catalogue"
        ((exact_count, exact_distinct),) = run_exact_query(
            data_dir,
            f"SELECT count({field}), count(DISTINCT {field}) FROM {table_name}",
        )
        assert (n_non_null, estimate) == (
            exact_count,
            pytest.approx(exact_distinct, rel=0.03),
        )


def test_quantiles(spark, data_dir):
    estimates = defaultdict(dict)
    for field, pct, n, estimate in profiles.approx_numeric_quantiles(
        spark, data_dir
    ).collect():
        estimates[field, n][pct] = estimate
    assert len(estimates) == 6
    for (field, n), estimates_by_pct in estimates.items():
        table_name = "ratings" if field in ("rating", "rated_at") else "clean_catalogue"
        sql = f"SELECT {field}::DOUBLE AS x FROM {table_name} WHERE isfinite(x)"
        values = sorted(
            value
            for (value,) in run_exact_query(
                data_dir, f"-- uses: clean_catalogue\n{sql}"
            )
        )
        assert (n, sorted(estimates_by_pct)) == (len(values), [1, 25, 50, 75, 99])
        for pct, estimate in estimates_by_pct.items():
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (pct / 100 + 0.001) * n + 1
            assert upper_rank >= (pct / 100 - 0.001) * n - 1


def test_most_rated_films(spark, data_dir):
    sql = "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1"
    counts = dict(run_exact_query(data_dir, sql))
    total = sum(counts.values())
    rows = profiles.approx_most_rated_films(spark, data_dir).collect()
    assert {film for film, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for film, estimate, total_rows in rows:
        assert total_rows == total
        assert counts[film] >= 0.004 * total
        assert abs(estimate - counts[film]) <= 0.001 * total


def test_most_rated_films_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {-1: 30_000, -2: 500, -3: 399} | dict.fromkeys(range(69_101), 1)
    rows = [make_rating_row(1, film) for film, n in counts.items() for _ in range(n)]
    Random(0).shuffle(rows)
    result_df = profiles.approx_most_rated_films(
        spark, write_data_folder(tmp_path, ratings=rows)
    )
    estimates = dict(collect_rows(result_df.select("movie_id", "approx_rows")))
    assert estimates == pytest.approx({-1: 30_000, -2: 500}, abs=30)
