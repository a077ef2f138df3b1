"""Check iterative scores against a pure Python reference and predictions against holdout rows."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from filmyard.jobs import analytics, predictions
from filmyard.models.genres import predict_genres
from filmyard.models.recommender import recommend
from filmyard.plans.ratings import get_latest_ratings
from filmyard.sources.tables import DataFolder
from filmyard.workspace import create_small_df
from tests import awkward
from tests.building import make_catalogue_row, make_rating_row, write_data_folder
from tests.comparing import assert_rows_equal, collect_rows, query_rows

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])


def split(rows):
    latest_delivery = max(row["delivery"] for row in rows)
    return (
        [row for row in rows if row["delivery"] < latest_delivery],
        [row for row in rows if row["delivery"] == latest_delivery],
    )


def root_mean_square(errors):
    return math.sqrt(fmean(error**2 for error in errors))


@parametrize_data_dirs
def test_credit_pagerank_matches_brute_force(spark, as_if_large, request, folder):
    data_dir = request.getfixturevalue(folder)
    adjacency = defaultdict(set)
    for row in query_rows(data_dir, "film_credits"):
        film = ("film", row["imdb_id"])
        person = ("person", row["person"])
        adjacency[film].add(person)
        adjacency[person].add(film)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(10):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    expected = [
        (name, len(adjacency[node_type, name]), score)
        for (node_type, name), score in scores.items()
        if node_type == "person"
    ]
    assert_rows_equal(analytics.credit_network_rank(spark, data_dir), expected)


def test_holdout_ratings_do_not_leak_into_predictions(spark, as_if_large, tmp_path):
    def predict_with_holdout(rating):
        holdout_rows = [
            make_rating_row(user, film, rating, 4_102_444_799, 99)
            for user in (1, 777)
            for film in (1, 888)
        ]
        data_dir = write_data_folder(
            tmp_path / str(rating), ratings=awkward.ratings() + holdout_rows
        )
        return predictions.predict_ratings(spark, data_dir).drop("rating")

    low_rating_predictions = collect_rows(predict_with_holdout(0.5))
    assert len(low_rating_predictions) == 4
    assert all(0.5 <= prediction <= 5 for *_, prediction in low_rating_predictions)
    assert_rows_equal(predict_with_holdout(5.0), low_rating_predictions)


def test_recommendations_are_independent_of_partitioning(spark, sample_dir):
    ratings_df = get_latest_ratings(DataFolder(spark, sample_dir).ratings)
    assert_rows_equal(
        recommend(ratings_df.repartition(3)),
        collect_rows(recommend(ratings_df.repartition(7))),
    )


def get_non_adult_films(data_dir):
    return [
        row
        for row in query_rows(data_dir, "typed_catalogue")
        if row["adult"] == "False"
    ]


def validate_and_split_revenues(spark, data_dir):
    films = get_non_adult_films(data_dir)
    train_rows, test_rows = split([row for row in films if (row["revenue"] or 0) > 0])
    rows = predictions.impute_missing_revenue(spark, data_dir).collect()
    assert {row.row_no for row in rows if row.split == "test"} == {
        row["row_no"] for row in test_rows
    }
    assert len(rows) == len(films) - len(train_rows)
    assert all(0 < row.predicted_revenue < math.inf for row in rows)
    assert all((row.revenue is None) == (row.split == "missing") for row in rows)
    return train_rows, [row for row in rows if row.split == "test"]


def test_revenue_model_beats_mean_baseline(spark, sample_dir):
    train_rows, test_rows = validate_and_split_revenues(spark, sample_dir)
    mean_log_revenue = fmean(math.log(row["revenue"]) for row in train_rows)
    log_rmse = root_mean_square(
        math.log(row.predicted_revenue / row.revenue) for row in test_rows
    )
    assert log_rmse <= 0.7 * root_mean_square(
        math.log(row.revenue) - mean_log_revenue for row in test_rows
    )


def test_holdout_revenue_does_not_leak_into_predictions(spark, tmp_path):
    def predict_with_holdout(revenue):
        holdout_row = make_catalogue_row(
            9000, 1, delivery=99, budget="100", revenue=revenue
        )
        data_dir = write_data_folder(
            tmp_path / revenue, catalogue=[*awkward.catalogue(), holdout_row]
        )
        return sorted(
            collect_rows(
                predictions.impute_missing_revenue(spark, data_dir).drop("revenue")
            )
        )

    assert predict_with_holdout("1") == predict_with_holdout("1e12")


def test_revenue_imputation_handles_edge_case_rows(spark, awkward_dir):
    validate_and_split_revenues(spark, awkward_dir)


@pytest.mark.parametrize("revenues", [["5"], ["5", "7"], ["5", "7", "9"]])
def test_revenue_imputation_handles_minimal_training_data(spark, tmp_path, revenues):
    rows = [
        make_catalogue_row(n, n, delivery=n, revenue=revenue)
        for n, revenue in enumerate([*revenues, "0"])
    ]
    validate_and_split_revenues(spark, write_data_folder(tmp_path, catalogue=rows))


def test_genre_model_beats_majority_class_baseline(spark, sample_dir):
    rows = (
        predictions.predict_missing_genres(spark, sample_dir)
        .filter("split = 'test'")
        .collect()
    )
    majority_count = max(Counter(row.genre for row in rows).values())
    assert sum(
        row.genre == row.predicted_genre for row in rows
    ) - majority_count >= 0.5 * len(rows)


def test_genre_model_keeps_rare_terms_in_large_vocabulary(spark):
    common_terms = " ".join(f"w{n} w{n}" for n in range(140_000))
    examples = [
        (f"{common_terms} laughter", "Comedy"),
        (f"{common_terms} tears", "Drama"),
    ]
    train_df = create_small_df(spark, examples, "overview string, genre string")
    films_df = create_small_df(
        spark, [(1, "Tears!"), (2, "laughter")], "row_no bigint, overview string"
    )
    assert_rows_equal(
        predict_genres(train_df, films_df).drop("overview"),
        [(1, "Drama"), (2, "Comedy")],
    )


def test_genre_prediction_handles_edge_case_rows(spark, awkward_dir):
    genres = {
        row["row_no"]: row["entry_name"]
        for row in query_rows(awkward_dir, "unpack_catalogue_lists")
        if (row["field"], row["pos"]) == ("genres", 1)
    }
    films = {
        row["row_no"]: row
        for row in get_non_adult_films(awkward_dir)
        if (row["overview"] or "").strip(" ")
    }
    train_rows, test_rows = split(
        [row for row_no, row in films.items() if row_no in genres]
    )
    expected = [(row["row_no"], "test", genres[row["row_no"]]) for row in test_rows]
    expected += [(row_no, "missing", None) for row_no in films if row_no not in genres]

    predictions_df = predictions.predict_missing_genres(spark, awkward_dir)
    assert_rows_equal(predictions_df.drop("predicted_genre"), expected)
    overview_genre_pairs = {
        (films[row.row_no]["overview"], row.predicted_genre)
        for row in predictions_df.collect()
    }
    assert len(overview_genre_pairs) == len(dict(overview_genre_pairs))
    assert {genre for _, genre in overview_genre_pairs} <= {
        genres[row["row_no"]] for row in train_rows
    }


@parametrize_data_dirs
def test_segments_cluster_users_with_similar_genre_profiles(
    spark, as_if_large, request, folder
):
    data_dir = request.getfixturevalue(folder)
    genres = {
        row["movie_id"]: row["genre"]
        for row in query_rows(data_dir, "film_genres")
        if row["pos"] == 1
    }
    genre_counts = defaultdict(Counter)
    for row in query_rows(data_dir, "viewings"):
        if row["movie_id"] in genres:
            genre_counts[row["user_id"]][genres[row["movie_id"]]] += 1

    rows = predictions.segment_users_by_taste(spark, data_dir).collect()
    film_counts = {
        user: counts.total()
        for user, counts in genre_counts.items()
        if counts.total() >= 10
    }
    assert sorted((row.user_id, row.n_films) for row in rows) == sorted(
        film_counts.items()
    )
    genre_names = sorted(set(genres.values()))
    profiles = np.array(
        [
            [genre_counts[row.user_id][name] / row.n_films for name in genre_names]
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= set(range(1, 9))

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(
        sum_of_squares(profiles[segments == s]) for s in set(segments)
    ) <= 0.55 * sum_of_squares(profiles)


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, tmp_path):
    catalogue = [
        make_catalogue_row(n, n, genres="[{'name': 'Drama'}]") for n in range(10)
    ]
    ratings = [make_rating_row(user, film) for user in (1, 2) for film in range(10)]
    segments_df = predictions.segment_users_by_taste(
        spark, write_data_folder(tmp_path, [], catalogue, ratings)
    )
    assert_rows_equal(segments_df, [(1, 10, 1), (2, 10, 1)])
