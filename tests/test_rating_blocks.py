"""Test that passes over the ratings shuffle per-film values, not rating rows. Data is synthetic."""

from contextlib import contextmanager

import pytest

from filmyard.models.rating_bias import BiasModel
from filmyard.models.recommender import recommend
from filmyard.workspace import materialize

N_USERS = 20_000


@pytest.fixture(scope="module")
def ratings(spark):
    df = spark.range(5 * N_USERS).selectExpr(
        "id DIV 5 AS user_id",
        "id % 5 * 20 + pmod(hash(id), 20) AS movie_id",
        "pmod(xxhash64(id), 5) + 1D AS rating",
    )
    return materialize(df, "ratings")


@contextmanager
def shuffling_under(spark, n_bytes):
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert 0 < get_shuffle_write_bytes() - bytes_before < n_bytes


def test_bias_model_does_not_reshuffle_ratings_on_each_pass(
    spark, as_if_large, ratings
):
    with shuffling_under(spark, 30 * ratings.count()):
        model = BiasModel.fit(ratings, passes=10, damping=5)
    assert (model.films.count(), model.users.count()) == (100, N_USERS)


def test_recommend_does_not_shuffle_per_user_scores_or_candidates(spark, ratings):
    with shuffling_under(spark, 35 * ratings.count()):
        assert recommend(ratings).count() == 10 * N_USERS
