"""Machine learning jobs. Predictive models use the latest delivery as the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from filmyard.functions.list_text import extract_first_entry_name
from filmyard.models.genres import predict_genres
from filmyard.models.holdout import split_by_latest_delivery
from filmyard.models.rating_bias import BiasModel
from filmyard.models.recommender import recommend
from filmyard.models.revenue import predict_revenue
from filmyard.models.segments import segment_users
from filmyard.operators.columns import union_with_label
from filmyard.operators.filters import filter_not_null, find_missing
from filmyard.plans.catalogue import (
    get_catalogue_films,
    clean_catalogue,
    filter_non_adult,
)
from filmyard.plans.ratings import (
    get_latest_ratings,
    compute_film_totals,
    get_user_film_pairs,
)
from filmyard.sources.tables import DataFolder
from filmyard.workspace import materialize


def _materialize_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    current_ratings = get_latest_ratings(DataFolder(spark, data_dir).ratings)
    return materialize(current_ratings.drop("rated_at"), "current-ratings")


def rating_bias_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each film's mean rating for user bias.

    ``adjusted_rating`` is the expected rating from an average user. It is shrunk towards the global
    mean for films with few ratings.
    """
    current_ratings = _materialize_current_ratings(spark, data_dir)
    model = BiasModel.fit(current_ratings, passes=10, damping=5)
    return (
        compute_film_totals(current_ratings)
        .join(model.films, "movie_id")
        .select(
            "movie_id",
            "n_ratings",
            (col("rating_sum") / col("n_ratings")).alias("mean_rating"),
            (model.mean + col("offset")).alias("adjusted_rating"),
        )
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bias model on earlier deliveries and predict the ratings in the latest delivery.

    Returns one row per current rating in the latest delivery, with its prediction.
    """
    training, test = split_by_latest_delivery(
        _materialize_current_ratings(spark, data_dir)
    )
    return BiasModel.fit(training, passes=3, damping=3).predict(test.drop("delivery"))


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen films to each user, training on all but the latest delivery."""
    training, _ = split_by_latest_delivery(
        _materialize_current_ratings(spark, data_dir)
    )
    return recommend(training)


def impute_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revenue for catalogue rows that lack it and for the holdout set.

    ``split`` is 'missing' or 'test'. The model is trained on all but the latest delivery.
    """
    films = clean_catalogue(DataFolder(spark, data_dir).catalogue, keep=["delivery"])
    films = films.withColumn("revenue", when(col("revenue") > 0, col("revenue")))
    training, test = split_by_latest_delivery(filter_not_null(films, "revenue"))
    to_predict = union_with_label(
        "split", {"test": test, "missing": find_missing(films, "revenue")}
    )
    predictions = predict_revenue(training, to_predict)
    return predictions.select("row_no", "split", "revenue", "predicted_revenue")


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary genre from the overview for films that lack one and for the holdout set.

    ``split`` is 'missing' or 'test'. The model is trained on all but the latest delivery.
    """
    films = (
        filter_non_adult(DataFolder(spark, data_dir).catalogue)
        .filter(trim("overview") != "")
        .select(
            "row_no",
            "delivery",
            "overview",
            extract_first_entry_name(col("genres")).alias("genre"),
        )
    )
    training, test = split_by_latest_delivery(filter_not_null(films, "genre"))
    to_predict = union_with_label(
        "split", {"test": test, "missing": find_missing(films, "genre")}
    )
    return predict_genres(training, to_predict).select(
        "row_no", "split", "genre", "predicted_genre"
    )


def segment_users_by_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into audience segments by the genre distribution of the films they rate.

    Returns one row per user with at least ten films of known genre, with a ``segment`` from 1 to 8.
    """
    data = DataFolder(spark, data_dir)
    genre = extract_first_entry_name(col("genres")).alias("genre")
    film_genres = get_catalogue_films(data.catalogue, ["genres"]).select(
        "movie_id", genre
    )
    return segment_users(
        get_user_film_pairs(data.ratings), filter_not_null(film_genres, "genre")
    )
