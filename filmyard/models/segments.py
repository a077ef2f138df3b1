"""Segment users with k-means on the genre distribution of their films."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from filmyard.operators.aggregates import collect_distinct_values
from filmyard.operators.skew import HotKeys
from filmyard.workspace import materialize

SEED = 7


def segment_users(
    user_films: DataFrame,
    film_genres: DataFrame,
    n_segments: int = 8,
    min_films: int = 10,
) -> DataFrame:
    """Return ``n_films`` and a 1-based ``segment`` for each user.

    Users with fewer than ``min_films`` films of known genre are excluded. ``user_films`` holds
    distinct (user, film) pairs, and ``film_genres`` holds one genre per film.
    """
    user_films = materialize(user_films, "viewings")
    film_genres = materialize(film_genres, "film-genres")
    n_films = count("*")
    genres = collect_distinct_values(film_genres, "genre")
    shares = array(*(count_if(col("genre") == genre) / n_films for genre in genres))
    profiles = (
        HotKeys.measure(user_films, "movie_id", spread_by=["user_id"])
        .join(user_films, film_genres)
        .groupBy("user_id")
        .agg(n_films.alias("n_films"), shares.cast("array<double>").alias("shares"))
        .filter(col("n_films") >= min_films)
    )
    profiles = materialize(profiles, "taste-profiles")
    if profiles.isEmpty():
        return profiles.select("user_id", "n_films", lit(1).alias("segment"))
    features = profiles.withColumn("features", array_to_vector("shares"))
    model = KMeans(k=n_segments, seed=SEED, maxIter=20, tol=5e-3).fit(features)
    segment = (col("prediction") + 1).alias("segment")
    return model.transform(features).select("user_id", "n_films", segment)
