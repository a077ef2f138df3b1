"""Analytics jobs for films, people and audiences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    try_divide,
    when,
)

from filmyard.functions.list_text import extract_entry_names
from filmyard.functions.names import clean_credit_names
from filmyard.models.credit_network import rank_people
from filmyard.operators import overlap
from filmyard.operators.filters import filter_not_null
from filmyard.operators.ordering import exact_quantiles, top_n_per_group
from filmyard.plans import movies, pages
from filmyard.plans.catalogue import get_catalogue_films
from filmyard.plans.ratings import (
    get_latest_ratings,
    compute_film_totals,
    get_user_film_pairs,
)
from filmyard.sources.tables import DataFolder
from filmyard.workspace import materialize

# Parsed amounts have floating-point noise, so a profit must exceed this tolerance (in dollars).
PROFIT_MARGIN = 0.5


def top_films_per_genre(
    spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Rank the best-rated films of every genre among those with enough ratings.

    Only each user's latest valid rating counts. A film is ranked in every genre listed in its
    first catalogue row. Ties are broken by higher rating count, then by lower id.
    """
    data = DataFolder(spark, data_dir)
    n_ratings = col("n_ratings")
    totals_df = compute_film_totals(get_latest_ratings(data.ratings)).filter(
        n_ratings >= min_ratings
    )
    candidates_df = (
        get_catalogue_films(data.catalogue, ["title", "genres"])
        .join(totals_df, "movie_id")
        .withColumn("mean_rating", col("rating_sum") / n_ratings)
        .withColumn(
            "genre", explode(array_distinct(extract_entry_names(col("genres"))))
        )
    )
    order_by = [desc("mean_rating"), n_ratings.desc(), col("movie_id")]
    top_films_df = top_n_per_group(candidates_df, ["genre"], order_by, n)
    return top_films_df.select(
        "genre", "place", "movie_id", "title", n_ratings, "mean_rating"
    )


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, active years, revenue and audience rating per director.

    Films are deduplicated, and each is attributed in full to every one of its directors.
    ``mean_rating`` is the average over each user's latest valid rating of those films.
    """
    data = DataFolder(spark, data_dir)
    columns = ["kaggle_id", "director", "release_date", "revenue"]
    films_df = movies.dedupe_films(movies.load_movies(data), columns)
    totals_df = compute_film_totals(get_latest_ratings(data.ratings))
    year = F.year("release_date")
    revenue = col("revenue")
    return (
        movies.with_film_counts(
            films_df, totals_df, movies.find_hot_film_ids(data.catalogue)
        )
        .withColumn("person", explode(clean_credit_names(col("director"))))
        .groupBy("person")
        .agg(
            count("*").alias("n_films"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.sum(when(revenue > 0, revenue)).alias("total_revenue"),
            F.sum("n_ratings").alias("n_ratings"),
            try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("mean_rating"),
        )
    )


def yearly_film_finances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the budget, revenue and return of reconciled films by release year.

    Films are deduplicated first. Financial metrics cover only films with both a positive budget
    and positive revenue. Return is defined as revenue divided by budget.
    """
    movies_df = movies.load_movies(DataFolder(spark, data_dir))
    films_df = movies.dedupe_films(movies_df, ["release_date", "budget", "revenue"])
    budget = col("budget")
    revenue = col("revenue")
    has_financials = (budget > 0) & (revenue > 0)
    films_df = filter_not_null(films_df, "release_date").select(
        F.year("release_date").alias("release_year"),
        when(has_financials, budget).alias("budget"),
        when(has_financials, revenue).alias("revenue"),
    )
    films_df = materialize(films_df, "film-finances")
    yearly_totals_df = films_df.groupBy("release_year").agg(
        count("*").alias("n_films"),
        count(budget).alias("n_with_money"),
        F.sum(budget).alias("total_budget"),
        F.sum(revenue).alias("total_revenue"),
        count_if(revenue - budget > PROFIT_MARGIN).alias("n_profitable"),
    )
    return_counts_df = (
        filter_not_null(films_df, "budget")
        .groupBy("release_year", (revenue / budget).alias("value"))
        .agg(count("*").alias("n"))
    )
    medians_df = exact_quantiles(
        return_counts_df, ["release_year"], {"median_return": 0.5}
    )
    return yearly_totals_df.join(medians_df, "release_year", "left")


def similar_films(
    spark: SparkSession, data_dir: str, n: int = 10, min_common: int = 5
) -> DataFrame:
    """Find each film's most similar films by audience overlap.

    A film's audience is the set of users who rated it. ``similarity`` is the Jaccard similarity
    of two audiences. Pairs with fewer than ``min_common`` users in common are excluded.
    """
    audiences_df = get_user_film_pairs(DataFolder(spark, data_dir).ratings).toDF(
        "member", "item"
    )
    neighbors_df = overlap.find_nearest_items(audiences_df, n, min_common)
    return neighbors_df.withColumnsRenamed(
        {"item": "movie_id", "other": "other_movie_id"}
    )


def similar_users(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6, min_films: int = 10
) -> DataFrame:
    """Find all pairs of users who rated nearly the same films, such as duplicate accounts.

    ``similarity`` is the Jaccard similarity of their rated films. The search is exact.
    """
    user_films_df = get_user_film_pairs(DataFolder(spark, data_dir).ratings).toDF(
        "item", "member"
    )
    pairs_df = overlap.find_similar_pairs(user_films_df, min_similarity, min_films)
    return pairs_df.withColumnsRenamed({"item": "user_a", "other": "user_b"})


def credit_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's centrality in the graph of films and credited people.

    ``score`` is PageRank after ten iterations, scaled to average 1 over all people and films.
    """
    return rank_people(
        pages.film_credits(pages.clean_wiki(DataFolder(spark, data_dir).pages))
    )
