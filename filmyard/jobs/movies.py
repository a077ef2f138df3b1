"""Jobs that build and profile the movies table and audit the rows dropped from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    struct,
    when,
)

from filmyard.functions.cells import is_finite
from filmyard.operators.casts import cast_flag
from filmyard.operators.columns import rename_columns, select_columns
from filmyard.operators.filters import filter_not_null
from filmyard.operators.profile import (
    describe_numeric,
    distinct_counts,
    null_profile,
    stage_counts,
)
from filmyard.plans import pages
from filmyard.plans import movies as rules
from filmyard.plans.catalogue import clean_catalogue, is_non_adult
from filmyard.plans.ratings import SANITIZED_COUNT_NAMES
from filmyard.sources.tables import DataFolder
from filmyard.workspace import materialize, new_scratch_path, write_table


def reconcile_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join wiki pages to the catalogue, drop false matches, fill zeros and write the movies table.

    The returned DataFrame also includes the ``row_no`` of each movie's source catalogue row.
    """
    out_dir = out_dir or new_scratch_path(spark, "movies")
    movies = materialize(rules.load_movies(DataFolder(spark, data_dir)), "movies")
    write_table(select_columns(movies, rules.MOVIE_COLUMNS), f"{out_dir}/movies")
    return movies


def movies_with_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the movies table with each film's rating count for each of the ten rating values.

    Ratings are not deduplicated, and unrated films get zero counts. Count columns are named like
    'rating_4.5' in the stored table and like 'rating_4_5' in the returned DataFrame.
    """
    out_dir = out_dir or new_scratch_path(spark, "movies-with-ratings")
    data = DataFolder(spark, data_dir)
    hot_film_ids = rules.find_hot_film_ids(data.catalogue)
    rated_movies = rules.movies_with_ratings(
        rules.load_movies(data), data.ratings, hot_film_ids
    )
    return rename_columns(
        write_table(rated_movies, f"{out_dir}/movies_with_ratings"),
        SANITIZED_COUNT_NAMES,
    )


def profile_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column of the movies table before it is loaded."""
    movies = rules.load_movies(DataFolder(spark, data_dir)).select(*rules.MOVIE_COLUMNS)
    return null_profile(movies).drop("data_type")


def describe_movie_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the numeric movie columns, to catch bad fallback values."""
    numeric_columns = [
        *rules.FALLBACK_COLUMNS,
        "popularity",
        "vote_average",
        "vote_count",
    ]
    return describe_numeric(
        rules.load_movies(DataFolder(spark, data_dir)), numeric_columns
    )


def low_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the columns of the movies table that have only one or two distinct values.

    Returns one row per column, plus one for the dropped ``video`` flag. Null counts as a value.
    """
    data = DataFolder(spark, data_dir)
    catalogue = cast_flag(clean_catalogue(data.catalogue, keep=["video"]), "video")
    movies = rules.reconcile_movies(
        pages.clean_wiki(data.pages), catalogue, keep=["video"]
    )
    # Round parsed amounts so that floating-point noise does not inflate the distinct counts.
    rounded_columns = {name: F.round(name, 3) for name in rules.FALLBACK_COLUMNS}
    counts = distinct_counts(movies.withColumns(rounded_columns))
    n_values = col("n_values")
    return counts.withColumns(
        {"is_constant": n_values == 1, "is_two_valued": n_values == 2}
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filter, deduplication and join in the pipeline."""
    data = DataFolder(spark, data_dir)
    classified = pages.with_film_columns(pages.with_film_id(data.pages)).select(
        "rec_no", "imdb_id", "release_date", pages.classify_page().alias("verdict")
    )
    classified = materialize(classified, "judged-pages")
    verdict = col("verdict")
    dedupe_key = struct("imdb_id")
    wiki = pages.dedupe_film_pages(classified.filter(verdict == "film"))
    pairs = rules.join_wiki_and_catalogue(wiki, clean_catalogue(data.catalogue))
    rated_movie_id = when(is_finite(col("rating")), col("movie_id"))
    return stage_counts(
        {
            "wiki_raw": classified,
            "wiki_director_and_link": (
                classified,
                count_if(verdict.isin("film", "series")),
            ),
            "wiki_films": (classified, count_if(verdict == "film")),
            "wiki_deduped": (
                classified,
                count_distinct(when(verdict == "film", dedupe_key)),
            ),
            "catalogue_raw": data.catalogue,
            "catalogue_clean": (data.catalogue, count_if(is_non_adult())),
            "joined": pairs,
            "movies": (pairs, count_if(~rules.is_false_match().eqNullSafe(True))),
            "ratings_raw": data.ratings,
            "rated_films": (data.ratings, count_distinct(rated_movie_id)),
        }
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated films missing from the movies table, with the reason and their rating counts.

    ``reason`` is 'not_in_catalogue', 'adult_or_corrupt', 'no_page' or 'false_match'.
    """
    data = DataFolder(spark, data_dir)
    catalogue = clean_catalogue(data.catalogue)
    pairs = rules.join_wiki_and_catalogue(pages.clean_wiki(data.pages), catalogue)
    # If a film has several catalogue rows, the one that passed the most stages sets the reason.
    reasons = ["not_in_catalogue", "adult_or_corrupt", "no_page", "false_match"]
    furthest_stage = (
        data.catalogue.select("id", lit(1))
        .union(catalogue.select("id", lit(2)))
        .union(pairs.select("kaggle_id", when(rules.is_false_match(), 3).otherwise(4)))
        .toDF("movie_id", "steps_passed")
        .groupBy("movie_id")
        .agg(F.max("steps_passed").alias("steps_passed"))
    )
    rating_counts = (
        filter_not_null(data.ratings, "movie_id")
        .groupBy("movie_id")
        .agg(count("*").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )
    reason = get(lit(reasons), coalesce("steps_passed", lit(0)))
    with_reason = rating_counts.join(furthest_stage, "movie_id", "left").withColumn(
        "reason", reason
    )
    return filter_not_null(with_reason, "reason").select(
        "movie_id", "reason", "n_rows", "n_users"
    )
