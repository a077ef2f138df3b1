"""Build the movies table by reconciling cleaned pages with the cleaned catalogue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, monotonically_increasing_id

from filmyard.operators.aggregates import dedupe_first
from filmyard.operators.columns import fill_from_fallback, fill_nulls, rename_columns
from filmyard.operators.filters import (
    drop_rows_where,
    filter_not_null,
    is_within_bounds,
)
from filmyard.operators.joins import join_lookup, join_sources
from filmyard.operators.skew import HotKeys
from filmyard.plans.catalogue import clean_catalogue
from filmyard.plans.pages import clean_wiki
from filmyard.plans.ratings import rating_counts
from filmyard.sources.tables import DataFolder

# The columns of the movies table, in order.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# A pair is a false match if its page is about a recent film and its catalogue row about an old one.
FALSE_MATCH_BOUNDS = {
    "release_date_wiki": (date(1996, 1, 1), None),
    "release_date_kaggle": (None, date(1965, 1, 1)),
}

# Fields where the catalogue uses 0 for missing values: (catalogue column, fallback page column).
FALLBACK_COLUMNS = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

_CATALOGUE_SUFFIX = "_kaggle"


def join_wiki_and_catalogue(wiki: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join cleaned pages to the cleaned catalogue on ``imdb_id``, one row per matched catalogue row.

    Shared columns are suffixed '_wiki' and '_kaggle', and the catalogue id becomes ``kaggle_id``.
    """
    catalogue = filter_not_null(catalogue, "imdb_id").withColumnRenamed(
        "id", "kaggle_id"
    )
    hot_keys = HotKeys.measure(catalogue, "imdb_id", spread_by=["row_no"])
    return join_sources(
        wiki, catalogue, "imdb_id", ("_wiki", _CATALOGUE_SUFFIX), hot=hot_keys
    )


def is_false_match() -> Column:
    """Return whether a pair's release dates indicate different films; null if a date is missing."""
    return is_within_bounds(FALSE_MATCH_BOUNDS)


def drop_false_matches(pairs: DataFrame) -> DataFrame:
    """Drop pairs that are known to be false matches."""
    return drop_rows_where(pairs, is_false_match())


def merge_pair_columns(
    pairs: DataFrame, keep: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Project joined pairs to the ``keep`` columns and ``MOVIE_COLUMNS``.

    The catalogue is the more consistent source, so it takes precedence for shared columns. Page
    values are used only as a fallback for the catalogue's zeros.
    """
    for catalogue_column, page_column in FALLBACK_COLUMNS.values():
        pairs = fill_from_fallback(pairs, catalogue_column, page_column)
    renames = {name: name.removesuffix(_CATALOGUE_SUFFIX) for name in pairs.columns}
    return rename_columns(pairs, renames | {"url": "wikipedia_url"}).select(
        *keep, *MOVIE_COLUMNS
    )


def reconcile_movies(
    wiki: DataFrame, catalogue: DataFrame, keep: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Build the movies table from both cleaned sources, preserving catalogue duplicates."""
    return merge_pair_columns(
        drop_false_matches(join_wiki_and_catalogue(wiki, catalogue)), keep
    )


def load_pairs(data: DataFolder) -> DataFrame:
    """Clean a data folder's pages and catalogue and apply ``join_wiki_and_catalogue``."""
    return join_wiki_and_catalogue(
        clean_wiki(data.pages), clean_catalogue(data.catalogue)
    )


def load_movies(data: DataFolder) -> DataFrame:
    """``reconcile_movies`` of all that a data folder holds."""
    return reconcile_movies(clean_wiki(data.pages), clean_catalogue(data.catalogue))


def dedupe_films(movies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate movies by ``imdb_id``, keeping ``columns`` from the first row."""
    return dedupe_first(
        movies.select("imdb_id", "row_no", *columns), ["imdb_id"], "row_no"
    )


def find_hot_film_ids(df: DataFrame, id_column: str = "id") -> HotKeys:
    """Find film ids that are heavily duplicated in the catalogue, and hence in the movies table."""
    return HotKeys.measure(df, id_column, spread_by=["row_no"])


def with_film_counts(
    movies: DataFrame, counts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the columns of ``counts`` (one row per ``movie_id``), using 0 for unmatched films."""
    joined = join_lookup(movies, counts, "kaggle_id", "movie_id", hot_keys)
    return fill_nulls(
        joined, 0, [name for name in counts.columns if name != "movie_id"]
    )


def movies_with_ratings(
    movies: DataFrame, ratings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add each film's rating count for each of the ten rating values.

    Ratings are aggregated to one row per film before the join. ``hot_keys`` is the result of
    ``find_hot_film_ids`` for the movies table.
    """
    return with_film_counts(movies, rating_counts(ratings), hot_keys)


def with_stored_rating_count(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``stored_ratings``, each film's row count in a stored ratings table."""
    if "row_no" not in movies.columns:
        # Rows may be exact duplicates, so salting the join requires a generated row id.
        with_row_no = movies.withColumn("row_no", monotonically_increasing_id())
        return with_stored_rating_count(with_row_no, ratings).drop("row_no")
    counts = ratings.groupBy("movie_id").agg(count("*").alias("stored_ratings"))
    return with_film_counts(movies, counts, find_hot_film_ids(movies, "kaggle_id"))
