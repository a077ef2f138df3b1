"""Validate, deduplicate and aggregate ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    size,
    stddev_samp,
    try_divide,
    when,
)

from filmyard.functions.cells import is_finite, to_utc_date
from filmyard.operators.aggregates import pivot_counts, value_label
from filmyard.operators.columns import fill_nulls, prefix_columns, stack
from filmyard.operators.filters import filter_not_null
from filmyard.operators.skew import HotKeys
from filmyard.workspace import materialize

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
RATING_KEY = ("user_id", "movie_id")
# Source columns of a ratings file, mapped to their types and to their table column names.
SOURCE_COLUMN_TYPES = {
    "userId": "bigint",
    "movieId": "bigint",
    "rating": "double",
    "timestamp": "bigint",
}
SOURCE_COLUMN_RENAMES = dict(zip(SOURCE_COLUMN_TYPES, RATING_COLUMNS, strict=True))

RATING_SCALE = tuple(halves / 2 for halves in range(1, 11))
# The last second of the year 2099.
MAX_EPOCH_SECONDS = 4_102_444_799

COUNT_PREFIX = "rating_"
COUNT_COLUMNS = tuple(COUNT_PREFIX + value_label(value) for value in RATING_SCALE)
# 'rating_4.5' needs quoting in SQL, so query results use 'rating_4_5' instead.
SANITIZED_COUNT_NAMES = {name: name.replace(".", "_") for name in COUNT_COLUMNS}

_RATING_SPAN = 16
_DELIVERY_OFFSET = 2**31
_TIE_BREAK_SPAN = 2**32 * _RATING_SPAN


def _is_complete() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS))


def is_on_scale() -> Column:
    """Check whether the rating is one of the ten values in ``RATING_SCALE``."""
    return col("rating").isin(*RATING_SCALE)


def has_valid_timestamp() -> Column:
    """Check whether the timestamp falls within the years 1970 to 2099."""
    return col("rated_at").between(0, MAX_EPOCH_SECONDS)


def rating_error_reason() -> Column:
    """Return a row's first validation error, or null if the row is valid."""
    return (
        when(~_is_complete(), "missing_field")
        .when(~is_on_scale(), "off_scale")
        .when(~has_valid_timestamp(), "bad_time")
    )


def filter_valid_ratings(ratings_df: DataFrame) -> DataFrame:
    """Keep rows with no ``rating_error_reason``, using predicates that support Parquet pushdown."""
    return ratings_df.filter(_is_complete() & is_on_scale() & has_valid_timestamp())


def latest_ratings(valid: DataFrame) -> DataFrame:
    """Return the latest row per user and film, breaking ties by highest delivery, then rating.

    The three values are packed into one number so that Spark can find the maximum with a hash
    aggregate instead of a sort.
    """
    half_stars = (2 * col("rating")).cast("long")
    tie_break = (
        col("delivery").cast("long") + _DELIVERY_OFFSET
    ) * _RATING_SPAN + half_stars
    scaled_time = col("rated_at").cast("decimal(10,0)") * _TIE_BREAK_SPAN
    latest_df = valid.groupBy(*RATING_KEY).agg(
        F.max("rated_at").alias("rated_at"),
        F.max(scaled_time + tie_break).alias("packed"),
    )
    latest_tie_break = (col("packed") - scaled_time).cast("long")
    delivery = (floor(latest_tie_break / _RATING_SPAN) - _DELIVERY_OFFSET).cast("int")
    rating = (latest_tie_break % _RATING_SPAN / 2).alias("rating")
    return latest_df.select(*RATING_KEY, rating, "rated_at", delivery.alias("delivery"))


def get_latest_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return each user's latest valid rating for each film."""
    return latest_ratings(
        filter_valid_ratings(ratings_df).select(*RATING_COLUMNS, "delivery")
    )


def get_user_film_pairs(ratings_df: DataFrame) -> DataFrame:
    """Return distinct non-null ``user_id`` and ``movie_id`` pairs, regardless of rating validity."""
    return filter_not_null(ratings_df, *RATING_KEY).select(*RATING_KEY).distinct()


def classify_ratings(ratings_df: DataFrame) -> DataFrame:
    """Add a ``verdict``: the error reason, 'ok', or 'resent' for a duplicate of an 'ok' row.

    The 'ok' row comes from the earliest delivery. Identical rows with the same delivery and verdict
    are collapsed into one, with their count in ``n_copies``, so heavily duplicated input is
    pre-aggregated before the shuffle.
    """
    counts_df = ratings_df.groupBy(*RATING_COLUMNS, "delivery").agg(
        F.count("*").alias("n_rows")
    )
    first_delivery = F.min("delivery").over(Window.partitionBy(*RATING_COLUMNS))
    n_accepted = (col("fault").isNull() & (col("delivery") == first_delivery)).cast(
        "long"
    )
    validated_df = counts_df.withColumn("fault", rating_error_reason()).withColumn(
        "n_accepted", n_accepted
    )
    outcomes = {
        True: {"verdict": lit("ok"), "n_copies": col("n_accepted")},
        False: {
            "verdict": coalesce("fault", lit("resent")),
            "n_copies": col("n_rows") - col("n_accepted"),
        },
    }
    classified_df = validated_df.select(
        *RATING_COLUMNS, "delivery", stack("accepted", outcomes)
    )
    return classified_df.filter(col("n_copies") > 0)


def pivot_ratings(ratings_df: DataFrame) -> DataFrame:
    """Pivot to one row per ``movie_id``, with a count column for each finite rating in the data."""
    finite_df = ratings_df.filter(is_finite(col("rating")))
    counts_df = pivot_counts(finite_df, "movie_id", "rating", "user_id")
    return prefix_columns(counts_df, COUNT_PREFIX, exclude=["movie_id"])


def rating_counts(ratings_df: DataFrame) -> DataFrame:
    """Count ratings with a non-null user per ``movie_id`` and scale value, including duplicates."""
    eligible_df = ratings_df.filter(col("user_id").isNotNull() & is_on_scale())
    counts_df = pivot_counts(eligible_df, "movie_id", "rating", "user_id", RATING_SCALE)
    return fill_nulls(
        prefix_columns(counts_df, COUNT_PREFIX, ["movie_id"]), 0, COUNT_COLUMNS
    )


def compute_control_totals(ratings_df: DataFrame) -> DataFrame:
    """Compute totals per ``movie_id``, including null, for reconciling a copy with its source."""
    return ratings_df.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.count("user_id").alias("n_with_user"),
        F.count("rating").alias("n_with_rating"),
        F.count("rated_at").alias("n_with_time"),
        F.sum("rating").alias("rating_sum"),
        F.min("rated_at").alias("min_rated_at"),
        F.max("rated_at").alias("max_rated_at"),
    )


def compute_film_totals(latest_df: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per ``movie_id``. Sums of half-star values are exact."""
    return latest_df.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def summarize_film_ratings(latest_df: DataFrame) -> DataFrame:
    """Compute the rating count, mean, standard deviation, exact median and time range per film.

    The median is derived from ten cumulative counts, so a film's ratings are never collected or sorted.
    """
    rating = col("rating")
    n_ratings = col("n_ratings")
    summary_df = latest_df.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        avg(rating).alias("mean_rating"),
        stddev_samp(rating).alias("std_rating"),
        array(*(count_if(rating <= value) for value in RATING_SCALE)).alias("n_up_to"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )

    def get_rating_at(index: Column) -> Column:
        return lit(list(RATING_SCALE))[
            size(F.filter("n_up_to", lambda count: count <= index))
        ]

    median_index = (n_ratings - 1) / 2
    median = (
        get_rating_at(floor(median_index)) + get_rating_at(ceil(median_index))
    ) / 2
    return summary_df.withColumn("n_up_to", median).withColumnRenamed(
        "n_up_to", "median_rating"
    )


def build_user_profiles(latest_df: DataFrame) -> DataFrame:
    """Summarize each user's activity and ratings against other users' ratings of the same films."""
    latest_df = materialize(latest_df.select(*RATING_COLUMNS), "current-ratings")
    hot_keys = HotKeys.measure(latest_df, "movie_id", spread_by=["user_id"])
    rating = col("rating")
    n_ratings = col("n_ratings")
    rating_sum = col("rating_sum")
    leave_one_out_mean = try_divide(rating_sum - rating, n_ratings - 1)
    return (
        hot_keys.join(latest_df, compute_film_totals(latest_df))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_films"),
            avg(rating).alias("mean_rating"),
            count_distinct(to_utc_date(col("rated_at"))).alias("n_days"),
            F.count(leave_one_out_mean).alias("n_compared"),
            avg(leave_one_out_mean).alias("crowd_mean"),
            count_if(rating * n_ratings > rating_sum).alias("n_above_crowd"),
        )
    )
