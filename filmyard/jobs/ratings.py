"""Jobs that validate, convert, aggregate and export the ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, split

from filmyard.operators.casts import cast_epoch_seconds
from filmyard.operators.columns import drop_columns, rename_columns
from filmyard.operators.filters import filter_not_null
from filmyard.operators.profile import describe_numeric, histogram
from filmyard.plans import ratings as rules
from filmyard.sinks.csv_export import write_csv
from filmyard.sources.csv_files import read_csv_typed
from filmyard.sources.tables import DataFolder
from filmyard.workspace import new_scratch_path, write_table


def convert_rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rating times from epoch seconds to UTC timestamps; invalid values become null.

    No rows are dropped. Values sent in milliseconds are not detected or rescaled.
    """
    ratings = DataFolder(spark, data_dir).ratings.select(*rules.RATING_COLUMNS)
    return cast_epoch_seconds(ratings, "rated_at", into="rated_time")


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the ratings as a sanity check.

    Returns one row over all finite ratings, with the sample standard deviation and interpolated
    quartiles.
    """
    summary = describe_numeric(DataFolder(spark, data_dir).ratings, ["rating"])
    summary = drop_columns(summary, ["column_name"])
    return rename_columns(summary, {"min": "min_rating", "max": "max_rating"})


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings in ten equal-width bins between the minimum and maximum rating."""
    return histogram(DataFolder(spark, data_dir).ratings, "rating")


def validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split ratings into accepted and quarantined rows, and count rows per delivery and verdict.

    The rows are written to the ``accepted=true`` and ``accepted=false`` partitions of one table.
    """
    out_dir = out_dir or new_scratch_path(spark, "validated-ratings")
    classified_df = rules.classify_ratings(DataFolder(spark, data_dir).ratings)
    written_df = write_table(
        classified_df, f"{out_dir}/judged_ratings", partition_by=["accepted"]
    )
    counts = written_df.groupBy("delivery", "verdict").agg(
        F.sum("n_copies").alias("n_rows")
    )
    delivery_total = F.sum("n_rows").over(Window.partitionBy("delivery"))
    return counts.withColumn("share", col("n_rows") / delivery_total)


def export_rating_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each film's counts per rating value to CSV, then read them back in long format.

    Every distinct rating value gets a column, even if it is off the rating scale. The export is
    written to ``rating_counts`` and overwrites any previous export there.
    """
    out_dir = out_dir or new_scratch_path(spark, "rating-export")
    pivot = rules.pivot_ratings(DataFolder(spark, data_dir).ratings)
    pivot = rename_columns(pivot, {"movie_id": "movieId"})
    csv_df = read_csv_typed(
        spark, write_csv(pivot, f"{out_dir}/rating_counts"), dict(pivot.dtypes)
    )
    count_columns = csv_df.columns[1:]
    counts = expr("array(* EXCEPT (movieId))").cast("array<bigint>")
    unpivoted_df = csv_df.select("movieId", posexplode(counts).alias("index", "n"))
    return filter_not_null(unpivoted_df, "n").select(
        col("movieId").alias("movie_id"),
        split(lit(",".join(count_columns)), ",")[col("index")].alias("column_name"),
        (col("index") + 1).alias("column_no"),
        "n",
    )


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the central tendency, spread and time range of each film's ratings.

    Uses only the latest valid rating per user and film. The median is exact.
    """
    return rules.summarize_film_ratings(
        rules.get_latest_ratings(DataFolder(spark, data_dir).ratings)
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's rating count and level against other users' ratings of the same films.

    Uses only the latest valid rating per user and film. ``crowd_mean`` is the other users' mean
    rating per film, averaged over the user's films that at least one other user rated.
    """
    return rules.build_user_profiles(
        rules.get_latest_ratings(DataFolder(spark, data_dir).ratings)
    )
