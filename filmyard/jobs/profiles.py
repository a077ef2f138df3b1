"""Jobs that profile the raw sources, either exactly or approximately with bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from filmyard.functions.cells import is_finite
from filmyard.operators.columns import union_with_label, stack
from filmyard.operators.filters import filter_not_null
from filmyard.operators.profile import null_profile
from filmyard.operators.records import explode_record_entries
from filmyard.plans.catalogue import CATALOGUE_COLUMNS, clean_catalogue
from filmyard.plans.deliveries import list_deliveries
from filmyard.plans.ratings import RATING_COLUMNS
from filmyard.sinks.parquet_table import ParquetTable
from filmyard.sinks.target import append_table
from filmyard.sources.tables import DataFolder
from filmyard.workspace import new_scratch_path

# Distinct-count sketches hold 2^14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a film's count is under 0.03% of all ratings.
MAX_TRACKED_FILMS = 10_000
HEAVY_HITTER_SHARE = 0.0045


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count and field completeness of each raw source.

    Returns one row per source and field. Every key found in the pages is a field, and counts as
    null where it is absent or JSON null. Unparseable pages count as rows with no fields.
    """
    data = DataFolder(spark, data_dir)
    text = col("value").cast("string")
    n_pages = data.page_texts.groupBy().count().scalar()
    wiki_profile = (
        explode_record_entries(data.pages)
        .groupBy("field")
        .agg(count(text).alias("n_filled"), count_if(text == "").alias("n_empty"))
        .withColumns({"data_type": lit("json"), "n_rows": n_pages})
        .withColumn("n_null", col("n_rows") - col("n_filled"))
    )
    source_profiles = {
        "catalogue": null_profile(data.catalogue.select(*CATALOGUE_COLUMNS)),
        "ratings": null_profile(data.ratings.select(*RATING_COLUMNS)),
        "wiki": wiki_profile,
    }
    profile = union_with_label("source", source_profiles)
    return profile.withColumn("null_share", try_divide("n_null", "n_rows"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to find candidate keys and near-constant columns.

    Returns one row per catalogue or ratings column, from a single pass over each table.
    ``n_filled`` is exact.
    """

    def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        aggregations = {}
        for name in columns:
            # Hash the values first, because HLL sketches reject doubles and skip empty strings.
            hashed = when(col(name).isNotNull(), xxhash64(name))
            estimate = hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS))
            aggregations[name] = {"n_filled": count(name), "approx_distinct": estimate}
        return df.select(stack("field", aggregations))

    data = DataFolder(spark, data_dir)
    source_profiles = {
        "catalogue": estimate_cardinalities(data.catalogue, CATALOGUE_COLUMNS),
        "ratings": estimate_cardinalities(data.ratings, RATING_COLUMNS),
    }
    return union_with_label("source", source_profiles)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tails of the main numeric columns, to spot outliers and unit errors.

    Returns one row per field and percentile. Each ``estimate`` is an actual value from the data.
    Zeros, duplicates and out-of-range values are retained, since the job is meant to expose them.
    """
    probabilities = [pct / 100 for pct in PERCENTILES]

    def estimate_quantiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        aggregations = {}
        for name in columns:
            value = when(is_finite(col(name)), col(name).cast("double"))
            estimates = percentile_approx(value, probabilities, QUANTILE_ACCURACY)
            aggregations[name] = {"n": count(value), "estimates": estimates}
        return df.select(stack("field", aggregations))

    data = DataFolder(spark, data_dir)
    numeric_columns = ["budget", "revenue", "runtime", "popularity"]
    return (
        estimate_quantiles(data.ratings, ["rating", "rated_at"])
        .union(estimate_quantiles(clean_catalogue(data.catalogue), numeric_columns))
        .select("field", "n", posexplode("estimates").alias("index", "estimate"))
        .select(
            "field", lit(list(PERCENTILES))[col("index")].alias("pct"), "n", "estimate"
        )
    )


def approx_most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the films with at least ``HEAVY_HITTER_SHARE`` of all ratings, using a top-k sketch."""
    k = math.ceil(1 / HEAVY_HITTER_SHARE)
    summary = filter_not_null(DataFolder(spark, data_dir).ratings, "movie_id").agg(
        expr(f"approx_top_k(movie_id, {k}, {MAX_TRACKED_FILMS})").alias("leaders"),
        count("*").alias("total_rows"),
    )
    top_films = summary.select(
        inline("leaders").alias("movie_id", "approx_rows"), "total_rows"
    )
    return top_films.filter(
        col("approx_rows") >= HEAVY_HITTER_SHARE * col("total_rows")
    )


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct raters of each film by merging stored per-delivery sketches.

    A theta sketch retains the smallest user hashes, so its estimate is unaffected by row order or
    duplicates, and is exact for films with few raters. The job is incremental: a rerun with the
    same ``out_dir`` builds sketches only for new deliveries.
    """
    out_dir = out_dir or new_scratch_path(spark, "rater-sketches")
    sketch_table = ParquetTable(spark, f"{out_dir}/rater_sketches")
    ratings = filter_not_null(
        DataFolder(spark, data_dir).ratings, "user_id", "movie_id"
    )
    if sketch_table.exists():
        ratings = ratings.filter(
            ~col("delivery").isin(list_deliveries(sketch_table.read()))
        )
    sketches = ratings.groupBy("movie_id", "delivery").agg(
        count("*").alias("n_rows"),
        theta_sketch_agg("user_id", SKETCH_BITS).alias("raters"),
    )
    append_table(sketches, sketch_table)
    approx_users = theta_sketch_estimate(theta_union_agg("raters", SKETCH_BITS))
    return (
        sketch_table.read()
        .groupBy("movie_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_deliveries"),
            approx_users.alias("approx_users"),
        )
    )
