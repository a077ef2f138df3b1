"""Jobs that compare wiki pages with the catalogue to decide which source is more reliable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log10, when

from filmyard.functions.cells import round_estimate
from filmyard.operators import profile
from filmyard.operators.columns import fill_from_fallback, rename_columns, stack
from filmyard.operators.filters import (
    filter_not_null,
    filter_range,
    find_mismatches,
    is_missing,
)
from filmyard.operators.ordering import rank_by_count
from filmyard.plans import movies, pages
from filmyard.plans.catalogue import clean_catalogue, filter_non_adult
from filmyard.sources.tables import DataFolder
from filmyard.workspace import materialize

TITLE_COLUMNS = ("title_wiki", "title_kaggle")
DATE_COLUMNS = ("release_date_wiki", "release_date_kaggle")

# Grid name -> (wiki column, catalogue column, bin width, upper bound for the wiki value).
COMPARISON_GRIDS = {
    "runtime": ("running_time", "runtime", 10, None),
    "budget": ("budget_wiki", "budget_kaggle", 10**7, None),
    "revenue": ("box_office", "revenue", 10**8, None),
    "revenue_under_1bn": ("box_office", "revenue", 10**7, 10**9),
}

# Two values conflict if the ratio of the larger to the smaller exceeds this factor.
CONFLICT_FACTOR = 3


def _load_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies.load_pairs(DataFolder(spark, data_dir))


def join_film_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join wiki pages to the catalogue on film id and select the seven overlapping column pairs.

    Returns one row per catalogue row with a matching page. False matches are retained and zeros
    are not filled. The other jobs in this module build on the same matched pairs.
    """
    return _load_matched_pairs(spark, data_dir).select(
        "row_no",
        "rec_no",
        "imdb_id",
        "kaggle_id",
        *TITLE_COLUMNS,
        "running_time",
        "runtime",
        "budget_wiki",
        "budget_kaggle",
        "box_office",
        "revenue",
        *DATE_COLUMNS,
        col("languages").alias("languages_wiki"),
        "original_language",
        col("production_companies_wiki").alias("companies_wiki"),
        col("production_companies_kaggle").alias("production_companies"),
    )


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matched films whose wiki and catalogue titles differ.

    Titles are compared exactly, and a missing title always counts as a mismatch.
    """
    return find_mismatches(_load_matched_pairs(spark, data_dir), *TITLE_COLUMNS).select(
        "row_no", "imdb_id", *TITLE_COLUMNS
    )


def missing_titles_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List matched films with a missing title or date, and flag whether the other source has it.

    Returns one row per pair and missing column. Empty titles and unparseable dates count as
    missing.
    """
    missing_flags = {
        name: {
            "missing": is_missing(col(name), blank=True),
            "other_has_value": ~is_missing(col(other), blank=True),
        }
        for pair in (TITLE_COLUMNS, DATE_COLUMNS)
        for name, other in (pair, pair[::-1])
    }
    stacked = _load_matched_pairs(spark, data_dir).select(
        "row_no", "imdb_id", stack("column_name", missing_flags)
    )
    return stacked.filter("missing").select(
        "row_no", "column_name", "imdb_id", "other_has_value"
    )


def compare_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runtime, budget and revenue between the two sources as 2D histograms.

    Returns one row per grid in ``COMPARISON_GRIDS`` and non-empty cell. Matching values fall on
    the diagonal, and a value missing from a source falls in bin 0 of that source's axis.
    """
    grid_columns = {
        name: {
            "x": col(x),
            "y": col(y).cast("double"),
            "width": lit(width),
            "x_max": lit(x_max).cast("double"),
        }
        for name, (x, y, width, x_max) in COMPARISON_GRIDS.items()
    }
    stacked = _load_matched_pairs(spark, data_dir).select(
        stack("comparison", grid_columns)
    )
    grids = profile.compare_numeric(
        stacked, "x", "y", col("width"), col("x_max"), ["comparison"]
    )
    return rename_columns(grids, {"x_cell": "wiki_cell", "y_cell": "catalogue_cell"})


def conflicting_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runtimes and amounts in the movies table that conflict with the film's wiki page.

    Catalogue values take precedence when present, so their errors would otherwise go undetected.
    Returns one row per movie and field where the sources differ by more than ``CONFLICT_FACTOR``.
    ``unit_slip`` flags likely unit errors: values that would agree if one were scaled by a power
    of 1,000, such as a budget of 30 for $30 million.
    """
    source_values = {
        field: {
            "in_catalogue": col(catalogue_column).cast("double"),
            "on_page": col(page_column),
        }
        for field, (catalogue_column, page_column) in movies.FALLBACK_COLUMNS.items()
    }
    # Difference in orders of magnitude; null unless both values are positive.
    log_diff = round_estimate(F.abs(log10("on_page") - log10("in_catalogue")))
    tolerance = round_estimate(log10(lit(CONFLICT_FACTOR)))
    rescaled_log_diff = round_estimate(F.abs(log_diff - 3 * F.round(log_diff / 3)))
    return (
        movies.drop_false_matches(_load_matched_pairs(spark, data_dir))
        .select("row_no", "rec_no", "imdb_id", stack("field", source_values))
        .filter(log_diff > tolerance)
        .withColumn("unit_slip", rescaled_log_diff <= tolerance)
    )


def compare_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the release years of the two sources to expose false matches.

    Pairs missing either date are excluded.
    """
    year_counts = profile.compare_dates(
        _load_matched_pairs(spark, data_dir), *DATE_COLUMNS
    )
    return rename_columns(
        year_counts, {"x_year": "wiki_year", "y_year": "catalogue_year"}
    )


def find_false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs where a recent film's page was joined to an old film's catalogue row.

    These are exactly the pairs excluded from the movies table.
    """
    false_matches = filter_range(
        _load_matched_pairs(spark, data_dir), movies.FALSE_MATCH_BOUNDS
    )
    return false_matches.select(
        "row_no", "rec_no", "imdb_id", *TITLE_COLUMNS, *DATE_COLUMNS
    )


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the language values of matched films in each source, treating a list as one value.

    Returns one row per source and value. ``place`` is the frequency rank, and ties share a rank.
    """
    data = DataFolder(spark, data_dir)
    films = pages.filter_film_pages(data.pages)
    films = films.select(
        "rec_no", "imdb_id", pages.field_value("Language").alias("language")
    )
    pairs = movies.join_wiki_and_catalogue(
        pages.dedupe_film_pages(films), clean_catalogue(data.catalogue)
    )
    source_values = {
        "wiki": {"value": col("language")},
        "catalogue": {"value": col("original_language").cast("variant")},
    }
    counts = profile.value_counts_nested(
        pairs.select(stack("source", source_values)), "value", ["source"]
    )
    ranked = rank_by_count(materialize(counts, "language-counts"), ["source"], "n")
    languages = col("items").alias("languages")
    return ranked.select("source", "kind", languages, "n", col("place").cast("int"))


def gap_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many catalogue zeros are filled from wiki pages and how many values stay missing.

    Returns one row per field and ``outcome``. The outcome for a catalogue zero is
    'filled_from_wiki', 'stayed_zero' or 'became_null'; for any other value it is 'catalogue_kept'
    or 'catalogue_null'. ``total`` is the sum of the values after filling.
    """
    source_values = {
        field: {
            "figure": col(catalogue_column).cast("double"),
            "wiki": col(page_column),
        }
        for field, (catalogue_column, page_column) in movies.FALLBACK_COLUMNS.items()
    }
    value, wiki_value = col("figure"), col("wiki")
    outcome = (
        when(value.isNull(), "catalogue_null")
        .when(value != 0, "catalogue_kept")
        .when(wiki_value.isNull(), "became_null")
        .when(wiki_value == 0, "stayed_zero")
        .otherwise("filled_from_wiki")
    )
    return (
        movies.drop_false_matches(_load_matched_pairs(spark, data_dir))
        .select(stack("field", source_values))
        .withColumns({"outcome": outcome, "wiki_known": wiki_value != 0})
        .transform(fill_from_fallback, "figure", "wiki")
        .groupBy("field", "outcome")
        .agg(
            count("*").alias("n_rows"),
            count_if("wiki_known").alias("n_wiki_known"),
            F.sum(value).alias("total"),
        )
    )


def source_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each join key's rows per source, to show where the join drops rows or fans out.

    Returns one row per ``imdb_id``, including malformed ids. Pages are counted before
    deduplication.
    """
    data = DataFolder(spark, data_dir)
    wiki_counts = (
        filter_not_null(pages.filter_film_pages(data.pages), "imdb_id")
        .groupBy("imdb_id")
        .agg(count("*").alias("n_pages"))
    )
    catalogue_counts = (
        filter_not_null(filter_non_adult(data.catalogue), "imdb_id")
        .groupBy("imdb_id")
        .agg(
            count("*").alias("n_catalogue_rows"),
            count_distinct("id").alias("n_catalogue_ids"),
        )
    )
    found_in = (
        when(col("n_pages").isNull(), "catalogue_only")
        .when(col("n_catalogue_rows").isNull(), "wiki_only")
        .otherwise("both")
    )
    count_columns = ("n_pages", "n_catalogue_rows", "n_catalogue_ids")
    joined = wiki_counts.join(catalogue_counts, "imdb_id", "full")
    return joined.select("imdb_id", found_in.alias("found_in"), *count_columns).fillna(
        0, count_columns
    )
