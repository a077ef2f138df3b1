"""Data quality checks that validate a landed delivery before it is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, zeroifnull

from filmyard.functions.cells import cast_cell
from filmyard.functions.money import extract_currency
from filmyard.operators.casts import cast_or_null
from filmyard.operators.columns import union_with_label, stack
from filmyard.operators.records import extract_field_texts
from filmyard.plans import intake, movies
from filmyard.plans import pages as page_rules
from filmyard.plans.catalogue import COLUMN_TYPES, clean_catalogue, filter_non_adult
from filmyard.plans.page_keys import AMOUNT_KEYS
from filmyard.plans.warehouse import Landing
from filmyard.sources.files import recursive_file_reader, is_ok, source_file
from filmyard.workspace import write_table

DOLLAR_SIGNS = ("$", "US$")
# Columns that must cast successfully for a catalogue row to be useful.
CRITICAL_COLUMN_TYPES = {"id": "bigint"} | {
    name: COLUMN_TYPES[name] for name in ("budget", "popularity", "release_date")
}


def _count_violations(df: DataFrame, is_violation: Column) -> DataFrame:
    return df.agg(
        count("*").alias("n_checked"), count_if(is_violation).alias("n_broken")
    )


def _check_page_format(spark: SparkSession, path: str, pages: DataFrame) -> DataFrame:
    files = (
        recursive_file_reader(spark)
        .format("binaryFile")
        .load(path)
        .select(source_file())
    )
    file_errors = pages.filter(~is_ok()).select("file", "status").distinct()
    return _count_violations(
        files.join(file_errors, "file", "left"), col("status").isNotNull()
    )


def _check_catalogue_types(raw_catalogue: DataFrame) -> DataFrame:
    cast_failures = (
        col(name).isNotNull() & cast_cell(col(name), data_type).isNull()
        for name, data_type in CRITICAL_COLUMN_TYPES.items()
    )
    return _count_violations(filter_non_adult(raw_catalogue), greatest(*cast_failures))


def _check_dollar_amounts(pages: DataFrame) -> DataFrame:
    in_dollars = extract_currency(col("text")).isin(*DOLLAR_SIGNS)
    return _count_violations(
        extract_field_texts(pages, AMOUNT_KEYS), ~in_dollars.eqNullSafe(True)
    )


def _check_catalogue_completeness(
    pages: DataFrame, raw_catalogue: DataFrame
) -> DataFrame:
    def count_missing(name: str) -> Column:
        return count_if(zeroifnull(name) == 0)

    catalogue = clean_catalogue(cast_or_null(raw_catalogue, {"id": "bigint"}))
    pairs = movies.drop_false_matches(
        movies.join_wiki_and_catalogue(page_rules.clean_wiki(pages), catalogue)
    )
    field_checks = {
        field: {
            "is_emptier": count_missing(catalogue_column) > count_missing(page_column)
        }
        for field, (catalogue_column, page_column) in movies.FALLBACK_COLUMNS.items()
    }
    return _count_violations(
        pairs.select(stack("field", field_checks)), col("is_emptier")
    )


def _check_schema_drift(pages: DataFrame, previous_pages: DataFrame) -> DataFrame:
    current_fields, previous_fields = (
        page_rules.compute_field_sparsity(page_rules.standardize_records(df))
        .filter("kept")
        .select("field")
        for df in (pages, previous_pages)
    )
    return _count_violations(
        current_fields.union(previous_fields).groupBy("field").count(), col("count") < 2
    )


def check_delivery(
    spark: SparkSession, landing: Landing, previous_pages: DataFrame, report_path: str
) -> DataFrame:
    """Write and return a report of ``n_checked``, ``n_broken`` and ``holds`` per ``assumption``.

    - 'page_format': every page file can be parsed.
    - 'rating_format': every rating line can be parsed.
    - 'catalogue_types': id, budget, popularity and release date can be cast in non-adult rows.
    - 'dollars': most amounts on the pages are in dollars.
    - 'film_ids': every film page links to a film id.
    - 'catalogue_fuller': no fallback field has more missing values in the catalogue than on pages.
    - 'same_fields': the same fields pass the sparsity threshold as in ``previous_pages``.

    Every check runs even if others fail. No data is loaded or quarantined.
    """
    raw_pages = intake.read_raw_pages(spark, landing.pages, landing.pages_as_json_lines)
    pages = raw_pages.filter(is_ok())
    raw_catalogue = intake.read_raw_catalogue(spark, landing.catalogue)
    check_results = {
        "page_format": _check_page_format(spark, landing.pages, raw_pages),
        "rating_format": _count_violations(
            intake.read_rating_lines(spark, landing.ratings), ~is_ok()
        ),
        "catalogue_types": _check_catalogue_types(raw_catalogue),
        "dollars": _check_dollar_amounts(pages),
        "film_ids": _count_violations(
            page_rules.filter_film_pages(pages), col("imdb_id").isNull()
        ),
        "catalogue_fuller": _check_catalogue_completeness(pages, raw_catalogue),
        "same_fields": _check_schema_drift(pages, previous_pages),
    }
    n_violations = col("n_broken")
    within_tolerance = (col("assumption") == "dollars") & (
        2 * n_violations < col("n_checked")
    )
    report = union_with_label("assumption", check_results).withColumn(
        "holds", (n_violations == 0) | within_tolerance
    )
    return write_table(report, report_path)
