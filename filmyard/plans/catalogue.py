"""Filter raw catalogue records and cast their string columns to typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from filmyard.operators.aggregates import dedupe_first
from filmyard.operators.casts import cast_iso_date, coerce_numeric
from filmyard.operators.columns import drop_columns
from filmyard.operators.filters import filter_equals, filter_not_null

# Catalogue CSV columns, in file order.
CATALOGUE_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "homepage",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
INTEGER_COLUMNS = ("budget", "vote_count")
DOUBLE_COLUMNS = ("popularity", "revenue", "runtime", "vote_average")
DATE_COLUMN = "release_date"
COLUMN_TYPES = {
    **dict.fromkeys(INTEGER_COLUMNS, "bigint"),
    **dict.fromkeys(DOUBLE_COLUMNS, "double"),
    DATE_COLUMN: "date",
}
LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
FLAG_COLUMNS = ("adult", "video")
FLAG_VALUES = ("True", "False")


def is_non_adult() -> Column:
    """Return whether ``adult`` is exactly 'False'. Corrupt records also fail this check."""
    return col("adult") == "False"


def filter_non_adult(catalogue: DataFrame) -> DataFrame:
    """Keep the rows that satisfy ``is_non_adult``."""
    return filter_equals(catalogue, "adult", "False")


def cast_catalogue_columns(catalogue: DataFrame) -> DataFrame:
    """Cast the numeric and date columns to their target types.

    Invalid values become null, so the output schema never depends on the data.
    """
    return (
        catalogue.transform(coerce_numeric, INTEGER_COLUMNS, whole=True)
        .transform(coerce_numeric, DOUBLE_COLUMNS)
        .transform(cast_iso_date, DATE_COLUMN)
    )


def clean_catalogue(catalogue: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return typed non-adult rows, dropping flag and extra columns unless they are in ``keep``."""
    extra_columns = [name for name in keep if name not in CATALOGUE_COLUMNS]
    non_adult = filter_non_adult(catalogue).select(
        "row_no", *CATALOGUE_COLUMNS, *extra_columns
    )
    return drop_columns(
        cast_catalogue_columns(non_adult),
        [flag for flag in FLAG_COLUMNS if flag not in keep],
    )


def get_catalogue_films(catalogue: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the first non-adult row per ``movie_id``, the ratings join key."""
    films = filter_not_null(filter_non_adult(catalogue), "id").select(
        "id", "row_no", *columns
    )
    return (
        dedupe_first(films, ["id"], "row_no")
        .drop("row_no")
        .withColumnRenamed("id", "movie_id")
    )
