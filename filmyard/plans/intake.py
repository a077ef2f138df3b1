"""Read raw page, catalogue and rating files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    map_keys,
    map_values,
    monotonically_increasing_id,
    struct,
    to_json,
)

from filmyard.functions.json_values import get_value_kind
from filmyard.operators.casts import cast_or_null
from filmyard.operators.columns import rename_columns
from filmyard.operators.records import RECORD_COLUMN
from filmyard.plans.catalogue import CATALOGUE_COLUMNS
from filmyard.plans.pages import field_string
from filmyard.plans.ratings import SOURCE_COLUMN_RENAMES, SOURCE_COLUMN_TYPES
from filmyard.sinks.bulk_load import quarantine_lines
from filmyard.sinks.target import TargetTable, append_table
from filmyard.sources.csv_files import check_lines, read_csv_checked, read_csv_raw
from filmyard.sources.files import is_ok, coalesce_small_files
from filmyard.sources.json_files import read_json_lines, read_json_records
from filmyard.workspace import materialize


def read_raw_pages(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    """Read all pages with their parse ``status``, materialized so they are parsed only once.

    ``rec_no`` orders pages by file path, then by position within the file.
    """
    reader = read_json_lines if json_lines else read_json_records
    with coalesce_small_files(spark):
        pages = materialize(reader(spark, path), "landed-pages")
    return pages.withColumn("rec_no", struct("file", "pos"))


def read_pages(
    spark: SparkSession,
    path: str,
    quarantine: TargetTable,
    load_id: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Read pages with ``read_raw_pages`` and record files with parse errors in ``quarantine``."""
    pages = read_raw_pages(spark, path, json_lines)
    append_table(
        pages.filter(~is_ok()).groupBy("file", "status").count(), quarantine, load_id
    )
    return pages


def describe_pages(pages: DataFrame) -> DataFrame:
    """Return each raw page's file position, status, key and list counts, URL, title and JSON."""
    list_values = F.filter(
        map_values(RECORD_COLUMN), lambda value: get_value_kind(value) == "list"
    )
    return pages.select(
        "file",
        "pos",
        "status",
        array_size(map_keys(RECORD_COLUMN)).alias("n_keys"),
        array_size(list_values).alias("n_lists"),
        field_string("url").alias("url"),
        field_string("title").alias("title"),
        to_json(RECORD_COLUMN).alias("record_json"),
    )


def read_raw_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read all catalogue records as strings and assign each a unique ``row_no``."""
    row_no = monotonically_increasing_id().alias("row_no")
    with coalesce_small_files(spark):
        raw_catalogue = read_csv_raw(spark, path, CATALOGUE_COLUMNS).select(
            row_no, *CATALOGUE_COLUMNS
        )
        return materialize(raw_catalogue, "landed-catalogue")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw catalogue and cast ``id`` to bigint to match the data folder schema."""
    return cast_or_null(read_raw_catalogue(spark, path), {"id": "bigint"})


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Return rating lines with a validation ``status``, and parsed columns where it is 'ok'."""
    return rename_columns(
        check_lines(lines, SOURCE_COLUMN_TYPES), SOURCE_COLUMN_RENAMES
    )


def read_rating_lines(
    spark: SparkSession, path: str, quarantine: TargetTable | None = None
) -> DataFrame:
    """Read and validate all rating lines, copying malformed ones to ``quarantine`` if given."""
    lines = rename_columns(
        read_csv_checked(spark, path, SOURCE_COLUMN_TYPES), SOURCE_COLUMN_RENAMES
    )
    if quarantine is not None:
        quarantine_lines(lines, quarantine)
    return lines
