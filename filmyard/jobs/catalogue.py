"""Jobs that validate, cast and flatten the catalogue."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    posexplode,
    when,
)

from filmyard.functions.cells import cast_cell
from filmyard.functions.list_text import extract_entry_names
from filmyard.operators.casts import (
    CastError,
    cast_flag,
    cast_or_keep,
    cast_or_null,
    cast_strict,
)
from filmyard.operators.columns import drop_sparse_columns, union_with_label, stack
from filmyard.operators.filters import filter_not_null, find_out_of_domain
from filmyard.operators.ordering import number_rows
from filmyard.operators.profile import null_profile, value_counts
from filmyard.plans import catalogue as rules
from filmyard.plans.deliveries import format_delivery_id, iter_deliveries
from filmyard.sinks.parquet_table import ParquetTable
from filmyard.sinks.target import append_table
from filmyard.sources.tables import DataFolder
from filmyard.workspace import new_scratch_path, create_small_df, write_table

logger = logging.getLogger(__name__)

# Columns that are type-checked across a whole delivery, and the subset that must not be null.
CHECKED_TYPES = {
    name: rules.COLUMN_TYPES[name] for name in ("budget", "popularity", "release_date")
}
REQUIRED_COLUMNS = ("budget",)


def clean_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the catalogue with adult and corrupt rows removed and columns cast to their types.

    Writes ``catalogue``. Values that fail to cast become null, and duplicate rows are kept.
    """
    out_dir = out_dir or new_scratch_path(spark, "clean-catalogue")
    cleaned_df = rules.clean_catalogue(DataFolder(spark, data_dir).catalogue)
    return write_table(cleaned_df, f"{out_dir}/catalogue")


def catalogue_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed records, identified by an adult flag that is neither 'True' nor 'False'.

    Raw values are returned so that shifted columns are easy to spot.
    """
    corrupt_df = find_out_of_domain(
        DataFolder(spark, data_dir).catalogue, "adult", rules.FLAG_VALUES
    )
    n_null = sum(isnull(name).cast("int") for name in rules.CATALOGUE_COLUMNS)
    output_columns = (
        "row_no",
        "delivery",
        "adult",
        "imdb_id",
        "budget",
        "release_date",
        "title",
    )
    return corrupt_df.select(*output_columns, n_null.alias("n_null_cells"))


def catalogue_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of the raw adult and video flags, and of video cast to boolean.

    'adult' is counted over all rows, 'video' and 'video_flag' over the rows kept by cleaning.
    ``place`` ranks each field's values by descending frequency.
    """
    catalogue_df = DataFolder(spark, data_dir).catalogue
    non_adult_df = rules.filter_non_adult(catalogue_df)
    counts_by_field = {
        "adult": value_counts(catalogue_df, "adult"),
        "video": value_counts(non_adult_df, "video", dropna=False),
        "video_flag": value_counts(cast_flag(non_adult_df, "video"), "video"),
    }
    field_value = col("value").cast("string").alias("field_value")
    string_counts = {
        name: df.select(field_value, "n") for name, df in counts_by_field.items()
    }
    order_by = [desc("n"), asc_nulls_last("field_value")]
    ranked_df = number_rows(
        union_with_label("field", string_counts), ["field"], order_by
    )
    return ranked_df.select("field", col("place").cast("int"), "field_value", "n")


def catalogue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from revised records in the catalogue.

    Returns one row per ``id`` with multiple non-adult rows, all of which feed into reconciliation.
    ``revised`` lists the columns that differ between those rows, using null-safe comparison.
    """

    def get_name_if_revised(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    non_adult_df = rules.filter_non_adult(DataFolder(spark, data_dir).catalogue)
    return (
        filter_not_null(non_adult_df, "id")
        .groupBy("id")
        .agg(
            count("*").alias("n_rows"),
            F.min("delivery").alias("first_delivery"),
            F.max("delivery").alias("last_delivery"),
            array_compact(
                array(*map(get_name_if_revised, rules.CATALOGUE_COLUMNS))
            ).alias("revised"),
        )
        .filter(col("n_rows") > 1)
    )


def uncastable_catalogue_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that fail to cast during cleaning, with row count and first delivery."""
    cast_checks = {
        name: {
            "raw_text": col(name),
            "fits": cast_cell(col(name), data_type).isNotNull(),
        }
        for name, data_type in rules.COLUMN_TYPES.items()
    }
    return (
        rules.filter_non_adult(DataFolder(spark, data_dir).catalogue)
        .select("delivery", stack("column_name", cast_checks))
        .filter(col("raw_text").isNotNull() & ~col("fits"))
        .groupBy("column_name", "raw_text")
        .agg(count("*").alias("n_rows"), F.min("delivery").alias("first_delivery"))
    )


def drop_sparse_catalogue_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned catalogue with only the columns under 90% null, and profile their nulls."""
    out_dir = out_dir or new_scratch_path(spark, "dense-catalogue")
    cleaned_df = rules.clean_catalogue(DataFolder(spark, data_dir).catalogue)
    dense_df = drop_sparse_columns(cleaned_df, keep=["row_no"])
    stored_df = write_table(dense_df, f"{out_dir}/dense_catalogue")
    return null_profile(stored_df).select("field", "n_rows", "n_null")


def unpack_catalogue_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre, company, country and language lists into rows.

    Returns one row per catalogue row, list column and entry. ``pos`` is the 1-based entry position.
    """
    unpivoted = stack(
        "field", {name: {"cell": col(name)} for name in rules.LIST_COLUMNS}
    )
    entries = posexplode(extract_entry_names(col("cell"))).alias("pos", "entry_name")
    return (
        rules.filter_non_adult(DataFolder(spark, data_dir).catalogue)
        .select("row_no", unpivoted)
        .select("row_no", "field", entries)
        .withColumn("pos", col("pos") + 1)
    )


def cast_catalogue_or_keep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each delivery, casting only the columns whose values are all valid.

    Returns a report with one row per delivery and checked column. Schemas may differ between
    deliveries, so each is written to its own folder.
    """
    out_dir = out_dir or new_scratch_path(spark, "cast-or-keep")
    report_rows = []
    for delivery, delivery_df in iter_deliveries(
        rules.filter_non_adult(DataFolder(spark, data_dir).catalogue)
    ):
        typed_df, checks = cast_or_keep(
            delivery_df, CHECKED_TYPES, "row_no", REQUIRED_COLUMNS
        )
        table = ParquetTable(spark, f"{out_dir}/{format_delivery_id(delivery)}")
        append_table(typed_df, table, format_delivery_id(delivery))
        dtypes = dict(table.read().dtypes)
        for check in checks:
            if check.n_bad:
                logger.warning(
                    "delivery %s keeps a column as text: %s", delivery, check
                )
            stats = (check.n_rows, check.n_bad, check.first_bad_position)
            report_rows.append((delivery, check.name, *stats, dtypes[check.name]))
    return create_small_df(
        spark,
        report_rows,
        "delivery int, column_name string, n_rows bigint, n_bad bigint, "
        "first_bad_row_no bigint, result_type string",
    )


def cast_catalogue_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the deliveries that pass strict casting, and report an invalid value for the rest.

    Returns one row per delivery. A rejected delivery writes nothing to ``typed_catalogue`` and
    does not block later deliveries.
    """
    out_dir = out_dir or new_scratch_path(spark, "cast-strict")
    table = ParquetTable(spark, f"{out_dir}/typed_catalogue")
    non_adult_df = rules.filter_non_adult(DataFolder(spark, data_dir).catalogue)
    report_rows = []
    for delivery, delivery_df in iter_deliveries(non_adult_df):
        try:
            typed_df = cast_strict(
                delivery_df, CHECKED_TYPES, "row_no", REQUIRED_COLUMNS
            )
        except CastError as error:
            logger.warning("delivery %s is refused: %s", delivery, error)
            failed_check = error.check
            error_details = (
                failed_check.first_bad_position,
                failed_check.name,
                failed_check.first_bad_value,
            )
            report_rows.append(
                (delivery, "failed", failed_check.n_rows, *error_details)
            )
        else:
            append_table(typed_df, table, format_delivery_id(delivery))
            report_rows.append((delivery, "ok", None, None, None, None))

    stored_df = (
        table.read()
        if table.exists()
        else cast_or_null(non_adult_df, CHECKED_TYPES).limit(0)
    )
    write_stats_df = stored_df.groupBy("delivery").agg(
        count("*").alias("n_written"), F.max("budget").alias("max_budget")
    )
    report_schema = (
        "delivery int, status string, n_refused bigint, "
        "bad_row_no bigint, bad_column string, bad_value string"
    )
    return (
        create_small_df(spark, report_rows, report_schema)
        .join(write_stats_df, "delivery", "left")
        .select(
            "delivery",
            "status",
            coalesce("n_refused", "n_written").alias("n_rows"),
            coalesce("n_written", lit(0)).alias("rows_written"),
            "max_budget",
            "bad_row_no",
            "bad_column",
            "bad_value",
        )
    )
