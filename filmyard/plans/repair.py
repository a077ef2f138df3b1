"""Repair stored tables after a missing or duplicated load."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    to_json,
    when,
    zeroifnull,
)

from filmyard.operators.aggregates import collect_distinct_values
from filmyard.operators.columns import union_with_label
from filmyard.operators.joins import join_null_safe
from filmyard.plans.movies import MOVIE_COLUMNS
from filmyard.plans.ratings import RATING_COLUMNS
from filmyard.plans.warehouse import Warehouse
from filmyard.session import setting, cap_size_setting
from filmyard.sinks.parquet_table import LOAD_COLUMN, ParquetTable
from filmyard.sinks.target import new_load_id
from filmyard.sources.large_files import MAX_PARTITION_BYTES_SETTING
from filmyard.workspace import materialize, create_small_df, write_table

COPIES_PER_BLOCK = 100_000
# Nearly every row is its own aggregation group, so larger tasks would spill their entire input.
ROWS_PER_TASK = 2_000_000
BYTES_PER_TASK = 32 * 2**20
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_LOAD_NO_COLUMN = "_load_no"


def diff_rows(due: DataFrame, stored_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return rows whose expected and stored counts differ, with ``n_missing`` and ``n_surplus``.

    The comparison is null-safe and treats NaNs as equal. It uses a single aggregation, so duplicates
    are combined before the shuffle. ``extra_aggs`` adds aggregates over the load number, which
    ``stored_df`` must then include.
    """
    count_diff = col("balance")
    null_cols = {_LOAD_NO_COLUMN: lit(None)} if extra_aggs else {}
    combined_df = union_with_label(
        "sign", {1: due.withColumns(null_cols), -1: stored_df}
    )
    agg_exprs = (
        expr.alias(name)
        for name, expr in {"balance": F.sum("sign"), **extra_aggs}.items()
    )
    diff_df = combined_df.groupBy(due.columns).agg(*agg_exprs).filter(count_diff != 0)
    return diff_df.select(
        *due.columns,
        greatest(count_diff, lit(0)).alias("n_missing"),
        greatest(-count_diff, lit(0)).alias("n_surplus"),
        *extra_aggs,
    )


@contextmanager
def _use_footer_metadata(spark: SparkSession) -> Iterator[None]:
    """Read row counts and load ids from Parquet footers, which requires Spark's V2 reader."""
    with (
        setting(spark, "spark.sql.sources.useV1SourceList", ""),
        setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
    ):
        yield


@contextmanager
def _limit_task_size(spark: SparkSession, n_rows: int) -> Iterator[None]:
    n_partitions = max(
        int(spark.conf.get(PARTITIONS_SETTING)), n_rows // ROWS_PER_TASK + 1
    )
    with (
        setting(spark, PARTITIONS_SETTING, str(n_partitions)),
        cap_size_setting(spark, MAX_PARTITION_BYTES_SETTING, BYTES_PER_TASK),
    ):
        yield


def _find_loads_with_surplus(
    stored_df: DataFrame,
    surplus_df: DataFrame,
    load_ids: list[str],
    load_ranges: list[list[int]],
) -> list[str]:
    """Return the loads containing a surplus row, given the first and last load of each such row.

    Intermediate loads are scanned only for rows stored more than twice, as no others can occur there.
    """
    affected_loads = {
        load_ids[index] for first, last, _ in load_ranges for index in (first, last)
    }
    intermediate_loads = {
        load
        for first, last, has_more in load_ranges
        if has_more
        for load in load_ids[first:last]
    }
    if candidate_loads := intermediate_loads - affected_loads:
        candidates_df = stored_df.filter(
            col(LOAD_COLUMN).isin(candidate_loads)
        ).distinct()
        matched_df = join_null_safe(
            candidates_df, surplus_df, surplus_df.columns, "left_semi"
        )
        affected_loads.update(collect_distinct_values(matched_df, LOAD_COLUMN))
    return sorted(affected_loads)


def _write_diff_report(
    stored_df: DataFrame, load_ids: list[str], due: DataFrame, report_path: str
) -> tuple[DataFrame, list[str]]:
    """Write the ``diff_rows`` output, tracking which loads contain surplus rows in the same pass."""
    observation = Observation()
    is_surplus = col("n_surplus") > 0
    schema = f"{_LOAD_NO_COLUMN} int, {LOAD_COLUMN} string"
    load_numbers_df = broadcast(
        create_small_df(due.sparkSession, enumerate(load_ids), schema)
    )
    load_range = array(
        F.min(_LOAD_NO_COLUMN),
        F.max(_LOAD_NO_COLUMN),
        (count(_LOAD_NO_COLUMN) > 2).cast("int"),
    )
    diff_df = diff_rows(
        due,
        stored_df.join(load_numbers_df, LOAD_COLUMN).drop(LOAD_COLUMN),
        _span=load_range,
    )
    load_ranges = collect_set(when(is_surplus, col("_span")))
    diff_df = diff_df.observe(observation, to_json(load_ranges).alias("spans"))
    report_df = write_table(diff_df.drop("_span"), report_path)
    surplus_df = report_df.filter(is_surplus).select(*due.columns)
    return report_df, _find_loads_with_surplus(
        stored_df, surplus_df, load_ids, json.loads(observation.get["spans"])
    )


def _replicate_rows(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, exploding in blocks to limit array size."""
    n_copies = col("n_copies")
    block_start = col("first")
    block_starts = sequence(lit(1), n_copies, lit(COPIES_PER_BLOCK))
    copy_indices = sequence(
        block_start, least(n_copies, block_start + COPIES_PER_BLOCK - 1)
    )
    blocks_df = counts_df.filter(n_copies > 0).withColumn(
        "first", explode(block_starts)
    )
    return blocks_df.withColumn("copy", explode(copy_indices)).drop(
        "n_copies", "first", "copy"
    )


def _apply_diff(
    rewrite_df: DataFrame, diff_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Return ``rewrite_df`` with surplus rows removed and missing rows added."""
    stored_df = rewrite_df.select(*columns, lit(1).alias("n"))
    surplus_df = diff_df.filter(col("n_surplus") > 0).select(
        *columns, -col("n_surplus")
    )
    retained_df = (
        stored_df.union(surplus_df).groupBy(columns).agg(F.sum("n").alias("n_copies"))
    )
    return _replicate_rows(retained_df.union(diff_df.select(*columns, "n_missing")))


def _summarize_diff(diff_df: DataFrame, rewrite_df: DataFrame, key: str) -> DataFrame:
    """Count the missing, surplus and rewritten rows for each ``key`` that has differences."""
    count_cols = ("n_missing", "n_surplus", "n_rewritten")
    diff_counts_df = diff_df.withColumn("n_rewritten", lit(0)).select(key, *count_cols)
    combined_df = diff_counts_df.union(rewrite_df.select(key, lit(0), lit(0), lit(1)))
    totals_df = combined_df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return materialize(totals_df.filter("n_missing > 0 OR n_surplus > 0"), "repairs")


def _with_stored_row_counts(
    totals_df: DataFrame, table: ParquetTable, key: str, load_id: str
) -> DataFrame:
    """Add row counts before and after the repair ``load_id``. All other loads predate the repair."""
    n_untouched = count_if(col(LOAD_COLUMN) != load_id).alias("n_untouched")
    counts_df = (
        table.read_with_loads()
        .groupBy(key)
        .agg(n_untouched, count("*").alias("n_after"))
    )
    report_df = join_null_safe(totals_df, counts_df, [key], "left").select(
        key,
        "n_missing",
        "n_surplus",
        (col("n_rewritten") + zeroifnull("n_untouched")).alias("n_before"),
        zeroifnull("n_after").alias("n_after"),
    )
    return materialize(report_df, "repairs")


def repair_table(
    table: ParquetTable, due: DataFrame, key: str, report_path: str
) -> DataFrame:
    """Atomically repair a table to match the expected rows in ``due``, including duplicates.

    Writes the ``diff_rows`` output to ``report_path``. For each ``key`` with differences, returns
    the missing and surplus totals and the stored row counts ``n_before`` and ``n_after``.
    """
    if not table.exists():
        table.create(due.schema)

    spark = due.sparkSession
    load_id = f"repair-{new_load_id()}"
    with _use_footer_metadata(spark):
        n_rows = table.count()
        load_ids = collect_distinct_values(table.read_with_loads(), LOAD_COLUMN)
    with _limit_task_size(spark, n_rows):
        stored_df = table.read_with_loads()
        diff_df, affected_loads = _write_diff_report(
            stored_df, load_ids, due, report_path
        )
        # Replace the loads containing surplus rows with one new load. Other loads are not rewritten.
        rewrite_df = stored_df.filter(col(LOAD_COLUMN).isin(affected_loads))
        totals_df = _summarize_diff(diff_df, rewrite_df, key)
        if affected_loads or not totals_df.isEmpty():
            table.replace_loads(
                affected_loads, _apply_diff(rewrite_df, diff_df, due.columns), load_id
            )
    return _with_stored_row_counts(totals_df, table, key, load_id)


def repair_warehouse(
    warehouse: Warehouse, movies_df: DataFrame, ratings_df: DataFrame
) -> DataFrame:
    """Repair a Parquet warehouse to match the given reconciled movies and raw ratings.

    Returns a per-film report and saves the missing and surplus rows under ``repairs`` in the
    warehouse. The repair is idempotent: a second run finds no differences and changes nothing.
    """
    if not isinstance(warehouse.movies, ParquetTable):
        raise TypeError("only a warehouse of Parquet tables can be repaired")
    report_dir = f"{warehouse.folder}/repairs/{new_load_id()}"
    tables = {
        "movies": (warehouse.movies, movies_df.select(*MOVIE_COLUMNS), "kaggle_id"),
        "ratings": (warehouse.ratings, ratings_df.select(*RATING_COLUMNS), "movie_id"),
    }
    reports = {
        name: repair_table(
            table, expected_df, key, f"{report_dir}/{name}"
        ).withColumnRenamed(key, "movie_id")
        for name, (table, expected_df, key) in tables.items()
    }
    return union_with_label("target", reports)
