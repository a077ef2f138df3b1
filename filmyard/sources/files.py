"""Shared helpers for file readers: file discovery, parse status and source metadata."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from filmyard.session import cap_size_setting

OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
OPEN_COST_BYTES = 128 * 2**10

OK = "ok"
BAD_FILE = "bad_file"
BAD_LINE = "bad_line"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"


def recursive_file_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that includes subdirectories, which Spark silently skips by default."""
    return spark.read.option("recursiveFileLookup", True)


def coalesce_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which scans pack many small files into each task.

    By default Spark counts every file as at least 4 MB. Thousands of small files then produce
    hundreds of nearly idle tasks, each of which writes another small file for the next step to open.
    """
    return cap_size_setting(spark, OPEN_COST_SETTING, OPEN_COST_BYTES)


def is_ok() -> Column:
    """Return a predicate for rows that were parsed successfully."""
    return col("status") == OK


def source_file() -> Column:
    """Return the source file path of each row in a file scan, aliased as ``file``."""
    return col("_metadata.file_path").alias("file")
