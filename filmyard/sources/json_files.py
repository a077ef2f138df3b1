"""Readers for JSON files whose records have no fixed schema.

Spark's JSON reader infers one schema for all records. That fails on keys that differ only in
case, and cannot distinguish a missing key from a null value, so records are read as maps instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    forall,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
)

from filmyard.functions.json_values import (
    RECORD_TYPE,
    allow_duplicate_keys,
    parse_json_strict,
)
from filmyard.operators.columns import compute_once
from filmyard.operators.records import RECORD_COLUMN, parse_records, dedupe_record_keys
from filmyard.sources.files import (
    BAD_FILE,
    BAD_LINE,
    OK,
    recursive_file_reader,
    source_file,
)
from filmyard.sources.large_files import (
    has_large_files,
    json_segments,
    read_small_files,
    record_too_long_error,
)
from filmyard.workspace import materialize

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def _read_small_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Parse each small file whole and explode its array; a corrupt file yields one null record."""
    document = parse_json_strict(col("text"), f"array<{RECORD_TYPE}>")
    parsed = compute_once(read_small_files(spark, path), "items", document)
    is_valid = forall("items", lambda item: item.isNotNull())
    items = when(is_valid, col("items")).otherwise(array(lit(None).cast(RECORD_TYPE)))
    return dedupe_record_keys(
        parsed.select("file", posexplode(items).alias("pos", RECORD_COLUMN))
    )


def _read_large_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Parse each large file element by element; a corrupt file yields one null record."""
    text, is_first = col("text"), col("pos") == 0
    has_delimiter = when(is_first, text.rlike(rf"\A{_WHITESPACE_PATTERN}\[")).otherwise(
        text.rlike(rf"\A{_WHITESPACE_PATTERN},")
    )
    after_delimiter = regexp_replace(text, rf"\A{_WHITESPACE_PATTERN}.", "")
    closing_text = when(~is_first, text).when(has_delimiter, after_delimiter)
    segments = json_segments(spark, path).select(
        "file",
        "pos",
        when(has_delimiter, after_delimiter).alias("element"),
        closing_text.rlike(rf"\A{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z").alias(
            "closes"
        ),
        when(text.isNull(), col("pos")).alias("overlong"),
    )
    segments = materialize(
        parse_records(segments, "element").drop("element"), "json-segments"
    )
    # In a valid file, every segment is a record except the last, which closes the array.
    is_valid = (count(RECORD_COLUMN) == F.max("pos")) & max_by(
        "closes", "pos"
    ).eqNullSafe(True)
    # An oversized last segment is an unterminated object. Any other may be a valid record, so raise.
    is_valid = when(
        F.min("overlong") < F.max("pos"), record_too_long_error(F.min("overlong"))
    ).otherwise(is_valid)
    file_validity = segments.groupBy("file").agg(is_valid.alias("intact"))
    corrupt_files = materialize(
        file_validity.filter(~col("intact")).select("file"), "broken-files"
    )
    records = segments.filter(col(RECORD_COLUMN).isNotNull()).join(
        corrupt_files, "file", "left_anti"
    )
    return records.drop("closes", "overlong").unionByName(
        corrupt_files, allowMissingColumns=True
    )


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files of any size that each contain one JSON array of objects.

    Returns ``file``, ``pos`` (zero-based), ``status`` and ``record``. A file with any other content
    yields one 'bad_file' row with ``pos`` -1 and none of its records. Files too large for one task
    are split into records first, a step that ``read_json_lines`` does not need.
    """
    allow_duplicate_keys(spark)
    records = _read_small_arrays(spark, path)
    if has_large_files(spark, path):
        records = records.unionByName(_read_large_arrays(spark, path))
    is_corrupt = col(RECORD_COLUMN).isNull()
    return records.select(
        "file",
        when(is_corrupt, -1).otherwise(col("pos")).cast("long").alias("pos"),
        when(is_corrupt, BAD_FILE).otherwise(OK).alias("status"),
        RECORD_COLUMN,
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files of any size, skipping blank lines.

    Returns the same columns as ``read_json_records``, except that ``pos`` is a sort key for line
    order rather than an index. A line that is not a JSON object has status 'bad_line'.
    """
    pos = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    lines = (
        recursive_file_reader(spark)
        .text(path)
        .select(source_file(), pos.alias("pos"), "value")
    )
    records = parse_records(lines.filter(trim("value") != ""), "value")
    status = when(col(RECORD_COLUMN).isNull(), BAD_LINE).otherwise(OK)
    return records.select("file", "pos", status.alias("status"), RECORD_COLUMN)
