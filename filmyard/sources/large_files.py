"""Parallel record splitting for files that are too large for one task.

JSON arrays and multiline CSV have no unambiguous record delimiter: a boundary depends on all
preceding quotes and braces. The file is therefore read in parallel as chunks, each block of chunks
is aggregated, and a block's initial parser state is derived from the aggregates of the preceding
blocks (Ge et al. 2019). This shuffles the text, so it is only used for files that need it. File
size affects only how a file is split, never which records it yields.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from filmyard.session import get_bytes_setting
from filmyard.sources.files import recursive_file_reader, source_file
from filmyard.workspace import materialize

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# Files below this size are faster to read whole, however low maxPartitionBytes is set.
MIN_LARGE_BYTES = 32 * 2**20
# Approximate size limit for a string in one row. A longer record fails the read.
MAX_RECORD_BYTES = 2**30
BYTE_ORDER_MARK = "\ufeff"
# Matches a quoted CSV field from its opening quote up to, but excluding, its closing quote.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'

_BLOCK_KEYS = ["file", "block"]
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{QUOTED_FIELD_PATTERN}\z'
)


def is_large_file(spark: SparkSession) -> Column:
    """Return a predicate for files too large for one task; filtering on it prunes whole files."""
    threshold = max(
        get_bytes_setting(spark, MAX_PARTITION_BYTES_SETTING), MIN_LARGE_BYTES
    )
    return col("_metadata.file_size") > threshold


def has_large_files(spark: SparkSession, path: str) -> bool:
    """Return whether any file at or under ``path`` is too large for one task."""
    return (
        not recursive_file_reader(spark)
        .format("binaryFile")
        .load(path)
        .filter(is_large_file(spark))
        .isEmpty()
    )


def read_small_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each small file as one row of ``file`` and ``text``, stripping any byte order mark."""
    scan = recursive_file_reader(spark).text(path, wholetext=True)
    value = col("value")
    text = when(value.startswith(BYTE_ORDER_MARK), substr(value, lit(2))).otherwise(
        value
    )
    return scan.filter(~is_large_file(spark)).select(source_file(), text.alias("text"))


def record_too_long_error(pos: Column | str) -> Column:
    """Return an expression that raises an error for the oversized record at ``pos`` in ``file``."""
    message = f"record %s of %s is longer than {MAX_RECORD_BYTES} bytes"
    return raise_error(format_string(message, pos, "file"))


def _split_large_files(
    spark: SparkSession, path: str, separator: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Split large files after each ``separator`` and compute ``measures`` on each chunk's ``text``.

    The separator is also appended to the last chunk of each file.
    """
    scan = (
        recursive_file_reader(spark)
        .text(path, lineSep=separator)
        .filter(is_large_file(spark))
    )
    chunks = scan.select(
        source_file(),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("piece_no"),
        concat("value", lit(separator)).alias("text"),
        (octet_length("value") + 1).alias("n_bytes"),
    )
    # Block boundaries depend on cluster size, so materialize them before aggregating.
    return materialize(chunks.withColumns(measures), "file-pieces")


def _with_prefix_aggregates(
    chunks: DataFrame,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` over the preceding chunks of the same file."""
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    blocks = chunks.groupBy(*_BLOCK_KEYS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = preceding.partitionBy("file").orderBy("block")
    block_window = preceding.partitionBy(*_BLOCK_KEYS).orderBy("piece_no")
    block_prefixes = blocks.withColumns(
        {name: zeroifnull(F.sum(name).over(file_window)) for name in sums}
        | {name: F.max(name).over(file_window) for name in maxima}
    )
    return chunks.join(block_prefixes, _BLOCK_KEYS).withColumns(
        {
            name: col(name) + zeroifnull(aggregates[name].over(block_window))
            for name in sums
        }
        | {name: greatest(name, aggregates[name].over(block_window)) for name in maxima}
    )


def _assemble_records(chunks: DataFrame, is_record_start: Column) -> DataFrame:
    """Concatenate chunks into records with a zero-based ``pos``; oversized records get null text."""
    offset = col("offset")
    start_flag = is_record_start.cast("int")
    start_offset = when(is_record_start, offset)
    numbered = _with_prefix_aggregates(
        chunks, {"n_earlier": start_flag}, {"last_start": start_offset}
    )
    start = coalesce(start_offset, "last_start")
    end = offset + col("n_bytes")
    parts = sort_array(collect_list(struct(offset, "text")))["text"]
    within_limit = F.max(end - start) <= MAX_RECORD_BYTES
    return (
        numbered.filter(offset - start <= MAX_RECORD_BYTES)
        .groupBy("file", "file_size", (col("n_earlier") + start_flag - 1).alias("pos"))
        .agg(
            when(within_limit, array_join(parts, "")).alias("text"),
            F.max(end).alias("end"),
        )
    )


def _count_char(character: str, text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _strip_separator(text: Column) -> Column:
    return left(text, length(text) - 1)


def _is_end_of_file() -> Column:
    """Check whether a record's trailing separator is the file's last byte rather than appended."""
    return (col("file_size") - col("end")).isin(0, len(BYTE_ORDER_MARK.encode()))


def json_segments(spark: SparkSession, path: str) -> DataFrame:
    """Split large files after each outermost JSON object into ``file``, ``pos`` and ``text`` rows."""

    def count_net_braces(fragment: Column) -> Column:
        return _count_char("{", fragment) - _count_char("}", fragment)

    text = col("text")
    without_escapes = regexp_replace(text, r'\\["\\]', "")
    measures = {
        "n_quotes": _count_char('"', without_escapes),
        "opened": count_net_braces(text),
        "opened_unquoted": count_net_braces(
            regexp_replace(without_escapes, r'"[^"]*+"?', "")
        ),
    }
    chunks = _split_large_files(spark, path, "}", measures)
    chunks = _with_prefix_aggregates(
        chunks, {"offset": col("n_bytes"), "earlier_quotes": col("n_quotes")}
    )
    # If a chunk starts inside a string, its quoted and unquoted regions are swapped.
    in_string = col("earlier_quotes") % 2 == 1
    unquoted_delta = col("opened_unquoted")
    depth_delta = when(in_string, col("opened") - unquoted_delta).otherwise(
        unquoted_delta
    )
    segments = _assemble_records(
        _with_prefix_aggregates(chunks, {"depth": depth_delta}), col("depth") == 0
    )
    brace_was_added = ~text.contains("{") & ~_is_end_of_file()
    original_text = when(brace_was_added, _strip_separator(text)).otherwise(text)
    return segments.select("file", "pos", original_text.alias("text"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Split large CSV files into records, including headers, as ``file``, ``pos`` and ``text``."""
    text = col("text")
    quote_transitions = {
        "opens": text.rlike(_ENDS_IN_QUOTES_PATTERN),
        "leaves_open": concat(lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN),
    }
    lines = _split_large_files(spark, path, "\n", quote_transitions)
    # Each line preserves the in-quotes state, flips it, or resets it regardless of its prior value.
    opens = col("opens")
    leaves_open = col("leaves_open")
    n_flips = col("n_flips")
    flip_flag = (opens & ~leaves_open).cast("int")
    lines = _with_prefix_aggregates(
        lines, {"offset": col("n_bytes"), "n_flips": flip_flag}
    )
    reset_state = struct("offset", (n_flips + opens.cast("int")).alias("shift"))
    lines = _with_prefix_aggregates(
        lines, maxima={"settled": when(opens == leaves_open, reset_state)}
    )
    in_quotes = (n_flips + zeroifnull("settled.shift")) % 2 == 1
    records = _assemble_records(
        lines.filter(in_quotes | ~text.isin("\n", "\r\n")), ~in_quotes
    )
    newline_is_quoted = _is_end_of_file() & text.rlike(_ENDS_IN_QUOTES_PATTERN)
    record_text = when(newline_is_quoted, text).otherwise(_strip_separator(text))
    return records.select(
        "file", "pos", coalesce(record_text, record_too_long_error("pos")).alias("text")
    )
