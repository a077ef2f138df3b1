"""Readers for CSV files with headers: as raw strings, with a schema, or validated per line."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    explode_outer,
    format_string,
    from_csv,
    get,
    isnull,
    left,
    length,
    lit,
    nullifzero,
    raise_error,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from filmyard.functions.cells import cast_cell
from filmyard.operators.columns import compute_once
from filmyard.operators.skew import HotKeys
from filmyard.sources.files import (
    BAD_SHAPE,
    BAD_VALUE,
    OK,
    recursive_file_reader,
    is_ok,
    source_file,
)
from filmyard.sources.large_files import (
    QUOTED_FIELD_PATTERN,
    csv_records,
    has_large_files,
    read_small_files,
)
from filmyard.workspace import materialize

# Strings that common data tools write for null values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Number formats that are guaranteed to cast to each type.
_PLAIN_NUMBER_PATTERNS = {"bigint": r"\d{1,18}+", "double": r"\d{1,9}+(?:\.\d{1,9}+)?+"}

_RAW_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}"?)?+[^,\n]*+'
# Matches the next record in a file's full text, skipping empty lines.
_RECORD_PATTERN = (
    rf"\G(?:\r?\n)*+(?!\r?\z)((?:{_RAW_FIELD_PATTERN},)*+{_RAW_FIELD_PATTERN})"
)
# Matches the next field. An unquoted trailing carriage return is part of the line ending.
_FIELD_PATTERN = rf'\G,((?:{QUOTED_FIELD_PATTERN}"?)?+(?:[^,\r]++|\r(?!\z))*+)'


def _split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Text after a closing quote is kept verbatim."""

    def unquote_field(field: Column) -> Column:
        quoted = regexp_substr(field, lit(QUOTED_FIELD_PATTERN))
        escaped = substr(quoted, lit(2))
        suffix = substr(field, length(quoted) + 2)
        text = concat(replace(escaped, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), text).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN)), unquote_field
    )


def _read_records_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``file``, ``header`` and ``text``.

    A header-only file yields one row with null ``text``.
    """
    record_array = regexp_extract_all("text", lit(_RECORD_PATTERN))
    files = compute_once(read_small_files(spark, path), "records", record_array).filter(
        size("records") > 0
    )
    data_record = explode_outer(F.slice("records", 2, size("records"))).alias("text")
    with_header = compute_once(files, "header", _split_fields(get("records", 0)))
    small_df = with_header.select("file", "header", data_record)
    if not has_large_files(spark, path):
        return small_df
    records = materialize(csv_records(spark, path), "csv-records")
    headers = records.filter("pos = 0").select(
        "file", _split_fields(col("text")).alias("header")
    )
    large_df = HotKeys.measure(records, "file", spread_by=["pos"]).join(
        records, headers
    )
    return small_df.union(
        large_df.select("file", "header", when(col("pos") > 0, col("text")))
    )


def read_csv_raw(
    spark: SparkSession, path: str, names: Sequence[str] = ()
) -> DataFrame:
    """Read the columns in ``names`` as untrimmed strings, along with the source ``file``.

    ``names`` defaults to all columns of one of the files. Quoted fields may contain commas, doubled
    quotes and line breaks. Short records are padded with nulls and extra fields are ignored, so
    corrupt records are kept for downstream validation. ``NULL_TOKENS`` are converted to null.
    Columns are resolved against each file's own header, and a missing column raises an error.
    Files too large for one task are split into records in parallel.
    """
    records = _read_records_with_header(spark, path)
    (sample_header,) = records.select("header").first() or (names,)
    if missing_columns := [name for name in names if name not in sample_header]:
        raise ValueError(f"a header in {path} lacks the columns {missing_columns}")
    names = list(names or sample_header)

    def get_field(name: Column) -> Column:
        missing_error = raise_error(
            format_string("the header of %s lacks '%s'", "file", name)
        )
        position = coalesce(nullifzero(array_position("header", name)), missing_error)
        text = get("cells", position.cast("int") - 1)
        return when(~text.isin(*NULL_TOKENS), text)

    records = compute_once(
        records.filter("text IS NOT NULL"), "cells", _split_fields(col("text"))
    )
    selected_fields = transform(lit(names).cast("array<string>"), get_field)
    columns = (get("values", index).alias(name) for index, name in enumerate(names))
    return compute_once(records, "values", selected_fields).select("file", *columns)


def read_csv_typed(
    spark: SparkSession, path: str | list[str], types: Mapping[str, str]
) -> DataFrame:
    """Read single-line records with a ``{column name: type}`` schema.

    Large files are split across tasks. A mismatched header or an unparseable field fails the read.
    """
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
    return recursive_file_reader(spark).csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def select_lines(scan: DataFrame) -> DataFrame:
    """Select the source ``file`` and line text (``value``) from a batch or streaming text scan."""
    return scan.select(source_file(), "value")


def read_csv_checked(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read unquoted CSV files of any size and validate each line with ``check_lines``."""
    return check_lines(
        select_lines(recursive_file_reader(spark).text(path, lineSep="\n")), types
    )


def filter_suspect_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Keep the ``select_lines`` rows that may be malformed, dropping lines of plain numbers."""
    if not set(types.values()) <= _PLAIN_NUMBER_PATTERNS.keys():
        return lines
    valid_pattern = ",".join(_PLAIN_NUMBER_PATTERNS[dtype] for dtype in types.values())
    return lines.filter(~col("value").rlike(rf"\A{valid_pattern}\r?\z"))


def _filter_data_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Drop empty and header lines, and add ``line``: the text without a trailing carriage return."""
    header, value = ",".join(types), col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return lines.filter(~value.isin("", "\r", header, f"{header}\r")).withColumn(
        "line", line
    )


def _with_parse_status(
    lines: DataFrame, status: Column, types: Mapping[str, str]
) -> DataFrame:
    is_valid = is_ok()
    return lines.withColumn("status", status).select(
        "file",
        "status",
        *(when(is_valid, col("typed")[name]).alias(name) for name in types),
        when(~is_valid, col("line")).alias("raw_line"),
    )


def parse_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse lines like ``check_lines``, but accept Spark CSV writer output such as quotes and NaN.

    A header with reordered columns fails the read, since its rows would be parsed incorrectly.
    """
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in {**types, "_misfit": "string"}.items()
    )
    parsed = from_csv("line", schema, {"columnNameOfCorruptRecord": "_misfit"})
    fields = split("line", ",")
    is_reordered_header = sort_array(fields) == lit(sorted(types))
    error_status = (
        when(
            is_reordered_header,
            raise_error(format_string("%s has the header %s", "file", "line")),
        )
        .when(size(fields) != len(types), BAD_SHAPE)
        .otherwise(BAD_VALUE)
    )
    typed_df = compute_once(_filter_data_lines(lines, types), "typed", parsed)
    return _with_parse_status(
        typed_df, when(isnull("typed._misfit"), OK).otherwise(error_status), types
    )


def check_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Validate the output of ``select_lines`` against a ``{column name: type}`` schema.

    Returns ``file``, ``status``, the typed columns and ``raw_line``. Empty lines and headers are
    skipped wherever they appear. The status is 'bad_shape' for a wrong field count and 'bad_value'
    for a field that fails to cast; in both cases the typed columns are null and ``raw_line`` is set.
    """
    fields, typed = col("cells"), col("typed")
    lines = compute_once(_filter_data_lines(lines, types), "cells", split("line", ","))
    raw_fields = {name: get(fields, index) for index, name in enumerate(types)}
    typed_fields = (
        cast_cell(raw_fields[name], dtype).alias(name) for name, dtype in types.items()
    )
    lines = compute_once(lines, "typed", struct(*typed_fields))

    status = when(size(fields) != len(types), BAD_SHAPE)
    for name, text in raw_fields.items():
        status = status.when(typed[name].isNull() & (trim(text) != ""), BAD_VALUE)
    return _with_parse_status(lines, status.otherwise(OK), types)
