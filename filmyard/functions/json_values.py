"""Helpers for semi-structured records and their JSON values.

A record is a ``map<string,variant>``. Looking up a missing key returns SQL null, while a key set
to JSON null returns a variant null, so the two cases can always be distinguished.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    element_at,
    from_json,
    is_variant_null,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    reverse,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

RECORD_TYPE = "map<string,variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys in nested values, which is valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse the text as exactly one JSON value of ``data_type``, or return null.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed
    input. Wrapping the text in an envelope exposes both cases. The envelope keys contain a hash of
    the text, so the input cannot close the envelope early or inject entries undetected.
    """
    text_hash = xxhash64(text).cast("string")
    prefix = concat(lit('{"sealed":{"'), text_hash, lit('":['))
    suffix = concat(lit('],"end'), text_hash, lit('":[]}}'))
    envelope = from_json(
        concat(prefix, text, suffix),
        f"sealed map<string,array<{data_type}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed["sealed"][text_hash]
        keys_match = map_keys(parsed["sealed"]) == array(
            text_hash, concat(lit("end"), text_hash)
        )
        return when(
            keys_match & parsed["broken"].isNull() & (size(values) == 1), values[0]
        )

    return transform(array(envelope), unwrap)[0]


def deduplicate_keys(record: Column) -> Column:
    """Deduplicate the record's keys, keeping the last value for each."""
    keys = map_keys(record)
    distinct_keys = array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        position_from_end = array_position(reverse(keys), key).cast("int")
        return element_at(map_values(record), -position_from_end)

    deduplicated = map_from_arrays(
        distinct_keys, transform(distinct_keys, get_last_value)
    )
    return when(size(distinct_keys) < size(keys), deduplicated).otherwise(record)


def get_first_present(record: Column, keys: Sequence[str]) -> Column:
    """Return the value of the first of ``keys`` present in the record, even if it is JSON null."""
    return (
        record[keys[0]] if len(keys) == 1 else coalesce(*(record[key] for key in keys))
    )


def has_any_key(record: Column, keys: Sequence[str]) -> Column:
    """Check whether the record has any of ``keys``, with any value; false for a null record."""
    return get_first_present(record, keys).isNotNull()


def get_value_kind(value: Column) -> Column:
    """Classify a value as 'string', 'list', 'null' (including missing values) or 'other'."""
    schema = schema_of_variant(value)
    return (
        when(schema == "STRING", "string")
        .when(schema.startswith("ARRAY"), "list")
        .when(schema != "VOID", "other")
        .otherwise("null")
    )


def json_null_to_sql_null(value: Column) -> Column:
    """Convert JSON null to SQL null, leaving other values unchanged."""
    return when(~is_variant_null(value), value)


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON number with no fractional part, otherwise null."""
    number = value.try_cast("bigint")
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number & (value.try_cast("double") == number), number)


def as_list(value: Column) -> Column:
    """Cast to a string array, wrapping non-list values in an array. JSON null returns null."""
    items = coalesce(value.try_cast("array<string>"), array(value.cast("string")))
    return when(value.isNotNull() & ~is_variant_null(value), items)


def flatten_to_text(value: Column, separator: str = " ") -> Column:
    """Return a string unchanged or join a list of strings. Any other value returns null."""
    schema = schema_of_variant(value)
    items = value.try_cast("array<string>")
    is_string_array = schema.isin("ARRAY<STRING>", "ARRAY<VOID>") & (
        items == array_compact(items)
    )
    return when(schema == "STRING", value.cast("string")).when(
        is_string_array, array_join(items, separator)
    )
