"""Operators for semi-structured records.

A record table has a ``record`` column of type ``map<string,variant>``, which is null for malformed
input, plus any columns that locate the record in its source. Unlike column names, map keys are
matched exactly, including case and whitespace.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    size,
    to_variant_object,
    when,
)

from filmyard.functions import json_values
from filmyard.functions.json_values import RECORD_TYPE, get_first_present, has_any_key
from filmyard.operators.aggregates import collect_pivot_values
from filmyard.operators.columns import column, compute_once

RECORD_COLUMN = "record"
VALUE_KINDS = ("string", "list", "null", "other")

AliasRules = Mapping[str, Sequence[str]]


def parse_records(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the JSON object in ``json_col`` into a ``record`` column."""
    json_values.allow_duplicate_keys(df.sparkSession)
    parsed_df = compute_once(
        df, RECORD_COLUMN, json_values.parse_json_strict(column(json_col), RECORD_TYPE)
    )
    return dedupe_record_keys(parsed_df)


def dedupe_record_keys(records: DataFrame) -> DataFrame:
    """Deduplicate the keys of newly parsed records, keeping the last value for each key."""
    return compute_once(
        records, RECORD_COLUMN, json_values.deduplicate_keys(col(RECORD_COLUMN))
    )


def filter_by_keys(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Filter well-formed records by key presence. A key with a null value counts as present."""
    record = col(RECORD_COLUMN)
    condition = has_any_key(record, any_of) if any_of else record.isNotNull()
    for key in all_of:
        condition &= has_any_key(record, [key])
    if none_of:
        condition &= ~has_any_key(record, none_of)
    return records.filter(condition)


def put_keys(
    records: DataFrame, values: Mapping[str, Column], remove: Collection[str] = ()
) -> DataFrame:
    """Upsert the variant ``values`` into each record and drop the keys in ``remove``.

    A key whose new value is SQL null is omitted from the record.
    """
    keys_to_drop = sorted({*values, *remove})
    retained_entries = map_filter(RECORD_COLUMN, lambda key, _: ~key.isin(keys_to_drop))
    updates = map_from_arrays(lit(list(values)), array(*values.values()))
    non_null_updates = map_filter(updates, lambda _, value: value.isNotNull())
    return records.withColumn(
        RECORD_COLUMN, map_concat(retained_entries, non_null_updates)
    )


def select_keys(keys: Collection[str]) -> Column:
    """Return the record map filtered to ``keys``."""
    return map_filter(RECORD_COLUMN, lambda key, _: key.isin(list(keys)))


def gather_keys(records: DataFrame, keys: Collection[str], into: str) -> DataFrame:
    """Move ``keys`` into a nested object under ``into``. Records without them are unchanged."""
    selected_entries = select_keys(keys)
    nested = when(size(selected_entries) > 0, to_variant_object(selected_entries))
    return put_keys(
        records, {into: nested.otherwise(col(RECORD_COLUMN)[into])}, remove=keys
    )


def get_alias_precedence(rules: AliasRules, field: str) -> list[str]:
    """Return the source keys for ``field``, highest precedence first and its own name last."""
    return [*rules.get(field, ()), field]


def merge_aliases(records: DataFrame, rules: AliasRules) -> DataFrame:
    """Merge aliases into canonical fields using ``{field: aliases in precedence order}``.

    The highest-precedence key present supplies the value, even if it is null. Alias keys are
    dropped, and keys not covered by any rule pass through unchanged.
    """
    resolved_values = {
        field: get_first_present(col(RECORD_COLUMN), get_alias_precedence(rules, field))
        for field in rules
    }
    return put_keys(
        records,
        resolved_values,
        remove=[key for keys in rules.values() for key in keys],
    )


def explode_record_entries(
    records: DataFrame, keys: Collection[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode records to one row per entry, with the ``keep`` columns, ``field`` and ``value``."""
    entries = col(RECORD_COLUMN) if keys is None else select_keys(keys)
    return records.select(*keep, explode(entries).alias("field", "value"))


def extract_field_texts(
    records: DataFrame, keys: Collection[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and ``field`` in ``keys`` that flattens to a non-null ``text``."""
    entries_df = explode_record_entries(records, keys, keep)
    texts_df = compute_once(
        entries_df, "text", json_values.flatten_to_text(col("value"))
    )
    return texts_df.filter(col("text").isNotNull())


def profile_keys(records: DataFrame, position_col: str) -> DataFrame:
    """Return each key's record count, its counts by value kind and its first position."""
    entries_df = explode_record_entries(records, keep=[position_col]).withColumn(
        "kind", json_values.get_value_kind(col("value"))
    )
    return entries_df.groupBy("field").agg(
        count("*").alias("n_records"),
        *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in VALUE_KINDS),
        F.min(position_col).alias(f"first_{position_col}"),
    )


def discover_keys(records: DataFrame) -> list[str]:
    """Return the distinct keys across all records, sorted."""
    return collect_pivot_values(explode_record_entries(records), "field")


def make_column_names(keys: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """Map each key to a unique snake_case column name that does not collide with ``taken``."""
    used_names = {name.lower() for name in taken}
    names_by_key = {}
    for key in keys:
        name = base_name = re.sub(r"[^a-z0-9]+", "_", key.lower()).strip("_") or "field"
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names_by_key[key] = name
    return names_by_key


def records_to_table(
    records: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``record`` with one variant column per key, defaulting to all keys in the data.

    Missing keys and JSON nulls both become SQL null. Use ``get_key_columns`` to recover the mapping
    between keys and columns.
    """
    passthrough_cols = [name for name in records.columns if name != RECORD_COLUMN]
    names_by_key = make_column_names(
        discover_keys(records) if keys is None else keys, taken=passthrough_cols
    )
    record = col(RECORD_COLUMN)
    value_exprs = (
        json_values.json_null_to_sql_null(record[key]).alias(
            name, metadata={"key": key}
        )
        for key, name in names_by_key.items()
    )
    return records.select(*map(column, passthrough_cols), *value_exprs)


def get_key_columns(df: DataFrame) -> dict[str, str]:
    """Return ``{key: column name}`` for ``records_to_table`` output, even after it is stored."""
    return {
        field.metadata["key"]: field.name
        for field in df.schema
        if "key" in field.metadata
    }
