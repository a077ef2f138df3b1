"""Jobs that explore and clean the scraped wiki pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    col,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
)

from filmyard.functions import json_values
from filmyard.operators import records
from filmyard.operators.columns import union_with_label, stack
from filmyard.operators.filters import filter_not_null
from filmyard.operators.ordering import head_rows, slice_rows, tail_rows
from filmyard.operators.records import RECORD_COLUMN
from filmyard.plans import page_keys, pages
from filmyard.sources.tables import DataFolder
from filmyard.workspace import (
    materialize,
    new_scratch_path,
    create_small_df,
    write_table,
)


def preview_wiki_records(
    spark: SparkSession, data_dir: str, n: int = 5, middle: int = 3600
) -> DataFrame:
    """Preview the head, the tail and a middle slice of the scraped pages, with their positions.

    Each ``section`` has up to ``n`` pages. ``pos`` is a zero-based index that, unlike ``rec_no``,
    has no gaps. The middle section starts at ``pos`` = ``middle``.
    """
    texts = DataFolder(spark, data_dir).page_texts
    record_numbers = texts.select("rec_no")
    sections = {
        "head": head_rows(record_numbers, "rec_no", n),
        "tail": tail_rows(record_numbers, "rec_no", n),
        "middle": slice_rows(record_numbers, "rec_no", middle, middle + n),
    }
    # Sort only the record numbers, then broadcast the 3 * n selected rows to look up their text.
    selected = broadcast(union_with_label("section", sections))
    return texts.join(selected, "rec_no").select(
        "section", "pos", "rec_no", "record_json"
    )


def wiki_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and value types of every page key.

    Returns one row per key across all parseable pages. Useful for discovering new field aliases.
    """
    return records.profile_keys(DataFolder(spark, data_dir).pages, "rec_no")


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognised keys that differ from a known key only in case, punctuation or plural form.

    Returns one row per such key, with the ``known_key`` it resembles. ``n_pages_without`` counts
    the pages that have this key but no known key for the field, and would benefit from a new alias.
    """
    return pages.find_near_miss_keys(DataFolder(spark, data_dir).pages)


def filter_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as a film, or give the reason it is rejected (series, people, stubs).

    Returns one row per page. ``verdict`` is 'unreadable', 'no_director', 'no_link', 'series' or
    'film', and depends only on which keys the page has.
    """
    return DataFolder(spark, data_dir).pages.select(
        "rec_no",
        pages.classify_page().alias("verdict"),
        pages.field_string("url").alias("url"),
    )


def gather_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the alternate titles stored under each page's language and script keys.

    Returns one row per page and alternate title key, with the value as a list in ``titles``.
    """
    alt_titles = DataFolder(spark, data_dir).pages.select(
        "rec_no",
        records.select_keys(page_keys.ALT_TITLE_KEYS).alias("gathered"),
        pages.field_string("url").alias("url"),
    )
    return alt_titles.select(
        "*", explode("gathered").alias("title_key", "value")
    ).select(
        "rec_no",
        "title_key",
        json_values.as_list(col("value")).alias("titles"),
        size("gathered").alias("n_alt_keys"),
        "url",
    )


def merge_field_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which alias supplied each standard field and how many other aliases were discarded.

    Returns one row per page and standard field present under any alias, with the value as a list.
    """

    def resolve_aliases(field: str) -> dict[str, Column]:
        aliases_by_precedence = lit(
            records.get_alias_precedence(page_keys.ALIASES, field)
        )
        present_aliases = array_intersect(
            aliases_by_precedence, map_keys(RECORD_COLUMN)
        )
        return {"rivals": present_aliases, "value": pages.field_value(field)}

    resolved_fields = {field: resolve_aliases(field) for field in page_keys.ALIASES}
    stacked = DataFolder(spark, data_dir).pages.select(
        "rec_no", stack("field", resolved_fields)
    )
    return filter_not_null(stacked, "value").select(
        "rec_no",
        "field",
        col("rivals")[0].alias("source_key"),
        json_values.as_list(col("value")).alias("field_value"),
        (size("rivals") - 1).alias("n_discarded"),
    )


def dedupe_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pages by film id, keeping the first in scrape order, and count the pages per id.

    Film pages whose link contains no id are grouped as one film with a null ``imdb_id``.
    """
    link_columns = (pages.field_string(key).alias(key) for key in ("imdb_link", "url"))
    films = pages.filter_film_pages(DataFolder(spark, data_dir).pages)
    return pages.dedupe_film_pages(films.select("rec_no", "imdb_id", *link_columns))


def discarded_page_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by deduplicating to each film's first page.

    Returns one row per dropped duplicate with a film id. ``conflicts`` lists the cleaned columns
    where it contradicts the retained page, which suggests an incorrect link. ``extras`` lists the
    columns populated only in the duplicate.
    """
    return pages.find_duplicate_pages(DataFolder(spark, data_dir).pages)


def drop_sparse_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the films with only the fields under 90% null, and return every field's sparsity.

    Sparsity is measured on each film's first page after merging aliases. Writes ``dense_films``.
    """
    out_dir = out_dir or new_scratch_path(spark, "dense-fields")
    standardized = pages.standardize_records(DataFolder(spark, data_dir).pages).select(
        "rec_no", RECORD_COLUMN
    )
    standardized = materialize(standardized, "standard-records")
    sparsity = pages.compute_field_sparsity(standardized)
    dense_films = records.records_to_table(
        standardized, pages.get_dense_fields(sparsity)
    )
    write_table(dense_films, f"{out_dir}/dense_films")
    return sparsity


def widen_wiki_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as a wide table with one column per key, and list each row's non-null keys.

    Writes ``wide_pages``, which holds JSON values, and ``wide_page_columns``, which maps each key
    to its column name. The result is read back from the stored table.
    """
    out_dir = out_dir or new_scratch_path(spark, "wide-pages")
    wide_pages = records.records_to_table(
        DataFolder(spark, data_dir).pages.select("rec_no", RECORD_COLUMN)
    )
    wide_pages = write_table(wide_pages, f"{out_dir}/wide_pages")
    key_to_column = records.get_key_columns(wide_pages)
    mapping = create_small_df(
        spark, key_to_column.items(), "key string, column_name string"
    )
    write_table(mapping, f"{out_dir}/wide_page_columns")

    keys = lit(list(key_to_column)).cast("array<string>")
    entries = map_from_arrays(
        keys, array(*key_to_column.values()).cast("array<variant>")
    )
    non_null_entries = map_filter(entries, lambda _, value: value.isNotNull())
    list_entries = map_filter(
        "filled", lambda _, value: json_values.get_value_kind(value) == "list"
    )
    return wide_pages.select("rec_no", non_null_entries.alias("filled")).select(
        "rec_no",
        lit(len(key_to_column)).alias("n_columns"),
        map_keys("filled").alias("filled_keys"),
        map_keys(list_entries).alias("list_keys"),
    )


def wiki_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between deliveries: new page fields or changes to the retained fields.

    The 90% null threshold is applied to each delivery independently. ``drift`` is 'first', 'same',
    'gained' or 'lost' relative to the previous delivery; the last two would change the schema of a
    loaded table.
    """
    return pages.detect_schema_drift(DataFolder(spark, data_dir).pages)


def clean_wiki_films(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per film, with merged aliases and parsed amounts, dates and durations.

    Writes ``wiki_films`` and returns its standard columns, which are always included regardless of
    sparsity. Any other field is stored only if it is under 90% null.
    """
    out_dir = out_dir or new_scratch_path(spark, "clean-pages")
    films = pages.clean_wiki_with_extras(DataFolder(spark, data_dir).pages)
    return write_table(films, f"{out_dir}/wiki_films").select(*pages.FILM_COLUMNS)


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the credit lists into one row per film, role and person.

    Names are only stripped of footnote markers and surrounding spaces. ``billing`` is the person's
    position in the list.
    """
    return pages.film_credits(pages.clean_wiki(DataFolder(spark, data_dir).pages))
