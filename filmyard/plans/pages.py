"""Transform scraped pages into one typed row per film.

``pages_df`` is always a record table whose ``rec_no`` sorts in scrape order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    is_variant_null,
    lit,
    lower,
    map_from_entries,
    map_keys,
    parse_json,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from filmyard.functions import json_values
from filmyard.functions.names import clean_credit_names
from filmyard.operators import normalize, records
from filmyard.operators.aggregates import dedupe_first, collect_distinct_values
from filmyard.operators.columns import is_dense, stack
from filmyard.operators.filters import filter_not_null
from filmyard.operators.records import RECORD_COLUMN
from filmyard.operators.skew import HotKeys
from filmyard.plans import page_keys as keys
from filmyard.workspace import materialize, create_small_df

FILM_COLUMNS = ("rec_no", "imdb_id", *keys.FILM_FIELDS)


def field_value(field: str) -> Column:
    """Return a standard field's JSON value from the highest-precedence alias present in the page."""
    return json_values.get_first_present(
        col(RECORD_COLUMN), records.get_alias_precedence(keys.ALIASES, field)
    )


def field_string(field: str) -> Column:
    """Return a standard field's value if it is a string, otherwise null."""
    return json_values.as_string(field_value(field))


def classify_page() -> Column:
    """Return 'film' for a film page, otherwise the first matching rejection reason."""
    record = col(RECORD_COLUMN)
    return (
        when(record.isNull(), "unreadable")
        .when(~json_values.has_any_key(record, keys.DIRECTOR_KEYS), "no_director")
        .when(~json_values.has_any_key(record, [keys.LINK_KEY]), "no_link")
        .when(json_values.has_any_key(record, [keys.SERIES_KEY]), "series")
        .otherwise("film")
    )


def with_film_id(pages_df: DataFrame) -> DataFrame:
    """Add the ``imdb_id`` extracted from each page's link, or null if there is none."""
    links_df = pages_df.withColumn("imdb_id", field_string(keys.LINK_KEY))
    return normalize.extract_key(
        links_df, "imdb_id", keys.FILM_ID_PATTERN, into="imdb_id"
    )


def filter_film_pages(pages_df: DataFrame) -> DataFrame:
    """Return the film pages, including duplicates, with their ``imdb_id``."""
    films_df = records.filter_by_keys(
        pages_df,
        any_of=keys.DIRECTOR_KEYS,
        all_of=[keys.LINK_KEY],
        none_of=[keys.SERIES_KEY],
    )
    return with_film_id(films_df)


def dedupe_film_pages(films_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per ``imdb_id`` in scrape order, with the id's row count as ``n_records``.

    All rows with a null id are treated as one film.
    """
    return dedupe_first(
        films_df, [*group_cols, "imdb_id"], "rec_no", {"n_records": count("*")}
    )


def with_source_texts(pages_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the raw text that each of the given ``PARSED_FIELDS`` columns is parsed from."""
    values_df = pages_df.withColumns(
        {name: field_value(keys.PARSED_FIELDS[name]) for name in columns}
    )
    return normalize.flatten_lists(values_df, columns)


def parse_amounts(texts: DataFrame) -> DataFrame:
    """Parse the ``box_office`` and ``budget`` text columns into dollar amounts.

    A range resolves to its last bound. Citations inside an amount are only handled for budgets.
    """
    return (
        texts.transform(normalize.collapse_ranges, ["box_office", "budget"])
        .transform(normalize.strip_citations, ["budget"])
        .transform(normalize.normalize_money, "box_office", into="box_office")
        .transform(normalize.normalize_money, "budget", into="budget")
    )


def _parse_field_values(values_df: DataFrame) -> DataFrame:
    """Parse the JSON values in the ``FILM_FIELDS`` columns into typed values."""
    string_cols = {
        name: json_values.as_string(col(name)) for name in keys.STRING_FIELDS
    }
    list_cols = {name: json_values.as_list(col(name)) for name in keys.LIST_FIELDS}
    return (
        values_df.withColumns(string_cols | list_cols)
        .transform(normalize.flatten_lists, keys.PARSED_FIELDS)
        .transform(parse_amounts)
        .transform(normalize.normalize_date, "release_date", into="release_date")
        .transform(normalize.normalize_duration, "running_time", into="running_time")
    )


def with_film_columns(films_df: DataFrame) -> DataFrame:
    """Add the typed ``FILM_FIELDS`` columns to each record."""
    # Extract the values in a separate projection to keep the generated code under the 8,000-byte
    # limit above which the JVM skips JIT compilation.
    value_cols = {name: field_value(field) for name, field in keys.FILM_FIELDS.items()}
    return _parse_field_values(films_df.withColumns(value_cols))


def clean_wiki(pages_df: DataFrame) -> DataFrame:
    """Return one row of ``FILM_COLUMNS`` per film, taken from its first page.

    Columns are derived before the only shuffle, so those the caller does not read are pruned from it.
    """
    films_df = with_film_columns(filter_film_pages(pages_df)).select(*FILM_COLUMNS)
    return dedupe_film_pages(films_df).drop("n_records")


def find_duplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Return each duplicate film page with the columns that differ from the film's first page."""
    films_df = with_film_columns(
        filter_not_null(filter_film_pages(pages_df), "imdb_id")
    )
    fields_struct = struct(*keys.FILM_FIELDS).alias("facts")
    films_df = materialize(
        films_df.select("rec_no", "imdb_id", fields_struct), "film-pages"
    )
    first_pages_df = dedupe_first(films_df, ["imdb_id"], "rec_no").toDF(
        "kept_rec_no", "imdb_id", "kept"
    )
    joined_df = HotKeys.measure(films_df, "imdb_id", spread_by=["rec_no"]).join(
        films_df, first_pages_df
    )

    def get_matching_columns(predicate: Callable[[Column, Column], Column]) -> Column:
        duplicate = col("facts")
        original = col("kept")
        names = (
            when(predicate(duplicate[name], original[name]), name)
            for name in keys.FILM_FIELDS
        )
        return array_compact(array(*names))

    return joined_df.filter(col("rec_no") != col("kept_rec_no")).select(
        "rec_no",
        "imdb_id",
        "kept_rec_no",
        get_matching_columns(lambda duplicate, original: duplicate != original).alias(
            "conflicts"
        ),
        get_matching_columns(
            lambda duplicate, original: duplicate.isNotNull() & original.isNull()
        ).alias("extras"),
    )


def _known_keys_df(spark: SparkSession) -> DataFrame:
    """Return each ``known_key`` used by the parsing rules, with all ``synonyms`` of its field."""
    alias_groups = [
        records.get_alias_precedence(keys.ALIASES, field)
        for field in keys.FILM_FIELDS.values()
    ]
    alias_groups += [[key] for key in (keys.SERIES_KEY, *keys.ALT_TITLE_KEYS)]
    rows = [(key, aliases) for aliases in alias_groups for key in aliases]
    return create_small_df(spark, rows, "known_key string, synonyms array<string>")


def find_near_miss_keys(pages_df: DataFrame) -> DataFrame:
    """Find unrecognized keys that match a known key once normalized, and count the affected pages."""

    def normalize_key(col_name: str) -> Column:
        return regexp_replace(lower(col_name), keys.KEY_NOISE_PATTERN, "").alias("look")

    known_df = _known_keys_df(pages_df.sparkSession).select(
        "*", normalize_key("known_key")
    )
    known_df = dedupe_first(known_df, ["look"], "known_key")
    page_keys_df = pages_df.select(
        "delivery", map_keys(RECORD_COLUMN).alias("page_keys")
    )
    return (
        page_keys_df.withColumn("field", explode("page_keys"))
        .select("*", normalize_key("field"))
        .join(
            broadcast(known_df), "look"
        )  # Safe to broadcast: at most one row per known key.
        .filter(~array_contains("synonyms", col("field")))
        .groupBy("field", "known_key")
        .agg(
            count("*").alias("n_pages"),
            count_if(~arrays_overlap("page_keys", "synonyms")).alias("n_pages_without"),
            F.min("delivery").alias("first_delivery"),
        )
    )


def standardize_records(
    pages_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each film's first page with alternate titles grouped, aliases merged and its id added."""
    film_id = coalesce(col("imdb_id").cast("variant"), parse_json(lit("null")))
    return (
        dedupe_film_pages(
            filter_film_pages(pages_df.select("rec_no", *group_cols, RECORD_COLUMN)),
            group_cols,
        )
        .drop("n_records")
        .transform(records.gather_keys, keys.ALT_TITLE_KEYS, into=keys.ALT_TITLES)
        .transform(records.merge_aliases, keys.ALIASES)
        .transform(records.put_keys, {"imdb_id": film_id})
    )


def count_fields(
    standardized_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the films in which each ``standardize_records`` field is present, and is non-null.

    Every film has the 'imdb_id' field, so its ``n_present`` is the total number of films.
    """
    counts_df = (
        records.explode_record_entries(standardized_df, keep=group_cols)
        .groupBy(*group_cols, "field")
        .agg(
            count("*").alias("n_present"),
            count_if(~is_variant_null("value")).alias("n_filled"),
        )
    )
    return materialize(counts_df, "field-counts")


def compute_field_sparsity(standardized_df: DataFrame) -> DataFrame:
    """Count nulls per ``standardize_records`` field and flag the fields dense enough to keep."""
    counts_df = count_fields(standardized_df)
    n_films = col("n_films")
    n_null = col("n_null")
    return (
        counts_df.withColumn("n_films", counts_df.agg(F.max("n_present")).scalar())
        .withColumn("n_null", n_films - col("n_filled"))
        .select("field", n_films, n_null, is_dense(n_null, n_films).alias("kept"))
    )


def get_dense_fields(sparsity_df: DataFrame) -> list[str]:
    """Collect the dense field names; there are at most ten times the average field count per page."""
    return collect_distinct_values(sparsity_df.filter("kept"), "field")


def clean_wiki_with_extras(pages_df: DataFrame) -> DataFrame:
    """Return the ``clean_wiki`` output plus a variant column for every other dense field."""
    standardized_df = materialize(standardize_records(pages_df), "standard-records")
    core_fields = {"imdb_id", *keys.FILM_FIELDS.values()}
    extras = [
        field
        for field in get_dense_fields(compute_field_sparsity(standardized_df))
        if field not in core_fields
    ]
    value_cols = {
        name: col(RECORD_COLUMN)[field] for name, field in keys.FILM_FIELDS.items()
    }
    films_df = standardized_df.withColumns(value_cols).select(
        *FILM_COLUMNS, RECORD_COLUMN
    )
    return _parse_field_values(records.records_to_table(films_df, extras))


def detect_schema_drift(pages_df: DataFrame) -> DataFrame:
    """Report per delivery whether each field is kept, is new, or drifted since the previous delivery."""
    counts_df = count_fields(standardize_records(pages_df, ["delivery"]), ["delivery"])
    delivery_sizes_df = counts_df.filter(col("field") == "imdb_id").select(
        sort_array(collect_list(struct("delivery", col("n_present").alias("n_films"))))
    )
    # Both collected lists are bounded: they have at most one entry per delivery.
    field_history_df = counts_df.groupBy("field").agg(
        map_from_entries(collect_list(struct("delivery", "n_filled"))).alias("filled"),
        F.min("delivery").alias("first_seen"),
    )
    field_deliveries_df = field_history_df.withColumn(
        "sizes", delivery_sizes_df.scalar()
    ).select("*", posexplode("sizes").alias("step", "now"))

    def count_nulls(size: Column) -> Column:
        return size["n_films"] - coalesce(col("filled")[size["delivery"]], lit(0))

    current = col("now")
    previous = get("sizes", col("step") - 1)
    is_first = col("step") == 0
    is_kept, was_kept = (
        is_dense(count_nulls(size), size["n_films"]) for size in (current, previous)
    )
    drift = (
        when(is_first, "first")
        .when(is_kept == was_kept, "same")
        .when(is_kept, "gained")
    )
    return field_deliveries_df.select(
        "now.delivery",
        "field",
        "now.n_films",
        count_nulls(current).alias("n_null"),
        is_kept.alias("kept"),
        (~is_first & (col("first_seen") == current["delivery"])).alias("is_new"),
        drift.otherwise("lost").alias("drift"),
    )


def film_credits(films_df: DataFrame) -> DataFrame:
    """Return one row per non-null ``imdb_id``, ``credit_role`` and ``person``, with ``billing`` order."""
    roles = stack(
        "credit_role", {role: {"names": col(role)} for role in keys.CREDIT_ROLES}
    )
    people = clean_credit_names(col("names"))
    return (
        filter_not_null(films_df, "imdb_id")
        .select("imdb_id", roles)
        .select("imdb_id", "credit_role", posexplode(people).alias("index", "person"))
        .select("imdb_id", "credit_role", "person", (col("index") + 1).alias("billing"))
    )
