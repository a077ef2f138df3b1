"""Entity resolution: link pages, rows and names that refer to the same film, person or company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    min_by,
    nullif,
    sequence,
    struct,
    upper,
    when,
    year,
)

from filmyard.functions import names
from filmyard.functions.cells import iso_date
from filmyard.functions.json_values import as_integer
from filmyard.operators.aggregates import dedupe_first
from filmyard.operators.filters import filter_not_null, find_missing
from filmyard.operators.fuzzy import fuzzy_join
from filmyard.operators.graphs import connected_components
from filmyard.operators.records import filter_by_keys
from filmyard.operators.skew import HotKeys
from filmyard.plans import page_keys
from filmyard.plans.catalogue import filter_non_adult
from filmyard.plans.pages import (
    field_string,
    field_value,
    filter_film_pages,
    with_film_id,
)
from filmyard.workspace import materialize

MAX_TITLE_EDITS = 2
MAX_YEAR_GAP = 1


def _build_identity_records(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Union film pages and non-adult rows, with any valid IMDb id and a source key, ``address``."""
    page_records = filter_film_pages(pages).select(
        lit("wiki"), "rec_no", "imdb_id", field_string("url")
    )
    is_valid_id = col("imdb_id").rlike(rf"\A{page_keys.FILM_ID_PATTERN}\z")
    film_id = when(is_valid_id, col("imdb_id"))
    catalogue_id = col("id").cast("string")
    catalogue_records = filter_non_adult(catalogue).select(
        lit("catalogue"), "row_no", film_id, catalogue_id
    )
    records = page_records.union(catalogue_records).toDF(
        "source", "source_no", "imdb_id", "address"
    )
    return records.withColumn("address", concat("source", lit(":"), "address"))


def build_identity_clusters(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Cluster film pages and non-adult rows by id and address; return each with its cluster stats.

    Each address is first mapped to the lowest film id seen with it. Connected components then runs
    on a small graph containing only the ids that share an address with another id.
    """
    records = materialize(_build_identity_records(pages, catalogue), "members")
    record_key = ["source", "source_no"]
    min_ids = (
        filter_not_null(records, "address")
        .groupBy("address")
        .agg(F.min("imdb_id").alias("anchor"))
    )
    linked = HotKeys.measure(records, "address", record_key).join(
        records, min_ids, "left"
    )
    node = coalesce("anchor", "imdb_id", "address", concat_ws("#", *record_key))
    linked = materialize(
        linked.select(*record_key, "imdb_id", node.alias("node")), "anchored"
    )

    components = connected_components(linked, "imdb_id", "node")
    clustered = HotKeys.measure(linked, "node", record_key).join(
        linked, components, "left"
    )
    cluster_id = coalesce("component", "node").alias("cluster")
    clustered = materialize(
        clustered.select(*record_key, "imdb_id", cluster_id), "clustered"
    )

    is_page = col("source") == "wiki"
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min(when(is_page, col("source_no"))).alias("first_rec_no"),
        F.min(when(~is_page, col("source_no"))).alias("first_row_no"),
        count("*").alias("n_members"),
        count_distinct("imdb_id").alias("n_imdb_ids"),
    )
    with_stats = HotKeys.measure(clustered, "cluster", record_key).join(
        clustered, cluster_stats
    )
    return with_stats.drop("cluster", "imdb_id")


def _find_pages_without_id(pages: DataFrame) -> DataFrame:
    """Return film pages that have no film id, with their normalized title and year."""
    films = filter_by_keys(
        pages, any_of=page_keys.DIRECTOR_KEYS, none_of=[page_keys.SERIES_KEY]
    )
    pages_without_id = find_missing(with_film_id(films), "imdb_id").select(
        "rec_no",
        names.normalize_title(field_string("title")).alias("page_title"),
        as_integer(field_value("year")).try_cast("smallint").alias("page_year"),
    )
    return pages_without_id.withColumn(
        "clue", concat("page_year", lit(":"), "page_title")
    )


def link_by_title(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Fuzzy-match film pages without an id to non-adult catalogue rows by title and year.

    Return the number of candidates and the best match for each page.
    """
    pages_without_id = materialize(_find_pages_without_id(pages), "unidentified-pages")
    page_year = col("page_year")
    candidate_years = sequence(page_year - MAX_YEAR_GAP, page_year + MAX_YEAR_GAP)
    match_keys = (
        pages_without_id.filter(col("page_title") != "").drop("rec_no").distinct()
    )
    match_keys = match_keys.withColumn("year", explode(candidate_years))

    catalogue_titles = filter_non_adult(catalogue).select(
        names.normalize_title(col("title")).alias("title"),
        year(iso_date(col("release_date"))).alias("year"),
        "row_no",
        "imdb_id",
    )
    films = dedupe_first(
        catalogue_titles, ["title", "year"], "row_no", {"n_rows": count("*")}
    )
    films = filter_not_null(materialize(films, "titles"), "year").filter(
        col("title") != ""
    )

    matches = fuzzy_join(
        match_keys, films, "page_title", "title", MAX_TITLE_EDITS, equal=["year"]
    )
    sort_key = struct("distance", F.abs(col("year") - page_year), "row_no", "imdb_id")
    best_matches = matches.groupBy("clue").agg(
        F.sum("n_rows").alias("n"), F.min(sort_key).alias("best")
    )
    hot_keys = HotKeys.measure(pages_without_id, "clue", spread_by=["rec_no"])
    return hot_keys.join(pages_without_id, best_matches, "left").select(
        "rec_no",
        coalesce("n", lit(0)).alias("n_candidates"),
        "best.row_no",
        "best.imdb_id",
        "best.distance",
    )


def resolve_people(credits: DataFrame) -> DataFrame:
    """Map each spelling in the credits to a ``person_key`` and that person's canonical name.

    Spellings resolve to one person if they differ only in case, accents, punctuation, spacing,
    annotations or surname-first order. Names that differ by a letter or by 'Jr.' are not merged,
    since they are far more likely to belong to different people.
    """
    person = col("person")
    spellings = credits.groupBy(person).agg(count("*").alias("n_credits"))
    spellings = spellings.withColumns(
        {
            "person_key": coalesce(nullif(names.person_key(person), lit("")), person),
            "plain": coalesce(
                nullif(names.strip_bracketed_text(person), lit("")), person
            ),
        }
    )
    spellings = materialize(spellings, "spellings")
    plain_name = col("plain")
    is_mixed_case = (plain_name != upper(plain_name)) & (
        plain_name != lower(plain_name)
    )
    people = spellings.groupBy("person_key").agg(
        min_by(plain_name, struct(~is_mixed_case, -col("n_credits"), plain_name)).alias(
            "canonical_name"
        ),
        count("*").alias("n_spellings"),
        F.sum("n_credits").alias("n_person_credits"),
    )
    hot_keys = HotKeys.from_sizes(
        people, "person_key", "n_spellings", spread_by=["person"]
    )
    return hot_keys.join(spellings, people).select(
        person,
        "person_key",
        "canonical_name",
        "n_credits",
        "n_spellings",
        "n_person_credits",
    )
