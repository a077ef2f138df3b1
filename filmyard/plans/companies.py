"""Match company names on wiki pages to catalogue company ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from filmyard.functions.list_text import extract_entries_with_ids
from filmyard.functions.names import (
    company_match_key,
    strip_generic_company_words,
    clean_credit_names,
)
from filmyard.operators.filters import filter_not_null, find_missing
from filmyard.operators.skew import HotKeys
from filmyard.plans.movies import join_wiki_and_catalogue, drop_false_matches
from filmyard.workspace import materialize

# Co-occurrence thresholds for matching a dissimilar name to a company: the minimum number of
# shared films, and their minimum fraction of the name's films and of the company's films.
MIN_SHARED_FILMS = 3
MIN_SHARE_OF_NAME = 0.8
MIN_SHARE_OF_COMPANY = 0.25

# Methods for matching a name to a company, in ascending order of priority.
MATCH_METHODS = ("shared_films", "short_name", "name")


def _build_company_lookup(catalogue: DataFrame) -> DataFrame:
    """Return each company's most frequent name, its match key and stem, and its listing count."""
    listings = catalogue.select(
        inline(extract_entries_with_ids(col("production_companies")))
    )
    name_counts = listings.groupBy(col("id").alias("company_id"), "name").count()
    companies = name_counts.groupBy("company_id").agg(
        max_by("name", struct("count", "name")).alias("catalogue_name"),
        F.sum("count").alias("n_listed"),
    )
    with_key = companies.withColumn("key", company_match_key(col("catalogue_name")))
    return with_key.withColumn("stem", strip_generic_company_words(col("key")))


def _find_unambiguous_keys(company_lookup: DataFrame, key_column: str) -> DataFrame:
    """Return the keys or stems that map to exactly one company, aliased as ``page_key``."""
    key_counts = company_lookup.groupBy(col(key_column).alias("page_key")).agg(
        F.min("company_id").alias("company_id"), count("*").alias("n_owners")
    )
    return key_counts.filter((col("n_owners") == 1) & (col("page_key") != "")).drop(
        "n_owners"
    )


def _count_cooccurrences(wiki: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count shared films per (page name, company); a null company id holds the name's total."""
    company_ids = array_distinct(
        extract_entries_with_ids(col("production_companies_kaggle"))["id"]
    )
    return (
        drop_false_matches(join_wiki_and_catalogue(wiki, catalogue))
        .select(
            "production_companies_wiki", coalesce(company_ids, array()).alias("ids")
        )
        .select(explode("production_companies_wiki").alias("page_name"), "ids")
        .select("page_name", explode(array_append("ids", None)).alias("company_id"))
        .groupBy("page_name", "company_id")
        .agg(count("*").alias("n_shared_films"))
    )


def _match_method() -> Column:
    """Return the highest-priority ``MATCH_METHODS`` entry that a candidate satisfies, or null."""
    page_key = col("page_key")
    n_shared = col("n_shared_films")
    same_stem = (page_key == col("stem")) | (
        (strip_generic_company_words(page_key) == col("stem")) & (n_shared > 0)
    )
    meets_thresholds = (
        (n_shared >= MIN_SHARED_FILMS)
        & (n_shared >= MIN_SHARE_OF_NAME * col("n_paired"))
        & (n_shared >= MIN_SHARE_OF_COMPANY * col("n_listed"))
    )
    has_key = page_key != ""
    return (
        when(has_key & (page_key == col("key")), "name")
        .when(has_key & same_stem, "short_name")
        .when(meets_thresholds, "shared_films")
    )


def _candidates(
    page_names: DataFrame, company_lookup: DataFrame, cooccurrences: DataFrame
) -> DataFrame:
    """Pair names with companies by co-occurrence or unique key/stem, with attributes of both."""
    pairs = filter_not_null(cooccurrences, "company_id")
    for key_column in ("key", "stem"):
        key_matches = page_names.join(
            _find_unambiguous_keys(company_lookup, key_column), "page_key"
        )
        pairs = pairs.union(key_matches.select("page_name", "company_id", lit(0)))
    name_totals = find_missing(cooccurrences, "company_id").select(
        "page_name", col("n_shared_films").alias("n_paired")
    )
    hot_companies = HotKeys.measure(
        cooccurrences, "company_id", spread_by=["page_name"]
    )
    hot_names = HotKeys.measure(cooccurrences, "page_name", spread_by=["company_id"])
    return hot_names.join(
        hot_companies.join(pairs, company_lookup),
        page_names.join(name_totals, "page_name", "left"),
    )


def _select_best_matches(candidates: DataFrame) -> DataFrame:
    """Select each name's best match by method priority, then shared films; drop tied names."""
    company_id = col("company_id")
    n_shared = col("n_shared_films")
    priority = array_position(lit(list(MATCH_METHODS)), col("method"))
    return (
        filter_not_null(candidates.withColumn("method", _match_method()), "method")
        .groupBy("page_name")
        .agg(
            F.max(
                struct(priority, n_shared, company_id, "catalogue_name", "method")
            ).alias("best"),
            max_by(company_id, struct(priority, n_shared, -company_id)).alias(
                "lowest_as_good"
            ),
        )
        .filter(col("best.company_id") == col("lowest_as_good"))
    )


def match_companies(wiki: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per company name on the cleaned pages, with its matched catalogue company.

    ``method`` is 'name' if the names are equal ignoring case, punctuation and legal form;
    'short_name' if they match without a generic word such as 'Pictures'; or 'shared_films' if a
    dissimilar name consistently co-occurs with one company. Ties are broken by the number of
    shared films, and names that remain ambiguous are left unmatched.
    """
    cleaned_names = clean_credit_names(col("production_companies")).alias(
        "production_companies"
    )
    wiki = materialize(
        wiki.select("imdb_id", "release_date", cleaned_names), "page-companies"
    )
    company_lookup = materialize(_build_company_lookup(catalogue), "company-directory")
    cooccurrences = materialize(
        _count_cooccurrences(wiki, catalogue), "company-meetings"
    )
    page_names = (
        wiki.select(explode("production_companies").alias("page_name"))
        .groupBy("page_name")
        .agg(count("*").alias("n_films"))
        .withColumn("page_key", company_match_key(col("page_name")))
    )
    page_names = materialize(page_names, "page-names")
    best_matches = _select_best_matches(
        _candidates(page_names, company_lookup, cooccurrences)
    )
    return page_names.join(best_matches, "page_name", "left").select(
        "page_name",
        "best.company_id",
        "best.catalogue_name",
        "best.method",
        "n_films",
        coalesce("best.n_shared_films", lit(0)).alias("n_shared_films"),
    )
