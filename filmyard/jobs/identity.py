"""Entity resolution jobs for records that cannot be linked by film id alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filmyard.models.match_quality import score_pairs
from filmyard.plans import identity
from filmyard.plans.catalogue import clean_catalogue
from filmyard.plans.companies import match_companies
from filmyard.plans.credit_sheets import match_credits
from filmyard.plans.movies import is_false_match, load_pairs
from filmyard.plans.pages import clean_wiki, film_credits
from filmyard.sources.tables import DataFolder


def link_unmatched_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match film pages without a usable id to the catalogue by title and year.

    A candidate must be within one year and have a title edit distance of at most 2, ignoring case
    and any trailing qualifier. Returns one row per page, with the closest candidate or nulls.
    """
    data = DataFolder(spark, data_dir)
    return identity.link_by_title(data.pages, data.catalogue)


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages and catalogue rows into connected components by shared ids and URLs.

    Records are linked transitively by film id, page URL or catalogue id. Returns one row per page
    or catalogue row. A cluster with multiple film ids indicates an incorrect link.
    """
    data = DataFolder(spark, data_dir)
    return identity.build_identity_clusters(data.pages, data.catalogue)


def resolve_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants of a person's name across all credits to a single identity.

    Returns one row per ``person`` spelling from ``film_credits``, with the identity's
    ``person_key`` and ``canonical_name``, and credit counts for this spelling and for all variants.
    """
    return identity.resolve_people(
        film_credits(clean_wiki(DataFolder(spark, data_dir).pages))
    )


def match_credit_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each manually entered credit to the person listed in that role on the film's page.

    ``method`` is 'same_name', 'initial' or 'misspelt' when a ``person`` is matched, and otherwise
    'ambiguous', 'not_listed', 'no_page' or 'no_name'.
    """
    data = DataFolder(spark, data_dir)
    return match_credits(
        data.table("credit_sheets"), film_credits(clean_wiki(data.pages))
    )


def reconcile_production_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map production company names on wiki pages to catalogue company ids.

    Returns one row per ``page_name``, with its ``company_id`` and match ``method``, both null if
    there is no clear match. ``n_shared_films`` counts the films where the name and id co-occur.
    """
    data = DataFolder(spark, data_dir)
    return match_companies(clean_wiki(data.pages), clean_catalogue(data.catalogue))


def score_match_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on titles, dates, runtimes and amounts to flag pairs that are false matches.

    ``fails_date_rule`` gives the result of the fixed date rule for comparison.
    """
    pairs = load_pairs(DataFolder(spark, data_dir))
    pairs = pairs.withColumn("fails_date_rule", is_false_match().eqNullSafe(True))
    scored = score_pairs(pairs, keep=["title_wiki", "title_kaggle", "fails_date_rule"])
    return scored.withColumn("is_false_match", col("match_probability") < 0.5)
