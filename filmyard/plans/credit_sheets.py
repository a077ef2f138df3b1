"""Match manually entered credits to the people listed on each film's page.

Across all films, names that differ by one letter usually belong to different people. Within one
film and role they rarely do, so initials and typos are tolerated only within that scope.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    exists,
    isnull,
    length,
    levenshtein,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from filmyard.functions.names import person_key
from filmyard.operators.columns import compute_once
from filmyard.operators.skew import HotKeys

# Allow one edit per LETTERS_PER_EDIT characters of the listed name, up to MAX_EDITS.
LETTERS_PER_EDIT = 4
MAX_EDITS = 2

_SAME_NAME, _INITIAL = -1, 0


def _name_distance(entered_key: Column, listed_key: Column) -> Column:
    """Return the distance between two person keys (lower is better), or null if over the limit."""
    abbreviated = regexp_replace(listed_key, r"\A(\S)\S* ", "$1 ")
    n_edits = levenshtein(entered_key, listed_key, MAX_EDITS)
    return (
        when(entered_key == listed_key, _SAME_NAME)
        .when(entered_key == abbreviated, _INITIAL)
        .when(n_edits.between(1, length(listed_key) / LETTERS_PER_EDIT), n_edits)
    )


def match_credits(sheets: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the best ``person`` in ``credits`` and the match ``method`` for each ``sheets`` row.

    A film's credits come from a single page, so they are collected into one array and the join
    does not fan out into candidate pairs.
    """
    credit_struct = struct(
        person_key(col("person")).alias("key"), "credit_role", "person"
    )
    credits_by_film = credits.groupBy("imdb_id").agg(
        collect_list(credit_struct).alias("cast")
    )
    entries = sheets.withColumn("imdb_id", trim("imdb_id"))
    hot_films = HotKeys.measure(entries, "imdb_id", spread_by=["credit_no"])
    entries = compute_once(entries, "typed_key", person_key(col("credited_as")))

    def score_candidate(member: Column) -> Column:
        role_matches = member["credit_role"] == coalesce(
            "credit_role", member["credit_role"]
        )
        distance = when(role_matches, _name_distance(col("typed_key"), member["key"]))
        return struct(distance.alias("distance"), member.alias("member"))

    candidates = F.filter(
        transform("cast", score_candidate), lambda x: x["distance"].isNotNull()
    )
    with_candidates = compute_once(
        hot_films.join(entries, credits_by_film, "left"), "rivals", candidates
    )
    best = array_min("rivals")

    def ties_with_best(candidate: Column) -> Column:
        is_different_person = candidate["member"]["key"] != best["member"]["key"]
        return is_different_person & (candidate["distance"] == best["distance"])

    failure_reason = (
        when(zeroifnull(length("typed_key")) == 0, "no_name")
        .when(isnull("cast"), "no_page")
        .when(best.isNull(), "not_listed")
        .when(exists("rivals", ties_with_best), "ambiguous")
    )
    match_method = (
        when(best["distance"] == _SAME_NAME, "same_name")
        .when(best["distance"] == _INITIAL, "initial")
        .otherwise("misspelt")
    )
    return with_candidates.select(
        "credit_no",
        "imdb_id",
        "credit_role",
        "credited_as",
        when(failure_reason.isNull(), best["member"]["person"]).alias("person"),
        coalesce(failure_reason, match_method).alias("method"),
    )
