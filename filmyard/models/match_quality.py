"""Probabilistic record linkage of pages and catalogue rows sharing an id (Fellegi and Sunter 1969).

Each pair belongs to one of three latent classes: a match, different films with the same title (such
as a remake), or unrelated films. No labels are needed. Deliberately mismatched pairs estimate how
often fields agree by chance (u-probabilities), and expectation maximisation on the candidate pairs
estimates the class proportions and how often fields agree for a match (m-probabilities). Spark
first aggregates the pairs into at most 4^5 agreement patterns.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    greatest,
    lag,
    length,
    levenshtein,
    lit,
    log,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
    year,
)

from filmyard.functions.names import normalize_title, normalize_text
from filmyard.workspace import materialize, create_small_df

# Maps each comparison field to its (page column, catalogue column).
COMPARISON_FIELDS = {
    "title": ("title_wiki", "title_kaggle"),
    "year": ("release_date_wiki", "release_date_kaggle"),
    "runtime": ("running_time", "runtime"),
    "budget": ("budget_wiki", "budget_kaggle"),
    "revenue": ("box_office", "revenue"),
}
AGREEMENT_LEVELS = ("same", "close", "different")
UNKNOWN_LEVEL = len(AGREEMENT_LEVELS)

# Prior pseudo-counts per agreement level, for matches and non-matches.
MATCH_PRIOR = np.array([8.0, 1.5, 0.5])
NON_MATCH_PRIOR = np.array([0.5, 1.5, 8.0])
# Prior pseudo-counts per class: match, same-title non-match, unrelated.
CLASS_PRIOR = np.array([9.0, 0.5, 0.5])
EM_ITERATIONS = 50
NEGATIVE_SAMPLE_GROUP_SIZE = 64


def _agreement_level(
    distance: Column, same_threshold: float, close_threshold: float
) -> Column:
    return (
        when(distance <= same_threshold, 0)
        .when(distance <= close_threshold, 1)
        .when(distance.isNotNull(), 2)
        .otherwise(UNKNOWN_LEVEL)
    )


def _comparison_fields(source_index: int) -> Column:
    """Build a struct of one source's normalised comparison fields, with nulls where missing."""
    title, date, *numeric_cols = (
        F.col(columns[source_index]) for columns in COMPARISON_FIELDS.values()
    )
    normalized_title = nullif(normalize_text(normalize_title(title)), lit(""))
    values = [
        normalized_title,
        year(date),
        *(when(col > 0, log(col)) for col in numeric_cols),
    ]
    return struct(
        *(
            value.alias(name)
            for name, value in zip(COMPARISON_FIELDS, values, strict=True)
        )
    )


def _agreement_pattern(page: Column, catalog_row: Column) -> Column:
    """Return an array with the agreement level of each comparison field."""

    def abs_diff(field: str) -> Column:
        return F.abs(page[field] - catalog_row[field])

    max_title_length = greatest(length(page["title"]), length(catalog_row["title"]))
    return array(
        _agreement_level(
            levenshtein(page["title"], catalog_row["title"]) / max_title_length, 0, 0.25
        ),
        _agreement_level(abs_diff("year"), 0, 2),
        _agreement_level(abs_diff("runtime"), 0.02, 0.12),
        _agreement_level(abs_diff("budget"), 0.05, 0.4),
        _agreement_level(abs_diff("revenue"), 0.05, 0.4),
    )


def _sample_negative_pairs(features: DataFrame) -> DataFrame:
    """Return non-match patterns by pairing each catalogue row with the prior page in hash order."""
    n_groups = max(1, features.count() // NEGATIVE_SAMPLE_GROUP_SIZE)
    row_hash = xxhash64("row_no")
    window = Window.partitionBy(pmod(row_hash, lit(n_groups))).orderBy(row_hash)
    previous_film = lag(struct("imdb_id", "page")).over(window)
    return (
        features.withColumn("stranger", previous_film)
        .filter(F.col("stranger.imdb_id") != F.col("imdb_id"))
        .select(
            _agreement_pattern(F.col("stranger.page"), F.col("row")).alias("pattern")
        )
    )


def _count_patterns(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct agreement patterns and their counts."""
    counts = df.groupBy("pattern").count().collect()
    patterns = np.array([pattern for pattern, _ in counts], dtype=int).reshape(
        -1, len(COMPARISON_FIELDS)
    )
    return patterns, np.array([n for _, n in counts], dtype=float)


def _one_hot_encode(patterns: np.ndarray) -> np.ndarray:
    """One-hot encode as (pattern, field, level). Unknown fields are all zero: no evidence."""
    return patterns[:, :, None] == np.arange(len(AGREEMENT_LEVELS))


def _estimate_level_probabilities(
    patterns: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each field's distribution over agreement levels from weighted patterns."""
    totals = np.einsum("pfl,p->fl", _one_hot_encode(patterns), weights) + prior
    return totals / totals.sum(axis=1, keepdims=True)


def _fit_match_probabilities(
    candidates: DataFrame, negatives: DataFrame
) -> list[tuple[list[int], float]]:
    """Fit the model with EM and return each candidate pattern with its match probability."""
    u_probs = _estimate_level_probabilities(
        *_count_patterns(negatives), NON_MATCH_PRIOR
    )
    patterns, counts = _count_patterns(candidates)
    is_title = np.array([[field == "title"] for field in COMPARISON_FIELDS])
    m_probs = np.tile(MATCH_PRIOR / MATCH_PRIOR.sum(), (len(COMPARISON_FIELDS), 1))
    class_weights = CLASS_PRIOR
    for _ in range(EM_ITERATIONS):
        same_title_probs = np.where(is_title, m_probs, u_probs)
        log_probs = np.log([m_probs, same_title_probs, u_probs])
        joint = class_weights * np.exp(
            np.einsum("pfl,kfl->pk", _one_hot_encode(patterns), log_probs)
        )
        posteriors = joint / joint.sum(axis=1, keepdims=True)
        class_weights = counts @ posteriors + CLASS_PRIOR
        m_probs = _estimate_level_probabilities(
            patterns, counts * posteriors[:, 0], MATCH_PRIOR
        )
    return list(zip(patterns.tolist(), posteriors[:, 0].tolist(), strict=True))


def score_pairs(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each pair's ids, ``keep`` columns, per-field agreement and ``match_probability``."""
    passthrough_cols = ["row_no", "rec_no", "imdb_id", *keep]
    normalized = pairs.select(
        *passthrough_cols,
        _comparison_fields(0).alias("page"),
        _comparison_fields(1).alias("row"),
    )
    features = materialize(normalized, "pair-facts")
    candidates = features.withColumn(
        "pattern", _agreement_pattern(F.col("page"), F.col("row"))
    )
    schema = "pattern array<int>, match_probability double"
    match_probs = create_small_df(
        pairs.sparkSession,
        _fit_match_probabilities(candidates, _sample_negative_pairs(features)),
        schema,
    )

    labels = lit([*AGREEMENT_LEVELS, "unknown"])
    pattern = F.col("pattern")
    return candidates.join(broadcast(match_probs), "pattern").select(
        *passthrough_cols,
        *(
            labels[pattern[index]].alias(f"{field}_agreement")
            for index, field in enumerate(COMPARISON_FIELDS)
        ),
        "match_probability",
    )
