"""Predict a film's main genre from its overview with multinomial naive Bayes.

The model is a table with one row per observed word and genre pair, which is joined to the tokenized
overviews. The full vocabulary is used, and neither words nor genres are collected on a single node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_distinct,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from filmyard.operators.skew import HotKeys
from filmyard.workspace import materialize

SMOOTHING = 0.3
# Appended once to every overview, so its counts equal the number of films per genre.
CLASS_PRIOR_TOKEN = ""
# Log probabilities are stored as fixed-point integers so that sums do not depend on row order.
LOG_PROB_SCALE = 10**6


def _explode_words() -> Column:
    words = regexp_extract_all(lower("overview"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_append(words, CLASS_PRIOR_TOKEN)).alias("word")


def _scaled_log(value: Column) -> Column:
    return F.round(log(value) * LOG_PROB_SCALE).cast("long")


def _weights(training: DataFrame) -> DataFrame:
    """Compute the log-likelihood ``gain`` per ``word`` and genre, relative to an unseen word.

    Rows for ``CLASS_PRIOR_TOKEN`` hold the genre's log prior instead, and their ``cost`` is the
    negative log-likelihood of a word unseen in that genre.
    """
    counts = training.select("genre", _explode_words()).groupBy("word", "genre").count()
    counts = materialize(counts, "word-counts")
    count = col("count")
    is_prior = col("word") == CLASS_PRIOR_TOKEN
    vocab_size = counts.agg(count_distinct("word")).scalar()
    genre_totals = counts.groupBy("genre").agg(
        F.sum(when(is_prior, count)).alias("n_films"), F.sum(count).alias("total")
    )
    unseen_cost = _scaled_log(col("total") / SMOOTHING + vocab_size)
    priors = genre_totals.select(
        lit(CLASS_PRIOR_TOKEN), "genre", _scaled_log(col("n_films")), unseen_cost
    )
    word_weights = counts.filter(~is_prior).select(
        "word", "genre", _scaled_log(1 + count / SMOOTHING), lit(0)
    )
    return materialize(
        word_weights.union(priors).toDF("word", "genre", "gain", "cost"), "word-weights"
    )


def predict_genres(training: DataFrame, films: DataFrame) -> DataFrame:
    """Train on rows labelled with a ``genre`` and add ``predicted_genre`` based on ``overview``.

    ``films`` must be keyed by ``row_no``. The prediction is the most likely training genre, with
    ties broken alphabetically, or null if there is no training data.
    """
    weights = _weights(training)
    word_counts = (
        films.select("row_no", _explode_words()).groupBy("row_no", "word").count()
    )
    word_counts = materialize(word_counts, "overview-words")
    count = col("count")
    hot_keys = HotKeys.measure(word_counts, "word", spread_by=["row_no"])
    in_vocab_counts = (
        hot_keys.join(word_counts, weights, "left_semi")
        .groupBy("row_no")
        .agg(F.sum(count).alias("n"))
    )
    genre_scores = (
        hot_keys.join(word_counts, weights)
        .groupBy("row_no", "genre")
        .agg(F.sum(count * col("gain")).alias("gain"), F.max("cost").alias("cost"))
    )
    neg_log_posterior = (col("n") - 1) * col("cost") - col("gain")
    best_genre = F.min(struct(neg_log_posterior, "genre"))["genre"].alias(
        "predicted_genre"
    )
    predictions = (
        genre_scores.join(in_vocab_counts, "row_no").groupBy("row_no").agg(best_genre)
    )
    return films.join(predictions, "row_no", "left").select(
        *films.columns, "predicted_genre"
    )
