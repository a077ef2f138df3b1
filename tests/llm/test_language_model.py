"""Tests that the sharded language model matches the smoothing formula."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from filmyard.llm import jobs
from filmyard.llm.backoff import SmoothingConfig
from filmyard.llm.language_model import score_documents, train_language_model
from filmyard.statements import load_sql
from tests.comparing import assert_matches_sql, assert_rows_equal, connect
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

BOUNDARY_TOKEN = " "


def ngrams(text, order):
    """Return the n-gram ending at each token, truncated at the start of the text."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = [BOUNDARY_TOKEN, *re.findall(r"[^ \t-\r]+", lowered), BOUNDARY_TOKEN]
    return [
        tuple(tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


class ReferenceModel:
    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        full_grams = [gram for text in texts for gram in ngrams(text, smoothing.order)]
        self.counts = Counter(
            gram[start:] for gram in full_grams for start in range(len(gram))
        )
        self.vocabulary = [gram[0] for gram in self.counts if len(gram) == 1]
        self.total = len(full_grams) + len(self.vocabulary) + 1

    def probability(self, gram):
        if len(gram) == 1:
            return (self.counts[gram] + 1) / self.total
        prior = self.smoothing.prior_tokens
        backoff_weight = self.smoothing.backoff_share
        backoff_prob = self.probability(gram[1:])
        smoothed_prob = (self.counts[gram] + prior * backoff_prob) / (
            self.counts[gram[:-1]] + prior
        )
        return (1 - backoff_weight) * smoothed_prob + backoff_weight * backoff_prob

    def scores(self, text):
        grams = ngrams(text, self.smoothing.order)
        return (
            len(grams),
            sum(gram[-1:] in self.counts for gram in grams),
            sum(math.log10(self.probability(gram[-1:])) for gram in grams),
            sum(math.log10(self.probability(gram)) for gram in grams),
        )


def random_texts(seed, vocabulary, count):
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(len(vocabulary))]
    return [" ".join(rng.choices(vocabulary, weights, k=n % 40)) for n in range(count)]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    smoothing = SmoothingConfig(order, prior_tokens=2.0)
    train_texts = [*random_texts(1, "abcDÉfgh", 120), None, "a b", "a b"]
    rows = [
        *enumerate(
            [*random_texts(2, "abcdéÉxy", 50), *train_texts[:20], *EDGE_CASE_TEXTS]
        )
    ]
    rows += [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, " ".join(random_texts(3, "abcx", 2000))),
    ]
    model = train_language_model(
        make_documents(spark, train_texts), smoothing, block_tokens=200
    )
    assert model.n_shards > 2
    docs = with_conflicting_columns(
        make_documents(spark, rows), "score", "block", "tokens"
    )
    reference = ReferenceModel(train_texts, smoothing)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    assert_rows_equal(
        score_documents(docs, model, block_tokens=300).drop("perplexity"), expected
    )


@pytest.mark.parametrize(
    "history", [(BOUNDARY_TOKEN,), (BOUNDARY_TOKEN, "a"), ("a", "b"), ("unknown", "a")]
)
def test_reference_probabilities_sum_to_one(history):
    reference = ReferenceModel(random_texts(1, "abcd", 60), SmoothingConfig(order=3))
    total = sum(
        reference.probability((*history, token))
        for token in [*reference.vocabulary, "unknown"]
    )
    assert total == pytest.approx(1)


def test_sample_baseline_matches_sql_and_model_beats_it_on_held_out_texts(
    spark, sample_dir
):
    scores_df = jobs.language_model_scores(spark, sample_dir)
    connection = connect(sample_dir, ["documents"])
    connection.create_function(
        "crc32", lambda value: zlib.crc32(value.encode()), ["VARCHAR"], "BIGINT"
    )
    assert_matches_sql(
        scores_df.drop("score", "perplexity"), connection, load_sql("unigram_scores")
    )
    held_out = scores_df.filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.75 * len(held_out)
    assert sum(row.score - row.base_score for row in held_out) > 0


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).collect() == []
    assert_rows_equal(
        score_documents(make_documents(spark, ["a b"]), model),
        [(0, 3, 0, 0.0, 0.0, 1.0)],
    )
