"""Tests that the Bloom filter has no false negatives, even when saturated."""

from filmyard.llm import sieves
from filmyard.llm.sieves import bloom_might_contain


def get_candidate_ids(spark, keys_df):
    return {
        row.id
        for row in spark.range(20_000)
        .filter(bloom_might_contain(keys_df, "id"))
        .collect()
    }


def test_matches_all_keys_with_few_false_positives(spark):
    candidate_ids = get_candidate_ids(spark, spark.range(0, 20_000, 20))
    assert candidate_ids >= set(range(0, 20_000, 20))
    assert len(candidate_ids) < 2000


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieves, "MAX_SIEVE_CELLS", 3)
    assert get_candidate_ids(spark, spark.range(0, 20_000, 20)) >= set(
        range(0, 20_000, 20)
    )


def test_empty_filter_matches_nothing(spark):
    assert get_candidate_ids(spark, spark.range(0)) == set()
