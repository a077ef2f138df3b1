"""Tests that ProbMinHash estimates probability Jaccard similarity and clusters match brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from filmyard.llm import near_dedup
from filmyard.llm.batches import mix64
from filmyard.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    mark_near_duplicates,
    prob_minhash,
    probability_jaccard_similarity,
    similarity_upper_bounds,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    make_documents,
    get_physical_plan,
    random_line,
    with_conflicting_columns,
    random_words,
)


def reference_probability_jaccard(left, right):
    all_keys = left.keys() | right.keys()
    weight_pair_counts = Counter(
        (left[key], right[key]) for key in left.keys() & right.keys()
    )
    return sum(
        n / sum(max(left[key] / x, right[key] / y) for key in all_keys)
        for (x, y), n in weight_pair_counts.items()
    )


def to_weighted_arrays(counts):
    elements = mix64(np.array(list(counts), np.uint64))
    order = elements.argsort()
    return elements[order], np.array(list(counts.values()))[order]


def brute_force_classes(texts):
    token_lists = [text.lower().split() for text in texts]
    shingle_counts = [
        Counter(tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1)))
        for tokens in token_lists
    ]
    class_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            reference_probability_jaccard(shingle_counts[i], shingle_counts[j])
            >= 0.8 - 1e-12
        ):
            low, high = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    return class_ids


def apply_random_edits(words, rng, n_edits):
    edited = list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize("seed", range(5))
def test_signature_collision_rate_matches_similarity(seed):
    rng = random.Random(seed)
    elements = range(1, 3**seed + 3)
    left, right = (
        Counter(
            {element: rng.choice([1, 1, 2, 30]) for element in rng.sample(elements, n)}
        )
        for n in (3**seed, 3**seed + 1)
    )
    weighted_sets = [to_weighted_arrays(left), to_weighted_arrays(right)]
    assert probability_jaccard_similarity(*weighted_sets) == pytest.approx(
        reference_probability_jaccard(left, right)
    )
    assert (
        similarity_upper_bounds(weighted_sets[0], weighted_sets)[1]
        >= probability_jaccard_similarity(*weighted_sets) - 1e-12
    )
    left_sig, right_sig = prob_minhash(weighted_sets, 4096)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        reference_probability_jaccard(left, right), abs=0.03
    )
    assert np.array_equal(prob_minhash(weighted_sets[:1], 4096)[0], left_sig)


def test_default_bands_have_low_false_negative_rate():
    assert NearDuplicateSettings().miss_probability < 1e-4


def test_clusters_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    shared_passage = random_words("passage", 80)
    texts = []
    for seed in range(8):
        variants = [random_words(seed, 120) + random_words(seed, 10) * (seed % 3)]
        for _ in range(14):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randrange(5))
            )
        texts += [
            *map(" ".join, variants),
            " ".join(shared_passage + random_words(-seed - 1, 40)),
        ]
    texts += [
        texts[0].upper(),
        random_line("at", 44),
        random_line("at", 54),
        random_line("no", 43),
        random_line("no", 54),
    ]
    rng.shuffle(texts)
    class_ids = brute_force_classes(texts)
    assert 20 < len(set(class_ids)) < 90
    expected = [
        (n, class_id, class_ids.count(class_id), n != class_id)
        for n, class_id in enumerate(class_ids)
    ]
    marked_df = mark_near_duplicates(
        make_documents(spark, texts), NearDuplicateSettings(block_texts=3)
    )
    assert_rows_equal(marked_df.drop("text"), expected)


def test_large_cluster_avoids_pair_explosion(spark, monkeypatch):
    shuffled_row_counts = []
    original_links = near_dedup._links

    def spy_links(tiles_df, *args):
        shuffled_row_counts.append(tiles_df.selectExpr("explode(tiles)").count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    texts = [f"{random_line('group', 100)} variant{n % 400}" for n in range(800)]
    settings = NearDuplicateSettings(block_texts=16)
    assert_rows_equal(
        drop_near_duplicates(make_documents(spark, texts), settings), [(0, texts[0])]
    )
    assert sum(shuffled_row_counts) < 3 * 400


def test_drop_shuffles_rows_once_after_map_side_deduplication(spark, as_if_large):
    docs = spark.range(900, numPartitions=3).selectExpr(
        "id % 3 AS doc_id", "'copy' AS text"
    )
    deduped_df = drop_near_duplicates(docs)
    plan_nodes = re.findall("Exchange|Partial", get_physical_plan(deduped_df))
    assert plan_nodes == ["Exchange", "Partial", "Exchange"]
    assert_rows_equal(deduped_df, [(0, "copy")])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = random_line("long", 100_000)
    cases = [
        (None, "Two words", 7, True),
        (7, "two  words", 7, False),
        (7, "two  words", 7, False),
        (7, "other words", 7, False),
        (None, "no id", None, False),
        (1, None, 1, False),
        (2, "", 1, True),
        (3, " \n", 1, True),
        (4, long_text, 4, False),
        (5, f"{long_text} more", 4, True),
        (6, f"{long_text[:400_000]} {random_line('other end', 50_000)}", 6, False),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [case[:2] for case in cases]), "doc", "first", "class_id"
    )
    marked_df = mark_near_duplicates(docs).select(
        "doc_id", "text", "class_id", "is_duplicate", "doc"
    )
    assert_rows_equal(marked_df, [(*case, "mine") for case in cases])
    expected_deduped = {(*case[:2], *["mine"] * 5) for case in cases if not case[3]}
    assert_rows_equal(drop_near_duplicates(docs), expected_deduped)


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_documents(spark, [])).collect() == []
