"""Tests that the token-counting transducer matches the ``tokenizers`` library."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmyard.llm import jobs, token_counts
from filmyard.llm.merges import read_tokenizer
from filmyard.llm.token_counts import (
    count_batch_tokens,
    count_tokens,
    compute_prefix_counts,
    shared_transducer,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_tokenizer,
    random_line,
    load_sample_texts,
    edge_case_text_strategy,
    with_conflicting_columns,
)

REFERENCE_TOKENIZER = load_reference_tokenizer(jobs.WORD_TOKENIZER_FILE)
TRANSDUCER = shared_transducer(read_tokenizer(jobs.WORD_TOKENIZER_FILE))


def library_count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=100, deadline=None)
@given(st.lists(edge_case_text_strategy, min_size=5, max_size=20))
def test_counts_match_library_for_arbitrary_text(texts):
    assert count_batch_tokens(TRANSDUCER, texts).tolist() == list(
        map(library_count, texts)
    )


@pytest.mark.parametrize("chunk_symbols", [1, 3, 16])
def test_transition_maps_compose_with_mispredicted_entry_states(
    monkeypatch, chunk_symbols
):
    monkeypatch.setattr(token_counts, "CHUNK_SYMBOLS", chunk_symbols)
    monkeypatch.setattr(token_counts, "LOOKBACK_SYMBOLS", 1)
    monkeypatch.setattr(token_counts, "MAX_KEPT_TRANSITIONS", 0)
    long_word = "".join(random.Random(5).choices("etaoinshr", k=3000))
    texts = [*EDGE_CASE_TEXTS[1:], long_word, random_line(5, 200)]
    assert count_batch_tokens(TRANSDUCER, texts).tolist() == list(
        map(library_count, texts)
    )


def test_prefix_scan_matches_sequential_evaluation():
    rng = np.random.default_rng(6)
    next_states = rng.integers(0, 4, (37, 4))
    counts = rng.integers(0, 9, (37, 4))
    state, totals = 0, [0]
    for chunk in range(37):
        totals.append(totals[-1] + counts[chunk, state])
        state = next_states[chunk, state]
    assert compute_prefix_counts(next_states, counts).tolist() == totals[1:]


def test_state_size_is_bounded_for_long_words():
    state = token_counts.SPACE
    for letter in random.Random(7).choices("etaoinshr", k=3000) + ["a"] * 500:
        state, _ = TRANSDUCER.rules.transition(state, ord(letter))
        assert len(state) < 64


def test_sample_counts_match_library(spark, sample_dir):
    reference_counts = (
        (n, text, library_count(text))
        for n, text in load_sample_texts(sample_dir).items()
    )
    expected = [
        (n, len(text.encode()), count, count > 2048)
        for n, text, count in reference_counts
    ]
    assert_rows_equal(jobs.token_counts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (1, random_line(1, 500) * 600),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "n_tokens")
    expected = [(doc_id, library_count(text), "mine", "mine") for doc_id, text in rows]
    assert_rows_equal(
        count_tokens(docs, jobs.WORD_TOKENIZER_FILE).drop("text"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(make_documents(spark, []), jobs.WORD_TOKENIZER_FILE).collect()
        == []
    )
