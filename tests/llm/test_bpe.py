"""Test that the streaming BPE encoder and decoder match the tokenizers library in bounded memory."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmyard.llm import jobs
from filmyard.llm.bpe import (
    BatchEncoder,
    StreamDecoder,
    StreamEncoder,
    decode_documents,
    encode_documents,
    parsed_tokenizer,
)
from filmyard.llm.merges import MergeList, bytes_to_unicode, read_tokenizer
from filmyard.workspace import create_small_df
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

REFERENCE_TOKENIZER = load_reference_tokenizer(jobs.BYTE_TOKENIZER_FILE)
TOKENIZER = parsed_tokenizer(read_tokenizer(jobs.BYTE_TOKENIZER_FILE))


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def make_merge_list(*rules):
    tokens = [*bytes_to_unicode(), *(rule.replace(" ", "") for rule in rules)]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    return MergeList({"type": "BPE", "vocab": vocabulary, "merges": rules})


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=4), st.integers(1, 9))
def test_encoding_matches_reference_for_any_chunk_size(texts, chunk_size):
    encoder = StreamEncoder(TOKENIZER)
    text = "".join(part * 3 for part in texts)
    ids = [
        token_id
        for start in range(0, len(text), chunk_size)
        for token_id in encoder.feed(text[start:][:chunk_size])
    ]
    assert ids + encoder.feed("", last=True) == library_ids(text)
    id_arrays = BatchEncoder(TOKENIZER).encode(pa.array(texts)).runs()
    assert [id_array.tolist() for id_array in id_arrays] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize(
    "letters", ["a", "etaoinshr", " \n", "=-", "'!", "0123456789", "日本語"]
)
def test_encodes_unbroken_text_in_constant_memory(letters):
    text = "".join(random.Random(4).choices(letters, k=4000))
    encoder, ids = StreamEncoder(TOKENIZER), []
    max_token_length = max(map(len, TOKENIZER.merges.spellings))
    for start in range(0, len(text), 37):
        ids += encoder.feed(text[start : start + 37])
        assert encoder.held <= TOKENIZER.merges.lookahead + max_token_length + 80
    assert ids + encoder.feed("s", last=True) == library_ids(text + "s")


def test_lookahead_follows_merge_chains_of_increasing_rank():
    assert make_merge_list("d e", "c d", "b c", "a b").lookahead == 4
    assert make_merge_list("a b", "b c", "c d", "d e").lookahead == 1


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    rules = []
    while len(rules) < 12:
        left, right = rng.choices(tokens[: rng.randint(3, len(tokens))], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            rules.append(f"{left} {right}")
    merges = make_merge_list(*rules)
    text = bytes(rng.choices(b"abc", k=150))
    full_encoding = merges.apply(text)
    for end in range(len(text)):
        left = end
        for token, expected_token in zip(merges.apply(text[:end]), full_encoding):
            left -= len(merges.spellings[token])
            assert token == expected_token or left < merges.lookahead


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not proper"):
        make_merge_list("ab c", "a b")
    with pytest.raises(ValueError, match="plain byte-level"):
        parsed_tokenizer(read_tokenizer(jobs.WORD_TOKENIZER_FILE))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(90, 255) | st.integers(0, 50_300)))
def test_incremental_decoding_matches_reference(ids):
    decoder = StreamDecoder(TOKENIZER)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], last=True
    )
    assert text == REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)


def test_sample_digests_match_reference(spark, sample_dir):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        parts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        return doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    expected = [
        build_expected_row(*item) for item in load_sample_texts(sample_dir).items()
    ]
    assert_rows_equal(jobs.token_round_trip(spark, sample_dir), expected)


def test_round_trip_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (1, random_line(1, 500) * 400),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents(spark, rows), "ids"),
        jobs.BYTE_TOKENIZER_FILE,
    )
    expected = [
        (doc_id, text or "", library_ids(text), "mine", "mine") for doc_id, text in rows
    ]
    assert_rows_equal(decode_documents(encoded_df, jobs.BYTE_TOKENIZER_FILE), expected)


def test_decoding_skips_null_and_unknown_ids(spark):
    ids_df = create_small_df(
        spark, [(None,), ([],), ([64, None, -1, 10**12, 65],)], "ids array<long>"
    )
    assert_rows_equal(
        decode_documents(ids_df, jobs.BYTE_TOKENIZER_FILE).drop("ids"),
        [("",), ("",), ("ab",)],
    )


def test_empty_input_returns_no_rows(spark):
    encoded_df = encode_documents(make_documents(spark, []), jobs.BYTE_TOKENIZER_FILE)
    assert decode_documents(encoded_df, jobs.BYTE_TOKENIZER_FILE).collect() == []
