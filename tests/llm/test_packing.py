"""Tests that packing places every token exactly once, with bounded memory and little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from filmyard.llm import jobs
from filmyard.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_tokenizer,
    random_line,
    load_sample_texts,
    with_conflicting_columns,
)

REFERENCE_TOKENIZER = load_reference_tokenizer(jobs.BYTE_TOKENIZER_FILE)


def encode_with_eos(text):
    return [
        *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]


def make_document_piece(length):
    return Piece(length, length, 0, bytes(4 * length))


def sequence_lengths(pieces):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def test_places_piece_in_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(
        PackingConfig(sequence_length=10, open_windows=2, max_padding=10)
    )
    closed_windows = [
        window
        for length in (5, 7, 2, 6, 4)
        for window in packer.place(make_document_piece(length))
    ]
    assert [[piece.length for piece in window.pieces] for window in closed_windows] == [
        [7, 2],
        [6, 4],
    ]
    assert [window.room for window in packer.open] == [5]


def test_open_windows_padding_and_document_splits_are_bounded():
    rng, config, closed_windows = random.Random(8), PackingConfig(), []
    packer = BestFitPacker(config)
    lengths = [min(int(rng.lognormvariate(6, 1)), 2048) for _ in range(9000)]
    for length in lengths:
        closed_windows += packer.place(make_document_piece(length))
        assert len(packer.open) <= config.open_windows
    closed_windows += packer.drain()
    assert sum(
        config.sequence_length - window.room for window in closed_windows
    ) == sum(lengths)
    assert all(0 <= window.room <= config.max_padding for window in closed_windows[:-1])
    assert sum(len(window.pieces) for window in closed_windows) < 1.1 * len(lengths)


def test_packs_all_sample_tokens(spark, sample_dir):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    ids_by_doc = {
        n: encode_with_eos(text) for n, text in load_sample_texts(sample_dir).items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda p: p.start):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert all(2032 <= length <= 2048 for length in sequence_lengths(pieces)[1:])


def test_multilevel_merge_preserves_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, random_line(3, 5000)),
    ]
    rows += [(n, random_line(n, n % 17)) for n in range(20, 120)]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "ids", "packer", "sequence_id"
    ).repartition(5)
    config = PackingConfig(sequence_length=64, open_windows=3, max_padding=2, fan_in=2)
    packed_df = pack_documents(
        docs, jobs.BYTE_TOKENIZER_FILE, jobs.EOS_TOKEN_ID, config
    )
    pieces = packed_df.collect()
    assert all(62 <= length <= 64 for length in sequence_lengths(pieces)[1:])

    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_tokens = Counter(
        (piece.doc_id, piece.start + n, sequences[piece.sequence_id][piece.offset + n])
        for piece in pieces
        for n in range(piece.length)
    )
    assert packed_tokens == Counter(
        (n, *pair) for n, text in rows for pair in enumerate(encode_with_eos(text))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents(spark, []), jobs.BYTE_TOKENIZER_FILE, jobs.EOS_TOKEN_ID
        ).collect()
        == []
    )


def test_rejects_invalid_fan_in():
    with pytest.raises(ValueError, match="no room"):
        PackingConfig(fan_in=1)
