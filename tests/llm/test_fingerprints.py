"""Test that Merkle root hashes distinguish texts and that differing subtrees locate the edits."""

import random
from collections import Counter

import pytest

from filmyard.llm.fingerprints import fingerprint_documents, locate_edits
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_line,
    with_conflicting_columns,
)


def make_fingerprints(spark, rows):
    return fingerprint_documents(make_documents(spark, rows))


def count_paragraphs(text, spans):
    return Counter(
        line
        for start, length in spans
        for line in text[start:][:length].splitlines(True)
    )


def test_root_hashes_match_only_for_equal_texts(spark):
    long_text = "\n".join(map(str, range(100_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "b\na\n",
        "ab",
        long_text,
        long_text + ".",
    ]
    rows = [*enumerate(texts), *((None, text) for text in texts[:6]), (3, texts[3])]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "tree", "fingerprint"
    )
    actual = (
        fingerprint_documents(docs_df).select("text", "fingerprint", "`a.b`").collect()
    )
    assert len(actual) == len(rows)
    pairs = {(text or "", root_hash) for text, root_hash, _ in actual}
    assert len(pairs) == len({root_hash for _, root_hash in pairs}) == len(texts) - 1


def test_insertion_changes_only_its_own_section(spark):
    lines = [random_line(n, 5) for n in range(400)]
    texts = ["\n".join(lines), "\n".join([*lines[:9], "inserted", *lines[9:]])]
    old_digests, new_digests = (
        {bytes(section.digest) for section in row.tree.sections}
        for row in make_fingerprints(spark, texts).orderBy("doc_id").collect()
    )
    assert (
        len(old_digests) > 25
        and len(old_digests - new_digests) == 1
        and len(new_digests - old_digests) <= 2
    )


def test_locate_edits_returns_added_and_removed_paragraphs(spark):
    rng = random.Random(9)
    old_texts = []
    new_texts = []
    for _ in range(60):
        lines = [f"é😀 {rng.randrange(30)}\n" for _ in range(rng.randrange(40))]
        old_texts.append("".join(lines))
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(lines))
            lines[position : position + rng.randrange(3)] = ["new\n", "\n"][
                : rng.randrange(3)
            ]
        new_texts.append("".join(lines))
    edits = locate_edits(
        make_fingerprints(spark, old_texts), make_fingerprints(spark, new_texts)
    ).collect()
    assert {row.doc_id for row in edits} == {
        n for n in range(60) if old_texts[n] != new_texts[n]
    }
    for doc_id, similarity, removed, added in edits:
        old_text = old_texts[doc_id]
        new_text = new_texts[doc_id]
        old_counts = Counter(old_text.splitlines(True))
        new_counts = Counter(new_text.splitlines(True))
        assert count_paragraphs(old_text, removed) == old_counts - new_counts
        assert count_paragraphs(new_text, added) == new_counts - old_counts
        n_shared_chars = sum(map(len, (old_counts & new_counts).elements()))
        assert similarity == pytest.approx(
            2 * n_shared_chars / len(old_text + new_text)
        )


def test_locate_edits_handles_edge_case_rows(spark):
    old_df = make_fingerprints(
        spark, [(1, None), *[(2, "a\nb")] * 2, (3, None), (None, "x"), (4, "")]
    )
    new_df = make_fingerprints(spark, [(1, ""), (2, "a\ncd"), (3, "abc"), (None, "y")])
    assert sorted(locate_edits(old_df, new_df).drop("likeness").collect()) == [
        (2, [(2, 1)], [(2, 2)]),
        (3, [], [(0, 3)]),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_fingerprints(spark, [])
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
