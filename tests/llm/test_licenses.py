"""Tests that license scanning matches a brute-force comparison of all windows and templates."""

import random

import pytest

from filmyard.llm import jobs
from filmyard.llm.license_notices import STANDARD_NOTICES
from filmyard.llm.licenses import ScanSettings, scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_line,
    load_sample_texts,
    with_conflicting_columns,
    random_words,
)

SAMPLE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
}


def max_containment(text, template, stride):
    text_shingles, template_shingles = (
        list(zip(words, words[1:], words[2:])) for words in (text, template)
    )
    windows = (
        set(text_shingles[start : start + 2 * stride])
        for start in range(0, len(text_shingles), stride)
    )
    return max(len(window & set(template_shingles)) for window in windows) / len(
        set(template_shingles)
    )


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    texts, n_found = load_sample_texts(sample_dir), 0
    for doc_id, licenses, _ in jobs.license_findings(spark, sample_dir).collect():
        expected = {
            name for name, notice in SAMPLE_NOTICES.items() if notice in texts[doc_id]
        }
        assert expected == set(licenses)
        n_found += len(expected)
    assert n_found > 10


def test_detects_standard_notices_at_any_offset_and_distinguishes_similar_licenses(
    spark,
):
    cases = [
        (
            name,
            ". ".join(
                (
                    random_line(n, n),
                    notice.upper().replace(" ", "\n # ", 2),
                    random_line(0, n),
                )
            ),
        )
        for name, notices in STANDARD_NOTICES.items()
        for notice in notices
        for n in range(0, 70, 3)
    ]
    result = scan_licenses(make_documents(spark, [text for _, text in cases]))
    assert_rows_equal(
        result.select("doc_id", "licenses"),
        [(n, [case[0]]) for n, case in enumerate(cases)],
    )


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_edited_notices_match_brute_force(spark, rows_per_band):
    rng, texts = random.Random(10), []
    templates = {32: random_words("short", 25), 128: random_words("long", 90)}
    for n in range(150):
        notice_words = list(rng.choice(list(templates.values())))
        for _ in range(rng.randrange(len(notice_words) // 7)):
            position = rng.randrange(len(notice_words))
            notice_words[position : position + rng.randrange(2)] = ["edited"]
        texts.append(
            random_words(n, rng.randrange(300))
            + notice_words
            + random_words(-n, rng.randrange(9))
        )
    expected = [
        (n, str(stride), containment)
        for n, text in enumerate(texts)
        for stride, template in templates.items()
        if (containment := max_containment(text, template, stride)) >= 0.8
    ]
    assert 50 < len(expected) < 140
    notices = {
        str(stride): [" ".join(template)] for stride, template in templates.items()
    }
    docs = make_documents(spark, list(map(" ".join, texts)))
    result = scan_licenses(docs, notices, ScanSettings(rows_per_band=rows_per_band))
    matches_df = result.selectExpr("doc_id", "inline(license_matches)")
    assert_rows_equal(
        matches_df.groupBy("doc_id", "license").max("containment"), expected
    )


def test_band_count_meets_false_negative_bound():
    n_bands = ScanSettings().bands_for(n_shingles=10, window=32)
    similarity = 8 / 34
    assert (1 - similarity) ** n_bands <= 1e-6 < (1 - similarity) ** (n_bands - 1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    license_id = "LicenseRef-All-Rights-Reserved"
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "all rights"), (21, "reserved")]
    expected = [(doc_id, [], []) for doc_id, _ in rows]
    for doc_id, offset in ((None, 0), (1, 2), (1, 2), (2, 200_000)):
        rows.append((doc_id, f"{random_line(0, offset)} All rights reserved"))
        expected.append((doc_id, [license_id], [(offset, offset + 3, license_id, 1.0)]))
    result = scan_licenses(
        with_conflicting_columns(
            make_documents(spark, rows), "licenses", "license_matches"
        )
    )
    assert result.select("doc_id", "licenses", "license_matches").collect() == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="shorter than a shingle"):
        scan_licenses(make_documents(spark, []), {"Own": ["too short"]})
