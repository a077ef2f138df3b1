"""Tests that line deduplication matches a brute-force comparison of all line pairs."""

import random
import re
from contextlib import ExitStack
from fractions import Fraction
from functools import reduce
from operator import xor

import pytest

from filmyard.llm import line_dedup
from filmyard.llm.corpus import wrap_documents
from filmyard.llm.line_dedup import dedupe_lines
from filmyard.session import setting
from filmyard.workspace import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    make_documents,
    get_physical_plan,
    random_line,
    with_conflicting_columns,
    random_words,
)


def word_set(line):
    return set(re.findall(r"[^ \t\r]+", line))


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def brute_force_dedup(texts, threshold):
    seen_word_sets = []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            words = word_set(line)
            if not words or all(
                jaccard(words, seen) < threshold for seen in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def make_near_duplicate_lines():
    """Build texts from chains of edited lines near the threshold, covering both bitmap widths."""
    rng, vocabulary, lines = (
        random.Random(2),
        random_words("vocabulary", 900),
        ["", " \r"] * 5,
    )
    for size in (1, 2, 4, 5, 9, 10, 20, 45, 70, 75, 140, 400):
        variants = [rng.sample(vocabulary[: 6 + 2 * size], size)]
        for _ in range(30):
            base = rng.choice(variants)
            edit_limit = size // 6 + 2
            retained_words = rng.sample(
                base, max(1, len(base) - rng.randrange(edit_limit))
            )
            variants.append(
                retained_words + rng.sample(vocabulary, rng.randrange(edit_limit))
            )
        lines += map(" ".join, variants)
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


@pytest.fixture
def stored(monkeypatch):
    """Record the label, physical plan and row count of each DataFrame the operator materializes."""
    calls, materialize = [], line_dedup.materialize

    def spy_materialize(df, label, **options):
        materialized_df = materialize(df, label, **options)
        calls.append((label, get_physical_plan(df), materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    return calls


@pytest.mark.parametrize(("threshold", "passes"), [("0.8", 2), ("0.5", 1)])
def test_similarity_join_matches_brute_force(spark, as_if_large, threshold, passes):
    texts = make_near_duplicate_lines()
    rows = dedupe_lines(
        make_documents(spark, texts), float(threshold), passes
    ).collect()
    assert sorted(row[:3] for row in rows) == list(
        brute_force_dedup(texts, Fraction(threshold))
    )
    for row in rows:
        for line_no, match_doc_id, match_line_no, similarity in row.removed_lines:
            assert (match_doc_id, match_line_no) < (row.doc_id, line_no)
            removed_words = word_set(texts[row.doc_id].split("\n")[line_no])
            match_words = word_set(texts[match_doc_id].split("\n")[match_line_no])
            assert (
                similarity
                == float(jaccard(removed_words, match_words))
                >= float(threshold)
            )


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, stored):
    texts = [f"{random_line('crowd', 30)} variant{n}" for n in range(600)]
    result = dedupe_lines(make_documents(spark, texts), passes=1)
    assert_rows_equal(result.where("text != ''").select("doc_id"), [(0,)])
    assert max(
        n_rows for label, _, n_rows in stored if label != "crowd-members"
    ) <= len(texts)
    plans = [get_physical_plan(result), *(plan for _, plan, _ in stored)]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(plans))


@pytest.mark.parametrize(("size", "n_kinds"), [(15, 15), (9, 1)])
def test_near_duplicates_dissimilar_to_first_lines_avoid_pair_explosion(
    spark, stored, size, n_kinds
):
    base = random_words("kinds", size)
    cluster_size = 900 // n_kinds
    texts = [
        " ".join([*base[:cluster], f"variant{cluster}-{n}", *base[cluster + 1 :]])
        for cluster in range(n_kinds)
        for n in range(cluster_size)
    ]
    retained_df = dedupe_lines(make_documents(spark, texts), passes=1).where(
        "text != ''"
    )
    assert_rows_equal(
        retained_df.select("doc_id"),
        [(cluster * cluster_size,) for cluster in range(n_kinds)],
    )
    assert max(n_rows for _, _, n_rows in stored) <= 4 * len(texts)


def test_only_lines_with_candidate_matches_are_rematerialized(spark, stored):
    near_duplicates = [f"{random_line('crowd', 30)} variant{n}" for n in range(20)]
    texts = [
        *near_duplicates,
        "a copied line",
        "a copied line",
        *(random_line(n, 12) for n in range(1000)),
    ]
    emptied_df = dedupe_lines(make_documents(spark, texts), passes=1).where("text = ''")
    assert_rows_equal(emptied_df.select("doc_id"), [(n,) for n in (*range(1, 20), 21)])
    assert [label for label, _, n_rows in stored if n_rows > len(texts) / 4] == [
        "lines"
    ]


def test_heavily_duplicated_row_uses_skew_join(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=4).selectExpr(
        "9L", "'a shared line\\nthe rest'"
    )
    docs = make_documents(spark, ["a shared line"]).union(duplicates_df)
    with ExitStack() as stack:
        for name in (
            "skewJoin.skewedPartitionThresholdInBytes",
            "advisoryPartitionSizeInBytes",
        ):
            stack.enter_context(setting(spark, f"spark.sql.adaptive.{name}", "1k"))
        result = dedupe_lines(docs, passes=1)
        texts = sorted(row.text for row in result.collect())
    assert texts == ["a shared line", *["the rest"] * 4000]
    assert "skew=true" in get_physical_plan(result)


def test_small_input_splits_do_not_increase_partition_count(
    spark, tmp_path, monkeypatch
):
    partition_counts = {}
    materialize = line_dedup.materialize

    def spy_materialize(df, label, **options):
        if label == "lines":
            partition_counts[label] = df.rdd.getNumPartitions()
        return materialize(df, label, **options)

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    path = str(tmp_path / "documents")
    split_size_conf = "spark.sql.files.maxPartitionBytes"
    make_documents(spark, [random_line(n % 299, 30) for n in range(300)]).coalesce(
        1
    ).write.parquet(path)
    with setting(spark, split_size_conf, "4k"):
        result = dedupe_lines(spark.read.parquet(path), passes=1)
        assert spark.conf.get(split_size_conf) == "4k"
    assert partition_counts == {"lines": 1}
    assert_rows_equal(result.where("text = ''").select("doc_id"), [(299,)])


def test_counts_and_orders_words_in_single_input_scan(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_by_label = {}
    materialize = line_dedup.materialize

    def count_read(row):
        rows_read.add(1)
        return row

    def spy_materialize(df, label, **options):
        materialized_df = materialize(df, label, **options)
        rows_read_by_label[label] = rows_read.value
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    texts = [random_line(n % 19, 30) for n in range(20)]
    source_rdd = spark.sparkContext.parallelize(enumerate(texts), 1).map(count_read)
    result = dedupe_lines(source_rdd.toDF("doc_id long, text string"), passes=1)
    assert rows_read_by_label["lines"] == len(texts)
    assert_rows_equal(result.where("text = ''").select("doc_id"), [(19,)])


def test_unpersists_hashes_after_materializing_lines(spark, monkeypatch):
    docs = make_documents(spark, ["a few words"])
    cached_stages = []
    materialize = line_dedup.materialize
    hashed_df = line_dedup._hash_lines(wrap_documents(docs).select("doc", "text"))

    def spy_materialize(df, label, **options):
        if hashed_df.storageLevel.useDisk:
            cached_stages.append((label, hashed_df.storageLevel.useMemory))
        return materialize(df, label, **options)

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    dedupe_lines(docs, passes=1)
    assert cached_stages == [("lines", False)]


def test_only_large_sets_get_per_quarter_bitmaps(spark):
    def build_bitmap(hashes):
        bits = reduce(xor, (1 << word % 64 for word in hashes), 0)
        return bits - (bits >> 63 << 64)

    rng = random.Random(4)
    hash_sets = [
        [rng.getrandbits(56) for _ in range(size)] for size in (*range(1, 70), 140, 500)
    ]
    df = create_small_df(
        spark, [(len(s), s) for s in hash_sets], "size long, words array<long>"
    )
    expected = []
    for hashes in hash_sets:
        quarter_bitmaps = [
            build_bitmap(word for word in hashes if word >> 54 == n) for n in (1, 2, 3)
        ]
        is_large = len(hashes) > line_dedup.MAX_SMALL_SET_SIZE
        expected.append(
            (
                len(hashes),
                build_bitmap(hashes),
                *(quarter_bitmaps if is_large else [None] * 3),
            )
        )
    assert_rows_equal(
        line_dedup._with_bitmaps(df).select(*line_dedup.BOUND_COLUMNS), expected
    )


def test_sorted_token_array_has_non_nullable_elements(spark):
    docs = wrap_documents(make_documents(spark, ["a few words"]))
    with setting(spark, line_dedup.SUBQUERY_IN_LAMBDA_CONF, "true"):
        profiles_df = line_dedup._build_line_profiles(docs, Fraction(4, 5))
    assert not profiles_df.schema["head"].dataType.containsNull


def test_bitmap_flips_one_bit_per_word_for_any_set_size(spark):
    rng = random.Random(3)
    hash_sets = [
        [rng.getrandbits(56) for _ in range(size)] for size in (*range(70), 500)
    ]
    df = create_small_df(spark, list(enumerate(hash_sets)), "n long, words array<long>")
    bitmaps = (
        df.orderBy("n")
        .select(line_dedup._build_bitmap("words").alias("bitmap"))
        .collect()
    )
    expected = [
        reduce(xor, (1 << word % 64 for word in hashes), 0) for hashes in hash_sets
    ]
    assert [row.bitmap % 2**64 for row in bitmaps] == expected


def test_duplicate_rows_report_each_removed_line_once(spark):
    duplicate_rows = [(n, "a copied line\na b c d e") for n in range(1, 200)]
    docs = make_documents(spark, [(0, "a copied line\na b c d"), *duplicate_rows * 8])
    result = (
        dedupe_lines(docs, passes=1).where("doc_id > 0").orderBy("doc_id").collect()
    )
    reports = [
        (row.n_removed_lines, [*map(tuple, row.removed_lines)]) for row in result
    ]
    assert reports[:8] == [(2, [(0, 0, 0, 1.0), (1, 0, 1, 0.8)])] * 8
    assert reports[8:] == [(2, [(0, 0, 0, 1.0), (1, 1, 1, 1.0)])] * 8 * 198


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = random_line("long", 40_000)
    cases = [
        (None, "first words here\nno id", "no id"),
        (-5, "first words here\n\nhere words first", "first words here\n"),
        (1, None, None),
        (2, "", ""),
        (3, "repeated row\nfirst words here", "repeated row"),
        (3, "repeated row\nfirst words here", "repeated row"),
        (3, "other text under that id", "other text under that id"),
        (4, long_line, long_line),
        (2**63 - 1, f"{long_line} more\nend", "end"),
    ]
    docs = make_documents(spark, [case[:2] for case in cases])
    result = dedupe_lines(
        with_conflicting_columns(docs, "row", "doc", "removed", "removed_lines"),
        passes=1,
    )
    assert dict(result.dtypes)["removed_lines"].startswith("array")
    expected = [
        (doc_id, expected_text, "mine", "mine", "mine")
        for doc_id, _, expected_text in cases
    ]
    assert_rows_equal(
        result.select("doc_id", "text", "row", "doc", "removed"), expected
    )


def test_tabs_and_carriage_returns_delimit_words_and_are_preserved(spark):
    texts = [
        "one\ttwo three\r\n\f\n\v\t",
        "three two\rone\n\f\n\v\t",
        "a b c d",
        "a\tb\tc\td\te\r",
    ]
    result = dedupe_lines(make_documents(spark, texts), passes=1)
    expected_texts = [texts[0], "\f\n\v\t", texts[2], ""]
    assert_rows_equal(result.select("doc_id", "text"), list(enumerate(expected_texts)))


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(make_documents(spark, []), passes=1).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedupe_lines(make_documents(spark, []), 0)
