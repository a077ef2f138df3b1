"""Tests for quality rules: text metrics, per-host boilerplate removal and the keep/drop decision."""

import random
import re

import duckdb

from filmyard.llm import jobs
from filmyard.llm.quality import QUALITY_METRICS, QualityThresholds, apply_quality_rules
from filmyard.statements import load_sql
from tests.comparing import assert_matches_sql, assert_rows_equal, connect
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    random_line,
    with_conflicting_columns,
)


def make_documents_with_source(spark, rows):
    return make_documents(spark, rows, ", source string")


def test_sample_metrics_match_sql(spark, sample_dir):
    result = jobs.quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    metrics_df = result.select("doc_id", *QUALITY_METRICS, "base_failed")
    assert_matches_sql(
        metrics_df, connect(sample_dir, ["documents"]), load_sql("text_measures")
    )
    rows = result.collect()
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in rows)
    assert sum(row.kept for row in rows) > 0.98 * sum(
        not row.base_failed for row in rows
    )


def test_edge_case_and_long_text_metrics_match_sql(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "c#", "é", " ", " ", "\n", "\t", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y z x y z",
        f"{random_line(1, 150_000)} {random_line(1, 9)}",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    docs = make_documents_with_source(
        spark, [(n, text, "host") for n, text in enumerate(texts)]
    )
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    metrics_df = apply_quality_rules(docs).select(
        "doc_id", *QUALITY_METRICS, "base_failed"
    )
    assert_matches_sql(metrics_df, connection, load_sql("text_measures"))


def test_detects_boilerplate_per_host_by_distinct_document_count(spark, as_if_large):
    menu = random_line("menu", 70)
    rows, expected = [], []

    def add_case(doc_id, host, text, expected_text, n_removed=0, kept=True):
        rows.append((doc_id, text, host))
        expected.append((doc_id, expected_text, n_removed, kept))

    for n in range(6):
        for base_id, host in ((0, "news"), (10, None)):
            body = random_line(base_id + n, 60)
            footer = f"Page {n} -- (c) {'ACME' if n % 2 else 'Acme'}  news"
            add_case(base_id + n, host, f"{menu}\n\n{body}\n{footer}", f"\n{body}", 2)
    for n in range(20, 25):
        text_at_threshold = f"{random_line(n, 60)}\nAcme news\nAcme news"
        add_case(n, "blog", text_at_threshold, text_at_threshold)
    for doc_id in (*range(30, 40), 30, None):
        add_case(doc_id, "news", random_line("copied", 60), random_line("copied", 60))
    for doc_id in (40, 40, None):
        add_case(doc_id, "news", f"{menu}\nlittle else", "little else", 1, kept=False)
    add_case(40, "blog", f"{menu}\nlittle else", f"{menu}\nlittle else")
    add_case(41, "news", None, None, kept=False)
    add_case(42, "news", "", "", kept=False)

    result = apply_quality_rules(make_documents_with_source(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "text", "n_removed_lines", "kept"), expected
    )


def test_boilerplate_line_must_also_exceed_host_share_threshold(spark):
    rows = [
        (n, f"{random_line(n, 3)}\n{'often' if n < 5 else 'seldom'}", "host")
        for n in range(8)
    ]
    thresholds = QualityThresholds(line_documents=1, line_share=0.5)
    result = apply_quality_rules(
        make_documents_with_source(spark, rows), limits=thresholds
    )
    assert_rows_equal(
        result.select("doc_id", "n_removed_lines"), [(n, int(n < 5)) for n in range(8)]
    )


def test_conflicting_columns_are_preserved_or_overwritten(spark):
    docs = with_conflicting_columns(
        make_documents_with_source(spark, [(1, random_line(1, 50), "a")]),
        "row",
        "host",
        "doc",
        "KEPT",
    )
    result = apply_quality_rules(docs)
    assert result.columns[:9] == [name.lower() for name in docs.columns]
    assert tuple(result.first()[3:9]) == ("mine", "mine", "mine", True, "mine", "mine")


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_with_source(spark, [])).collect() == []
