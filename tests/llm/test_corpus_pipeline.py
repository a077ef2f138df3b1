"""Test that each pipeline stage removes the expected content and preserves clean documents."""

import re

import numpy as np

import corpus_pipeline
from filmyard.llm import jobs, line_dedup
from filmyard.workspace import materialize
from tests.llm.texts import (
    make_documents,
    load_reference_tokenizer,
    random_line,
    with_conflicting_columns,
    random_words,
)

EXTRA_COLUMNS = ", lang string, source string, n_chars long"


def wrap_tokens(tokens, width):
    return "\n".join(
        " ".join(tokens[start : start + width]) for start in range(0, 100, width)
    )


def test_each_stage_produces_expected_output(spark):
    clean_texts = {n: wrap_tokens(random_words(n, 100), 10) for n in range(10)} | {
        None: random_line("no id", 30_000)
    }
    texts = {n: f"{text}\nSubscribe to our letter" for n, text in clean_texts.items()}
    texts |= {20: "too short", 21: "buy it now " * 40, 22: None, 23: ""}
    texts |= {
        30: clean_texts[1],
        31: f"{random_line(31, 60)}\n{random_line(2, 10)} too",
    }
    texts |= {40: wrap_tokens(random_words(3, 100), 25)}
    rows = [
        (n, text, None, "host", text and len(text) or 0) for n, text in texts.items()
    ]
    docs_df = make_documents(spark, rows + rows[:1], EXTRA_COLUMNS)
    docs_df = with_conflicting_columns(docs_df, "row", "kept", "n_removed_lines")

    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(
            stage(spark, stage_dfs[-1] if stage_dfs else docs_df, ""), name
        )
        assert stage_df.dtypes == docs_df.dtypes
        stage_dfs.append(stage_df)
    remaining_dirty_ids = [
        {row.doc_id for row in stage_df.collect()} - set(clean_texts)
        for stage_df in stage_dfs
    ]
    assert remaining_dirty_ids == [{30, 31, 40}, {31, 40}, {31}]
    clean_texts[31] = random_line(31, 60)
    assert sorted(map(tuple, stage_dfs[-1].collect()), key=str) == sorted(
        (
            (n, text, None, "host", len(text), *["mine"] * 5)
            for n, text in clean_texts.items()
        ),
        key=str,
    )

    token_ids = {doc_id: [] for doc_id in clean_texts}
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, stage_dfs[-1], "")
        .orderBy("start")
        .collect()
    ):
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = load_reference_tokenizer(jobs.BYTE_TOKENIZER_FILE)
    assert token_ids == {
        n: [*tokenizer.encode(text).ids, jobs.EOS_TOKEN_ID]
        for n, text in clean_texts.items()
    }


def test_line_deduplication_does_not_shuffle_text_column(
    spark, as_if_large, monkeypatch, capsys
):
    def explain_and_materialize(rows, label, **options):
        rows.explain("formatted")
        return materialize(rows, label, **options)

    monkeypatch.setattr(line_dedup, "materialize", explain_and_materialize)
    docs_df = make_documents(
        spark, [f"{random_line('crowd', 30)} variant{n}" for n in range(20)]
    )
    deduplicated_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "")
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs
    assert [
        columns for columns in exchange_inputs if re.search(r"\btext#", columns)
    ] == []


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, [], EXTRA_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
