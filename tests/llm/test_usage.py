"""Integration tests for operator chaining, the CLI and the example in the guide."""

from filmyard.llm import jobs
from filmyard.llm.__main__ import main
from filmyard.llm.bpe import decode_documents, encode_documents
from filmyard.llm.fingerprints import fingerprint_documents
from filmyard.llm.near_dedup import drop_near_duplicates
from filmyard.llm.quality import apply_quality_rules
from filmyard.llm.token_counts import count_tokens
from tests.llm.texts import make_documents, get_physical_plan, random_line
from tests.test_docs import run_example


def test_cli_writes_result_and_archive(spark, sample_dir, tmp_path):
    main(["archived_pages", "--data", sample_dir, "--out", str(tmp_path)])
    n_pages = spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/archived_pages").count() == n_pages
    assert list(tmp_path.glob("archive/bundles/*.warc.zst"))


def test_filter_on_chained_operators_does_not_reevaluate_udfs(spark):
    rows = [(1, random_line(1, 60), "host"), (2, None, None)]
    docs = apply_quality_rules(make_documents(spark, rows, ", source string"))
    docs = count_tokens(fingerprint_documents(docs), jobs.WORD_TOKENIZER_FILE)
    docs = decode_documents(
        encode_documents(docs, jobs.BYTE_TOKENIZER_FILE), jobs.BYTE_TOKENIZER_FILE
    )
    filtered_df = docs.filter("n_tokens > 0 AND size(ids) > 0 AND fingerprint != ''")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 4
    assert [row.text for row in filtered_df.collect()] == [random_line(1, 60)]


def test_drops_near_duplicates_after_quality_rules(spark):
    rows = [(n, random_line(1, 60), "host") for n in range(2)]
    cleaned_df = apply_quality_rules(make_documents(spark, rows, ", source string"))
    assert [row.doc_id for row in drop_near_duplicates(cleaned_df).collect()] == [0]


def test_corpus_guide_example(spark, tmp_path):
    texts = [
        random_line(1, 60),
        f"{random_line(2, 60)}\nAll rights reserved.",
        "too short",
    ]
    rows = [(n, text, "host") for n, text in enumerate(texts)]
    make_documents(spark, rows, ", source string").write.parquet(
        f"{tmp_path}/documents"
    )
    namespace = run_example(
        "docs/corpus.md", spark, "documents.parquet", f"{tmp_path}/documents"
    )
    assert [piece.doc_id for piece in namespace["pieces"].collect()] == [0]
    assert namespace["sequences"].count() == 1
