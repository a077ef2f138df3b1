"""Jobs that run the corpus operators with production settings on the tables of a data folder.

Each job takes ``(spark, data_dir)``. Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from filmyard.llm.bpe import encode_and_decode
from filmyard.llm.corpus import null_to_empty
from filmyard.llm.fingerprints import fingerprint_documents
from filmyard.llm.language_model import score_documents, train_language_model
from filmyard.llm.licenses import scan_licenses
from filmyard.llm.line_dedup import dedupe_lines
from filmyard.llm.near_dedup import mark_near_duplicates
from filmyard.llm.packing import PackingConfig, pack_documents
from filmyard.llm.quality import QUALITY_METRICS, apply_quality_rules
from filmyard.llm.token_counts import count_tokens
from filmyard.llm.warc import read_archive, write_archive
from filmyard.sources.tables import DataFolder
from filmyard.workspace import new_scratch_path, release_materialized

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 2048
PACKING_CONFIG = PackingConfig(sequence_length=CONTEXT_TOKENS)
N_FOLDS, HELD_OUT_FOLD = 7, 2


def _load_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return (
        DataFolder(spark, data_dir).table("documents").select("doc_id", "text", *more)
    )


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate line count and filter result."""
    quality_df = apply_quality_rules(_load_documents(spark, data_dir, "source"))
    return quality_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones from each document, and report their matches."""
    return dedupe_lines(_load_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labeling each cluster with its lowest id."""
    return mark_near_duplicates(_load_documents(spark, data_dir)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        _load_documents(spark, data_dir),
        BYTE_TOKENIZER_FILE,
        EOS_TOKEN_ID,
        PACKING_CONFIG,
    )
    crc = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_df = encode_and_decode(
        _load_documents(spark, data_dir), BYTE_TOKENIZER_FILE
    )
    return round_trip_df.select("doc_id", "round_trip.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the context window."""
    docs = _load_documents(spark, data_dir).withColumn(
        "n_bytes", octet_length(null_to_empty("text"))
    )
    return count_tokens(docs, WORD_TOKENIZER_FILE).select(
        "doc_id",
        col("n_bytes").cast("long"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash, for comparison with a later crawl."""
    return fingerprint_documents(_load_documents(spark, data_dir)).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the standard licenses that each document names or quotes, with match locations."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id", "licenses", "license_matches"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the corpus held out, and score every document."""
    docs = _load_documents(spark, data_dir)
    model = train_language_model(docs.filter(~_is_held_out()))
    scores = score_documents(docs, model)
    release_materialized(model.shards)
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all web pages to a WARC archive in a new directory, and read its records back."""
    archive_dir = out_dir or new_scratch_path(spark, "web-archive")
    write_archive(DataFolder(spark, data_dir).table("pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )
