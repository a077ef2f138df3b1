"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as
the next stage's input, so losing an executor does not trigger recomputation of earlier stages.

All stages handle null ids and texts, empty and very long texts, duplicate rows and empty tables.
The first three preserve their input columns, regardless of column names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from filmyard.llm.corpus import unwrap_documents
from filmyard.llm.jobs import BYTE_TOKENIZER_FILE, EOS_TOKEN_ID, PACKING_CONFIG
from filmyard.llm.line_dedup import dedupe_lines
from filmyard.llm.near_dedup import drop_near_duplicates
from filmyard.llm.packing import pack_documents
from filmyard.llm.quality import apply_quality_rules
from filmyard.sources.tables import DataFolder
from filmyard.workspace import materialize, release_materialized


def _nest_input_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, plus a ``row`` struct that passes the rest through."""
    return docs.select(*columns, struct("*").withField("text", lit("")).alias("row"))


def _with_updated_text(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` with the updated text, recomputing ``n_chars`` if present."""
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = length("text").cast(docs.schema["n_chars"].dataType)
    return unwrap_documents(result, **updates)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive or mostly boilerplate docs."""
    evaluated_df = apply_quality_rules(
        _nest_input_row(docs, "doc_id", "text", "source")
    )
    return _with_updated_text(evaluated_df.filter("kept"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves blank."""
    deduplicated_df = dedupe_lines(_nest_input_row(docs, "doc_id", "text"))
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    return _with_updated_text(deduplicated_df.filter(should_keep), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their token ids and sequence positions."""
    chunks_df = pack_documents(docs, BYTE_TOKENIZER_FILE, EOS_TOKEN_ID, PACKING_CONFIG)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = DataFolder(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        output_df = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(docs)
        docs = output_df
    return docs
