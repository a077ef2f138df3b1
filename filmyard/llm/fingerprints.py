"""Merkle trees of documents, with paragraphs as leaves and sections as internal nodes.

Equal roots mean equal texts. When roots differ, only sections with differing digests are expanded,
and their differing paragraphs are reported as edits. Sections end at blank lines and after
paragraphs selected by their digest (content-defined chunking), so an insertion affects only its
own section.

A tree is ``struct<root, sections: array<struct<digest, n_chars, paragraphs>>>``, and a paragraph is
``struct<digest, n_chars>``. Digests are SHA-256, with a tag byte for each level.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, min_by
from pyspark.sql.pandas.types import from_arrow_type

from filmyard.llm.batches import sanitize_text
from filmyard.operators.columns import compute_once
from filmyard.workspace import distribute_package

PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")
MEAN_SECTION_PARAGRAPHS = 8
LEAF_TAG = b"\x00"
SECTION_TAG = b"\x01"
ROOT_TAG = b"\x02"
ROWS_PER_SLICE = 256

_NODE_FIELDS = [("digest", pa.binary()), ("n_chars", pa.int64())]
_SECTION_TYPE = pa.struct(
    [*_NODE_FIELDS, ("paragraphs", pa.list_(pa.struct(_NODE_FIELDS)))]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
TREE_TYPE = pa.struct([("root", pa.string()), ("sections", pa.list_(_SECTION_TYPE))])
TREE_DIFF_TYPE = pa.struct(
    [("likeness", pa.float64()), ("removed", _SPANS_TYPE), ("added", _SPANS_TYPE)]
)

# A (start offset in code points, node) pair.
OffsetNode = tuple[int, dict]


def _hash_children(tag: bytes, children: list[dict]) -> bytes:
    return sha256(tag + b"".join(child["digest"] for child in children)).digest()


def _iter_sections(text: str) -> Iterator[dict]:
    leaves = []
    for match in PARAGRAPH_PATTERN.finditer(text):
        digest = sha256(LEAF_TAG + match[0].encode()).digest()
        leaves.append({"digest": digest, "n_chars": len(match[0])})
        is_hash_boundary = digest[0] % MEAN_SECTION_PARAGRAPHS == 0
        if is_hash_boundary or match[0].isspace() or match.end() == len(text):
            yield {
                "digest": _hash_children(SECTION_TAG, leaves),
                "n_chars": sum(leaf["n_chars"] for leaf in leaves),
                "paragraphs": leaves,
            }
            leaves = []


def _build_tree(text: str) -> dict:
    sections = list(_iter_sections(text))
    return {"root": _hash_children(ROOT_TAG, sections).hex(), "sections": sections}


def _with_offsets(nodes: list[dict], start: int = 0) -> Iterator[OffsetNode]:
    for node in nodes:
        yield start, node
        start += node["n_chars"]


def _unmatched_nodes(
    nodes: list[OffsetNode], others: list[OffsetNode]
) -> Iterator[OffsetNode]:
    """Yield the multiset difference ``nodes - others`` by digest, matching earlier nodes first."""
    digest_counts = Counter(node["digest"] for _, node in others)
    for start, node in nodes:
        digest_counts[node["digest"]] -= 1
        if digest_counts[node["digest"]] < 0:
            yield start, node


def _flatten_sections(sections: Iterable[OffsetNode]) -> list[OffsetNode]:
    return [
        leaf
        for start, section in sections
        for leaf in _with_offsets(section["paragraphs"], start)
    ]


def _leaves_to_spans(leaves: Iterable[OffsetNode]) -> list[dict]:
    spans = []
    for start, leaf in leaves:
        if not spans or spans[-1]["start"] + spans[-1]["length"] < start:
            spans.append({"start": start, "length": 0})
        spans[-1]["length"] += leaf["n_chars"]
    return spans


def _diff_trees(old_tree: dict | None, new_tree: dict | None) -> dict | None:
    if old_tree is None or new_tree is None:
        return None
    if old_tree["root"] == new_tree["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    old, new = list(_with_offsets(old_tree["sections"])), list(
        _with_offsets(new_tree["sections"])
    )
    n_chars = sum(section["n_chars"] for _, section in old + new)
    old, new = _flatten_sections(_unmatched_nodes(old, new)), _flatten_sections(
        _unmatched_nodes(new, old)
    )
    removed = _leaves_to_spans(_unmatched_nodes(old, new))
    added = _leaves_to_spans(_unmatched_nodes(new, old))
    n_edited = sum(span["length"] for span in removed + added)
    return {"likeness": 1 - n_edited / n_chars, "removed": removed, "added": added}


def _apply_row_udf(
    spark: SparkSession,
    function: Callable,
    result_type: pa.DataType,
    *columns: Column | str
) -> Column:
    """Apply ``function`` to each row in an Arrow UDF. UDFs in one select share a Python worker."""
    distribute_package(spark)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(arrays[0]), ROWS_PER_SLICE):
            values = (
                array.slice(start, ROWS_PER_SLICE).to_pylist() for array in arrays
            )
            results.append(pa.array(list(map(function, *values)), result_type))
        return pa.chunked_array(results, result_type).combine_chunks()

    return arrow_udf(process_batch, from_arrow_type(result_type))(*columns)


def merkle_tree(spark: SparkSession, text: Column | str) -> Column:
    """Build the Merkle tree of a text. A paragraph is one line, including its line break."""
    return _apply_row_udf(spark, _build_tree, TREE_TYPE, sanitize_text(text))


def tree_difference(
    spark: SparkSession, old: Column | str, new: Column | str
) -> Column:
    """Diff two Merkle trees without reading their texts. Returns null if either tree is null.

    ``removed`` and ``added`` are the spans of paragraphs found only in the old and only in the new
    text, as zero-based code point ranges. ``likeness`` is the fraction of both texts outside those
    spans. Moved paragraphs change the root but do not count as edits.
    """
    return _apply_row_udf(spark, _diff_trees, TREE_DIFF_TYPE, old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of the full ``text``, and its root hash as ``fingerprint``.

    Null and empty texts get the same tree, which has no sections. Rows are processed independently
    with no shuffle, so null ids, ties and duplicate rows have no effect. Empty input produces no
    rows, and existing ``tree`` and ``fingerprint`` columns are overwritten.
    """
    with_trees = compute_once(docs, "tree", merkle_tree(docs.sparkSession, "text"))
    return with_trees.withColumn("fingerprint", col("tree.root"))


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``tree_difference`` of each ``doc_id`` changed between two fingerprinted tables.

    Documents with a null id, or present in only one table, are excluded. Both tables are
    deduplicated by id; if an id has several texts, the one with the lowest root hash is compared.
    """

    def dedupe_trees(docs: DataFrame, alias: str) -> DataFrame:
        return docs.groupBy("doc_id").agg(min_by("tree", "tree.root").alias(alias))

    changed_df = (
        dedupe_trees(old_df, "old")
        .join(dedupe_trees(new_df, "new"), "doc_id")
        .where("old.root != new.root")
    )
    difference = tree_difference(old_df.sparkSession, "old", "new").alias("difference")
    return changed_df.select("doc_id", difference).select("doc_id", "difference.*")
