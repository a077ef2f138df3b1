"""Train an n-gram model on a whole corpus, and score texts with its backoff automaton.

The model is not pruned, so it grows with the corpus and is never broadcast. Counts are sharded by
n-gram hash, which avoids skew from frequent words. Texts are processed in blocks of bounded size.
Each block looks up its distinct n-grams in the shards, builds the reachable part of the automaton,
and traverses it. Shuffles carry packed arrays, pre-aggregated to one entry per n-gram and block.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from filmyard.llm.backoff import (
    END_TOKEN,
    LENGTH_MASK,
    BackoffAutomaton,
    SmoothingConfig,
    count_ngrams,
)
from filmyard.llm.batches import (
    byte_lengths,
    select_id_and_text,
    lengths_to_offsets,
    iter_slices,
    hash_words,
)
from filmyard.workspace import materialize, release_materialized

BLOCK_TOKENS = 1_000_000
TEXT_BYTES_PER_TOKEN = 6

BLOCK_SCHEMA = "doc_ids array<long>, lengths binary, vocabulary binary, tokens binary"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Materialized n-gram counts (one row per shard) and token totals of the training corpus."""

    shards: DataFrame
    n_shards: int
    n_tokens: int
    n_distinct_tokens: int
    smoothing: SmoothingConfig


def _pack(values: np.ndarray) -> bytes:
    """Serialize 64-bit integers as byte planes, dropping high-order planes that are all zero."""
    n_planes = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return bytes([n_planes]) + planes[:n_planes].tobytes()


def _unpack(data: bytes, dtype: str = "<i8") -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view(dtype).ravel()


def _pack_keys(sorted_keys: np.ndarray) -> bytes:
    return _pack(np.diff(sorted_keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "<u8"))


def _split_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, list[slice]]:
    """Range-partition sorted keys, returning the non-empty shard ids and each one's key slice."""
    shard_ids = ((keys >> 32) * n_shards >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], [
        slice(*bounds) for bounds in pairwise([*starts, len(keys)])
    ]


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and token hashes of each block of whole documents."""
    doc_ids, lengths, tokens = [], [], []
    for batch in batches:
        for chunk in iter_slices(batch, byte_lengths(batch["text"]), block_tokens):
            words = hash_words(pc.ascii_lower(chunk["text"]))
            doc_ids += chunk["doc_id"].to_pylist()
            lengths.append(words.lengths + 1)
            tokens.append(words.padded(lengths[-1], END_TOKEN).values)
            if sum(map(len, tokens)) >= block_tokens:
                yield doc_ids, np.concatenate(lengths), np.concatenate(tokens)
                doc_ids, lengths, tokens = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(lengths), np.concatenate(tokens)


def _merge_shard_counts(parts: pa.Table) -> pa.Table:
    keys = np.concatenate(list(map(_unpack_keys, parts["keys"].to_pylist())))
    counts = np.concatenate(list(map(_unpack, parts["counts"].to_pylist())))
    keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, inverse, counts)
    unigram_counts = totals[keys & LENGTH_MASK == 1]
    return pa.table(
        {
            "shard": parts["shard"][:1],
            "keys": [_pack_keys(keys)],
            "counts": [_pack(totals)],
            "n_tokens": [int(unigram_counts.sum())],
            "n_distinct": [len(unigram_counts)],
        }
    )


def _materialize_arrays(df: DataFrame, label: str) -> DataFrame:
    """Materialize rows of large arrays, using small Parquet row groups to limit reader memory."""
    options = {"parquet.block.size": 2**23, "parquet.page.size.row.check.min": 1}
    return materialize(df, label, compression="zstd", **options)


def train_language_model(
    docs: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> LanguageModel:
    """Train a model by counting all n-grams in the corpus, up to ``smoothing.order``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. N-grams
    are identified by 61-bit hashes. A null or empty text contributes only the end token, and
    duplicate rows are counted each time. A model trained on an empty table scores every text 0.
    ``block_tokens`` bounds per-task memory and does not affect the result.
    """
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = math.ceil((n_bytes + 1) / TEXT_BYTES_PER_TOKEN / block_tokens)

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, _, tokens in _iter_token_blocks(batches, block_tokens):
            keys, counts = count_ngrams(tokens, smoothing.order)
            shard_ids, slices = _split_by_shard(keys, n_shards)
            packed = [_pack_keys(keys[s]) for s in slices], [
                _pack(counts[s]) for s in slices
            ]
            yield pa.record_batch([shard_ids, *packed], ["shard", "keys", "counts"])

    schema = "shard long, keys binary, counts binary"
    by_shard = (
        select_id_and_text(docs).mapInArrow(count_block_ngrams, schema).groupBy("shard")
    )
    merged = by_shard.applyInArrow(
        _merge_shard_counts, f"{schema}, n_tokens long, n_distinct long"
    )
    shards = _materialize_arrays(merged, "ngram-counts")
    n_tokens, n_distinct = shards.agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
    return LanguageModel(shards, n_shards, n_tokens or 0, n_distinct or 0, smoothing)


def _unpack_block_tokens(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _unpack_keys(block["vocabulary"][0].as_py())[
        _unpack(block["tokens"][0].as_py())
    ]


def _lookup_shard_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up the requested keys in one shard and return their counts in request order."""
    keys = np.zeros(1, np.uint64)
    counts = np.zeros(1, np.int64)
    if len(shard):
        keys = _unpack_keys(shard["keys"][0].as_py())
        counts = _unpack(shard["counts"][0].as_py())
    responses = []
    for requested_keys in map(_unpack_keys, requests["keys"].to_pylist()):
        indices = keys.searchsorted(requested_keys, "right") - 1
        responses.append(
            _pack(np.where(keys[indices] == requested_keys, counts[indices], 0))
        )
    counts_column = pa.array(responses, pa.binary())
    return requests.select(["block", "shard"]).append_column("counts", counts_column)


def _lookup_block_counts(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the training ``counts`` of each block's n-grams, per ``block`` and ``shard``."""
    order = model.smoothing.order
    n_shards = model.n_shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, _ = count_ngrams(_unpack_block_tokens(block), order)
            shard_ids, slices = _split_by_shard(keys, n_shards)
            columns = [pa.repeat(block["block"][0], len(slices)), shard_ids]
            packed = [_pack_keys(keys[s]) for s in slices]
            yield pa.record_batch([*columns, packed], ["block", "shard", "keys"])

    requests = blocks.mapInArrow(build_requests, "block long, shard long, keys binary")
    cogrouped = requests.groupBy("shard").cogroup(model.shards.groupBy("shard"))
    return cogrouped.applyInArrow(
        _lookup_shard_counts, "block long, shard long, counts binary"
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its whole text.

    ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in training, and
    ``base_score`` is the score under the add-one unigram model, the final backoff level.
    ``perplexity`` is per token.

    A null or empty text is scored as the end token alone. Every input row produces one output row,
    including duplicates and rows with a null id. An empty table returns no rows; other columns are
    ignored.
    """
    smoothing = model.smoothing
    unigram_total = model.n_tokens + model.n_distinct_tokens + 1

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, lengths, tokens in _iter_token_blocks(batches, block_tokens):
            vocabulary, token_ids = np.unique(tokens, return_inverse=True)
            yield pa.record_batch(
                {
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [_pack(lengths)],
                    "vocabulary": [_pack_keys(vocabulary)],
                    "tokens": [_pack(token_ids)],
                }
            )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = _unpack_block_tokens(block)
        lengths = _unpack(block["lengths"][0].as_py())
        counts = np.concatenate(
            list(map(_unpack, responses.sort_by("shard")["counts"].to_pylist()))
        )
        automaton = BackoffAutomaton(tokens, counts, unigram_total, smoothing)
        per_token = {
            "n_known": (automaton.unigram_counts > 0).astype(np.int64),
            "base_score": np.log10((automaton.unigram_counts + 1) / unigram_total),
            "score": automaton.traverse(tokens),
        }
        starts = lengths_to_offsets(lengths)[:-1]
        sums = {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }
        return pa.table(
            {"doc_id": block["doc_ids"][0].values, "n_tokens": lengths, **sums}
        )

    blocks = select_id_and_text(docs).mapInArrow(build_blocks, BLOCK_SCHEMA)
    blocks = _materialize_arrays(
        blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )
    responses = _materialize_arrays(
        _lookup_block_counts(blocks, model), "ngram-answers"
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    scores = materialize(cogrouped.applyInArrow(score_block, SCORE_SCHEMA), "scores")
    release_materialized(blocks, responses)
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
