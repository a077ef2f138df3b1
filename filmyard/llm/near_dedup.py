"""Near-duplicate clustering with ProbMinHash (Ertl 2020), LSH banding and exact verification.

Each document is represented by its word shingles, weighted by frequency. Two documents share an
edge if their probability Jaccard similarity reaches a threshold; without repeated shingles this is
the ordinary Jaccard similarity. Duplicate classes are the connected components of that graph.

Candidate pairs are never materialized. LSH buckets with the same first text (their leader) form a
candidate group, which is split into blocks of bounded size. Each task verifies the candidates in
one block and returns only their connectivity. Across blocks, only texts outside the group's largest
component are compared with the rest. Every edge that could merge two components is therefore still
found, and the cost of a large group of near duplicates is roughly linear in its size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from filmyard.llm.batches import (
    to_ragged_bytes,
    map_texts,
    lengths_to_offsets,
    mix64,
    hash_shingles,
    sanitize_text,
    hash_words,
)
from filmyard.llm.corpus import unwrap_documents, wrap_documents
from filmyard.operators.columns import stack
from filmyard.operators.graphs import connected_components
from filmyard.operators.skew import HotKeys
from filmyard.workspace import (
    materialize,
    materialize_with_cleanup,
    release_materialized,
)

# Distinct shingle hashes in ascending order, and their weights.
WeightedSet = tuple[np.ndarray, np.ndarray]

# The increment of the SplitMix64 generator.
SPLITMIX64_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
# A sketch stores one byte per register. Pairs whose sketch agreement is this many standard
# deviations below the threshold are pruned, which drops about one in a million pairs at the
# threshold.
SKETCH_DEVIATIONS = 5
# When sizing blocks, a text counts once per full or partial chunk of this many bytes.
BYTES_PER_TEXT = 2**14


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold, shingle size, LSH banding parameters and block size."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    block_texts: int = 256

    @property
    def registers(self) -> int:
        """Number of registers in a signature."""
        return self.bands * self.rows_per_band

    @property
    def min_agreeing(self) -> float:
        """Minimum number of matching registers for a candidate pair to be verified."""
        expected = self.registers * self.threshold
        return expected - SKETCH_DEVIATIONS * math.sqrt(expected * (1 - self.threshold))

    @property
    def miss_probability(self) -> float:
        """Probability that a pair exactly at the threshold shares no band."""
        return (1 - self.threshold**self.rows_per_band) ** self.bands


def weighted_shingles(texts: pa.Array, shingle_words: int) -> list[WeightedSet]:
    """Return the distinct shingle hashes of each lowercased text, with their counts."""
    shingles = hash_shingles(hash_words(pc.utf8_lower(texts)), shingle_words)
    return [np.unique(hashes, return_counts=True) for hashes in shingles.runs()]


def prob_minhash(sets: list[WeightedSet], n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature for each weighted set.

    The chance that two signatures match in a register is the sets' probability Jaccard similarity.
    Each element seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    random register, which keeps the element that arrives first. An element stops once its arrival
    time exceeds that of every register of its set, so most elements draw a single arrival.
    """
    elements, weights = map(np.concatenate, zip(*sets))
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members, _ in sets])
    min_arrivals = np.full(len(sets) * n_registers, np.inf)
    signatures = np.zeros(len(min_arrivals), np.uint64)
    last_arrivals = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn + 1, n_drawn + n_drawn // 2 + 2, dtype=np.uint64)
        bits = mix64(elements + SPLITMIX64_INCREMENT * draws[:, None])
        intervals = -np.log(((bits >> 24) + 0.5) / 2**40)
        arrivals = last_arrivals + np.cumsum(intervals, axis=0) / weights
        slots = set_ids * n_registers + (
            (bits & (2**24 - 1)) * n_registers >> 24
        ).astype(np.int64)
        np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
        is_earliest = arrivals == min_arrivals[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(elements, slots.shape)[
            is_earliest
        ]
        active = (
            arrivals[-1] < min_arrivals.reshape(-1, n_registers).max(axis=1)[set_ids]
        )
        elements = elements[active]
        weights = weights[active]
        set_ids = set_ids[active]
        last_arrivals = arrivals[-1, active]
        n_drawn = n_drawn + len(draws)
    return signatures.reshape(-1, n_registers)


def probability_jaccard_similarity(one: WeightedSet, other: WeightedSet) -> float:
    """Return the sum over shared ``i`` of ``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])``.

    With elements sorted by ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term
    after it.
    """
    _, x_idx, y_idx = np.intersect1d(
        one[0], other[0], assume_unique=True, return_indices=True
    )
    x, y = one[1][x_idx], other[1][y_idx]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = one[1].sum() - np.cumsum(x)
    y_prefix_sum = other[1].sum() - y.sum() + np.cumsum(y)
    return round(float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y))), 12)


def similarity_upper_bounds(
    one: WeightedSet, candidates: list[WeightedSet]
) -> np.ndarray:
    """Return an upper bound on ``probability_jaccard_similarity`` for each candidate set.

    The bound is exact when the shared elements have equal weights.
    """
    elements, weights = map(np.concatenate, zip(*candidates))
    offsets = lengths_to_offsets(np.array([len(members) for members, _ in candidates]))[
        :-1
    ]
    positions = one[0].searchsorted(elements, "right") - 1
    query_weights = np.where(one[0][positions] == elements, one[1][positions], 0)
    max_weights = np.maximum(query_weights, weights)
    union_weights = one[1].sum() + np.add.reduceat(max_weights - query_weights, offsets)
    return np.add.reduceat(max_weights * (query_weights > 0), offsets) / union_weights


def _compute_signature(spark: SparkSession, settings: NearDuplicateSettings) -> Column:
    """Return a struct column with the LSH ``buckets`` (one hash per band) and the ``sketch``."""

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        minhash = prob_minhash(
            weighted_shingles(texts, settings.shingle_words), settings.registers
        )
        salted = mix64(minhash + np.arange(settings.registers, dtype=np.uint64))
        band_hashes = (
            salted.reshape(-1, settings.rows_per_band).sum(axis=1).view(np.int64)
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * settings.bands
        sketches = pa.array(map(bytes, salted.astype(np.uint8)), pa.binary())
        fields = pa.ListArray.from_arrays(offsets, band_hashes), sketches
        return pa.StructArray.from_arrays(fields, ["buckets", "sketch"])

    return map_texts(
        spark,
        compute_batch_signatures,
        "text",
        "struct<buckets: array<long>, sketch: binary>",
    )


def _find_tile_edges(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Compare ``seek`` rows with ``offered`` rows and return edges between merged components."""
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    is_candidate = tile["offered"].to_numpy().copy()
    sketches = to_ragged_bytes(tile["sketch"].combine_chunks()).values
    sketches = sketches.reshape(-1, settings.bands, settings.rows_per_band)
    sets = weighted_shingles(tile["text"].combine_chunks(), settings.shingle_words)
    for i in np.flatnonzero(tile["seek"].to_numpy()):
        is_candidate[i] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[i]))
        matches = sketches[candidates] == sketches[i]
        is_close = matches.sum(axis=(1, 2)) >= settings.min_agreeing
        candidates = candidates[is_close][matches[is_close].all(axis=2).any(axis=1)]
        if not len(candidates):
            continue
        bounds = similarity_upper_bounds(sets[i], [sets[j] for j in candidates])
        for j in candidates[bounds >= settings.threshold]:
            low, high = sorted((labels[i], labels[j]))
            if (
                low != high
                and probability_jaccard_similarity(sets[i], sets[j])
                >= settings.threshold
            ):
                labels[labels == high] = low
    return pa.table({"node": initial_labels, "component": labels}).filter(
        initial_labels != labels
    )


def _links(
    tiles: DataFrame, bodies: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Verify the candidates in each (``leader``, ``tile``) group and materialize the edges."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, settings)

    tile_rows = (
        tiles.join(bodies, "node").withColumn("tile", explode("tiles")).drop("tiles")
    )
    edges = tile_rows.groupBy("leader", "tile").applyInArrow(
        find_edges, "node long, component long"
    )
    return materialize(edges, "links")


def _build_text_nodes(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return one ``node`` per distinct text, with its first document, row count and signature."""
    with_signature = docs.withColumn(
        "signature", _compute_signature(docs.sparkSession, settings)
    )
    weight = (floor(octet_length("text") / BYTES_PER_TEXT) + 1).alias("bulk")
    grouped = with_signature.groupBy("digest", weight).agg(
        F.min("doc").alias("doc"),
        count("*").alias("n_rows"),
        first("signature").alias("it"),
    )
    node = monotonically_increasing_id().alias("node")
    return materialize(
        grouped.select(node, "digest", "doc", "n_rows", "bulk", "it.*"), "texts"
    )


def _group_by_bucket_leader(texts: DataFrame) -> DataFrame:
    """Return the distinct (``leader``, ``node``) pairs of all buckets with more than one text."""
    entries = texts.select(
        "node", "bulk", explode("buckets").alias("bucket"), "doc.doc_id"
    )
    leader = coalesce(min_by("node", "doc_id"), F.min("node")).alias("leader")
    buckets = entries.groupBy("bucket").agg(count("*").alias("size"), leader)
    buckets = materialize(buckets.filter("size > 1"), "buckets")
    members = HotKeys.from_sizes(buckets, "bucket", "size", ["node"]).join(
        entries, buckets
    )
    return materialize(members.select("leader", "node", "bulk").distinct(), "circles")


def _count_blocks(total_weight: Column, settings: NearDuplicateSettings) -> Column:
    return ceil(total_weight / settings.block_texts)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "node"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0), n_blocks - 1)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Assign one tile per block, replicating the leader to every tile of its group."""
    n_blocks = coalesce("n_blocks", lit(1))
    leader_tiles = when(expr("node = leader"), _all_block_ids(n_blocks))
    always_true = lit(True)
    return members.withColumns(
        {
            "tiles": leader_tiles.otherwise(array(_assign_block(n_blocks))),
            "component": col("node"),
            "seek": always_true,
            "offered": always_true,
        }
    )


def _tiles_across_blocks(
    members: DataFrame, hot: HotKeys, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign tiles pairing each block of a group with each block outside its largest component."""
    component_sizes = members.groupBy("leader", "component").agg(
        F.sum("bulk").alias("bulk")
    )
    groups = component_sizes.groupBy("leader").agg(
        F.max(struct("bulk", "component"))["component"].alias("largest"),
        _count_blocks(F.sum("bulk"), settings).alias("n_blocks"),
        _count_blocks(F.sum("bulk") - F.max("bulk"), settings).alias("n_outside"),
    )
    mixed_groups = materialize(
        groups.filter("n_blocks > 1 AND n_outside > 0"), "mixed-circles"
    )
    n_blocks = col("n_blocks")
    n_outside = col("n_outside")
    row_tiles = transform(
        _all_block_ids(n_blocks), lambda j: _assign_block(n_outside) * n_blocks + j
    )
    col_tiles = transform(
        _all_block_ids(n_outside), lambda i: i * n_blocks + _assign_block(n_blocks)
    )
    roles = {
        True: {"tiles": when(expr("component != largest"), row_tiles)},
        False: {"tiles": col_tiles},
    }
    tiles = hot.join(members, mixed_groups).select(
        "leader", "node", "component", stack("seek", roles)
    )
    return tiles.filter("tiles IS NOT NULL").withColumn("offered", ~col("seek"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_connected_components(
    docs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    members = _group_by_bucket_leader(texts)
    candidates = texts.select("node", "doc", "sketch").join(
        members, "node", "left_semi"
    )
    bodies = docs.join(candidates, "doc").dropDuplicates(["doc"])
    bodies = materialize(
        bodies.select("node", "sketch", sanitize_text("text").alias("text")), "texts"
    )

    sizes = members.groupBy("leader").agg(F.sum("bulk").alias("size"))
    large_groups = sizes.withColumn(
        "n_blocks", _count_blocks(col("size"), settings)
    ).filter("n_blocks > 1")
    large_groups = materialize(large_groups, "large-circles")
    hot_keys = HotKeys.from_sizes(large_groups, "leader", "size", spread_by=["node"])
    edges = _links(
        _tiles_within_blocks(hot_keys.join(members, large_groups, "left")),
        bodies,
        settings,
    )
    components = connected_components(edges, "node", "component")
    if not large_groups.isEmpty():
        tiles = _tiles_across_blocks(
            _with_component(members, components), hot_keys, settings
        )
        edges = _links(tiles, bodies, settings)
        if not edges.isEmpty():
            components = connected_components(
                edges.union(components), "node", "component"
            )
    release_materialized(members, bodies)
    return components


def _with_digest(docs: DataFrame) -> DataFrame:
    return wrap_documents(docs).withColumn("digest", sha2("text", 256))


def _cluster_distinct_texts(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the distinct texts, each labelled with its ``component``."""
    texts = _build_text_nodes(docs, settings)
    return _with_component(
        texts.drop("buckets", "sketch"),
        _find_connected_components(docs, texts, settings),
    )


def _find_duplicate_digests(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each text's ``digest`` and its class's ``first`` document, for multi-row classes."""
    nodes = _cluster_distinct_texts(docs, settings)
    classes = nodes.groupBy("component").agg(
        F.min("doc").alias("first"), F.sum("n_rows").alias("class_size")
    )
    classes = materialize(classes.filter("class_size > 1"), "classes")
    hot_keys = HotKeys.from_sizes(
        classes, "component", "class_size", spread_by=["node"]
    )
    return hot_keys.join(nodes, classes).select(
        "digest", "n_rows", "first", "class_size"
    )


def _assign_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Wrap the documents and add their class's ``first`` document and size (null if 1)."""
    wrapped = _with_digest(docs)
    duplicates = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_digests(wrapped, settings),
        "copied-texts",
    )
    hot_keys = HotKeys.from_sizes(duplicates, "digest", "n_rows", spread_by=["doc"])
    return hot_keys.join(wrapped, duplicates, "left").withColumn(
        "first", coalesce("first", "doc")
    )


def mark_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Label every row with its near-duplicate class.

    ``class_id`` is the lowest ``doc_id`` in the class and ``class_size`` is its row count.
    ``is_duplicate`` is false only for the document that provides the class id. Exact duplicates
    always share a class, and every edge is verified. The probability of missing an edge is at most
    about ``settings.miss_probability`` and falls steeply above the threshold.

    Texts are compared in full after lowercasing. A text shorter than a shingle is treated as a
    single shingle, and all null, empty and blank texts form one class. Null ids sort last,
    different texts with the same id are ordered by hash, and duplicate rows get the same labels.
    Empty input returns no rows, and input columns named like the added ones are overwritten.
    """
    return unwrap_documents(
        _assign_duplicate_classes(docs, settings),
        class_id=col("first.doc_id"),
        class_size=coalesce("class_size", lit(1)),
        is_duplicate=col("first") != col("doc"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row per ``mark_near_duplicates`` class, preserving the input columns.

    The row with the lowest id is kept. If that document has several rows, only one of them remains.
    Repeated rows and near duplicates are removed in a single shuffle, and no task writes the same
    document to that shuffle twice.
    """
    wrapped = _with_digest(docs)

    def find_canonical_keys() -> DataFrame:
        classes = _cluster_distinct_texts(wrapped, settings).groupBy("component")
        return classes.agg(F.min("doc").cast("string").alias("key")).select("key")

    canonical_keys = materialize_with_cleanup(
        docs.sparkSession, find_canonical_keys, "first-documents"
    )
    keyed = wrapped.select(col("doc").cast("string").alias("key"), "row")
    key_window = Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    deduplicated = keyed.withColumn("nth", row_number().over(key_window)).filter(
        "nth = 1"
    )
    return unwrap_documents(deduplicated.join(canonical_keys, "key"))
