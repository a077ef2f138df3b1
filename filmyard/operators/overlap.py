"""Exact set similarity joins and top-N nearest neighbour search.

Sets are given as a table of distinct, non-null (``item``, ``member``) rows. A self-join on
``member`` would be quadratic in the frequency of the most common members, so both searches use
prefix filtering (Chaudhuri et al. 2006, with the extended prefixes of Wang et al. 2012):

1. Each item defers its most frequent members, but few enough that any qualifying match must still
   share several of the remaining members, called its probes.
2. Each probe looks up the other items containing it in posting lists of bounded length, and the
   item's task counts the hits. Only candidates with enough hits are emitted from that task.
3. The deferred members are verified for those candidates only, which makes the counts exact.

An item's ``size`` is its number of members. A member's frequency (``spread``) is the number of
items that contain it. Each pair is generated by its smaller item, which minimizes the work done
for the largest items.

A few members shared by nearly all items would still make every pair qualify. The top-N search
therefore groups items that have identical frequent members. Only the smallest few in each group
can reach any item's top N on those members alone. The rest, called dense items (``in_crowd``), are
paired with each other only through infrequent members.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from filmyard.operators.columns import compute_once, stack
from filmyard.operators.ordering import top_n_per_group
from filmyard.operators.skew import SALT_COLUMN, HotKeys, join_both_skewed
from filmyard.session import get_bytes_setting, setting
from filmyard.workspace import materialize

HOLDERS_PER_LIST = 512
MIN_SHARED_PROBES = 2
PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _jaccard() -> Column:
    """Return the Jaccard similarity of a pair: intersection size divided by union size."""
    return col("n_common") / (col("size") + col("other_size") - col("n_common"))


def _fingerprint() -> Column:
    """Return an aggregate expression for an order-independent 128-bit hash of a member set."""
    hashes = (bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2))
    return concat_ws(":", count("*"), *hashes).alias("fingerprint")


def _compute_fingerprints(memberships_df: DataFrame, min_size: int) -> DataFrame:
    """Compute ``size`` and ``fingerprint`` for each item with at least ``min_size`` members."""
    items_df = memberships_df.groupBy("item").agg(
        count("*").alias("size"), _fingerprint()
    )
    return materialize(items_df.filter(col("size") >= min_size), "fingerprints")


def _count_member_frequencies(
    memberships_df: DataFrame, min_frequency: int = 1
) -> DataFrame:
    """Count the items per member as ``spread``, dropping members below ``min_frequency``."""
    frequencies_df = memberships_df.groupBy("member").agg(count("*").alias("spread"))
    return materialize(frequencies_df.filter(col("spread") >= min_frequency), "spreads")


def _join_sizes_and_frequencies(
    memberships_df: DataFrame,
    sizes_df: DataFrame,
    frequencies_df: DataFrame,
    large: HotKeys,
) -> tuple[DataFrame, HotKeys]:
    """Inner-join ``size`` and ``spread`` to the memberships; also return the hot member keys."""
    hot_members = HotKeys.from_sizes(
        frequencies_df, "member", "spread", spread_by=["item"]
    )
    joined_df = large.join(hot_members.join(memberships_df, frequencies_df), sizes_df)
    return materialize(joined_df, "counted-members"), hot_members


def _build_candidate_lists(
    postings_df: DataFrame, hot_members: HotKeys, min_size_ratio: Fraction = Fraction(0)
) -> DataFrame:
    """Collect each probe's ``partners``: later items of comparable size indexed under its member.

    Items are ordered by size, with dense (``in_crowd``) items last. Each row belongs to one of its
    member's posting lists. Rows flagged ``is_probe`` are also sorted into the member's other lists
    to read the entries that follow them. For a hot member, the lists are replicated to every salt
    bucket and each probe is assigned to a single bucket.
    """
    n_lists = ceil(col("spread") / HOLDERS_PER_LIST).cast("int")
    assigned_list = pmod(F.hash("item"), n_lists)
    is_probe = col("is_probe")
    target_lists = when(is_probe, sequence(lit(0), n_lists - 1)).otherwise(
        array(assigned_list)
    )
    # Partitioning by member alone would satisfy the window, but send all its lists to one task.
    partition_cols = ["member", "list_no", SALT_COLUMN]
    exploded_df = (
        hot_members.copy(
            hot_members.deal(postings_df).withColumnRenamed(SALT_COLUMN, "own_lane")
        )
        .withColumn("is_probe", is_probe & (col(SALT_COLUMN) == col("own_lane")))
        .withColumn("list_no", explode(target_lists))
        .withColumn("on_list", col("list_no") == assigned_list)
        .repartition(*partition_cols)
    )

    numerator, denominator = min_size_ratio.as_integer_ratio()
    entry = when(col("on_list"), struct("size", "item") if numerator else col("item"))
    list_window = Window.partitionBy(*partition_cols).orderBy(
        "in_crowd", "size", "item"
    )
    running_window = list_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = list_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    probes_df = exploded_df.withColumns(
        {
            "holders": collect_list(entry).over(full_window),
            "n_past": count_if("on_list").over(running_window),
        }
    ).filter(is_probe)

    partners = F.slice("holders", col("n_past") + 1, F.size("holders"))
    if numerator:
        partners = F.filter(
            partners, lambda x: x["size"] * numerator <= col("size") * denominator
        )["item"]
    lists_df = compute_once(probes_df, "partners", partners)
    return lists_df.filter(F.size("partners") > 0).select(
        "item", "member", "need", "partners"
    )


def _count_candidate_hits(lists: DataFrame) -> DataFrame:
    """Count hits per (item, partner) pair. The input must be sorted by item within each partition.

    Nearly all pairs have a single hit, so a ``groupBy`` would hold every pair in its hash table.
    Sorting one batch at a time uses little memory and is several times faster. When a batch
    contains all of an item's lists, partners with too few hits are pruned immediately.
    """

    # Nested so that it is serialized with the job and executors do not need this package installed.
    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_codes = batch["item"].dictionary_encode().indices.to_numpy()
            first_row = np.searchsorted(item_codes, item_codes)
            partners = batch["partners"].flatten().dictionary_encode()
            n_partners = len(partners.dictionary)
            lengths = batch["partners"].value_lengths().to_numpy()
            pair_codes = (
                np.repeat(first_row * n_partners, lengths) + partners.indices.to_numpy()
            )
            unique_pairs, n_hits = np.unique(pair_codes, return_counts=True)
            row_indices, partner_indices = np.divmod(unique_pairs, n_partners)

            is_complete = (
                (batch["n_lanes"].to_numpy() == 1)
                & (item_codes > 0)
                & (item_codes < item_codes[-1])
            )
            keep_mask = (
                n_hits
                >= np.where(is_complete, batch["need"].to_numpy(), 1)[row_indices]
            )
            result = batch.select(["item", "need"]).take(row_indices[keep_mask])
            result = result.append_column(
                "other", partners.dictionary.take(partner_indices[keep_mask])
            )
            yield result.append_column("n_hits", pa.array(n_hits[keep_mask]))

    dtypes = dict(lists.dtypes)
    schema = f"item {dtypes['item']}, need {dtypes['need']}, other {dtypes['item']}, n_hits bigint"
    return lists.mapInArrow(count_hits, schema)


def _candidates(partner_lists: DataFrame, large: HotKeys) -> DataFrame:
    """Return pairs whose ``n_hits`` reaches the item's ``need``. Large items are salted."""
    candidates_df = (
        large.deal(partner_lists)
        .repartition("item", SALT_COLUMN)
        .sortWithinPartitions("item")
        .select("item", "need", "partners", large.lane_count().alias("n_lanes"))
        .transform(_count_candidate_hits)
        .groupBy("item", "other", "need")
        .agg(F.sum("n_hits").alias("n_hits"))
        .filter(col("n_hits") >= col("need"))
    )
    # Spark sizes tasks by compressed input, which underestimates the sort that builds the lists.
    spark = candidates_df.sparkSession
    partition_bytes = math.ceil(get_bytes_setting(spark, PARTITION_BYTES_SETTING) / 2)
    with setting(spark, PARTITION_BYTES_SETTING, str(partition_bytes)):
        return materialize(candidates_df, "candidates")


def _count_common_members(
    candidates_df: DataFrame,
    uncounted_df: DataFrame,
    rows: DataFrame,
    sizes_df: DataFrame,
    large: HotKeys,
) -> DataFrame:
    """Compute ``n_common``: ``n_hits`` plus the item's uncounted members that ``other`` shares."""
    pair_items_df = candidates_df.select(explode(array("item", "other")).alias("item"))
    hot_items = HotKeys.measure(pair_items_df, "item", spread_by=["other"])
    matches_df = (
        join_both_skewed(
            candidates_df, hot_items, uncounted_df.select("item", "member"), large
        )
        .join(
            rows.select(col("item").alias("other"), "member"),
            ["other", "member"],
            "left_semi",
        )
        .groupBy("item", "other")
        .agg(count("*").alias("n_found"))
    )
    overlaps_df = candidates_df.join(matches_df, ["item", "other"], "left").select(
        "item", "other", (col("n_hits") + coalesce("n_found", lit(0))).alias("n_common")
    )
    hot_others = hot_items.under("other", spread_by=["item"])
    with_sizes_df = hot_others.join(
        hot_items.join(overlaps_df, sizes_df), sizes_df.toDF("other", "other_size")
    )
    return with_sizes_df.select("item", "other", "size", "other_size", "n_common")


def _find_dense_items(frequent_df: DataFrame, max_deferred: int, n: int) -> DataFrame:
    """Find items with the same frequent members as at least ``n`` + 1 smaller items.

    Only items with more than ``max_deferred`` frequent members are considered.
    """
    items_df = frequent_df.groupBy("item", "size").agg(
        _fingerprint(), count("*").alias("n_members")
    )
    items_df = items_df.filter(col("n_members") > max_deferred)
    smallest_df = top_n_per_group(
        items_df, ["fingerprint"], [col("size"), col("item")], n + 1
    )
    dense_df = items_df.join(smallest_df, "item", "left_anti")
    return dense_df.select("item", lit(True).alias("in_crowd"))


def _frequency_sort_key() -> Column:
    """Return a unique sort key that orders members by ascending frequency."""
    return struct("spread", "member")


def _select_deferred_members(
    frequent_df: DataFrame, large: HotKeys, max_deferred: int, n: int
) -> DataFrame:
    """Select each item's top ``max_deferred`` frequent members, or all of them for a dense item."""
    is_dense = col("in_crowd")
    flagged_df = large.join(
        frequent_df, _find_dense_items(frequent_df, max_deferred, n), "left"
    ).fillna(False)
    # Rank each member of a dense item in its own window partition, so the limit drops none of them.
    flagged_df = flagged_df.withColumn("alone", when(is_dense, col("member")))
    ranked_df = top_n_per_group(
        flagged_df,
        ["item", "alone"],
        [_frequency_sort_key().desc()],
        max(max_deferred, 1),
    )
    deferred_df = ranked_df.filter(is_dense | (col("place") <= max_deferred))
    return materialize(
        deferred_df.select("item", "in_crowd", "member", "spread"), "set-aside"
    )


def _find_overlapping_pairs(
    memberships_df: DataFrame, sizes_df: DataFrame, min_common: int, n: int
) -> DataFrame:
    """Find the distinct pairs of items in ``sizes_df`` that share at least ``min_common`` members.

    A pair may be omitted only if neither item is among the ``n`` most similar to the other.
    """
    large_items = HotKeys.from_sizes(sizes_df, "item", "size", spread_by=["member"])
    # A member whose items fit in one posting list is cheaper to probe than to verify afterwards.
    frequencies_df = _count_member_frequencies(memberships_df, HOLDERS_PER_LIST + 1)
    frequent_df, hot_members = _join_sizes_and_frequencies(
        memberships_df, sizes_df, frequencies_df, large_items
    )
    deferred_df = _select_deferred_members(
        frequent_df, large_items, min_common - MIN_SHARED_PROBES, n
    )
    cutoffs_df = deferred_df.groupBy("item", "in_crowd").agg(
        F.min(_frequency_sort_key()).alias("limit"), count("*").alias("n_set_aside")
    )
    # Materialize so that Spark can broadcast it, or split a large item's skewed join partition.
    items_df = materialize(sizes_df.join(cutoffs_df, "item", "left"), "item-limits")
    postings_df = (
        hot_members.join(
            large_items.join(memberships_df, items_df), frequencies_df, "left"
        )
        # An infrequent member needs only one posting list, regardless of its actual frequency.
        .fillna({"in_crowd": False, "spread": HOLDERS_PER_LIST})
        .withColumn(
            "is_probe", col("limit").isNull() | (_frequency_sort_key() < col("limit"))
        )
        .withColumn("need", greatest(min_common - zeroifnull("n_set_aside"), lit(1)))
    )
    candidates_df = _candidates(
        _build_candidate_lists(postings_df, hot_members), large_items
    )
    overlaps_df = _count_common_members(
        candidates_df, deferred_df, frequent_df, sizes_df, large_items
    )
    return overlaps_df.filter(col("n_common") >= min_common)


def find_nearest_items(memberships_df: DataFrame, n: int, min_common: int) -> DataFrame:
    """Find each item's ``n`` nearest neighbours that share at least ``min_common`` members with it.

    Returns ``item``, ``place``, ``other``, ``n_common`` and the Jaccard ``similarity``. Ties are
    broken by larger overlap, then by lower item id. Among items with identical members, only the
    ``n`` + 1 lowest ids can therefore appear as neighbours, so only those are searched.
    """
    memberships_df = materialize(memberships_df, "memberships")
    items_df = _compute_fingerprints(memberships_df, min_common)
    item, other = col("item"), col("other")
    searched_df = materialize(
        top_n_per_group(items_df, ["fingerprint"], [item], n + 1), "searched-items"
    )

    directions = {
        "forth": {"item": item, "other": other},
        "back": {"item": other, "other": item},
    }
    pairs_df = _find_overlapping_pairs(
        memberships_df, searched_df.select("item", "size"), min_common, n
    ).select(stack("way", directions), "n_common", _jaccard().alias("similarity"))
    nearest_df = top_n_per_group(
        pairs_df, ["item"], [desc("similarity"), desc("n_common"), other], n
    )

    lowest_ids_df = searched_df.filter(col("place") <= n).select(
        "fingerprint", "place", item.alias("other")
    )
    hot_fingerprints = HotKeys.measure(items_df, "fingerprint", spread_by=["item"])
    duplicate_pairs_df = hot_fingerprints.join(
        items_df.join(searched_df, "item", "left_anti"), lowest_ids_df
    )
    return nearest_df.select(item, "place", other, "n_common", "similarity").union(
        duplicate_pairs_df.select(item, "place", other, "size", lit(1.0))
    )


def _flag_rarest_members(
    rows: DataFrame, large: HotKeys, prefix_lengths: Mapping[str, Column]
) -> DataFrame:
    """For each ``{flag: length}``, set the flag on at least that many of an item's rarest members.

    Members are bucketed into a few thousand frequency levels, and whole levels are flagged until
    the length is reached. Only an item's per-level counts are sorted, regardless of its size.
    """
    frequency_level = floor(log2("spread") * 8) * 16 + pmod(F.hash("member"), lit(16))
    rows = rows.withColumn("level", frequency_level)
    level = col("level")
    n_rarer = F.sum("n").over(Window.partitionBy("item").orderBy(level)) - col("n")
    max_levels_df = (
        rows.groupBy("item", "size", level)
        .agg(count("*").alias("n"))
        .withColumn("n_rarer", n_rarer)
        .groupBy("item")
        .agg(
            *(
                F.max(when(col("n_rarer") < n, level)).alias(flag)
                for flag, n in prefix_lengths.items()
            )
        )
    )
    joined_df = large.join(rows, max_levels_df)
    return materialize(
        joined_df.withColumns({flag: level <= col(flag) for flag in prefix_lengths}),
        "probes",
    )


def _find_jaccard_pairs(
    memberships_df: DataFrame, sizes_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find the distinct pairs of items in ``sizes_df`` with Jaccard similarity >= ``threshold``."""
    large_items = HotKeys.from_sizes(sizes_df, "item", "size", spread_by=["member"])
    # A match shares at least ``threshold`` of its larger item and this fraction of its smaller one.
    smaller_overlap_ratio = 2 * threshold / (1 + threshold)
    min_hits = min(
        MIN_SHARED_PROBES, math.ceil(max(min_size, 1) * smaller_overlap_ratio)
    )

    def prefix_length(overlap_ratio: Fraction) -> Column:
        size = col("size")
        return (
            size
            - ceil(size * overlap_ratio.numerator / overlap_ratio.denominator)
            + min_hits
        )

    prefix_lengths = {
        "is_probe": prefix_length(smaller_overlap_ratio),
        "is_listed": prefix_length(threshold),
    }
    joined_df, hot_members = _join_sizes_and_frequencies(
        memberships_df, sizes_df, _count_member_frequencies(memberships_df), large_items
    )
    flagged_df = _flag_rarest_members(
        joined_df, large_items, prefix_lengths
    ).withColumn("in_crowd", lit(False))
    postings_df = flagged_df.filter("is_listed").withColumn("need", lit(min_hits))
    candidates_df = _candidates(
        _build_candidate_lists(postings_df, hot_members, threshold), large_items
    )
    # Both items have deferred members here, so reset the hits and recount the full overlap.
    overlaps_df = _count_common_members(
        candidates_df.withColumn("n_hits", lit(0)),
        flagged_df,
        flagged_df,
        sizes_df,
        large_items,
    )
    return overlaps_df.filter(_jaccard() >= float(threshold))


def _with_canonical_items(items_df: DataFrame) -> DataFrame:
    """Add each fingerprint's canonical (lowest) item as ``original`` and count as ``n_copies``."""
    groups_df = items_df.groupBy("fingerprint").agg(
        F.min("item").alias("original"), count("*").alias("n_copies")
    )
    hot_fingerprints = HotKeys.from_sizes(
        groups_df, "fingerprint", "n_copies", spread_by=["item"]
    )
    return materialize(
        hot_fingerprints.join(items_df, groups_df).drop("fingerprint"), "originals"
    )


def _expand_duplicate_pairs(pairs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Expand pairs of canonical items to their duplicates, and pair duplicates with each other."""
    item, size = col("item"), col("size")
    duplicated_df = items_df.filter((item == col("original")) & (col("n_copies") > 1))
    pairs_df = pairs_df.union(duplicated_df.select(item, item, size, size, size))
    pairs_df = pairs_df.withColumn("same_set", item == col("other"))
    canonical_map_df = items_df.select(item.alias("copy"), "original")
    pair_counts_df = duplicated_df.withColumn("n_pairs", col("n_copies") ** 2)
    hot_canonical_items = HotKeys.from_sizes(
        pair_counts_df, "original", "n_pairs", spread_by=["copy"]
    )
    for side in ("item", "other"):
        pairs_df = hot_canonical_items.join(
            canonical_map_df, pairs_df.withColumnRenamed(side, "original")
        )
        pairs_df = pairs_df.drop("original").withColumnRenamed("copy", side)
    return pairs_df.filter(~col("same_set") | (item < col("other")))


def find_similar_pairs(
    memberships_df: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of items with a Jaccard similarity of at least ``min_similarity``.

    Returns ``item`` < ``other``, ``n_common`` and ``similarity``. Items with fewer than
    ``min_size`` members are ignored. Items with identical members are deduplicated for the search
    and expanded again in the result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and not above 1")
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    memberships_df = materialize(memberships_df, "memberships")
    items_df = _with_canonical_items(_compute_fingerprints(memberships_df, min_size))
    sizes_df = items_df.filter(col("item") == col("original")).select("item", "size")
    return _expand_duplicate_pairs(
        _find_jaccard_pairs(memberships_df, sizes_df, threshold, min_size), items_df
    ).select(
        least("item", "other").alias("item"),
        greatest("item", "other").alias("other"),
        "n_common",
        _jaccard().alias("similarity"),
    )
