"""Remove near-duplicate lines, based on the exact Jaccard similarity of their word sets.

This is a PPJoin-style set-similarity self-join (Xiao et al. 2008), built from native Spark
functions. With words in a global order, rarest first, two similar lines must share a word in their
prefixes. Only such lines become candidate pairs. Cheap filters prune most candidates inside the
join, and the rest are verified against their full word sets.

A line is resolved as soon as it has one earlier match. Exact duplicates, and lines that match
within their cluster, are therefore resolved up front and do not probe the prefix join, though later
lines can still match them. Clusters are compared against anchors in rounds of increasing size, and
a line drops out after the first round that matches it. The cost of a group of near-duplicates is
thus roughly linear in its size instead of quadratic. Both sides of the later joins are read
directly from materialized tables, so Spark can split partitions skewed by a hot token, line or
duplicate row.

Most lines have no duplicate, cluster or candidate pair. Bloom filters keep those lines and their
texts out of the shuffles that do not need them.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    ltrim,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from filmyard.llm.corpus import unwrap_documents, wrap_documents, remove_lines
from filmyard.llm.sieves import bloom_might_contain, shared_array
from filmyard.operators.columns import compute_once
from filmyard.operators.skew import HotKeys
from filmyard.session import setting, floor_size_setting, cap_size_setting
from filmyard.workspace import (
    cached,
    materialize,
    materialize_iteration,
    materialize_with_cleanup,
    release_materialized,
)

# Words are counted in a fixed number of hash slots, so the frequency table always takes 8 MB.
# Collisions only overestimate a word's frequency; the join is exact under any token order.
SLOT_BITS = 20
FREQUENCY_SLOTS = 2**SLOT_BITS
# A token packs a word's frequency level (top byte) and its hash; the join key is the lowest bits.
HASH_BITS = 56
JOIN_KEY_BITS = 40
# Larger sets would saturate a single 64-bit bitmap, so they get one per quarter of the hash range.
MAX_SMALL_SET_SIZE = 40
QUARTER_COLUMNS = ("quarter_1", "quarter_2", "quarter_3")
BOUND_COLUMNS = ("size", "bitmap", *QUARTER_COLUMNS)
MAX_UNROLLED_WORDS = 32
WORDS_PER_STEP = 8
# A token pair that ends at least this many extended prefixes defines a cluster. Its members are
# first compared against its earliest lines (the anchors).
MIN_CLUSTER_SIZE = 8
ANCHORS_PER_CLUSTER = 8
ROUND_GROWTH_FACTOR = 8
MAX_BROADCAST_CLUSTERS = 2**19
# Spark sorts much faster by a number than by a struct, so this key precedes ``place`` or ``doc``.
LEADING_KEY = "place.doc.text_hash"
# Hashes rarely repeat, so Parquet compression and dictionary encoding would be wasted work.
PLAIN_PARQUET_OPTIONS = {"parquet.enable.dictionary": False, "compression": "none"}
# Large splits amortize the fixed cost of each task: deserializing the frequency table or Bloom
# filters, or emitting partial counts for most slots.
MIN_SPLIT_BYTES = 2**27
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# Batches of this size stay in the CPU cache between being read and being split.
MAX_BATCH_ROWS = 256
READER_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
# Hash aggregation does two lookups for every key that does not fit in its first-level hash map.
FAST_HASH_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# Spark disallows subqueries in lambdas because they might reference the lambda's arguments. The
# frequency table subquery is uncorrelated, so it is safe.
SUBQUERY_IN_LAMBDA_CONF = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)


def _low_bits(value: Column, n_values: int) -> Column:
    return value.bitwiseAND(n_values - 1)


def _normalize_whitespace(text: Column) -> Column:
    """Replace tabs and carriage returns with spaces.

    Splitting on a single literal character is twice as fast as splitting on a regex.
    """
    normalized = replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return when(text.contains("\t") | text.contains("\r"), normalized).otherwise(text)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per whitespace-normalized ``line``, with its position in ``place``."""
    lines = posexplode(split(_normalize_whitespace(col("text")), "\n")).alias(
        "line_no", "line"
    )
    return docs.select("doc", lines).select(
        struct("doc", "line_no").alias("place"), "line"
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's ``place``, word ``hashes`` and ``has_word`` flag."""
    has_word = (ltrim("line", lit(" \v\f")) != "").alias("has_word")
    return _explode_lines(docs).select(
        "place", _hash_line_words(col("line")).alias("hashes"), has_word
    )


def _distinct_word_hashes(hashes: Column) -> Column:
    """Deduplicate a line's word hashes and drop the hash of the empty string."""
    return array_remove(array_distinct(hashes), _hash_word(lit("")))


def _hash_line_words(line: Column) -> Column:
    return transform(split(line, " "), _hash_word)


def _hash_word(word: Column) -> Column:
    return shiftrightunsigned(xxhash64(word), 64 - HASH_BITS)


def _build_frequency_table(docs: DataFrame) -> Column:
    """Build an array holding each slot's log-scaled corpus word count in the top byte."""
    words = _hash_lines(docs).select(explode("hashes").alias("word"))
    slot = _low_bits(col("word"), FREQUENCY_SLOTS).cast("int").alias("slot")
    level = least(floor(3 * log2("count")), lit(127)).cast("byte").alias("level")
    with setting(docs.sparkSession, FAST_HASH_MAP_BITS_CONF, str(SLOT_BITS)):
        slot_levels = words.groupBy(slot).count().select("slot", level).toArrow()
    levels = np.zeros(FREQUENCY_SLOTS, np.int64)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return shared_array(docs.sparkSession, levels << HASH_BITS)


def _build_bitmap(words: str) -> Column:
    """Build a 64-bit XOR bitmap from an array column of word hashes.

    Each word flips one bit, so the Hamming distance of two bitmaps is a lower bound on the size of
    the sets' symmetric difference. The first words are unrolled so that Spark can generate code for
    them, in steps that short-circuit at the end of the array. Only the rest go through a lambda.
    """
    bit_sql = "shiftleft(1L, int({} & 63))".format
    if_longer_than = f"if(size({words}) > {{}}, {{}}, 0L)".format
    terms = [
        if_longer_than(n, bit_sql(f"{words}[{n}]")) for n in range(MAX_UNROLLED_WORDS)
    ]
    tail_sql = f"slice({words}, {MAX_UNROLLED_WORDS + 1}, size({words}))"
    bitmap_sql = f"aggregate({tail_sql}, 0L, (bits, word) -> bits ^ {bit_sql('word')})"
    for end in range(MAX_UNROLLED_WORDS, 0, -WORDS_PER_STEP):
        bitmap_sql = " ^ ".join(
            [*terms[end - WORDS_PER_STEP : end], if_longer_than(end, bitmap_sql)]
        )
    return expr(bitmap_sql)


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Add the bitmap columns for ``words``, visiting each word once.

    For a large set, sentinel values are sorted in with the hashes to locate the quarter boundaries.
    A small set is not split. Each step is a separate column, because Spark evaluates everything
    inside a higher-order function in interpreted mode.
    """
    sentinels = [lit(quarter << (HASH_BITS - 2)) for quarter in (1, 2, 3)]
    with_sentinels = sort_array(concat("words", array(*sentinels)))
    split_points = [
        array_position("fenced", sentinel).cast("int") for sentinel in sentinels
    ]
    bounds = pairwise(
        [lit(0), *(col("cuts")[n] for n in range(3)), F.size("fenced") + 1]
    )
    first, *others = (
        F.slice("fenced", start + 1, end - start - 1) for start, end in bounds
    )
    is_large = col("size") > MAX_SMALL_SET_SIZE
    full_bitmap = reduce(
        lambda a, b: a.bitwiseXOR(b),
        map(zeroifnull, QUARTER_COLUMNS),
        _build_bitmap("first_part"),
    )
    return (
        lines.withColumn("fenced", when(is_large, with_sentinels))
        .withColumn("cuts", array(*split_points))
        .withColumns(
            {
                "first_part": coalesce(first, "words"),
                **dict(zip(QUARTER_COLUMNS, others)),
            }
        )
        .withColumns(
            {name: when(is_large, _build_bitmap(name)) for name in QUARTER_COLUMNS}
        )
        .withColumn("bitmap", full_bitmap)
    )


def _prefix_length(size: Column, min_overlap: Fraction) -> Column:
    """Return the prefix length that guarantees a common token, given a minimum overlap fraction."""
    return (
        floor(size * (1 - min_overlap).numerator / (1 - min_overlap).denominator).cast(
            "int"
        )
        + 1
    )


def _build_line_profiles(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the id, ``place``, set ``digest``, ``head``, size and bitmaps of each non-blank line.

    ``head`` is the extended prefix: the prefix plus one more token.
    """
    frequency_table = _build_frequency_table(docs)

    def to_token(word_hash: Column) -> Column:
        token = frequency_table[_low_bits(word_hash, FREQUENCY_SLOTS)].bitwiseOR(
            word_hash
        )
        # Spark uses a primitive sort only if the array's element type is non-nullable.
        return coalesce(token, lit(0))

    lines = _hash_lines(docs).filter("has_word")
    lines = lines.select("place", _distinct_word_hashes(col("hashes")).alias("words"))
    tokenized = lines.withColumn("tokens", sort_array(transform("words", to_token)))
    size = F.size("words").cast("long")
    profiles = tokenized.select(
        "place",
        "words",
        xxhash64("tokens").alias("digest"),
        F.slice("tokens", 1, _prefix_length(size, threshold) + 1).alias("head"),
        size.alias("size"),
    )
    set_id = monotonically_increasing_id().alias("set_id")
    return _with_bitmaps(profiles).select(
        set_id, "place", "digest", "head", *BOUND_COLUMNS
    )


def _prefix_other_columns(lines: DataFrame, *join_keys: str) -> DataFrame:
    return lines.toDF(
        *(name if name in join_keys else f"other_{name}" for name in lines.columns)
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether two sets with the given intersection size reach the Jaccard threshold."""
    union = col("size") + col("other_size") - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def _bitmap_distances() -> tuple[Column, Column]:
    """Return coarse and fine lower bounds on the symmetric difference; the fine one may be null."""
    full_xor, *quarter_xors = (
        col(name).bitwiseXOR(col(f"other_{name}")) for name in BOUND_COLUMNS[1:]
    )
    quarter_xors.append(
        reduce(lambda acc, x: acc.bitwiseXOR(x), quarter_xors, full_xor)
    )
    return bit_count(full_xor), sum(map(bit_count, quarter_xors))


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Check a pair against the length filter and the bitmap filter of Sandes et al. (2020)."""
    total_size = col("size") + col("other_size")
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    passes_coarse, passes_fine = (
        zeroifnull(distance).cast("long") * max_diff_ratio.denominator
        <= total_size * max_diff_ratio.numerator
        for distance in _bitmap_distances()
    )
    return (
        passes_coarse
        & _meets_threshold(least("size", "other_size"), threshold)
        & passes_fine
    )


def _deduplicate_word_sets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first line of each distinct word set, and the exact duplicates.

    Grouping by the bitmap as well as the digest guards against hash collisions.
    """
    duplicate_digests = (
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    maybe_duplicate = bloom_might_contain(
        materialize(duplicate_digests, "repeats", **PLAIN_PARQUET_OPTIONS), "digest"
    )
    candidates = lines.filter(maybe_duplicate)
    first = F.min(struct("place", "set_id", "head", "size", *QUARTER_COLUMNS)).alias(
        "first"
    )
    sets = candidates.groupBy("digest", "bitmap").agg(
        first, count("*").alias("n_lines")
    )
    sets = sets.select("digest", "bitmap", "n_lines", "first.*")
    sets = materialize(sets, "sets", **PLAIN_PARQUET_OPTIONS)
    return lines.filter(~maybe_duplicate).unionByName(
        sets.drop("n_lines")
    ), _find_exact_duplicates(candidates, sets)


def _find_exact_duplicates(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the lines that have the same word set as an earlier line."""
    duplicated_sets = sets.filter("n_lines > 1")
    first_lines = duplicated_sets.select(
        "digest", "bitmap", col("place").alias("other_place")
    )
    hot_keys = HotKeys.from_sizes(
        duplicated_sets, "digest", "n_lines", spread_by=["place"]
    )
    duplicates = hot_keys.join(lines, first_lines, also_on=["bitmap"]).filter(
        "place != other_place"
    )
    return duplicates.selectExpr("place", "other_place", "1D AS similarity")


def _entries(sets: DataFrame, n_tokens: Column, doc_order: Column) -> DataFrame:
    """Explode the first ``n_tokens`` of each set into index entries with ``token`` and ``rank``."""
    tokens = posexplode(F.slice("head", 1, n_tokens)).alias("rank", "token")
    entries = sets.withColumn("turn", doc_order).select(
        "set_id", "turn", *BOUND_COLUMNS, tokens
    )
    return entries.withColumn("token", _low_bits(col("token"), 2**JOIN_KEY_BITS))


def _load_word_sets(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Re-read the given lines from the documents and return ``set_id``, ``place`` and ``words``."""
    positions = lines.select("place", "place.doc")
    texts = _explode_lines(docs.filter(bloom_might_contain(positions, "doc"))).filter(
        bloom_might_contain(positions, "place")
    )
    joined = texts.dropDuplicates(["place"]).join(lines, "place")
    sets = joined.select(
        "set_id",
        "place",
        _distinct_word_hashes(_hash_line_words(col("line"))).alias("words"),
    )
    return materialize(sets, "word-sets", **PLAIN_PARQUET_OPTIONS)


def _verify_pairs(
    pairs: DataFrame, word_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs that reach the threshold, with both positions and their ``similarity``."""
    sized_sets = word_sets.withColumn("size", F.size("words").cast("long"))
    overlap = F.size(array_intersect("words", "other_words")).cast("long")
    joined = pairs.join(_prefix_other_columns(sized_sets), "other_set_id").join(
        sized_sets, "set_id"
    )
    joined = compute_once(joined, "overlap", overlap)
    matches = joined.filter(_meets_threshold(col("overlap"), threshold))
    similarity = expr("overlap / (size + other_size - overlap)").alias("similarity")
    return matches.select("set_id", "place", "other_place", similarity)


def _cluster_key_at(rank: Column) -> Column:
    return xxhash64(get("head", rank), get("head", rank - 1)).alias("mark")


def _find_clusters(sets: DataFrame) -> DataFrame:
    """Return the cluster key (``mark``) of each token pair that ends many extended prefixes.

    Near-duplicates differ in their rarest words, so they tend to agree at the end of the prefix.
    """
    key_counts = sets.groupBy(_cluster_key_at(F.size("head") - 1)).count()
    return materialize(
        key_counts.filter(col("count") >= MIN_CLUSTER_SIZE).select("mark"), "crowds"
    )


def _find_cluster_members(
    sets: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Assign each set to every cluster whose token pair occurs in its extended prefix.

    Each row has the cluster key (``mark``), the cluster size (``count``) and the prefix up to and
    including the token pair (``lead``). The largest clusters are also returned as hot keys.
    """
    ranks = sets.withColumn("rank", explode(sequence(lit(0), F.size("head") - 1)))
    keyed = ranks.select("*", _cluster_key_at(col("rank"))).join(clusters, "mark")
    leading_tokens = F.slice("head", 1, col("rank") + 1).alias("lead")
    assignments = materialize(
        keyed.select("mark", "set_id", "place", *BOUND_COLUMNS, leading_tokens),
        "crowd-members",
    )
    cluster_sizes = materialize(assignments.groupBy("mark").count(), "crowds")
    members = materialize_iteration(
        assignments.join(cluster_sizes, "mark"), "crowd-members", assignments
    )
    return members, HotKeys.from_sizes(cluster_sizes, "mark", "count", ["set_id"])


def _iter_anchor_rounds(members: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield each round's anchors and the largest cluster size fully covered after that round.

    The first round uses the earliest members, and later rounds sample by hash. Regardless of how a
    cluster is ordered, a set with many matches is thus resolved in a round with only a few of them.
    """
    row_number = F.row_number().over(Window.partitionBy("mark").orderBy("place"))
    earliest = members.withColumn("nth", row_number).filter(
        col("nth") <= ANCHORS_PER_CLUSTER
    )
    yield materialize(earliest.drop("nth"), "anchors"), ANCHORS_PER_CLUSTER
    bucket = pmod(xxhash64("place"), col("count"))
    start = 0
    end = 2 * ANCHORS_PER_CLUSTER
    while True:
        yield members.filter(bucket.between(start, end - 1)), end
        start, end = end, end * ROUND_GROWTH_FACTOR


def _find_cluster_matches(
    sets: DataFrame, docs: DataFrame, threshold: Fraction
) -> Iterator[DataFrame]:
    """Yield, per round, one earlier match for each set resolved within its largest cluster."""
    clusters = _find_clusters(sets)
    if not (n_clusters := clusters.count()):
        return
    if n_clusters <= MAX_BROADCAST_CLUSTERS:
        clusters = broadcast(clusters)
    members, hot_keys = _find_cluster_members(sets, clusters)
    largest_cluster = max_by(struct("*"), struct("count", "mark")).alias("it")
    probes = materialize(
        members.groupBy("set_id").agg(largest_cluster).select("it.*"), "seekers"
    )
    word_sets = _load_word_sets(probes, docs)
    pair_budget = ANCHORS_PER_CLUSTER * members.count()
    # Positional filter: the overlap is at most that of the leading tokens plus the shorter suffix.
    remaining_tokens = least(
        expr("size - size(lead)"), expr("other_size - size(other_lead)")
    )
    max_overlap = F.size(array_intersect("lead", "other_lead")) + remaining_tokens
    is_candidate = _passes_candidate_filters(threshold) & expr("other_place < place")
    is_candidate &= _meets_threshold(max_overlap, threshold)
    earliest_match = F.min(struct("other_place", "similarity")).alias("it")
    for anchors, covered_size in _iter_anchor_rounds(members):
        pairs = hot_keys.join(probes, _prefix_other_columns(anchors, "mark")).filter(
            is_candidate
        )
        matches = _verify_pairs(
            pairs.select("set_id", "other_set_id"), word_sets, threshold
        )
        resolved = matches.groupBy("set_id", "place").agg(earliest_match)
        resolved = materialize(resolved.select("set_id", "place", "it.*"), "matches")
        yield resolved
        unresolved = probes.filter(col("count") > covered_size).join(
            resolved, "set_id", "left_anti"
        )
        probes = materialize_iteration(unresolved, "seekers", probes)
        # Fall back to the prefix join once it would generate no more pairs than another round.
        if probes.agg(zeroifnull(F.sum("count"))).first()[0] <= pair_budget:
            break
    release_materialized(members, probes, word_sets)


def _find_prefix_candidates(
    sets: DataFrame, threshold: Fraction, token_filter: Column
) -> DataFrame:
    """Return the candidate pairs that share a token matching ``token_filter`` and pass all filters.

    The larger set of a pair probes for the smaller one, which shares a higher fraction of its words
    and so can be indexed with a shorter prefix. Resolved sets do not probe. They are indexed with
    their full prefix, so that any set in the same or a later document can find them.
    """
    probe_length = _prefix_length(col("size"), threshold)
    index_length = _prefix_length(col("size"), 2 * threshold / (1 + threshold))
    is_resolved = col("settled")
    doc_order = coalesce("place.doc.doc_id", lit(2**63 - 1))
    index = _entries(
        sets,
        when(is_resolved, probe_length).otherwise(index_length),
        when(is_resolved, doc_order),
    )
    probes = _entries(sets.filter(~is_resolved), probe_length, doc_order)
    # Positional filter: from the first common token on, the overlap is at most the shorter suffix.
    remaining_tokens = least(expr("size - rank"), expr("other_size - other_rank"))
    id_cols = "set_id", "other_set_id"
    return (
        probes.filter(token_filter)
        .join(_prefix_other_columns(index.filter(token_filter), "token"), "token")
        .filter(
            _passes_candidate_filters(threshold)
            & _meets_threshold(remaining_tokens, threshold)
        )
        .filter("set_id != other_set_id AND (other_turn IS NULL OR other_turn <= turn)")
        .select(least(*id_cols), greatest(*id_cols))
        .toDF(*id_cols)
        .distinct()
    )


def _find_prefix_matches(
    sets: DataFrame, docs: DataFrame, threshold: Fraction, passes: int
) -> DataFrame:
    """Find all earlier matches of the unresolved sets (those where ``settled`` is false)."""
    token_filters = (col("token") % passes == bucket for bucket in range(passes))
    pairs_by_pass = [
        materialize(_find_prefix_candidates(sets, threshold, cond), "pairs")
        for cond in token_filters
    ]
    pairs = materialize(reduce(DataFrame.union, pairs_by_pass).distinct(), "candidates")
    ids = pairs.select(explode(array(*pairs.columns)).alias("set_id"))
    candidate_sets = sets.filter(bloom_might_contain(ids, "set_id")).join(
        ids.distinct(), "set_id", "left_semi"
    )
    candidate_sets = materialize(
        candidate_sets.select("set_id", "place"), "wanted-lines"
    )
    matches = _verify_pairs(pairs, _load_word_sets(candidate_sets, docs), threshold)
    position_cols = ("place", "other_place")
    ordered = matches.select(
        greatest(*position_cols), least(*position_cols), "similarity"
    )
    return materialize(ordered.toDF(*position_cols, "similarity"), "matches")


def _flag_resolved_sets(sets: DataFrame, settled: DataFrame) -> DataFrame:
    """Add a boolean ``settled`` column that marks the sets that are already resolved."""
    maybe_resolved = bloom_might_contain(settled, "set_id")
    flags = settled.selectExpr("set_id", "true AS settled")
    flagged = sets.filter(maybe_resolved).join(flags, "set_id", "left").fillna(False)
    unresolved = sets.filter(~maybe_resolved).withColumn("settled", lit(False))
    return unresolved.unionByName(materialize(flagged, "sets", **PLAIN_PARQUET_OPTIONS))


def _find_duplicate_lines(
    docs: DataFrame, threshold: Fraction, passes: int
) -> DataFrame:
    """Return each line that matches an earlier one, with the earliest match found. Rows may repeat."""
    # Words must be counted before they can be sorted by frequency, so cache the hashes for both steps.
    with (
        cached(_hash_lines(docs), StorageLevel.DISK_ONLY),
        setting(docs.sparkSession, SUBQUERY_IN_LAMBDA_CONF, "true"),
    ):
        lines = materialize(
            _build_line_profiles(docs, threshold), "lines", **PLAIN_PARQUET_OPTIONS
        )
    sets, exact_duplicates = _deduplicate_word_sets(lines)
    flagged = sets.withColumn("settled", lit(False))
    if cluster_matches := list(_find_cluster_matches(sets, docs, threshold)):
        flagged = _flag_resolved_sets(sets, reduce(DataFrame.union, cluster_matches))
    prefix_matches = _find_prefix_matches(flagged, docs, threshold, passes)
    matches = reduce(
        DataFrame.union, (df.drop("set_id") for df in cluster_matches), prefix_matches
    )
    earliest_match = F.min(struct("other_place", "similarity")).alias("it")
    near_duplicates = matches.groupBy(LEADING_KEY, "place").agg(earliest_match)
    return exact_duplicates.union(near_duplicates.select("place", "it.*"))


def _collect_removed_lines(
    docs: DataFrame, threshold: Fraction, passes: int
) -> DataFrame:
    """Return the ``removed`` lines of each affected document, with the earliest match found for each."""
    matches = _find_duplicate_lines(docs.select("doc", "text"), threshold, passes)
    removal = struct(
        "place.line_no",
        col("other_place.doc.doc_id").alias("match_doc_id"),
        col("other_place.line_no").alias("match_line_no"),
        "similarity",
    )
    removed = sort_array(collect_set(removal)).alias("removed")
    by_doc = matches.groupBy(LEADING_KEY, col("place.doc").alias("doc"))
    return by_doc.agg(removed).select("doc", "removed")


def dedupe_lines(docs: DataFrame, threshold: float = 0.8, passes: int = 2) -> DataFrame:
    """Remove from each document's ``text`` the lines that match an earlier line in the corpus.

    Words are delimited by spaces, tabs and carriage returns, and are compared verbatim using 56-bit
    hashes. Two lines match if the Jaccard similarity of their word sets is at least ``threshold``.
    Lines are ordered by ``doc_id`` and then by line number, and a removed line can still be the
    earlier match of another. Adds ``n_removed_lines`` and ``removed_lines``, which has one entry
    per removed line: its zero-based ``line_no`` and one earlier match as ``match_doc_id``,
    ``match_line_no`` and ``similarity``. The join runs in ``passes`` over disjoint token buckets,
    which reduces peak scratch disk usage and does not affect the result.

    Blank lines are always kept, and null and empty texts are unchanged. Lines and texts are never
    truncated. Null ids sort last, and different texts with the same id are ordered by hash.
    Duplicate rows are treated as one document, and each receives the same result. An empty table
    returns no rows, and existing columns with the same names as the added ones are replaced.
    """
    if not 0 < threshold <= 1 or passes < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and there must be at least one pass"
        )
    wrapped_docs = wrap_documents(docs)
    rational_threshold = Fraction(threshold).limit_denominator(10**6)
    with (
        floor_size_setting(
            docs.sparkSession, MAX_PARTITION_BYTES_CONF, MIN_SPLIT_BYTES
        ),
        cap_size_setting(docs.sparkSession, READER_BATCH_SIZE_CONF, MAX_BATCH_ROWS),
    ):
        removals = materialize_with_cleanup(
            docs.sparkSession,
            lambda: _collect_removed_lines(wrapped_docs, rational_threshold, passes),
            "removals",
        )
    removed = coalesce("removed", array())
    return unwrap_documents(
        wrapped_docs.join(removals, "doc", "left"),
        text=remove_lines(col("row.text"), col("removed.line_no")),
        n_removed_lines=F.size(removed).cast("long"),
        removed_lines=removed,
    )
