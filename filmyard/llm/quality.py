"""Quality rules: remove per-host boilerplate lines and flag short or repetitive documents.

Menus, footers and notices are detected by document frequency, so no blocklist is needed. Only
built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from filmyard.llm.corpus import (
    unwrap_documents,
    wrap_documents,
    evaluate_once,
    remove_lines,
    split_words,
)
from filmyard.operators.skew import HotKeys
from filmyard.workspace import materialize, release_materialized

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate on a host if it appears in more than ``line_documents`` of the host's
    documents and in more than the fraction ``line_share`` of them. A document with removed lines
    is ``depleted`` if fewer than ``min_chars_left`` characters remain, or less than the fraction
    ``min_share_left`` of them. The base rules require at least ``min_words`` words, with at most
    ``max_repeat_percent`` percent of them in repeated trigrams.
    """

    line_documents: int = 5
    line_share: float = 0.001
    min_chars_left: int = 150
    min_share_left: float = 0.25
    min_words: int = 50
    max_repeat_percent: int = 50


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at the given ascending start positions."""
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose ``key`` occurs more than once. Sorting must make equal keys adjacent."""

    def keep_repeated(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return evaluate_once(sort_array(items), keep_repeated)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting integers is cheap, so trigrams are compared as strings only if their hashes repeat.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def to_ngram_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    entries = transform(
        sequence(lit(0), size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _filter_repeated_items(entries, lambda entry: shiftright(entry, 32))
    repeats = _filter_repeated_items(
        transform(candidates, to_ngram_struct), lambda x: x["words"]
    )
    n_covered = evaluate_once(sort_array(repeats["start"]), _count_covered_words)
    return when(size(words) > WINDOW_WORDS, n_covered).otherwise(0)


def text_measures(text: Column) -> Column:
    """Return a struct of the ``QUALITY_METRICS`` for a non-null text.

    The metrics count words, code points in words, markup symbols, non-blank lines that duplicate
    an earlier line, and words covered by trigrams that occur more than once.
    """
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            evaluate_once(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            )
        )

    return evaluate_once(split_words(text), build_metrics)


def normalize_line(line: Column) -> Column:
    """Strip non-letters and lowercase, so dates, counters and spacing do not affect matching."""
    return lower(regexp_replace(line, r"[^\p{L}\p{M}]+", ""))


def _line_key(host: Column, line: Column) -> Column:
    """Hash the host and normalized line.

    A line without letters, such as a row of numbers, is only trimmed and must match exactly.
    """
    normalized = evaluate_once(
        normalize_line(line), lambda x: when(x != "", x).otherwise(trim(line))
    )
    return xxhash64(host, normalized)


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc", "host", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(r"\S")).select(
        "doc",
        "host",
        "line_no",
        _line_key(col("host"), col("line")).alias("line_key"),
        length("line").alias("n_chars"),
    )


def _find_frequent_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the key and row count of each line that exceeds both frequency thresholds."""
    n_documents = count_distinct("doc.text_hash")
    host_counts = lines.groupBy("host").agg(n_documents.alias("host_documents"))
    line_counts = lines.groupBy("host", "line_key").agg(
        n_documents.alias("n_documents"), F.count("*").alias("n_rows")
    )
    candidates = materialize(
        line_counts.filter(col("n_documents") > limits.line_documents), "common"
    )
    return (
        HotKeys.measure(candidates, "host", spread_by=["line_key"])
        .join(candidates, host_counts)
        .filter(col("n_documents") > limits.line_share * col("host_documents"))
        .select("line_key", "n_rows")
    )


def _find_boilerplate(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and their total length for each affected document."""
    lines = materialize(_hash_lines(docs), "lines")
    frequent_lines = materialize(_find_frequent_lines(lines, limits), "frequent-lines")
    hot_keys = HotKeys.from_sizes(
        frequent_lines, "line_key", "n_rows", spread_by=["doc", "line_no"]
    )
    matched = hot_keys.join(lines, frequent_lines, "left_semi").select(
        "doc", "host", "line_no", "n_chars"
    )
    per_document = (
        matched.distinct()
        .groupBy("doc", "host")
        .agg(
            collect_list("line_no").alias("removed"),
            F.sum("n_chars").alias("chars_removed"),
        )
    )
    boilerplate = materialize(per_document, "boilerplate")
    release_materialized(lines, frequent_lines)
    return boilerplate


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate from each document's ``text`` and add quality metrics and flags.

    Adds the ``QUALITY_METRICS`` of the original text, ``base_failed``, ``n_removed_lines``,
    ``depleted``, and ``kept``, which is true if neither failure flag is set.

    Document frequency counts distinct texts, so duplicate rows and exact copies count once and get
    the same flags: a widely copied article is not boilerplate and is left to deduplication. Ids do
    not affect the result and may be null. Rows with a null ``host_col`` are treated as one host. A
    null text stays null and, like an empty one, has no words and fails the base rules. Blank lines
    are never removed. Texts are never truncated, empty input returns no rows, and input columns
    named like the added ones are overwritten.
    """
    wrapped = wrap_documents(docs).withColumn("host", xxhash64(col("row")[host_col]))
    metrics = text_measures(col("text")).alias("measures")
    with_metrics = wrapped.select(
        "doc", "host", "row", length("text").alias("n_chars"), metrics
    )
    joined = with_metrics.join(
        _find_boilerplate(wrapped, limits), ["doc", "host"], "left"
    )

    n_words = col("measures.n_words")
    n_chars = col("n_chars")
    removed_lines = col("removed")
    repetitive = (
        100 * col("measures.n_repeat_words") > limits.max_repeat_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | repetitive
    chars_left = n_chars - col("chars_removed")
    too_short = (chars_left < limits.min_chars_left) | (
        chars_left < limits.min_share_left * n_chars
    )
    depleted = removed_lines.isNotNull() & too_short
    return unwrap_documents(
        joined,
        text=remove_lines(col("row.text"), removed_lines),
        **{name: col("measures")[name] for name in QUALITY_METRICS},
        base_failed=base_failed,
        n_removed_lines=coalesce(array_size(removed_lines), lit(0)).cast("long"),
        depleted=depleted,
        # A single expression stops Spark from splitting a filter on this column and pushing it
        # down, which would recompute the text metrics.
        kept=when(depleted, False).otherwise(~base_failed),
    )
