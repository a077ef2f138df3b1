"""Column expressions and row-wrapping helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[ \t-\r]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty strings."""
    return F.filter(
        split(text, WHITESPACE_PATTERN), lambda word: octet_length(word) > 0
    )


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` only once.

    The optimizer may inline a named column's expression into a lambda, which would then recompute
    it for every array element. It never inlines a lambda's argument.
    """
    return transform(array(value), lambda x: function(x))[0]


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. A null array leaves the text as is."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining)
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Project each document to a key ``doc``, its ``text`` and the full input ``row`` as a struct.

    Nesting the input columns prevents name collisions with intermediate columns. Keys sort by id,
    nulls last. A hash of the text distinguishes rows that share an id, so only duplicates of the
    same document have equal keys.
    """
    doc_id = col("doc_id").cast("long")
    text = null_to_empty("text")
    key = struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )
    return docs.select(key.alias("doc"), text.alias("text"), struct("*").alias("row"))


def unwrap_documents(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and add ``results``, overwriting columns of the same name."""
    input_names = wrapped_df.schema["row"].dataType.names
    names = [*results, *input_names]
    result_indices = {name.lower(): i for i, name in enumerate(results)}
    indices = [
        result_indices.get(name.lower(), i)
        for i, name in enumerate(input_names, len(results))
    ]
    indices = dict.fromkeys([*indices, *result_indices.values()])
    # Select columns individually so that unused ones are pruned before any shuffle.
    # Results go first, or a column reference in them could resolve to an input column on the left.
    positional_df = wrapped_df.select(*results.values(), "row.*").toDF(
        *map(str, range(len(names)))
    )
    return positional_df.select(*(col(str(i)).alias(names[i]) for i in indices))
