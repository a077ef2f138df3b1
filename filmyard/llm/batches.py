"""Arrow and NumPy helpers for operators that process batches of text on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import DataType

from filmyard.llm.corpus import null_to_empty
from filmyard.workspace import distribute_package

SLICE_BYTES = 2**20
# Estimated memory overhead per row, excluding its text.
ROW_OVERHEAD_BYTES = 256

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


class Ragged(NamedTuple):
    """A ragged array with one row per text; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def runs(self) -> Iterator[np.ndarray]:
        """Iterate over the values of each row."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def padded(self, lengths: np.ndarray, fill_value: int) -> "Ragged":
        """Right-pad each row with ``fill_value`` to its target length in ``lengths``."""
        positions = np.repeat(self.offsets[1:], lengths - self.lengths)
        return Ragged(
            np.insert(self.values, positions, fill_value), lengths_to_offsets(lengths)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(null_to_empty(text))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, and ship this package to the executors for UDFs."""
    distribute_package(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), sanitize_text("text")).toDF(
        "doc_id", "text"
    )


def iter_slices(
    rows: Rows, sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split rows into slices whose ``sizes`` sum to about ``limit``, to bound task memory."""
    byte_offsets = lengths_to_offsets(sizes + ROW_OVERHEAD_BYTES)[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // limit, prepend=-1)).tolist()
    return (rows[start:end] for start, end in pairwise([*slice_starts, len(rows)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value. Values must not be null."""
    return pc.binary_length(texts).to_numpy()


def map_texts(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of sanitized, non-null text."""
    distribute_package(spark)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(
                function, iter_slices(texts, byte_lengths(texts), slice_bytes)
            )

    return process_batches(sanitize_text(text))


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy ragged view of the bytes of each string or binary value."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_binary_array(data: Ragged) -> pa.Array:
    """Wrap ragged bytes in an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(data.offsets), pa.py_buffer(data.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(data.offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and return a 64-bit hash per word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = byte_lengths(words) > 0
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return Ragged(
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def hash_shingles(words: Ragged, size: int) -> Ragged:
    """Hash each shingle of ``size`` words. Shorter texts, even empty ones, get one shingle."""
    words = words.padded(np.maximum(words.lengths, size), 0)
    n_windows = len(words.values) - size + 1
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        hashes = mix64(hashes + words.values[offset : offset + n_windows])
    cross_text_starts = (words.offsets[1:-1, None] - np.arange(1, size)).ravel()
    return Ragged(
        np.delete(hashes, cross_text_starts),
        lengths_to_offsets(words.lengths - size + 1),
    )
