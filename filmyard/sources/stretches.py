"""Byte-range splits of text files, so that a load can resume partway through a file.

A range contains the lines that start within it. Spark's text reader does not accept offsets, so
tasks read partial files through Arrow's file systems, fetching only the bytes they need.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filmyard.sources.csv_files import select_lines
from filmyard.sources.files import recursive_file_reader
from filmyard.sources.large_files import BYTE_ORDER_MARK
from filmyard.storage import resolve_arrow_path
from filmyard.workspace import create_small_df, distribute_package

MIN_TASK_BYTES = 2**19
MAX_TASK_BYTES = 32 * 2**20
READ_AHEAD_BYTES = 2**16
# Extensions that Spark recognizes as compressed. These files cannot be split by byte offset.
COMPRESSED_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


class FileRange(NamedTuple):
    """A byte range of a file, by default the whole file. ``file`` matches a scan's ``file`` column."""

    file: str
    start: int = 0
    end: int | None = None


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each file at or under ``path``, sorted by file path."""
    files = recursive_file_reader(spark).format("binaryFile").load(path)
    return dict(sorted(files.select("_metadata.file_path", "length").collect()))


def plan_splits(
    file_sizes: dict[str, int], piece_bytes: int
) -> Iterator[list[FileRange]]:
    """Yield splits of up to ``piece_bytes``: groups of whole files, or ranges of larger files.

    Compressed files are never divided, so their splits may exceed the limit.
    """
    split, split_bytes = [], 0
    for file, size in file_sizes.items():
        if split and split_bytes + size > piece_bytes:
            yield split
            split, split_bytes = [], 0
        if size > piece_bytes and not file.endswith(COMPRESSED_EXTENSIONS):
            for start in range(0, size, piece_bytes):
                yield [FileRange(file, start, min(start + piece_bytes, size))]
        else:
            split.append(FileRange(file))
            split_bytes += size
    if split:
        yield split


def _read_complete_lines(file: str, start: int, end: int) -> bytes:
    fs, path = resolve_arrow_path(unquote(file))
    with fs.open_input_file(path) as stream:
        stream.seek(max(start - 1, 0))
        data = stream.read(end - stream.tell())
        if start:
            data = data.partition(b"\n")[2]
        while (
            data
            and not data.endswith(b"\n")
            and (read_ahead := stream.read(READ_AHEAD_BYTES))
        ):
            data += b"".join(read_ahead.partition(b"\n")[:2])
    return data if start else data.removeprefix(BYTE_ORDER_MARK.encode())


def _read_file_range(spark: SparkSession, file: str, start: int, end: int) -> DataFrame:
    distribute_package(spark)
    bytes_per_core = (end - start) // spark.sparkContext.defaultParallelism + 1
    task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_start in (
            offset for batch in batches for offset in batch["id"].to_pylist()
        ):
            text = pa.array(
                [
                    _read_complete_lines(
                        file, task_start, min(task_start + task_bytes, end)
                    )
                ]
            )
            yield pa.record_batch({"bytes": pc.split_pattern(text, b"\n").flatten()})

    offsets = spark.range(start, end, task_bytes, len(range(start, end, task_bytes)))
    lines = offsets.mapInArrow(read_partition, "bytes binary")
    return lines.select(
        lit(file).alias("file"), col("bytes").cast("string").alias("value")
    )


def read_split(spark: SparkSession, path: str, piece: Sequence[FileRange]) -> DataFrame:
    """Read the lines in one split of the files at or under ``path``, as ``file`` and ``value``."""
    if not piece:
        return create_small_df(spark, [], "file string, value string")
    if piece[0].end is not None:
        return _read_file_range(spark, *piece[0])
    scan = recursive_file_reader(spark).text(path, lineSep="\n")
    # The filter is also evaluated per line, where Spark uses a hash set for a long ``IN`` list.
    file_list = "', '".join(file_range.file.replace("'", r"\'") for file_range in piece)
    return select_lines(scan.filter(f"_metadata.file_path IN ('{file_list}')"))
