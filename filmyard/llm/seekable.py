"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a skippable frame, so any Zstandard tool can still read the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
TABLE_HEADER = struct.Struct("<II")
TABLE_ENTRY = struct.Struct("<II")
TABLE_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Writes whole records into frames of about ``frame_bytes`` uncompressed bytes."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []
        self.n_bytes = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        table = b"".join(self._entries) + TABLE_FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(TABLE_ENTRY.pack(len(compressed), len(self._frame)))
        self.n_bytes += len(compressed)
        self._frame.clear()


class SeekableReader:
    """Reads individual frames from a file written by ``SeekableWriter``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = max(file.size() - TABLE_FOOTER.size, 0)
        footer = file.read_at(TABLE_FOOTER.size, table_end).ljust(TABLE_FOOTER.size)
        n_frames, descriptor, magic = TABLE_FOOTER.unpack(footer)
        n_bytes = n_frames * TABLE_ENTRY.size
        if magic != SEEKABLE_MAGIC or descriptor or n_bytes > table_end:
            raise ValueError("the file does not end in a seek table")
        entries = TABLE_ENTRY.iter_unpack(file.read_at(n_bytes, table_end - n_bytes))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
