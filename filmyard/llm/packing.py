"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes its documents and streams them into a fixed number of open sequences, so memory
use is bounded and the bulk of the token ids is never shuffled. Only the sequences still open when a
task ends are shuffled and repacked, merging the leftovers of a few tasks at a time.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filmyard.llm.batches import byte_lengths, select_id_and_text, iter_slices
from filmyard.llm.bpe import batch_encoder
from filmyard.llm.merges import read_tokenizer
from filmyard.workspace import materialize

ID_TYPE, ID_BYTES = "<u4", 4
# A sequence id holds the packer id in its high bits and a per-packer counter in this many low bits.
SEQUENCE_BITS = 32
PIECES_PER_BATCH = 1024

PACKED_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "doc_tokens", "start")),
        ("ids", pa.binary()),
        *((name, pa.int64()) for name in ("length", "sequence_id", "offset", "packer")),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and space limits for packing.

    A document is split into as few pieces as its length allows, unless that would close a sequence
    with more than ``max_padding`` unused positions. One task merges the leftovers of ``fan_in``
    packers.
    """

    sequence_length: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    fan_in: int = 64

    def __post_init__(self):
        if (
            min(
                self.sequence_length,
                self.open_windows,
                self.max_padding + 1,
                self.fan_in - 1,
            )
            < 1
        ):
            raise ValueError(f"{self} leaves no room to pack")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """Number of token ids."""
        return len(self.ids) // ID_BYTES

    def part(self, begin: int, end: int) -> "Piece":
        """Return the slice from ``begin`` (inclusive) to ``end`` (exclusive)."""
        ids = self.ids[begin * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + begin, ids)


@dataclass
class OpenSequence:
    """A sequence being filled, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        n_tokens = min(piece.length, self.room)
        self.pieces.append(piece.part(0, n_tokens))
        self.room -= n_tokens
        return piece.part(n_tokens, piece.length)


class BestFitPacker:
    """Best-fit packer with at most ``open_windows`` open sequences, sorted fullest first."""

    def __init__(self, config: PackingConfig):
        self._plan = config
        self.open: list[OpenSequence] = []

    def place(self, document: Piece) -> Iterator[OpenSequence]:
        """Pack a document and yield any sequences that are closed as a result."""
        for begin in range(0, document.length, self._plan.sequence_length):
            piece = document.part(begin, begin + self._plan.sequence_length)
            while piece.length:
                sequence = self._pick_window(piece.length)
                fits = piece.length <= sequence.room
                if fits or sequence.room > self._plan.max_padding:
                    piece = sequence.take(piece)
                if fits and sequence.room:
                    insort(self.open, sequence, key=attrgetter("room"))
                else:
                    yield sequence

    def _pick_window(self, length: int) -> OpenSequence:
        """Pop the best-fitting sequence, else open a new one if allowed, else pop the fullest."""
        best_fit_idx = bisect_left(self.open, length, key=attrgetter("room"))
        if best_fit_idx < len(self.open):
            return self.open.pop(best_fit_idx)
        if len(self.open) < self._plan.open_windows:
            return OpenSequence(self._plan.sequence_length)
        return self.open.pop(0)

    def drain(self) -> Iterator[OpenSequence]:
        """Close all sequences, filling the fullest from the emptiest.

        At most one sequence is left with more than ``max_padding`` unused positions.
        """
        while self.open:
            sequence = self.open.pop(0)
            while self.open and sequence.room > self._plan.max_padding:
                emptiest = self.open[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                if (remainder := sequence.take(piece)).length:
                    emptiest.take(remainder)
                if not emptiest.pieces:
                    self.open.pop()
            yield sequence


def _iter_packed_rows(
    pieces: Iterable[Piece], config: PackingConfig, packer_id: int, is_final: bool
) -> Iterator:
    """Yield one packer's output rows. Leftovers get a null sequence id unless ``is_final``."""
    packer = BestFitPacker(config)
    sequence_ids = count(packer_id << SEQUENCE_BITS)

    def to_rows(sequence: OpenSequence, sequence_id: int | None) -> Iterator[tuple]:
        offset = 0
        for piece in sequence.pieces:
            yield *piece, piece.length, sequence_id, offset, packer_id
            offset += piece.length

    for piece in pieces:
        for sequence in packer.place(piece):
            yield from to_rows(sequence, next(sequence_ids))
    for sequence in packer.drain() if is_final else packer.open:
        yield from to_rows(sequence, next(sequence_ids) if is_final else None)


def _pack_partitions(
    df: DataFrame,
    to_pieces: Callable[[pa.RecordBatch], Iterable[Piece]],
    config: PackingConfig,
    first_packer_id: int = 0,
    is_final: bool = False,
) -> DataFrame:
    """Run one packer per partition, materializing the result so task retries cannot change it."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in to_pieces(batch))
        rows = _iter_packed_rows(
            pieces, config, first_packer_id + TaskContext.get().partitionId(), is_final
        )
        while chunk := list(islice(rows, PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), PACKED_PIECE_SCHEMA)

    packed = df.mapInArrow(pack_partition, from_arrow_schema(PACKED_PIECE_SCHEMA))
    return materialize(packed, "pieces", compression="zstd")


def _pieces_from_batch(batch: pa.RecordBatch) -> Iterable[Piece]:
    return (Piece(**row) for row in batch.to_pylist())


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each text is tokenized in full and followed by ``end_id``; every token belongs to exactly one
    piece. The columns are ``doc_id``, ``doc_tokens``, ``start`` in the document, ``ids`` as
    little-endian unsigned 32-bit integers, ``length``, ``sequence_id``, and ``offset`` in the
    sequence. At most one sequence needs more than ``max_padding`` padding tokens. Sequence ids are
    unique but not consecutive, and which documents share a sequence depends on the input
    partitioning.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as
    needed. Every row is packed, including duplicates and rows with a null id. Ties between equally
    full sequences go to the least recently used. Empty input returns no rows, and other columns
    are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Piece]:
        for chunk in iter_slices(batch, byte_lengths(batch["text"])):
            ids = batch_encoder(tokenizer_json).encode(chunk["text"])
            terminated_ids = ids.padded(ids.lengths + 1, end_id).runs()
            for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), terminated_ids):
                yield Piece(
                    doc_id, len(token_ids), 0, token_ids.astype(ID_TYPE).tobytes()
                )

    levels = [_pack_partitions(select_id_and_text(docs), tokenize_batch, config)]
    first_packer_id = 0
    while (last_packer_id := levels[-1].agg(F.max("packer")).first()[0]) is not None:
        n_partitions = math.ceil((last_packer_id + 1 - first_packer_id) / config.fan_in)
        first_packer_id = last_packer_id + 1
        leftovers = levels[-1].where("sequence_id IS NULL")
        repartitioned = leftovers.repartitionById(
            n_partitions, (col("packer") % n_partitions).cast("int")
        )
        pieces = repartitioned.select(*Piece._fields)
        levels.append(
            _pack_partitions(
                pieces, _pieces_from_batch, config, first_packer_id, n_partitions == 1
            )
        )
        if n_partitions == 1:
            break
    return (
        reduce(DataFrame.union, levels).where("sequence_id IS NOT NULL").drop("packer")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``starts``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("starts")
    )
