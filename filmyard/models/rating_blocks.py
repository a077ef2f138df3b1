"""Ratings partitioned by user, so that iterative models can scan them without reshuffling.

A block holds all ratings for a subset of users, and a shard aggregates a subset of films. Both
store the films they have in common, in the same order. Each pass therefore shuffles only vectors
with one value per block and film, without ids (based on the blocked ALS of Zhou et al. 2008).
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from filmyard.operators.bipartite import choose_num_partitions
from filmyard.operators.filters import filter_not_null
from filmyard.workspace import cached, distribute_package

# Each row is a message between a block and a shard; ``home`` is the receiver, ``peer`` the sender.
MESSAGE_SCHEMA = "home int, peer int, vectors array<binary>"

# Arrays a block stores for each shard: per film, per rating and, in its first row only, per user.
_FIELD_DTYPES = {
    "movie_ids": np.int64,
    "n_ratings": np.int32,
    "films": np.int32,
    "users": np.int32,
    "ratings": np.float64,
    "user_ids": np.int64,
}


def _encode_vector(vector: np.ndarray) -> bytes:
    """Compress a vector and prefix its dtype code. Counts are downcast to the narrowest type."""
    if vector.dtype.kind != "f":
        vector = vector.astype(np.min_scalar_type(vector.max()))
    return vector.dtype.char.encode() + pa.compress(
        vector.tobytes(), "zstd", asbytes=True
    )


def _decode_vector(data: bytes, length: int) -> np.ndarray:
    dtype = np.dtype(chr(data[0]))
    return np.frombuffer(
        pa.decompress(data[1:], length * dtype.itemsize, "zstd"), dtype
    )


class RatingPartition:
    """Task-local view of a block or shard. Its vectors have one slot per peer and shared film."""

    def __init__(self, rows: pa.Table, inbox: pa.Table | None = None):
        self._rows = rows.sort_by("peer")
        self.inbox = inbox
        self.number = rows["home"][0].as_py()
        self._lengths = [len(ids) for ids in self._runs("movie_ids")]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self.n_slots = sum(self._lengths)

    def _runs(self, name: str) -> list[np.ndarray]:
        return [
            np.frombuffer(cell.as_py(), _FIELD_DTYPES[name])
            for cell in self._rows[name]
        ]

    def __getitem__(self, name: str) -> np.ndarray:
        return np.concatenate(self._runs(name))

    @cached_property
    def slots(self) -> np.ndarray:
        """The film slot of each rating in a block."""
        segments = zip(self._runs("films"), self._starts, strict=True)
        return np.concatenate(
            [film_indices.astype(np.intp) + start for film_indices, start in segments]
        )

    @cached_property
    def users(self) -> np.ndarray:
        """The index into ``user_ids`` of each rating in a block."""
        return self["users"].astype(np.intp)

    def received(self) -> Iterator[np.ndarray]:
        """Decode and yield the vectors in the inbox, one at a time."""
        messages = self.inbox.select(["peer", "vectors"]).drop_null().sort_by("peer")
        for segments in zip(*messages["vectors"].to_pylist(), strict=True):
            yield np.concatenate(list(map(_decode_vector, segments, self._lengths)))

    def send(self, vectors: Iterable[np.ndarray]) -> pa.Table:
        """Split the vectors by peer and return one ``MESSAGE_SCHEMA`` row for each peer."""
        segments = [
            list(map(_encode_vector, np.split(vector, self._starts[1:])))
            for vector in vectors
        ]
        payloads = pa.array(
            list(map(list, zip(*segments, strict=True))), pa.list_(pa.binary())
        )
        sender = np.full(len(payloads), self.number, np.int32)
        return pa.table(
            {"home": self._rows["peer"], "peer": sender, "vectors": payloads}
        )


def _pack_block(rows: pa.Table, n_shards: int) -> pa.Table:
    """Pack a block's ratings into one row per shard that it shares films with."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("peer", "movie_id", "user_id")]
    )
    user_ids, user_indices = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
    segments = np.unique(rows["peer"].to_numpy(), return_index=True, return_counts=True)
    rated_ids = rows["movie_id"].to_numpy()
    ratings = rows["rating"].to_numpy()
    packed_rows = []
    for peer, start, length in zip(*segments, strict=True):
        segment = slice(start, start + length)
        movie_ids, film_indices, counts = np.unique(
            rated_ids[segment], return_inverse=True, return_counts=True
        )
        values = (
            movie_ids,
            counts,
            film_indices,
            user_indices[segment],
            ratings[segment],
            [] if start else user_ids,
        )
        fields = zip(_FIELD_DTYPES.items(), values, strict=True)
        row = {
            name: np.asarray(value, dtype).tobytes() for (name, dtype), value in fields
        }
        packed_rows.append({"home": rows["home"][0].as_py(), "peer": peer, **row})
    schema = {
        "home": pa.int32(),
        "peer": pa.int32(),
        **dict.fromkeys(_FIELD_DTYPES, pa.binary()),
    }
    return pa.Table.from_pylist(packed_rows, pa.schema(schema))


def _aggregate_film_values(
    shard: RatingPartition, film_indices: np.ndarray, damping: float | None
) -> Iterator[np.ndarray]:
    n_ratings = np.bincount(film_indices, shard["n_ratings"])
    for vector in shard.received():
        total = np.bincount(film_indices, vector)
        yield (
            total.astype(np.int64) if damping is None else total / (n_ratings + damping)
        )


def _apply_step(
    partitions: DataFrame,
    step: Callable[[RatingPartition], pa.Table],
    schema: str,
    inbox: DataFrame | None,
) -> DataFrame:
    # toDF assigns new column ids, avoiding ambiguity when the inbox derives from the same table.
    grouped = partitions.toDF(*partitions.columns).groupBy("home")
    if inbox is None:
        return grouped.applyInArrow(lambda rows: step(RatingPartition(rows)), schema)
    cogrouped = grouped.cogroup(inbox.groupBy("home"))
    return cogrouped.applyInArrow(
        lambda rows, messages: step(RatingPartition(rows, messages)), schema
    )


@dataclass(frozen=True)
class RatingBlocks:
    """The cached user blocks and film shards, each with ``n_parts`` partitions.

    Shards sum the counts that blocks send. If ``damping`` is given, they sum doubles instead and
    divide each sum by the film's rating count plus ``damping``.
    """

    blocks: DataFrame
    shards: DataFrame
    n_parts: int

    def _posted(self, messages: DataFrame) -> DataFrame:
        return messages.repartitionById(self.n_parts, col("home"))

    def apply(
        self,
        step: Callable[[RatingPartition], pa.Table],
        schema: str,
        inbox: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``step`` on every block, routing ``inbox`` rows to blocks by their ``home``."""
        return _apply_step(
            self.blocks, step, schema, None if inbox is None else self._posted(inbox)
        )

    def answer(self, messages: DataFrame, damping: float | None = None) -> DataFrame:
        """Aggregate the blocks' vectors per film and send each block the values for its films."""

        def aggregate_and_send(shard: RatingPartition) -> pa.Table:
            _, film_indices = np.unique(shard["movie_ids"], return_inverse=True)
            return shard.send(
                values[film_indices]
                for values in _aggregate_film_values(shard, film_indices, damping)
            )

        return _apply_step(
            self.shards, aggregate_and_send, MESSAGE_SCHEMA, self._posted(messages)
        )

    def per_film(self, messages: DataFrame, damping: float | None = None) -> DataFrame:
        """Aggregate the blocks' vectors into a table of ``movie_id`` and ``values``."""

        def aggregate_shard(shard: RatingPartition) -> pa.Table:
            movie_ids, film_indices = np.unique(shard["movie_ids"], return_inverse=True)
            values = np.stack(
                list(_aggregate_film_values(shard, film_indices, damping)),
                1,
                dtype=np.float64,
            )
            offsets = np.arange(0, values.size + 1, values.shape[1], np.int32)
            value_lists = pa.ListArray.from_arrays(offsets, values.ravel())
            return pa.table({"movie_id": movie_ids, "values": value_lists})

        schema = "movie_id bigint, values array<double>"
        return _apply_step(self.shards, aggregate_shard, schema, self._posted(messages))


@contextmanager
def _cache_partitioned(rows: DataFrame, n_parts: int) -> Iterator[DataFrame]:
    partitioned = rows.repartitionById(n_parts, col("home")).sortWithinPartitions(
        "home"
    )
    with cached(partitioned):
        # The planner only knows a cached table's partitioning once the cache is materialized.
        partitioned.count()
        yield partitioned


@contextmanager
def rating_blocks(ratings: DataFrame) -> Iterator[RatingBlocks]:
    """Shuffle a materialized table with one row per user and film into cached blocks, once.

    The number of blocks grows with the table while their size stays bounded, except that a user is
    never split across blocks. Lost blocks are recomputed from ``ratings``. Materialize any derived
    DataFrames before exiting the context.
    """
    distribute_package(ratings.sparkSession)
    user_id, movie_id = (col(name).cast("long") for name in ("user_id", "movie_id"))
    valid_ratings = filter_not_null(ratings, "user_id", "movie_id")
    n_parts = choose_num_partitions(ratings.sparkSession, valid_ratings.count())
    keyed_ratings = valid_ratings.select(
        pmod(F.hash(user_id), lit(n_parts)).alias("home"),
        pmod(F.hash(movie_id), lit(n_parts)).alias("peer"),
        user_id,
        movie_id,
        col("rating").cast("double"),
    )
    schema = ", ".join(
        ["home int", "peer int", *(f"{name} binary" for name in _FIELD_DTYPES)]
    )
    grouped = keyed_ratings.repartitionById(n_parts, col("home")).groupBy("home")
    packed = grouped.applyInArrow(lambda rows: _pack_block(rows, n_parts), schema)
    with _cache_partitioned(packed, n_parts) as blocks:
        transposed = blocks.selectExpr(
            "peer AS home", "home AS peer", "movie_ids", "n_ratings"
        )
        with _cache_partitioned(transposed, n_parts) as shards:
            yield RatingBlocks(blocks, shards, n_parts)
