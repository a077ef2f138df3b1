"""Parquet tables that support upserts and deletes by key."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filmyard.operators.aggregates import dedupe_last
from filmyard.operators.lookups import BUCKET_COLUMN, LookupKeys, sort_by_bucket
from filmyard.sinks.layout import StoredSchema
from filmyard.sinks.target import validate_load_id
from filmyard.storage import COMMIT_MARKER, Storage
from filmyard.workspace import create_small_df

TOMBSTONE_COLUMN = "is_deleted"
COMPACTION_INTERVAL = 32

_VERSION_COLUMN = "change_no"


def _with_deleted_flag(df: DataFrame, deleted: Column | None) -> DataFrame:
    return df.withColumn(
        TOMBSTONE_COLUMN, lit(False) if deleted is None else deleted.eqNullSafe(True)
    )


class VersionedTable(ABC):
    """A single-writer, merge-on-read table with one current row per key, updated in named steps.

    Each step writes only its changed rows to a new directory, so write cost scales with the size of
    the change rather than the table. Reads merge each key's rows into one. After ``compact_every``
    steps, the merged rows are compacted into a new generation, which bounds read amplification.
    A step takes effect once the directory named after it has a commit marker, so retries are
    idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int):
        self.path = path.rstrip("/")
        self._spark = spark
        self._compact_every = compact_every
        self._storage = Storage(spark)
        self._layout = StoredSchema(self._storage, self.path)

    @abstractmethod
    def _reduce(self, df: DataFrame) -> DataFrame:
        """Merge the stored rows of multiple steps into one row per key."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Apply the physical layout used when writing a step's files."""
        return df

    def exists(self) -> bool:
        """Return whether any step has been committed."""
        return bool(self._parts())

    def holds(self, step_id: str) -> bool:
        """Return whether the given step has been committed."""
        marker_glob = f"generation-*/??????-{validate_load_id(step_id)}/{COMMIT_MARKER}"
        return self._storage.matches(self.path, marker_glob)

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self._current().filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def read_as(self, schema: str) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if no step is committed."""
        empty_df = create_small_df(self._spark, [], schema)
        return self.read().select(*empty_df.columns) if self.exists() else empty_df

    def compact(self) -> None:
        """Compact into a new generation with one row per key. Older generations are retained."""
        snapshot_df = self._current().withColumn(_VERSION_COLUMN, lit(0))
        with self._storage.committing(
            f"{self._generation(ahead=1)}/000000"
        ) as staging_path:
            self._arrange(snapshot_df).write.parquet(staging_path)

    def _write_step(self, df: DataFrame, step_id: str) -> None:
        if self.holds(step_id):
            return
        if len(self._parts()) > self._compact_every:
            self.compact()
        version = len(self._parts())
        df = self._layout.admit(
            self._arrange(df.withColumn(_VERSION_COLUMN, lit(version)))
        )
        with self._storage.committing(
            f"{self._generation()}/{version:06}-{step_id}"
        ) as staging_path:
            df.write.parquet(staging_path)

    def _generation(self, ahead: int = 0) -> str:
        """Return the path of the latest generation with a committed part, offset by ``ahead``."""
        newest_first = reversed(self._storage.names(self.path))
        marker_glob = f"000000*/{COMMIT_MARKER}"
        committed = (
            name
            for name in newest_first
            if self._storage.matches(self.path, f"{name}/{marker_glob}")
        )
        return f"{self.path}/generation-{int(next(committed, '0').rpartition('-')[2]) + ahead:06}"

    def _parts(self) -> list[str]:
        if not self._layout.exists():
            return []
        generation_path = self._generation()
        return [
            f"{generation_path}/{name}"
            for name in self._storage.committed_names(generation_path)
        ]

    def _current(
        self, scan_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        part_paths = self._parts()
        df = self._spark.read.schema(self._layout.schema()).parquet(*part_paths)
        df = (scan_filter(df) if scan_filter else df).drop(BUCKET_COLUMN)
        return (self._reduce(df) if len(part_paths) > 1 else df).drop(_VERSION_COLUMN)


class UpsertTable(VersionedTable):
    """A table in which each incoming row replaces the stored row with the same ``keys``.

    Rows are bucketed by the first key column, so a lookup reads only the buckets it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, compact_every)
        self.keys = list(keys)

    def apply(
        self, changes_df: DataFrame, step_id: str, deleted: Column | None = None
    ) -> None:
        """Upsert ``changes_df`` (one row per key), deleting the keys for which ``deleted`` is true."""
        self._write_step(_with_deleted_flag(changes_df, deleted), step_id)

    def last_rows(
        self, lookup_keys: LookupKeys, predicate: Column | None = None
    ) -> DataFrame:
        """Return the latest row for each key whose first column value is in ``lookup_keys``.

        Tombstones are included and flagged by ``is_deleted``. ``predicate`` filters the scan before
        deduplication, so once it is true for a row it must be true for all later rows of that key.
        """

        def filter_scan(df: DataFrame) -> DataFrame:
            return lookup_keys.pick(df if predicate is None else df.filter(predicate))

        return self._current(filter_scan)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return sort_by_bucket(df, self.keys[0])

    def _reduce(self, df: DataFrame) -> DataFrame:
        return dedupe_last(df, self.keys, [_VERSION_COLUMN])


class AggregateTable(VersionedTable):
    """A table that aggregates all rows written for each key using ``combine``.

    ``combine`` reduces rows to one per key and must not depend on how they are batched. A step can
    then be written without reading the table, so its cost is independent of table size.
    A key is hidden from reads while ``deleted`` is true for its row. That row is kept as a tombstone
    so that late-arriving data cannot undo the deletion.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        deleted: Column | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, compact_every)
        self._combine = combine
        self._deleted = deleted

    def merge(self, incoming_df: DataFrame, step_id: str) -> None:
        """Merge ``incoming_df`` into the aggregates for the same keys."""
        self._write_step(self._reduce(incoming_df), step_id)

    def _reduce(self, df: DataFrame) -> DataFrame:
        return _with_deleted_flag(
            self._combine(df.drop(TOMBSTONE_COLUMN, _VERSION_COLUMN)), self._deleted
        )
