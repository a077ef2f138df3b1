"""Base class for streaming tables with exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from filmyard.sinks.keyed_table import VersionedTable
from filmyard.sinks.parquet_table import ParquetTable


class StreamingTable(ABC):
    """A table in ``folder`` that is updated incrementally from files in a landing directory.

    On restart, Spark replays the unfinished micro-batch with the same ID and rows. Writes are
    idempotent on that ID, so no rows are lost or duplicated. The checkpoint is stored in the same
    directory as the table because neither is valid without the other.
    """

    table: VersionedTable | ParquetTable
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, load_id: str) -> None:
        """Apply one micro-batch to the table. Repeating a ``load_id`` is a no-op."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest micro-batch."""

    def exists(self) -> bool:
        """Return whether any micro-batch has been written, so that the table can be read."""
        return self.table.exists()

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that ingests files from ``landing_dir``.

        With a ``trigger_interval`` such as '1 minute' the query keeps running; otherwise it stops
        after processing the available files. ``max_files`` limits the files per micro-batch; the
        rest are deferred to later batches.
        """
        # By default, Spark ignores files that are more than a week older than the newest one.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="100000d"
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            self.source(reader, landing_dir)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start(landing_dir, max_files=max_files).awaitTermination()
