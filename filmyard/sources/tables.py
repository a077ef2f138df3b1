"""Readers for a data directory whose deliveries are already stored as tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmyard.operators.records import parse_records
from filmyard.storage import Storage

PAGES_SCHEMA = "rec_no bigint, delivery int, record_json string"
RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at bigint, delivery int"
)

ROW_GROUP_BYTES = 128 * 2**20
MIN_BYTES_PER_PARSER = 256 * 2**10


@dataclass(frozen=True)
class DataFolder:
    """The three Parquet tables in a directory. ``delivery`` identifies each row's source batch."""

    spark: SparkSession
    path: str

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read ``<name>.parquet``, which may be a file or a directory."""
        return self.spark.read.parquet(self._path_of(name))

    @cached_property
    def page_texts(self) -> DataFrame:
        """Scraped pages as raw JSON strings, with their scrape order in ``rec_no``."""
        return self.table("wiki_records")

    @cached_property
    def pages(self) -> DataFrame:
        """Scraped pages with their JSON parsed into records.

        Parsing costs far more than reading, so a table too small to give every core a row group is
        repartitioned first. Larger tables are parsed without a shuffle.
        """
        raw_df = self.page_texts
        parallelism = self.spark.sparkContext.defaultParallelism
        size_bytes = Storage(self.spark).size(self._path_of("wiki_records"))
        if 2 * MIN_BYTES_PER_PARSER <= size_bytes < parallelism * ROW_GROUP_BYTES:
            raw_df = raw_df.repartition(
                min(parallelism, size_bytes // MIN_BYTES_PER_PARSER), "rec_no"
            )
        return parse_records(raw_df, "record_json").drop("record_json")

    @cached_property
    def catalogue(self) -> DataFrame:
        """Catalogue rows with raw string fields, and their export order in ``row_no``."""
        return self.table("film_catalogue")

    @cached_property
    def ratings(self) -> DataFrame:
        """One row per submitted rating, with its timestamp in epoch seconds."""
        return self.table("ratings")
