"""Maintain a deduplicated film table from a stream of scraped pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamReader

from filmyard.operators.aggregates import dedupe_first
from filmyard.operators.filters import filter_not_null, find_missing
from filmyard.operators.records import RECORD_COLUMN, parse_records
from filmyard.plans.pages import (
    FILM_COLUMNS,
    classify_page,
    with_film_columns,
    with_film_id,
)
from filmyard.sinks.keyed_table import AggregateTable
from filmyard.sinks.parquet_table import ParquetTable
from filmyard.sinks.target import append_table
from filmyard.sources.tables import PAGES_SCHEMA
from filmyard.streaming.base import StreamingTable
from filmyard.workspace import cached


class StreamingFilms(StreamingTable):
    """The earliest cleaned page per film; a late-arriving page with a lower ``rec_no`` replaces it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AggregateTable(spark, f"{folder}/films", self._first_page)
        self.quarantine = ParquetTable(spark, f"{folder}/quarantine/pages")

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        pages = parse_records(
            reader.schema(PAGES_SCHEMA).parquet(landing_dir), "record_json"
        )
        classified_df = pages.withColumn("verdict", classify_page())
        filtered_df = classified_df.filter(col("verdict").isin("film", "unreadable"))
        corrupt_json = when(col(RECORD_COLUMN).isNull(), col("record_json")).alias(
            "record_json"
        )
        return with_film_columns(with_film_id(filtered_df)).select(
            *FILM_COLUMNS, corrupt_json
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df) as pages:
            corrupt_df = filter_not_null(pages, "record_json")
            append_table(
                corrupt_df.select("rec_no", "record_json"), self.quarantine, load_id
            )
            initial_count = lit(1).cast("long").alias("n_records")
            films = find_missing(pages, "record_json").select(
                *FILM_COLUMNS, initial_count
            )
            self.table.merge(films, load_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _first_page(films: DataFrame) -> DataFrame:
        return dedupe_first(
            films, ["imdb_id"], "rec_no", {"n_records": F.sum("n_records")}
        )
