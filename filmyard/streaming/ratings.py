"""Deduplicated ratings, per-film counts and daily activity computed from rating streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import DataStreamReader

from filmyard.functions.cells import to_utc_date
from filmyard.operators.columns import rename_columns
from filmyard.plans import ratings as rules
from filmyard.plans.catalogue import get_catalogue_films
from filmyard.sinks.bulk_load import quarantine_lines
from filmyard.sinks.keyed_table import AggregateTable, UpsertTable
from filmyard.sinks.parquet_table import ParquetTable
from filmyard.sinks.target import append_table
from filmyard.sources.csv_files import check_lines, select_lines
from filmyard.sources.files import is_ok
from filmyard.sources.tables import RATINGS_SCHEMA
from filmyard.streaming.base import StreamingTable
from filmyard.workspace import materialize, release_materialized


class DistinctRatings(StreamingTable):
    """Deduplicates ratings from a stream of CSV files, no matter how late duplicates arrive.

    Seen ratings are tracked in Spark's state store, without a watermark. A micro-batch therefore
    costs one state lookup per line and never reads the target table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = ParquetTable(spark, f"{folder}/ratings")
        self.quarantine = ParquetTable(spark, f"{folder}/quarantine/ratings")

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        lines_df = check_lines(
            select_lines(reader.text(input_dir, lineSep="\n")),
            rules.SOURCE_COLUMN_TYPES,
        )
        # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
        lines_df = rename_columns(lines_df, rules.SOURCE_COLUMN_RENAMES).withColumn(
            "rating", col("rating") + 0.0
        )
        deduplicated_df = lines_df.filter(is_ok()).dropDuplicates(
            list(rules.RATING_COLUMNS)
        )
        return deduplicated_df.union(lines_df.filter(~is_ok()))

    def store(self, batch_df: DataFrame, step_id: str) -> None:
        # Even a replayed batch must be fully consumed exactly once, or its state is not committed.
        lines_df = materialize(batch_df, "streamed-lines")
        quarantine_lines(lines_df, self.quarantine, step_id)
        append_table(
            lines_df.filter(is_ok()).select(*rules.RATING_COLUMNS), self.table, step_id
        )
        release_materialized(lines_df)

    def read(self) -> DataFrame:
        return self.table.read()


class RatingCounts(StreamingTable):
    """Counts each film's ratings per rating value, including duplicates.

    The running counts are held in Spark's streaming state, one entry per film. Each micro-batch
    upserts only the films whose counts changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/rating_counts", ["movie_id"])

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        counts_df = rules.rating_counts(
            reader.schema(RATINGS_SCHEMA).parquet(input_dir)
        )
        total = sum(col(name) for name in rules.SANITIZED_COUNT_NAMES.values())
        return rename_columns(counts_df, rules.SANITIZED_COUNT_NAMES).withColumn(
            "n_ratings", total
        )

    def store(self, batch_df: DataFrame, step_id: str) -> None:
        if self.table.holds(step_id):
            # A replayed batch must still be fully consumed, or its state is not committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.apply(batch_df, step_id)

    def read(self) -> DataFrame:
        return self.table.read()


class DailyActivity(StreamingTable):
    """Aggregates the count and mean of valid ratings per UTC day and film language."""

    KEYS = ("rating_date", "film_language")

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame):
        super().__init__(spark, folder)
        self.table = AggregateTable(spark, f"{folder}/daily_activity", self._add_up)
        languages_df = get_catalogue_films(catalogue, ["original_language"])
        self._languages = materialize(languages_df, "film-languages")

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return rules.filter_valid_ratings(
            reader.schema(RATINGS_SCHEMA).parquet(input_dir)
        )

    def store(self, batch_df: DataFrame, step_id: str) -> None:
        # Pre-aggregate to one row per film and day so that popular films do not skew the join.
        film_daily_df = batch_df.groupBy(
            "movie_id", to_utc_date(col("rated_at")).alias("rating_date")
        ).agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
        language = coalesce("original_language", lit("unknown"))
        daily_df = film_daily_df.join(self._languages, "movie_id", "left")
        self.table.merge(daily_df.withColumn("film_language", language), step_id)

    def read(self) -> DataFrame:
        mean = col("rating_sum") / col("n_ratings")
        return self.table.read().select(
            *self.KEYS, "n_ratings", mean.alias("mean_rating")
        )

    def _add_up(self, daily_df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_ratings", "rating_sum"))
        return daily_df.groupBy(*self.KEYS).agg(*totals)
