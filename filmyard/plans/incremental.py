"""Tables that are updated incrementally, one delivery at a time.

Writes are idempotent: each table applies a given delivery only once, so an interrupted merge can
safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from filmyard.operators.aggregates import dedupe_first, dedupe_last
from filmyard.operators.filters import drop_rows_where, filter_equals, filter_not_null
from filmyard.operators.lookups import LookupKeys, sort_by_bucket
from filmyard.plans import catalogue as catalogue_rules
from filmyard.plans import movies as movie_rules
from filmyard.plans import ratings as rating_rules
from filmyard.plans.deliveries import format_delivery_id
from filmyard.plans.pages import clean_wiki
from filmyard.sinks.keyed_table import TOMBSTONE_COLUMN, AggregateTable, UpsertTable
from filmyard.sinks.parquet_table import LOAD_COLUMN, ParquetTable
from filmyard.sinks.target import append_table


class CurrentRatings:
    """The latest valid rating per user and film, regardless of delivery order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = AggregateTable(
            spark, f"{folder}/current_ratings", rating_rules.latest_ratings
        )
        self.quarantine = ParquetTable(spark, f"{folder}/quarantine/invalid_ratings")

    def merge(self, delivery: int, ratings: DataFrame) -> None:
        """Merge one delivery's valid ratings and quarantine the invalid ones."""
        load_id = format_delivery_id(delivery)
        validated = ratings.withColumn("verdict", rating_rules.rating_error_reason())
        append_table(filter_not_null(validated, "verdict"), self.quarantine, load_id)
        valid = rating_rules.filter_valid_ratings(ratings).select(
            *rating_rules.RATING_COLUMNS, "delivery"
        )
        self.table.merge(valid, load_id)


class CurrentCatalogue:
    """The latest catalogue row per film id; a film is deleted when it is flagged as adult."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = AggregateTable(
            spark,
            f"{folder}/current_catalogue",
            self._latest_version,
            col("adult") == "True",
        )
        self.quarantine = ParquetTable(spark, f"{folder}/quarantine/catalogue_rows")

    def merge(self, delivery: int, catalogue: DataFrame) -> None:
        """Merge one delivery's rows, quarantining those that are corrupt or have no id."""
        load_id = format_delivery_id(delivery)
        is_well_formed = col("adult").isin(*catalogue_rules.FLAG_VALUES)
        is_valid = is_well_formed & col("id").isNotNull()
        reason = when(is_well_formed, "no_id").otherwise("corrupt")
        rejected = drop_rows_where(catalogue, is_valid).withColumn("verdict", reason)
        append_table(rejected, self.quarantine, load_id)

        typed = catalogue_rules.cast_catalogue_columns(catalogue.filter(is_valid))
        versions = typed.withColumn("n_versions", lit(1).cast("long"))
        self.table.merge(versions, load_id)

    @staticmethod
    def _latest_version(versions: DataFrame) -> DataFrame:
        aggregations = {"n_versions": F.sum("n_versions")}
        return dedupe_last(versions, ["id"], ["delivery", "row_no"], aggregations)


class CurrentMovies:
    """The incrementally maintained movies table, equivalent to a full rebuild of all deliveries.

    Cleaned pages and catalogue rows are stored even if unmatched, because a match may arrive in a
    later delivery. Only the films affected by a delivery are re-read and reconciled.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(
            spark, f"{folder}/current_movies", ["imdb_id", "row_no"]
        )
        self._pages = ParquetTable(spark, f"{folder}/clean_pages")
        self._catalogue = ParquetTable(spark, f"{folder}/clean_catalogue")

    def merge(self, delivery: int, pages: DataFrame, catalogue: DataFrame) -> None:
        """Store one delivery's cleaned pages and catalogue rows, and upsert the affected movies."""
        load_id = format_delivery_id(delivery)
        if self.table.holds(load_id):
            return
        cleaned_by_table = {
            self._pages: clean_wiki(pages),
            self._catalogue: catalogue_rules.clean_catalogue(catalogue),
        }
        for table, df in cleaned_by_table.items():
            append_table(
                sort_by_bucket(filter_not_null(df, "imdb_id"), "imdb_id"),
                table,
                load_id,
            )
        self.table.apply(
            self._changes(delivery), load_id, deleted=col(TOMBSTONE_COLUMN)
        )

    def _mentioned_films(self, load_id: str) -> LookupKeys:
        page_ids, catalogue_ids = (
            filter_equals(table.read_with_loads(), LOAD_COLUMN, load_id).select(
                "imdb_id"
            )
            for table in (self._pages, self._catalogue)
        )
        return LookupKeys(page_ids.union(catalogue_ids), "imdb_id")

    def _pairs_of(self, film_ids: LookupKeys) -> DataFrame:
        """Join each given film's first page to its catalogue rows, across all deliveries."""
        first_pages = dedupe_first(
            film_ids.pick(self._pages.read()), ["imdb_id"], "rec_no"
        )
        return movie_rules.join_wiki_and_catalogue(
            first_pages, film_ids.pick(self._catalogue.read())
        )

    def _changes(self, delivery: int) -> DataFrame:
        """Return rows that are new or whose source page changed; false matches are tombstones."""
        false_match = movie_rules.is_false_match().eqNullSafe(True)
        affected_ids = self._mentioned_films(format_delivery_id(delivery))
        pairs = self._pairs_of(affected_ids).withColumn(TOMBSTONE_COLUMN, false_match)
        updates = movie_rules.merge_pair_columns(
            pairs, keep=["row_no", "rec_no", TOMBSTONE_COLUMN]
        )
        insert_delivery = when(~col(TOMBSTONE_COLUMN), delivery)
        if not self.table.exists():
            return updates.withColumn("first_delivery", insert_delivery)
        stored = self.table.last_rows(affected_ids).select(
            "row_no", col("rec_no").alias("stored_rec_no"), "first_delivery"
        )
        return (
            updates.join(stored, "row_no", "left")
            .filter(~col("rec_no").eqNullSafe(col("stored_rec_no")))
            .withColumn("first_delivery", coalesce("first_delivery", insert_delivery))
            .drop("stored_rec_no")
        )
