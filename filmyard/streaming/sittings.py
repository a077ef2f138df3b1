"""Sessionization: group each user's ratings into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, when
from pyspark.sql.streaming import DataStreamReader

from filmyard.functions.cells import SECONDS_PER_DAY
from filmyard.operators.aggregates import collect_distinct_values
from filmyard.operators.lookups import LookupKeys
from filmyard.plans.ratings import filter_valid_ratings
from filmyard.sinks.keyed_table import TOMBSTONE_COLUMN, UpsertTable
from filmyard.sources.tables import RATINGS_SCHEMA
from filmyard.streaming.base import StreamingTable
from filmyard.workspace import cached

SESSION_GAP_SECONDS = 1800
# Stored sessions are looked up by periods of this length, a multiple of the session gap.
PERIOD_SECONDS = 90 * SECONDS_PER_DAY


def _slots(ratings_df: DataFrame) -> DataFrame:
    """Pre-aggregate ratings into one span per user and tumbling window of ``SESSION_GAP_SECONDS``.

    No gap within a span can exceed the session gap. A user has at most 48 spans per day, which
    bounds the later per-user sort regardless of how many ratings they send.
    """
    time_bucket = floor(col("rated_at") / SESSION_GAP_SECONDS).alias("slot")
    spans_df = ratings_df.groupBy("user_id", time_bucket).agg(
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
        count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )
    return spans_df.drop("slot")


def _is_merge_candidate(spans_df: DataFrame) -> Column:
    """Build a predicate for stored sessions within the session gap of a period with new spans.

    A session's end time never decreases, so once a session matches, its later versions match too.
    """
    start = col("started_at")
    end = col("ended_at")
    affected_periods = collect_distinct_values(
        spans_df.select(floor(start / PERIOD_SECONDS).alias("period")), "period"
    )
    predicates = [
        (end >= period * PERIOD_SECONDS - SESSION_GAP_SECONDS)
        & (start < (period + 1) * PERIOD_SECONDS + SESSION_GAP_SECONDS)
        for period in affected_periods
    ]
    return _balanced_or(predicates) if predicates else lit(False)


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """Combine predicates into a balanced OR tree, so any number can be pushed down to a Parquet scan."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )


def _changes(spans_df: DataFrame) -> DataFrame:
    """Merge stored and new spans into sessions and return the resulting upserts and deletes.

    A session containing a new span is upserted under its earliest start time. Stored sessions
    that were merged into it are marked with a tombstone.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("started_at") - max_previous_end > SESSION_GAP_SECONDS, lit(True)
    )
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_start = F.max(when(col("opens"), col("started_at"))).over(running_window)

    def over_session(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("user_id", "sitting"))

    is_superseded = ~col("is_new") & (col("started_at") != col("sitting"))
    return (
        spans_df.withColumn("opens", is_session_start)
        .withColumn("sitting", session_start)
        .select(
            "user_id",
            "started_at",
            over_session(F.max("ended_at")).alias("ended_at"),
            over_session(F.sum("n_ratings")).alias("n_ratings"),
            over_session(F.sum("rating_sum")).alias("rating_sum"),
            over_session(F.max("is_new")).alias("changed"),
            "opens",
            is_superseded.alias(TOMBSTONE_COLUMN),
        )
        .filter(col("changed") & (col("opens") | col(TOMBSTONE_COLUMN)))
        .drop("changed", "opens")
    )


class UserSessions(StreamingTable):
    """Maintains each user's sessions. A late rating may extend a stored session or merge two."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/sittings", ["user_id", "started_at"])

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return filter_valid_ratings(reader.schema(RATINGS_SCHEMA).parquet(input_dir))

    def store(self, batch_df: DataFrame, step_id: str) -> None:
        spans_df = _slots(batch_df).withColumn("is_new", lit(True))
        with ExitStack() as stack:
            if self.table.exists():
                spans_df = stack.enter_context(cached(spans_df))
                users_df = stack.enter_context(
                    cached(spans_df.select("user_id").distinct())
                )
                lookup_keys = LookupKeys(users_df, "user_id", is_grouped=True)
                stored_df = self.table.last_rows(
                    lookup_keys, _is_merge_candidate(spans_df)
                )
                stored_df = stored_df.filter(~col(TOMBSTONE_COLUMN)).drop(
                    TOMBSTONE_COLUMN
                )
                spans_df = spans_df.unionByName(
                    stored_df.withColumn("is_new", lit(False))
                )
            self.table.apply(_changes(spans_df), step_id, deleted=col(TOMBSTONE_COLUMN))

    def read(self) -> DataFrame:
        mean = col("rating_sum") / col("n_ratings")
        return self.table.read().withColumn("mean_rating", mean).drop("rating_sum")
