"""Test that streaming tables match the batch results despite late data and a replayed micro-batch."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from filmyard.cli import main
from filmyard.plans.ratings import MAX_EPOCH_SECONDS
from filmyard.sources.tables import RATINGS_SCHEMA, DataFolder
from filmyard.statements import load_sql
from filmyard.streaming.pages import StreamingFilms
from filmyard.streaming.ratings import DailyActivity, DistinctRatings, RatingCounts
from filmyard.streaming.sittings import PERIOD_SECONDS, UserSessions
from filmyard.workspace import create_small_df
from tests import awkward
from tests.building import (
    PAGE_SCHEMA,
    RATING_SCHEMA,
    make_rating_row,
    write_files,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, connect
from tests.costs import cost_of_block

pytestmark = pytest.mark.usefixtures("as_if_large")


def write_inbox(tmp_path, rows, schema):
    for part in range(3):
        write_rows(tmp_path / "inbox" / f"{part}.parquet", rows[part::3], schema)
    return f"{tmp_path}/inbox"


def run_with_crash_and_restart(table, inbox):
    """Crash after the second micro-batch is written but before Spark commits it, then restart."""
    original_store = table.store

    def store_then_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == "batch-1":
            raise RuntimeError("crash")

    table.store = store_then_crash
    with pytest.raises(StreamingQueryException, match="crash"):
        table.catch_up(inbox, max_files=1)
    table.store = original_store
    table.catch_up(inbox, max_files=1)
    return table.read()


def test_films_match_batch_sql(spark, awkward_dir, tmp_path):
    table = StreamingFilms(spark, f"{tmp_path}/out")
    films_df = run_with_crash_and_restart(
        table, write_inbox(tmp_path, awkward.pages(), PAGE_SCHEMA)
    )
    assert_matches_sql(
        films_df.drop("n_records"), connect(awkward_dir), load_sql("clean_wiki_films")
    )
    counts_df = films_df.select("rec_no", "imdb_id", "imdb_link", "url", "n_records")
    assert_matches_sql(counts_df, connect(awkward_dir), load_sql("dedupe_wiki_films"))
    assert_rows_equal(
        table.quarantine.read().select("record_json"), zip(awkward.MALFORMED_RECORDS)
    )


@pytest.mark.parametrize(
    ("table_type", "statement"),
    [(RatingCounts, "rating_counts"), (UserSessions, "rating_sittings")],
)
def test_rating_tables_match_batch_sql(
    spark, awkward_dir, tmp_path, table_type, statement
):
    inbox = write_inbox(tmp_path, awkward.ratings(), RATING_SCHEMA)
    result_df = run_with_crash_and_restart(table_type(spark, f"{tmp_path}/out"), inbox)
    assert_matches_sql(result_df, connect(awkward_dir), load_sql(statement))


def test_daily_activity_matches_batch_sql(spark, awkward_dir, tmp_path):
    table = DailyActivity(
        spark, f"{tmp_path}/out", DataFolder(spark, awkward_dir).catalogue
    )
    result_df = run_with_crash_and_restart(
        table, write_inbox(tmp_path, awkward.ratings(), RATING_SCHEMA)
    )
    assert_matches_sql(
        result_df, connect(awkward_dir), load_sql("daily_rating_activity")
    )


def test_distinct_ratings_deduplicates_and_quarantines_malformed_rows(spark, tmp_path):
    # The malformed line is synthetic.
    header = "userId,movieId,rating,timestamp\n"
    first_csv = (
        header + "1,2,4.0,1700000000\n1,2,4,+1700000000\n,2,0,\n,,,\nguest,2,3,4\n"
    )
    files = {
        "a.csv": first_csv,
        "b.csv": header + f",2,-0.0,\r\n1,2,9,{2**63 - 1}\n",
        "resent.csv": first_csv,
    }
    table = DistinctRatings(spark, f"{tmp_path}/out")
    assert_rows_equal(
        run_with_crash_and_restart(table, write_files(tmp_path / "inbox", files)),
        [
            (1, 2, 4.0, 1_700_000_000),
            (None, 2, 0.0, None),
            (None,) * 4,
            (1, 2, 9.0, 2**63 - 1),
        ],
    )
    assert_rows_equal(
        table.quarantine.read().drop("file"), [("bad_value", "guest,2,3,4")] * 2
    )


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that streams one user's ratings at the given timestamps and returns the sessions."""

    def ingest_ratings(*timestamps):
        rows = [make_rating_row(1, 1, rated_at=timestamp) for timestamp in timestamps]
        write_rows(tmp_path / "inbox" / f"{timestamps[0]}.parquet", rows, RATING_SCHEMA)
        main(
            [
                "stream",
                "sittings",
                "--inbox",
                f"{tmp_path}/inbox",
                "--folder",
                f"{tmp_path}/out",
            ]
        )
        sessions_df = UserSessions(spark, f"{tmp_path}/out").read()
        return sessions_df.select("started_at", "ended_at", "n_ratings")

    return ingest_ratings


def test_late_ratings_extend_and_merge_sessions(arrive):
    assert_rows_equal(arrive(5000, 6800, 8601), [(5000, 6800, 2), (8601, 8601, 1)])
    assert_rows_equal(arrive(3200), [(3200, 6800, 3), (8601, 8601, 1)])
    assert_rows_equal(arrive(7000, 5000), [(3200, 8601, 6)])


def test_sessions_merge_across_period_boundaries(arrive):
    arrive(PERIOD_SECONDS - 1800, 2 * PERIOD_SECONDS + 1799)
    assert_rows_equal(
        arrive(PERIOD_SECONDS, 2 * PERIOD_SECONDS - 1),
        [
            (PERIOD_SECONDS - 1800, PERIOD_SECONDS, 2),
            (2 * PERIOD_SECONDS - 1, 2 * PERIOD_SECONDS + 1799, 2),
        ],
    )


def test_single_batch_can_update_every_period(arrive):
    starts = range(0, MAX_EPOCH_SECONDS, PERIOD_SECONDS)
    arrive(*starts)
    assert_rows_equal(
        arrive(*(start + 1 for start in starts)), [(ts, ts + 1, 2) for ts in starts]
    )


def write_rating_batch(table, batch_id, events):
    """Write a batch with one rating for each (user ID, timestamp) pair."""
    rows = [
        make_rating_row(user_id, 1, rated_at=timestamp).values()
        for user_id, timestamp in events
    ]
    table.store(create_small_df(table.spark, rows, RATINGS_SCHEMA), batch_id)


def test_existing_sessions_are_looked_up_and_merged_in_one_shuffle(spark, tmp_path):
    table = UserSessions(spark, f"{tmp_path}/out")
    events = [(user_id, 3600 * hour) for user_id in range(10) for hour in range(500)]
    write_rating_batch(table, "first", events[::2])
    write_rating_batch(table, "second", events[1::2])
    with cost_of_block(spark) as cost:
        write_rating_batch(table, "late", [(user_id, 1800) for user_id in range(10)])
    # Existing sessions are shuffled a second time to sort them with the new ratings.
    assert 0 < cost.rows_shuffled < 2.1 * len(events)
    assert table.read().count() == len(events) - 10


def test_session_merge_handles_null_users_duplicates_and_empty_batches(spark, tmp_path):
    table = UserSessions(spark, f"{tmp_path}/out")
    batches = [
        [],
        [(None, 0), (0, 0), (0, 0)],
        [],
        [(None, 1800), (0, 3600)],
        [(0, 1800)],
    ]
    for batch_index, events in enumerate(batches):
        write_rating_batch(table, f"batch-{batch_index}", events)
    assert_rows_equal(table.read(), [(None, 0, 1800, 2, 4.0), (0, 0, 3600, 4, 4.0)])


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    table = DistinctRatings(spark, f"{tmp_path}/out")
    inbox = tmp_path / "inbox"
    table.catch_up(write_files(inbox, {"new.csv": "1,1,1,1\n"}))
    write_files(inbox, {"old.csv": "2,2,2,2\n"})
    os.utime(inbox / "old.csv", (1e9, 1e9))
    table.catch_up(str(inbox))
    assert table.read().count() == 2
