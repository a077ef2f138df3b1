"""Test that a small batch's shuffle volume stays flat when the stored history grows tenfold."""

import pytest

from filmyard.plans.incremental import CurrentMovies
from filmyard.sources.tables import DataFolder
from filmyard.streaming.ratings import DistinctRatings
from filmyard.streaming.sittings import UserSessions
from tests.building import (
    make_film_record,
    make_catalogue_row,
    make_page_row,
    make_rating_row,
    write_files,
    write_data_folder,
)


def get_shuffle_records_by_stage(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        sc.statusStore().stageList(None, False, False, no_quantiles, None).take(300)
    )
    recent_stages = (stages.apply(i) for i in range(stages.size()))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in recent_stages}


def movie_steps(spark, folder):
    table = CurrentMovies(spark, f"{folder}/table")

    def run_batch(batch_id, film_ids):
        pages = [
            make_page_row(film_id - batch_id, make_film_record(film_id))
            for film_id in film_ids
        ]
        catalogue = [
            make_catalogue_row(10**6 * batch_id + film_id, film_id)
            for film_id in film_ids
        ]
        data = DataFolder(
            spark, write_data_folder(folder / str(batch_id), pages, catalogue)
        )
        table.merge(batch_id, data.pages, data.catalogue)

    return run_batch


def sitting_steps(spark, folder):
    table = UserSessions(spark, f"{folder}/table")

    def run_batch(batch_id, user_ids):
        rows = [
            make_rating_row(user_id, 1, rated_at=ts + batch_id)
            for user_id in user_ids
            for ts in (0, 17 * 10**8)
        ]
        batch_df = DataFolder(
            spark, write_data_folder(folder / str(batch_id), ratings=rows)
        ).ratings
        table.store(batch_df, f"batch-{batch_id}")

    return run_batch


def distinct_rating_steps(spark, folder):
    table = DistinctRatings(spark, f"{folder}/table")

    def run_batch(batch_id, user_ids):
        csv_text = "".join(
            f"{user_id},{batch_id},4.0,1700000000\n" for user_id in user_ids
        )
        table.catch_up(write_files(folder / "inbox", {f"{batch_id}.csv": csv_text}))

    return run_batch


@pytest.mark.parametrize("steps", [movie_steps, sitting_steps, distinct_rating_steps])
def test_batch_shuffle_volume_is_independent_of_history_size(
    spark, as_if_large, tmp_path, steps
):
    shuffle_counts = []
    for n_stored in (100, 1000):
        run_batch = steps(spark, tmp_path / str(n_stored))
        run_batch(1, range(n_stored))
        last_stage_id = max(get_shuffle_records_by_stage(spark))
        run_batch(2, range(20))
        shuffle_counts.append(
            sum(
                n
                for stage_id, n in get_shuffle_records_by_stage(spark).items()
                if stage_id > last_stage_id
            )
        )
    assert 0 < shuffle_counts[1] < 1.5 * shuffle_counts[0]
