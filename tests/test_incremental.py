"""Incremental loads: idempotent reruns, late-arriving data and quarantined rows."""

import pytest
from filmyard.jobs.catalogue import cast_catalogue_or_keep, cast_catalogue_strict
from filmyard.jobs.ratings import validate_ratings
from filmyard.plans.deliveries import iter_deliveries
from filmyard.plans.incremental import CurrentCatalogue, CurrentMovies
from filmyard.sources.tables import DataFolder
from filmyard.statements import load_sql
from tests.building import (
    make_film_record,
    make_catalogue_row,
    make_page_row,
    write_data_folder,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, connect


@pytest.mark.parametrize("job", [cast_catalogue_or_keep, cast_catalogue_strict])
def test_incremental_cast_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    rerun_df = job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, connect(awkward_dir), load_sql(job.__name__))


def test_film_deleted_as_adult_can_be_reinserted(spark, tmp_path):
    rows = [
        make_catalogue_row(n, 1, delivery=n, adult=adult)
        for n, adult in enumerate(["False", "True", "False"])
    ]
    rows += [
        make_catalogue_row(8, 1, delivery=1, adult="torn"),
        make_catalogue_row(9, 1, delivery=1, id=None),
    ]
    data = DataFolder(spark, write_data_folder(tmp_path, catalogue=rows))
    current = CurrentCatalogue(spark, f"{tmp_path}/out")
    expected_states = [[(0, 1)], [], [(2, 3)]]
    for (delivery, delivery_df), expected in zip(
        iter_deliveries(data.catalogue), expected_states
    ):
        current.merge(delivery, delivery_df)
        assert_rows_equal(current.table.read().select("row_no", "n_versions"), expected)
    assert_rows_equal(
        current.quarantine.read().select("row_no", "verdict"),
        [(8, "corrupt"), (9, "no_id")],
    )


def test_late_arriving_pages_insert_update_and_delete_movies(spark, tmp_path):
    steps = [
        (None, []),
        ((50, "1950"), [(0, 50, 1)]),
        ((60, "2006"), [(0, 50, 1)]),
        ((40, "2006"), []),
        ((30, "1951"), [(0, 30, 1)]),
    ]
    pages = [
        make_page_row(
            new_page[0], make_film_record(1, {"Released": new_page[1]}), delivery
        )
        for delivery, (new_page, _) in enumerate(steps)
        if new_page
    ]
    catalogue = [make_catalogue_row(0, 1, delivery=0, release_date="1950-06-15")]
    data = DataFolder(spark, write_data_folder(tmp_path, pages, catalogue))
    current = CurrentMovies(spark, f"{tmp_path}/out")
    for delivery, (_, expected) in enumerate(steps):
        delivery_filter = f"delivery = {delivery}"
        current.merge(
            delivery,
            data.pages.filter(delivery_filter),
            data.catalogue.filter(delivery_filter),
        )
        assert_rows_equal(
            current.table.read().select("row_no", "rec_no", "first_delivery"), expected
        )


def test_accepted_and_quarantined_ratings_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    validate_ratings(spark, awkward_dir, str(tmp_path))
    validated_df = spark.read.parquet(f"{tmp_path}/judged_ratings")
    assert all(
        (row.accepted == "true") == (row.verdict == "ok")
        for row in validated_df.collect()
    )
    reconstructed_rows = [
        row[:5] for row in validated_df.collect() for _ in range(row.n_copies)
    ]
    assert_rows_equal(DataFolder(spark, awkward_dir).ratings, reconstructed_rows)
