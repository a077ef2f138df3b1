"""End-to-end tests of the job and its CLI, using synthetic landing files."""

import csv
import io
import json
import math
from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from filmyard.cli import main
from filmyard.operators.joins import join_null_safe
from filmyard.plans.catalogue import CATALOGUE_COLUMNS
from filmyard.plans.movies import MOVIE_COLUMNS
from filmyard.plans.repair import repair_table
from filmyard.sinks.parquet_table import ParquetTable
from filmyard.storage import Storage
from filmyard.workspace import create_small_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.costs import cost_of_block

SHOWN = ("kaggle_id", "title", "budget", "release_date")
MOVIES = [(1, "One", 5e6, date(2001, 2, 3))] * 2 + [(None, "Two,\nagain", 7.0, None)]
RATINGS = [(7, 1, 4.0, 100), (7, 1, 4.0, 100), (None, 99, 11.0, -1)]


def assert_loaded(warehouse, n_loads=1):
    assert warehouse.movies.read().columns == list(MOVIE_COLUMNS)
    assert_rows_equal(warehouse.movies.read().select(*SHOWN), MOVIES * n_loads)
    assert_rows_equal(warehouse.ratings.read(), RATINGS * n_loads)
    assert [row.file[-6:] for row in warehouse.bad_pages.read().collect()] == [
        "3.json"
    ] * n_loads
    assert_rows_equal(
        warehouse.bad_ratings.read().drop("file"),
        [("bad_value", "7,1,four,1")] * n_loads,
    )


def test_repair_rewrites_only_invalid_loads_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def make_df(*rows):
        return create_small_df(spark, rows, "id bigint, x double, names array<string>")

    duplicate_row = (None, math.nan, None)
    missing_row = (1, 1.0, ["a", "b"])
    valid_row = (2, None, [])
    table = ParquetTable(spark, f"{tmp_path}/table")
    expected_df = make_df(duplicate_row, duplicate_row, missing_row, valid_row)
    loads = {
        "a": [duplicate_row, duplicate_row],
        "b": [duplicate_row, (1, 1.0, ["b", "a"])],
        "c": [valid_row],
    }
    for load_id, load_rows in loads.items():
        table.store(make_df(*load_rows), load_id)
    repair = partial(repair_table, table, expected_df, "id")
    assert_rows_equal(
        repair(f"{tmp_path}/first"), [(None, 0, 1, 3, 2), (1, 1, 1, 1, 1)]
    )
    assert_rows_equal(
        spark.read.parquet(table.path).drop("stored_by"), collect_rows(expected_df)
    )
    assert table.read_with_loads().filter("id = 2").first().stored_by == "c"

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table.store(make_df(valid_row), "d")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Storage, "set_aside", raise_interrupt)
        repair(f"{tmp_path}/second")
    assert_rows_equal(table.read(), collect_rows(expected_df))
    assert repair(f"{tmp_path}/third").collect() == [] and all(map(table.holds, "abcd"))


@pytest.mark.parametrize(("holders", "n_searches"), [("ad", 0), ("acd", 1)])
def test_repair_searches_intermediate_loads_only_when_row_is_in_three_loads(
    spark, tmp_path, monkeypatch, holders, n_searches
):
    join_types = []

    def join_spy(left, right, keys, how):
        join_types.append(how)
        return join_null_safe(left, right, keys, how)

    monkeypatch.setattr("filmyard.plans.repair.join_null_safe", join_spy)
    table = ParquetTable(spark, f"{tmp_path}/table")
    for load_id in "abcd":
        table.store(
            create_small_df(
                spark, zip(load_id + "x" * (load_id in holders)), "id string"
            ),
            load_id,
        )
    expected_df = create_small_df(spark, zip("abcdxy"), "id string")
    report_df = repair_table(table, expected_df, "id", f"{tmp_path}/report")
    assert_rows_equal(
        report_df, [("x", 0, len(holders) - 1, len(holders), 1), ("y", 1, 0, 0, 1)]
    )
    assert_rows_equal(table.read(), collect_rows(expected_df))
    unchanged_df = table.read_with_loads().filter("id = stored_by").select("id")
    assert_rows_equal(
        unchanged_df, [(load_id,) for load_id in "abcd" if load_id not in holders]
    )
    assert join_types.count("left_semi") == n_searches


def test_repair_scans_valid_load_once_to_compare_and_once_to_count(spark, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/table")
    n_rows = 10_000
    expected_df = create_small_df(
        spark, ((i, i % 10) for i in range(n_rows)), "id bigint, film bigint"
    )
    table.store(expected_df.filter("id > 0"), "sound")
    for load_id in ("once", "again"):
        table.store(expected_df.filter("id = 0"), load_id)
    original_conf = spark.conf.getAll
    with cost_of_block(spark) as cost:
        assert_rows_equal(
            repair_table(table, expected_df, "film", f"{tmp_path}/report"),
            [(0, 0, 1, 1001, 1000)],
        )
    assert 2 * n_rows <= cost.rows_read < 2.1 * n_rows
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("loads", "due", "expected"),
    [
        ({}, [], []),
        ({}, [None, 1, 1], [(None, 1, 0, 0, 1), (1, 2, 0, 0, 2)]),
        ({"1": [None, 1], "2": []}, [None, None, 1], [(None, 1, 0, 1, 2)]),
        (
            {"007": [None, 1], "08": [], "9": [1]},
            [],
            [(None, 0, 1, 1, 0), (1, 0, 2, 2, 0)],
        ),
    ],
)
def test_repair_handles_null_keys_duplicates_and_empty_loads(
    spark, tmp_path, loads, due, expected
):
    table = ParquetTable(spark, f"{tmp_path}/table")
    for load_id, ids in loads.items():
        table.store(create_small_df(spark, zip(ids), "id bigint"), load_id)
    expected_df = create_small_df(spark, zip(due), "id bigint")
    assert_rows_equal(
        repair_table(table, expected_df, "id", f"{tmp_path}/report"), expected
    )
    assert_rows_equal(table.read(), list(zip(due)))


def test_run_command_writes_output_and_saves_result(spark, awkward_dir, tmp_path):
    path_args = [
        "--data",
        awkward_dir,
        "--out",
        f"{tmp_path}/out",
        "--save",
        f"{tmp_path}/result",
    ]
    assert main(["run", "movies_with_ratings", *path_args]) == 0
    output_df = spark.read.parquet(f"{tmp_path}/out/movies_with_ratings")
    assert output_df.columns[-2:] == ["rating_4.5", "rating_5.0"]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), collect_rows(output_df))


def test_jobs_command_lists_and_describes_jobs(capsys):
    assert main(["jobs"]) == 0
    assert "reconcile_movies " in capsys.readouterr().out
    assert main(["jobs", "reconcile_movies"]) == 0
    assert "``row_no``" in capsys.readouterr().out
