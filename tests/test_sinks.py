"""Test that sinks write each load atomically and idempotently."""

import math
import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from filmyard.operators.aggregates import dedupe_last
from filmyard.sinks.csv_export import write_csv
from filmyard.sinks.database import (
    PASSWORD_ENV_VAR,
    URL_SETTING,
    USER_SETTING,
    DatabaseConfig,
)
from filmyard.sinks.keyed_table import AggregateTable, UpsertTable
from filmyard.sinks.parquet_table import ParquetTable
from filmyard.sinks.target import SchemaMismatchError, append_table
from filmyard.sources.csv_files import read_csv_raw
from filmyard.storage import Storage
from filmyard.workspace import create_small_df, write_table
from tests.building import write_files
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def parquet_table(spark, tmp_path):
    return ParquetTable(spark, f"{tmp_path}/numbers")


@pytest.fixture(params=["parquet_table", "database_table"])
def target(request):
    return request.getfixturevalue(request.param)


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error when evaluated."""
    failing_col = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit("broken row"))
    )
    return spark.range(100, numPartitions=4).select(failing_col.alias("id"))


def test_parquet_table_rejects_mismatched_column_types(spark, parquet_table):
    parquet_table.create(spark.range(0).schema)
    with pytest.raises(SchemaMismatchError, match="other types"):
        append_table(create_small_df(spark, [("1",)], "id string"), parquet_table)


def test_parquet_table_is_readable_by_plain_spark_after_failed_append(
    spark, parquet_table
):
    append_table(spark.range(2), parquet_table, "a")
    with pytest.raises(Exception, match="broken row"):
        append_table(make_failing_df(spark), parquet_table)
    assert_rows_equal(spark.read.parquet(parquet_table.path), [(0, "a"), (1, "a")])
    assert not [name for name in os.listdir(parquet_table.path) if "draft" in name]


def test_parquet_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        append_table(
            spark.range(1),
            ParquetTable(spark, write_files(tmp_path, {"notes.txt": "mine"})),
        )
    assert os.listdir(tmp_path) == ["notes.txt"]


def test_rejects_path_traversal_in_load_id(spark, parquet_table):
    with pytest.raises(ValueError, match="load id"):
        append_table(spark.range(1), parquet_table, "../elsewhere")


def test_database_config_loads_credentials_and_hides_password(spark, monkeypatch):
    # The URL and credentials are dummy values.
    assert DatabaseConfig.from_settings(spark) is None
    session = spark.newSession()
    session.conf.set(URL_SETTING, "jdbc:postgresql://db.example/films")
    session.conf.set(USER_SETTING, "loader")
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-real-password")
    config = DatabaseConfig.from_settings(session)
    assert config.properties == {"user": "loader", "password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(config)


def test_csv_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    export_dir = f"{tmp_path}/export"
    write_csv(spark.range(9), export_dir)
    write_csv(
        create_small_df(
            spark, [(' a,"b"\n', ["x"])], "text string, list array<string>"
        ),
        export_dir,
    )
    with pytest.raises(Exception, match="broken row"):
        write_csv(make_failing_df(spark), export_dir)
    exported_df = read_csv_raw(spark, str(tmp_path))
    assert collect_rows(exported_df.select("text", "list")) == [(' a,"b"\n', '["x"]')]


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    assert [write_table(spark.range(n), f"{tmp_path}/out").count() for n in (3, 2)] == [
        3,
        2,
    ]
    with pytest.raises(FileExistsError):
        write_table(
            spark.range(1), write_files(tmp_path / "mine", {"notes.txt": "mine"})
        )
    assert os.listdir(tmp_path / "mine") == ["notes.txt"]


@contextmanager
def stopped_after_one_load(table, monkeypatch):
    original_store, stored_load_ids = table.store, []

    def store_once(df, load_id):
        if stored_load_ids:
            raise KeyboardInterrupt
        stored_load_ids.append(load_id)
        return original_store(df, load_id)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "store", store_once)
        yield


def test_partially_copied_load_is_ignored_on_read_and_rewritten_on_retry(
    spark, tmp_path, parquet_table, monkeypatch
):
    upsert_table = UpsertTable(spark, f"{tmp_path}/keyed", ["id"])
    original_rename = Storage.rename

    def simulate_interrupted_copy(self, source, target):
        original_rename(self, source, target)
        os.truncate(f"{target}/{self.names(target)[0]}", 10)
        raise KeyboardInterrupt

    for table, write in (
        (parquet_table, parquet_table.store),
        (upsert_table, upsert_table.apply),
    ):
        write(spark.range(2), "a")
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Storage, "rename", simulate_interrupted_copy)
            write(spark.range(2, 9), "b")
        assert (table.holds("b"), table.read().count()) == (False, 2)
        write(spark.range(2, 9), "b")
        assert (table.holds("b"), table.read().count()) == (True, 9)


def test_aggregate_table_handles_updates_deletes_and_compaction(spark, tmp_path):
    def keep_latest(df):
        return dedupe_last(df, ["key"], ["version"])

    table = AggregateTable(
        spark, f"{tmp_path}/table", keep_latest, col("gone"), compact_every=2
    )

    def merge_and_read(batch_id, *rows):
        table.merge(
            create_small_df(spark, rows, "key string, version int, gone boolean"),
            batch_id,
        )
        return dict(collect_rows(table.read().select("key", "version")))

    assert merge_and_read("s1", ("a", 1, False), (None, 1, False), ("a", 2, False)) == {
        "a": 2,
        None: 1,
    }
    assert merge_and_read("s2", ("a", 5, True), (None, 2, None)) == {None: 2}
    assert merge_and_read("s3") == {None: 2}
    assert merge_and_read("s4", ("a", 3, False), ("b", 1, False)) == {None: 2, "b": 1}
    assert merge_and_read("s1", ("c", 1, False)) == {None: 2, "b": 1}
    assert merge_and_read("1", ("a", 6, False)) == {"a": 6, None: 2, "b": 1}
    assert spark.read.parquet(f"{table.path}/generation-000001/000002-1").count() == 1


def test_aggregate_table_merge_is_idempotent_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = AggregateTable(spark, f"{tmp_path}/table", sum_by_key, compact_every=1)
    for batch_id in ["s1", "s2", "s1", "s3", "s2", "s4"]:
        table.merge(
            create_small_df(
                spark, [("a", 1), ("a", 2), (batch_id, 1)], "key string, n long"
            ),
            batch_id,
        )
    assert dict(collect_rows(table.read())) == {
        "a": 12,
        "s1": 1,
        "s2": 1,
        "s3": 1,
        "s4": 1,
    }


def test_upsert_table_keeps_latest_write_per_key(spark, tmp_path):
    table = UpsertTable(spark, f"{tmp_path}/table", ["key"], compact_every=2)

    def upsert_and_read(batch_id, *rows):
        table.apply(
            create_small_df(spark, rows, "key string, n int"), batch_id, col("n") < 0
        )
        return dict(collect_rows(table.read()))

    assert upsert_and_read("s1", ("a", 9), (None, 9)) == {"a": 9, None: 9}
    assert upsert_and_read("s2", ("a", -1), (None, None)) == {None: None}
    assert upsert_and_read("s3", ("b", 1)) == {None: None, "b": 1}
    assert upsert_and_read("s4", ("a", 2)) == {"a": 2, None: None, "b": 1}
    assert upsert_and_read("s2", ("a", -1)) == {"a": 2, None: None, "b": 1}
