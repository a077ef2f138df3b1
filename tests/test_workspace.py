"""Test that intermediate tables are written to the cluster's shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from filmyard.storage import Storage
from filmyard.workspace import (
    materialize,
    materialize_iteration,
    materialize_with_cleanup,
    new_scratch_path,
    release_materialized,
    scratch_space,
    get_checkpoint_dir,
    write_table,
)


def make_fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_fake_session("local[2]")
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
    assert len(list(tmp_path.iterdir())) == 1


def test_materialized_table_is_read_from_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_only_materialized_tables_are_released(spark):
    first_df = materialize(spark.range(3), "first")
    files = first_df.inputFiles()
    output_df = write_table(first_df, new_scratch_path(spark, "output"))
    second_df = materialize_iteration(first_df.filter("id > 0"), "second", first_df)
    release_materialized(output_df, second_df.select("id"))
    assert not any(map(Storage(spark).exists, files))
    assert (second_df.count(), output_df.count()) == (2, 3)


def test_scratch_space_deletes_only_tables_materialized_in_scope(spark):
    existing_df = materialize(spark.range(3), "before")
    with scratch_space(spark):
        files = materialize(spark.range(3), "inside").inputFiles()
        output_df = write_table(spark.range(3), new_scratch_path(spark, "output"))
    assert not any(map(Storage(spark).exists, files))
    assert existing_df.count() == output_df.count() == 3


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    intermediate_files = []

    def build(condition):
        intermediate_df = materialize(spark.range(3), "step")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter(condition)

    with scratch_space(spark):
        result_df = materialize_with_cleanup(spark, lambda: build("id > 0"), "result")
        with pytest.raises(AnalysisException):
            materialize_with_cleanup(spark, lambda: build("absent > 0"), "result")
        assert intermediate_files and not any(
            map(Storage(spark).exists, intermediate_files)
        )
        assert result_df.count() == 2
    assert not any(map(Storage(spark).exists, result_df.inputFiles()))
