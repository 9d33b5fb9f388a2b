"""Tests for scratch file locations and safe cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from tallymill import scratch
from tallymill.sources.files import SharedPath


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(f"file://{checkpoint_dir}/") for file in files)


def make_session_without_checkpoints(master, warehouse):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.WAREHOUSE_SETTING: warehouse}, sparkContext=context
    )


def test_cluster_without_shared_storage_raises_error():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(
            make_session_without_checkpoints("yarn", "file:/home/warehouse"), "table"
        )


@pytest.mark.parametrize(
    "master, warehouse",
    [("yarn", "hdfs:///warehouse"), ("local[2]", "file:/home/warehouse")],
)
def test_scratch_root_falls_back_to_shared_warehouse(master, warehouse):
    assert (
        scratch._scratch_root(make_session_without_checkpoints(master, warehouse))
        == warehouse
    )


def test_temporary_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch.temporary_folder(
        spark, "work"
    ) as temp_dir:
        scratch.materialize(spark.range(3), temp_dir)
        raise ZeroDivisionError
    assert not Path(temp_dir).exists()


def test_scratch_space_cleans_up_only_current_application(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_scratch_root", lambda _: str(tmp_path))
    (tmp_path / "other-application").mkdir()
    with scratch.scratch_space(spark):
        assert scratch.materialize(spark.range(3)).count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["other-application"]


def test_shipped_file_persists_after_scratch_cleanup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_scratch_root", lambda _: str(tmp_path))
    with scratch.scratch_space(spark):
        name = scratch.ship_file(spark, "model", b"weights")
    assert (
        Path(SparkFiles.get(name)).read_bytes()
        == SharedPath(spark, str(tmp_path / name)).read_file()
        == b"weights"
    )


def test_shuffle_cleanup_is_enabled_only_inside_context_manager(spark):
    with scratch.releasing_shuffles(spark):
        with scratch.releasing_shuffles(spark):
            materialized_df = scratch.materialize(spark.range(9).repartition(3))
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "true"
    assert (
        spark.conf.get(scratch._SHUFFLE_CLEANUP_SETTING) == "false"
        and materialized_df.count() == 9
    )


def test_preexisting_path_is_not_removed(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        path.make_folder()
    path.remove_if_made_here()
    assert tmp_path.exists()
