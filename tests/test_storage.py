"""Tests for scratch storage, output directories and small file writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelkin.sources import filesystem
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.scratch import (
    CHECKPOINT_SETTING,
    loop_state,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.comparison import assert_same_rows


def stub_session(master: str, conf: dict):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_dir_uses_cluster_config():
    assert (
        get_checkpoint_dir(stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(stub_session("yarn", {}))


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_loop_state_retains_only_latest_checkpoint(spark):
    with loop_state(spark) as checkpoint:
        state_df, files = spark.range(3), []
        for _ in range(3):
            state_df = checkpoint(state_df.selectExpr("id + 1 AS id"))
            files.append(Path(urlparse(state_df.inputFiles()[0]).path))
        assert [file.exists() for file in files] == [False, False, True]
        assert_same_rows(state_df, [(3,), (4,), (5,)])
    assert not files[-1].exists()


def test_overwrite_parquet_rejects_paths_with_unrelated_files(spark, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    for invalid_path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            overwrite_parquet(spark.range(1), str(invalid_path))
    assert notes_file.read_text() == "keep me"


def test_write_lines_overwrites_entire_file(spark, tmp_path):
    for lines in (["a long first version"], ["é", "two"]):
        filesystem.write_lines(spark, f"{tmp_path}/new/report.txt", lines)
    assert (tmp_path / "new/report.txt").read_text(encoding="utf-8") == "é\ntwo\n"
    assert_same_rows(spark.read.text(f"{tmp_path}/new"), [("é",), ("two",)])
