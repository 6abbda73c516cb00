"""Tests for session configuration, concurrent actions and the shared scratch directory."""

import time
from contextlib import ExitStack
from pathlib import Path

import pytest

from blotter.parallel import run_concurrently, repartition_small_scan
from blotter.session import session_defaults
from blotter.storage.scratch import materialize, new_scratch_path, working_tables

CHOSEN = "spark.sql.shuffle.partitions"
OPEN = "spark.sql.maxConcurrentOutputFileWriters"


def test_session_defaults_keep_explicit_config_and_reset_on_exit(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_defaults(spark, {CHOSEN: "99", OPEN: "3"}):
        assert (spark.conf.get(CHOSEN), spark.conf.get(OPEN)) == (
            original_conf[CHOSEN],
            "3",
        )
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_overlapping_session_defaults_stay_set_until_last_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    first.enter_context(session_defaults(spark, {OPEN: "3"}))
    second.enter_context(session_defaults(spark, {OPEN: "4"}))
    first.close()
    assert spark.conf.get(OPEN) == "4"
    second.close()
    assert spark.conf.get(OPEN, None) is None


def test_only_working_tables_are_deleted_on_exit(spark):
    with working_tables(spark, "numbers") as store:
        numbers_df = store(spark.range(3))
        (file_uri, *_), result_df = numbers_df.inputFiles(), materialize(
            numbers_df, "result"
        )
    assert not Path(file_uri.removeprefix("file:")).exists()
    assert result_df.count() == 3


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    finished = []

    def slow_action() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    written_files = materialize(spark.range(3), "numbers").inputFiles()
    assert written_files and all(checkpoint_dir in path for path in written_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "numbers")
