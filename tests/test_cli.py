"""Tests for settings loading and end-to-end CLI runs against a small deployment."""

import re
from pathlib import Path

import pytest

from blotter.cli import main
from blotter.metrics import STATES, ConditionCount, KeyCount
from blotter.schema import LANDING_SCHEMA
from blotter.settings import Settings
from blotter.sources.streams import MessageBusSource, WatchedFolderSource
from blotter.storage.tables import batch_table, staging_table, totals_table
from blotter.storage.warehouse import MissingTableError
from blotter.streaming.corrections import read_current_incidents
from tests.support import (
    to_multiset,
    batch,
    add_stream_file,
    make_df,
    collect_local_paths,
    make_message,
)


@pytest.fixture
def load(tmp_path):
    def load_settings(text: str) -> Settings:
        (tmp_path / "settings.toml").write_text(text)
        return Settings.from_file(str(tmp_path / "settings.toml"))

    return load_settings


@pytest.fixture
def blotter(spark, tmp_path, inbox, capsys):
    """Run a CLI command on the ``settings`` fixture's deployment and return stdout without spaces."""
    path = tmp_path / "blotter.toml"
    path.write_text(
        f'root = "{tmp_path}"\nsources = [{{kind = "bus", path = "{inbox}"}}]'
    )
    duplicate = make_message(1, 0, incident_id=1, state="Ava")
    add_stream_file(
        inbox, [duplicate, duplicate, make_message(2, 1, incident_id=2, state="Bo")]
    )

    def run_cli(*args: object) -> str:
        main([*map(str, args), "--settings", str(path)])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_readme_settings_examples_load(load):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    settings = load("\n".join(re.findall(r"```toml\n(.*?)```", readme, re.DOTALL)))
    assert {type(source) for source in settings.sources} == {
        MessageBusSource,
        WatchedFolderSource,
    }
    assert {type(metric) for metric in settings.metrics} == {KeyCount, ConditionCount}


def test_explicit_path_overrides_root_default(load):
    settings = load('root = "/feed"\narchive = "/cold"')
    assert (settings.warehouse, settings.archive) == ("/feed/warehouse", "/cold")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("batch_seconds = 0", "at least 1"),
        ("slide_seconds = 9000", "must not exceed"),
        ("metrics = []", "at least one metric"),
        ('metrics = [{field = "state"}, {field = "state"}]', "distinct names"),
        ('metrics = [{field = "state; --"}]', "must be a letter"),
        ('metrics = [{field = "county"}]', "no field county"),
        ('sources = [{kind = "pigeon"}]', "is not one of"),
        ("batch_secnds = 60", "batch_secnds"),
    ],
)
def test_invalid_settings_are_rejected(load, line, complaint):
    with pytest.raises((TypeError, ValueError), match=complaint):
        load(f'root = "/feed"\n{line}')


def test_missing_settings_file_is_a_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["show", "all", "--settings", str(tmp_path / "none.toml")])
    assert "No such file" in capsys.readouterr().err


def test_date_option_rejects_time_component(blotter, tmp_path):
    with pytest.raises(SystemExit):
        blotter("fold-days", tmp_path / "daily", "--date", "2024-11-05 01")


@pytest.mark.parametrize(
    ("command", "text"), [("plan", "rank the states"), ("stream", "spike")]
)
def test_help_includes_job_descriptions(capsys, command, text):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert text in " ".join(capsys.readouterr().out.split())


def test_totals_are_calculated_reconciled_and_rebuilt(
    spark, blotter, warehouse, tmp_path
):
    blotter("calculate", "all")
    assert "|Ava|2|" in blotter("show", "all")
    add_stream_file(tmp_path / "export", [{"state": "Bo"}], LANDING_SCHEMA)
    blotter("load-export", tmp_path / "export", batch(5))

    staging = staging_table(STATES)
    warehouse.merge({staging: make_df(spark, [("Ava", 5, batch(2))], staging.schema)})
    blotter("merge-staged", "state")
    assert "|state|Ava|7|2|5|" in blotter("reconcile")
    blotter("rebuild-totals")
    expected = [("Ava", 2, batch(0)), ("Bo", 2, batch(5))]
    assert to_multiset(warehouse.read(totals_table(STATES))) == to_multiset(expected)


def test_archive_is_deduplicated_backfilled_compacted_and_expired(
    spark, blotter, warehouse, tmp_path
):
    blotter("stream", "archive")
    assert "|true|2|1|" in blotter("drop-repeats", "2024-11-05")
    blotter("backfill", "--date", "2024-11-05")
    assert "Ava" not in blotter("repair")
    expected = [("Ava", 1, batch(0)), ("Bo", 1, batch(1))]
    assert to_multiset(warehouse.read(batch_table(STATES))) == to_multiset(expected)
    blotter("fold-days", tmp_path / "daily")
    assert spark.read.parquet(str(tmp_path / "daily")).count() == 4
    blotter("seed-incidents")
    assert read_current_incidents(warehouse).count() == 2
    assert "|2024-11-05|2|2|2|2|1|" in blotter("compact", tmp_path / "days")
    assert "|1|false|0|" in blotter("expire", 1)
    blotter("list-unused", tmp_path / "unused")
    (unused_path,) = collect_local_paths(spark.read.text(str(tmp_path / "unused")))
    assert "batch_hour=00" in unused_path.parts


def test_stream_output_table_is_printed_or_exported(spark, blotter, tmp_path):
    blotter("stream", "corrected")
    assert "|Ava|1|0|0|" in blotter("table", "corrected_totals")
    blotter("stream", "windows")
    blotter("table", "window_counts", "--output", tmp_path / "windows")
    assert spark.read.parquet(str(tmp_path / "windows")).count() == 4
    with pytest.raises(
        MissingTableError, match="there are: window_counts, corrected_totals"
    ):
        blotter("table", "state_totals")


def test_plan_can_be_written_as_parquet(spark, sample_data, tmp_path):
    main(
        [
            "plan",
            "stolen_or_unknown_count",
            sample_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["count", "without_id"]
