"""The command line: ``blotter COMMAND ... --settings FILE``.

The master, memory and ``spark.checkpoint.dir`` are Spark's own settings and come from
``spark-submit``. Each command is a function below, whose docstring is its help text.
"""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blotter.app import Verb, run
from blotter.jobs import audit, maintenance
from blotter.jobs.archive import compact, drop_repeats, expire, import_local_archive
from blotter.jobs.export import list_known_tables, read_table_by_name
from blotter.jobs.take_over import migrate_tables
from blotter.metrics import KeyCount, filter_key_metrics
from blotter.plans import find_plans
from blotter.schema import LANDING_SCHEMA
from blotter.settings import Mode, Settings
from blotter.storage.archive import Archive
from blotter.storage.steps import filter_up_to_steps
from blotter.storage.views import publish_views
from blotter.storage.warehouse import Warehouse
from blotter.streaming import calculate, corrections, counters, redelivery, spikes
from blotter.streaming.runner import finish

Arguments = dict[str, dict[str, Any]]

STREAMING_JOBS = {
    "archive": calculate.start_archiving,
    "windows": counters.start_window_counts,
    "sources": counters.start_source_totals,
    "published": counters.start_published_counts,
    "frequent": counters.start_frequent_cities,
    "distinct": redelivery.start_distinct_totals,
    "upserts": corrections.start_upserts,
    "corrected": corrections.start_corrected_totals,
    "spikes": spikes.start_spike_alerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result if it has one."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    name = arguments.get("settings", Settings).app_name
    # Only read without spark-submit: a local run has no use for Spark's web page and its port.
    os.environ.setdefault(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    spark = SparkSession.builder.appName(name).getOrCreate()
    result = command(spark, **arguments)
    if command in _METRIC_WRITE_COMMANDS:
        publish_views(spark, arguments["settings"])
    if result is not None:
        result.show(truncate=False)


def _calculate(spark: SparkSession, settings: Settings, mode: str) -> None:
    """Consume the feed, archive it and store its metrics."""
    run(spark, Verb.CALCULATE, mode, settings)


def _show(spark: SparkSession, settings: Settings, mode: str) -> None:
    """Print the report from the stored metrics."""
    run(spark, Verb.SHOW, mode, settings)


def _stream(spark: SparkSession, settings: Settings, job: str) -> None:
    """Run one of the other streaming jobs on the configured sources."""
    finish(STREAMING_JOBS[job](spark, settings))


def _table(
    spark: SparkSession, settings: Settings, name: str, output: str | None
) -> DataFrame | None:
    """Print a table of the warehouse, or write its current rows as plain Parquet."""
    return _print_or_write(read_table_by_name(spark, settings, name), output)


def _seed_incidents(spark: SparkSession, settings: Settings) -> None:
    """Start the table of current incidents from the archive, before the first upserts."""
    archived = Archive(spark, settings.archive).read()
    corrections.seed_incidents(Warehouse(spark, settings.warehouse), archived)


def _backfill(spark: SparkSession, settings: Settings, date: str | None) -> None:
    """Recompute the per-batch tables from the archive, for all days or for one."""
    warehouse = Warehouse(spark, settings.warehouse)
    archive = Archive(spark, settings.archive)
    records = filter_up_to_steps(archive.read(date), warehouse.snapshot().steps)
    maintenance.backfill_batches(
        warehouse, records, settings.metrics, settings.batch_seconds
    )


def _rebuild_totals(spark: SparkSession, settings: Settings) -> None:
    """Replace the running totals by a recount of the archive."""
    warehouse = Warehouse(spark, settings.warehouse)
    archive = Archive(spark, settings.archive)
    records = audit.read_counted_records(archive, warehouse.snapshot())
    maintenance.rebuild_totals(
        warehouse, records, filter_key_metrics(settings.metrics), settings.batch_seconds
    )


def _reconcile(spark: SparkSession, settings: Settings) -> DataFrame:
    """List the running totals that differ from a recount of the archive."""
    return audit.reconcile_totals(spark, settings).filter("difference <> 0")


def _merge_staged(spark: SparkSession, settings: Settings, field: str) -> None:
    """Merge a field's staged counts into its totals, and clear them."""
    maintenance.merge_staged(Warehouse(spark, settings.warehouse), KeyCount(field))


def _load_export(spark: SparkSession, settings: Settings, path: str, time: str) -> None:
    """Archive a bulk export as the batch of the given time, and add it to the totals."""
    warehouse = Warehouse(spark, settings.warehouse)
    archive = Archive(spark, settings.archive)
    export = spark.read.schema(LANDING_SCHEMA).parquet(path)
    maintenance.load_export(
        warehouse, archive, export, time, filter_key_metrics(settings.metrics)
    )


def _repair(spark: SparkSession, settings: Settings) -> DataFrame:
    """Keep each row of the per-batch tables once, and list those that were there more often."""
    warehouse = Warehouse(spark, settings.warehouse)
    return maintenance.deduplicate_batch_tables(
        warehouse, warehouse, settings.metrics
    ).filter("copies > 1")


def _fold_days(
    spark: SparkSession, settings: Settings, target: str, date: str | None
) -> None:
    """Fold the per-batch tables into a table of daily rows, for all days or for one."""
    maintenance.fold_days(
        Warehouse(spark, settings.warehouse), settings.metrics, target, date
    )


def _compact_tables(spark: SparkSession, settings: Settings) -> None:
    """Fold the folders that merges have left each table into one, so that reports open fewer."""
    maintenance.compact_tables(
        Warehouse(spark, settings.warehouse), list_known_tables(settings)
    )


def _take_over_tables(spark: SparkSession, settings: Settings) -> DataFrame:
    """Add the earlier warehouse's tables with their times in UTC; list the doubtful times."""
    return migrate_tables(spark, settings).filter("verdict != 'plain'")


def _import_archive(
    spark: SparkSession, settings: Settings, path: str | None, zone: str | None
) -> None:
    """Take over an archive whose batch folders are named in the local time of a zone."""
    if not (path := path or settings.earlier_archive):
        raise ValueError("name the archive to take over, or set earlier_archive")
    import_local_archive(
        Archive(spark, settings.archive), path, zone or settings.earlier_zone
    )


def _drop_repeats(spark: SparkSession, settings: Settings, date: str) -> DataFrame:
    """Rewrite one day of the archive without its exact repeats, and list its batches."""
    return drop_repeats(Archive(spark, settings.archive), date).filter("rewritten")


def _compact(
    spark: SparkSession, settings: Settings, target: str, date: str | None
) -> DataFrame:
    """Copy the archive into few large files per day, for all days or for one."""
    return compact(Archive(spark, settings.archive), target, date)


def _expire(spark: SparkSession, settings: Settings, keep: int) -> DataFrame:
    """Keep the given number of newest batches in the archive; retire the others and list them."""
    return expire(Archive(spark, settings.archive), keep).filter("NOT kept")


def _list_unused(spark: SparkSession, settings: Settings, target: str) -> None:
    """Write a list of the files that are no longer read, one path per line. Nothing is removed."""
    audit.unused_files(spark, settings).write.text(target)


def _plan(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame | None:
    """Run a ready-made plan over a data folder; print its result or write it as Parquet."""
    return _print_or_write(find_plans()[name](spark, data_dir), output)


_METRIC_WRITE_COMMANDS = (
    _backfill,
    _rebuild_totals,
    _merge_staged,
    _load_export,
    _repair,
    _compact_tables,
    _take_over_tables,
)


def _print_or_write(result: DataFrame, output: str | None) -> DataFrame | None:
    if output is None:
        return result
    result.write.parquet(output)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, arguments: Arguments) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        choice = _add_subcommand(commands, name, command, arguments)
        choice.set_defaults(command=command)
        return choice

    settings = {
        "--settings": {"required": True, "type": _settings_file, "help": "a TOML file"}
    }
    mode = {"mode": {"choices": [mode.value for mode in Mode]}}
    one_day = {"--date": {"type": _day, "help": "only this day, as yyyy-MM-dd"}}
    target = {"target": {"help": "folder to write to"}}
    output = {"--output": {"help": "a new folder"}}
    add(_calculate, mode | settings)
    add(_show, mode | settings)
    streams = add(_stream, {}).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, start in STREAMING_JOBS.items():
        _add_subcommand(streams, name, start, settings)
    add(_table, {"name": {"help": "such as state_totals"}} | output | settings)
    add(_seed_incidents, settings)
    add(_backfill, one_day | settings)
    add(_rebuild_totals, settings)
    add(_reconcile, settings)
    add(_merge_staged, {"field": {"help": "such as city_or_county"}} | settings)
    add(
        _load_export,
        {"path": {}, "time": {"help": "as yyyy-MM-dd HH:mm:ss"}} | settings,
    )
    add(_repair, settings)
    add(_fold_days, target | one_day | settings)
    add(_compact_tables, settings)
    add(_take_over_tables, settings)
    earlier = {"nargs": "?", "help": "by default from the settings"}
    add(_import_archive, {"path": earlier, "zone": earlier} | settings)
    add(_drop_repeats, {"date": {"type": _day, "help": "as yyyy-MM-dd"}} | settings)
    add(_compact, target | one_day | settings)
    add(_expire, {"keep": {"type": int}} | settings)
    add(_list_unused, target | settings)
    plans = add(_plan, {}).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, plan in find_plans().items():
        _add_subcommand(plans, name, plan, {"data_dir": {}} | output)
    return parser


def _add_subcommand(
    choices: Any, name: str, function: Callable, arguments: Arguments
) -> argparse.ArgumentParser:
    about = inspect.getdoc(function)
    choice = choices.add_parser(name, help=about.splitlines()[0], description=about)
    for argument, details in arguments.items():
        choice.add_argument(argument, **details)
    return choice


def _day(text: str) -> str:
    return datetime.strptime(text, "%Y-%m-%d").date().isoformat()


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
