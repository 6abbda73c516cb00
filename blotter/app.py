"""Entry point of the metrics application: runs a command with a storage mode and settings."""

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs.show import show
from blotter.settings import Mode, Settings
from blotter.storage.warehouse import Warehouse
from blotter.streaming.calculate import CalculateJob
from blotter.streaming.runner import finish


class Verb(StrEnum):
    """Commands supported by the application."""

    CALCULATE = "calculate"
    """Consume the feed, archive it and store its metrics."""

    SHOW = "show"
    """Print a report from the stored metrics."""


def run(
    spark: SparkSession,
    command: Verb | str,
    mode: Mode | str,
    settings: Settings,
    **writers: Callable,
) -> DataFrame | None:
    """Run ``calculate`` until its stream terminates, or run ``show`` and return the report.

    Raises ``ValueError`` for an unknown command or mode, so that a typo cannot silently drop
    metrics. ``writers`` are forwarded to :class:`CalculateJob`.
    """
    command, mode = Verb(command), Mode(mode)
    if command is Verb.SHOW:
        return show(Warehouse(spark, settings.warehouse).snapshot(), mode, settings)
    finish(CalculateJob(spark, mode, settings, **writers).start())
    return None


def calculate_and_report(
    spark: SparkSession,
    mode: Mode | str,
    settings: Settings,
    path: str,
    poll_seconds: float = 60,
) -> DataFrame:
    """Run ``calculate`` on existing tables while polling ``show`` from a second session.

    The reader is not synchronized with the writer and may run during a commit. Each report that
    differs from the previous one is appended to the table at ``path``, which is returned. The
    ``report`` column is a sequence number: 0 is the state before the job, the highest is after it.
    """
    reader_session, previous_rows, report_number = spark.newSession(), None, 0

    def append_report_if_changed() -> None:
        nonlocal previous_rows, report_number
        report_df = run(reader_session, Verb.SHOW, mode, settings)
        if (current_rows := set(report_df.collect())) != previous_rows:
            numbered_df = report_df.select(F.lit(report_number).alias("report"), "*")
            numbered_df.coalesce(1).write.mode("append").parquet(path)
            previous_rows, report_number = current_rows, report_number + 1

    append_report_if_changed()
    query = CalculateJob(spark, mode, settings).start()
    try:
        while not query.awaitTermination(poll_seconds):
            append_report_if_changed()
    finally:
        query.stop()
    append_report_if_changed()
    return spark.read.parquet(path)
