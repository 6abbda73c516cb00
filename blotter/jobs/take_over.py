"""Migrate the metric tables of a legacy installation that stored timestamps in local time."""

import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import (
    local_to_utc,
    utc_to_local,
    parse_timestamp,
    format_timestamp,
)
from blotter.jobs.maintenance import restate
from blotter.metrics import filter_key_metrics
from blotter.operators.joins import union_all
from blotter.parallel import run_concurrently
from blotter.schema import columns
from blotter.settings import Settings
from blotter.storage.steps import SideOutputTable, Step
from blotter.storage.tables import batch_table, staging_table, totals_table
from blotter.storage.warehouse import MissingTableError, Table, Warehouse

# Rows whose local timestamp does not map to exactly one UTC instant.
AMBIGUOUS_TIMES = SideOutputTable(
    "doubtful_times",
    columns(
        table_name="string",
        place="string",
        count="long",
        local_time="string",
        time="string",
        verdict="string",
    ),
)


def migrate_tables(spark: SparkSession, settings: Settings) -> DataFrame:
    """Append the tables in ``earlier_warehouse`` to the warehouse, converting timestamps to UTC.

    Returns every migrated row with its original ``local_time``, its new ``time`` and a ``verdict``:

    - ``plain``: the timestamp maps to exactly one instant.
    - ``skipped``, ``ambiguous``: it falls in a DST gap or overlap, so the earlier offset is used.
    - ``invalid``: it is unparseable or before 1970, and is left unchanged.

    Rows that are not ``plain`` are also logged to ``AMBIGUOUS_TIMES``. The source tables are never
    modified, and the migration is idempotent.
    """
    source_root = (settings.earlier_warehouse or "").rstrip("/")
    if source_root in ("", settings.warehouse.rstrip("/")):
        raise ValueError(
            "earlier_warehouse must name a folder other than the warehouse"
        )
    source, target = (
        Warehouse(spark, path).snapshot() for path in (source_root, settings.warehouse)
    )
    key_metrics = filter_key_metrics(settings.metrics)
    tables = [*map(batch_table, settings.metrics), *map(totals_table, key_metrics)]
    tables = [
        table
        for table in [*tables, *map(staging_table, key_metrics)]
        if source.has(table)
    ]
    if not tables:
        raise MissingTableError(f"no metric table in {source_root}")

    converted_dfs = {
        table: _convert_times_to_utc(source.read(table), settings.earlier_zone)
        for table in tables
    }
    report_df = union_all(
        _to_report_rows(df, table) for table, df in converted_dfs.items()
    )
    merged_dfs = {
        table: target.parts(table)[0].union(df.select(*table.schema.names))
        for table, df in converted_dfs.items()
    }
    step = Step(f"tables-{zlib.crc32(source_root.encode()):08x}")
    is_flagged = "verdict != 'plain'"
    log_flagged = partial(
        AMBIGUOUS_TIMES.append, settings.set_aside, report_df.filter(is_flagged), step
    )
    run_concurrently(spark, log_flagged, partial(restate, target, merged_dfs, step))
    return report_df


def _convert_times_to_utc(df: DataFrame, timezone: str) -> DataFrame:
    local_ts = F.col("_local")
    utc_ts = F.col("_instant")
    verdict = (
        F.when(local_ts.isNull(), "invalid")
        .when(utc_to_local(utc_ts, timezone) != local_ts, "skipped")
        .when(local_to_utc(local_ts, timezone) != utc_ts, "ambiguous")
        .otherwise("plain")
    )
    raw_time = F.col("time")
    df = df.withColumn("_local", F.when(raw_time >= "1970", parse_timestamp(raw_time)))
    df = df.withColumn(
        "_instant", F.convert_timezone(F.lit(timezone), F.lit("UTC"), local_ts)
    )
    converted_time = F.coalesce(format_timestamp(utc_ts), raw_time)
    return df.withColumns(
        {"local_time": raw_time, "time": converted_time, "verdict": verdict}
    )


def _to_report_rows(df: DataFrame, table: Table) -> DataFrame:
    *key_cols, _, _ = table.schema.names
    place = F.col(*key_cols) if key_cols else F.lit(None).cast("string")
    report_df = df.withColumns({"table_name": F.lit(table.name), "place": place})
    return report_df.select(*AMBIGUOUS_TIMES.schema.names)
