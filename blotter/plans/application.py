"""End-to-end plans for the ``calculate`` and ``show`` commands in each storage mode."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from blotter.app import Verb, run
from blotter.functions.times import HOUR
from blotter.jobs.audit import audit_archived_batches, reconcile_totals
from blotter.jobs.maintenance import copy_tables
from blotter.metrics import CITIES, STATES, STOLEN_OR_UNKNOWN, ConditionCount, KeyCount
from blotter.plans import shared_sql as sql
from blotter.plans.intake import RECOVER_QUARANTINED_MESSAGES_SQL
from blotter.settings import Mode, Settings
from blotter.sources.datasets import (
    get_recorded_bus_source,
    get_recorded_incidents_source,
)
from blotter.sources.streams import QuarantineSource
from blotter.storage.archive import Archive
from blotter.storage.scratch import new_scratch_path
from blotter.storage.tables import batch_table, read_metric_counts, totals_table
from blotter.storage.warehouse import Warehouse
from blotter.streaming.calculate import REJECTED


def calculate_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages and store each batch's top states, top cities and status count."""
    settings = _run_calculate_job(spark, data_dir, Mode.BATCH)
    snapshot = Warehouse(spark, settings.warehouse).snapshot()
    return read_metric_counts(snapshot, batch_table, settings.metrics)


CALCULATE_BATCH_JOB_SQL = f"""
SELECT metric, time, place, count FROM {sql.top_ten(sql.BUS_METRIC_COUNTS, "metric, time")}
"""


def calculate_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages; store state and city totals and per-batch stolen-or-unknown counts."""
    return _read_totals_and_statuses(
        spark, _run_calculate_job(spark, data_dir, Mode.ALL)
    )


def _totals_and_statuses_sql(records_sql: str) -> str:
    return f"""
    WITH tallies AS {sql.tallies(records_sql)}
    SELECT metric, place, time, count FROM {sql.totals("tallies")}
    UNION ALL SELECT metric, place, time, count FROM tallies WHERE metric = 'gun_stolen'"""


CALCULATE_ALL_JOB_SQL = _totals_and_statuses_sql(sql.BUS_RECORDS)


def replay_quarantine_into_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calculate`` twice in ``ALL`` mode; the second run adds recovered quarantined messages."""
    settings = _create_scratch_settings(spark, data_dir)
    quarantine_source = QuarantineSource(f"{settings.set_aside}/{REJECTED.name}")
    settings = replace(settings, sources=(*settings.sources, quarantine_source))
    for _ in range(2):
        run(spark, Verb.CALCULATE, Mode.ALL, settings)
    return _read_totals_and_statuses(spark, settings)


REPLAY_QUARANTINE_INTO_TOTALS_SQL = _totals_and_statuses_sql(
    f"(FROM {sql.BUS_RECORDS} UNION ALL BY NAME ({RECOVER_QUARANTINED_MESSAGES_SQL}))"
)


def calculate_status_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages, store only the stolen-or-unknown count, and audit the batches."""
    return audit_archived_batches(
        spark, _run_calculate_job(spark, data_dir, Mode.STATUS)
    )


CALCULATE_STATUS_ONLY_SQL = f"""
SELECT {sql.hour("received_at")} AS time, count(*) AS archived,
    count(*) FILTER ({sql.IS_FLAGGED}) AS count
FROM {sql.BUS_RECORDS} GROUP BY 1
"""


def custom_metric_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate custom metrics over six-hour batches of records, using caller-supplied writers."""
    root = new_scratch_path(spark, "custom")
    metrics = (
        KeyCount("location_description", top_n=3),
        KeyCount("n_guns_involved", top_n=5),
        ConditionCount("fatal", "n_killed", lambda n_killed: n_killed > 0),
    )
    settings = Settings.under(
        root,
        sources=(get_recorded_incidents_source(data_dir),),
        metrics=metrics,
        batch_seconds=6 * HOUR,
    )
    archive = Archive(spark, f"{root}/own_archive")
    warehouse = Warehouse(spark, f"{root}/own_tables")
    warehouse.create(*map(batch_table, metrics))
    writers = {"archive_writer": archive.add, "metric_writer": warehouse.merge}
    run(spark, Verb.CALCULATE, Mode.BATCH, settings, **writers)
    return read_metric_counts(
        warehouse.snapshot(), batch_table, metrics
    ).withColumnRenamed("place", "item")


CUSTOM_METRIC_SET_SQL = f"""
WITH batched AS (
    SELECT *, {sql.hour("time_bucket(INTERVAL 6 HOUR, received_at)")} AS time FROM incidents),
counts AS (
    SELECT 'location_description' AS metric, time, location_description AS place, count(*) AS count
    FROM batched GROUP BY ALL
    UNION ALL SELECT 'n_guns_involved', time, n_guns_involved, count(*) FROM batched GROUP BY ALL
    UNION ALL
    SELECT 'fatal', time, NULL, count(incident_id) FILTER (n_killed > 0) FROM batched GROUP BY time)
SELECT metric, time, place AS item, count FROM {sql.top_ten("counts", "metric, time")}
WHERE rank <= if(metric = 'location_description', 3, 5)
"""


def _batch_report_sql(batches_sql: str) -> str:
    return f"""(
    WITH stored AS MATERIALIZED {batches_sql}, sums AS (
        SELECT metric, place, sum(count)::BIGINT AS count
        FROM stored WHERE metric <> 'gun_stolen' GROUP BY ALL
        UNION ALL
        SELECT 'gun_stolen', NULL, sum(count)::BIGINT FROM stored WHERE metric = 'gun_stolen')
    FROM {sql.top_ten("sums", "metric")})"""


def _totals_report_sql(totals_sql: str, batches_sql: str) -> str:
    return f"""(
    WITH sums AS (
        FROM {totals_sql} UNION ALL
        SELECT 'gun_stolen', NULL, sum(count)::BIGINT, NULL
        FROM {batches_sql} WHERE metric = 'gun_stolen')
    FROM {sql.top_ten("sums", "metric", ties="place, time DESC")})"""


_HEADING_SQL = f"""CASE metric WHEN 'state' THEN '{STATES.heading}'
    WHEN 'city_or_county' THEN '{CITIES.heading}' ELSE '{STOLEN_OR_UNKNOWN.heading}' END"""


def show_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the top states, top cities and stolen-or-unknown total from the per-batch tables."""
    settings = Settings.under(data_dir, warehouse=data_dir)
    return run(spark, Verb.SHOW, Mode.BATCH, settings).drop("time")


SHOW_BATCH_JOB_SQL = f"""
SELECT metric, rank, {_HEADING_SQL} AS heading, place, count
FROM {_batch_report_sql(sql.STORED_BATCHES)}
"""


def show_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the largest stored state and city totals, and the stolen-or-unknown total."""
    return run(spark, Verb.SHOW, Mode.ALL, Settings.under(data_dir, warehouse=data_dir))


SHOW_ALL_JOB_SQL = f"""
SELECT metric, rank, {_HEADING_SQL} AS heading, place, count, time
FROM {_totals_report_sql(sql.STORED_TOTALS, sql.STORED_BATCHES)}
"""


def calculate_then_show_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calculate`` and then ``show`` in ``BATCH`` mode, which can undercount."""
    settings = _run_calculate_job(spark, data_dir, Mode.BATCH)
    return run(spark, Verb.SHOW, Mode.BATCH, settings).drop("heading", "time")


CALCULATE_THEN_SHOW_BATCH_SQL = f"""
SELECT metric, rank, place, count FROM {_batch_report_sql(f"({CALCULATE_BATCH_JOB_SQL})")}
"""


def calculate_then_show_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calculate`` and then ``show`` in ``ALL`` mode, which gives exact counts."""
    return run(
        spark, Verb.SHOW, Mode.ALL, _run_calculate_job(spark, data_dir, Mode.ALL)
    ).drop("heading")


CALCULATE_THEN_SHOW_ALL_SQL = f"""
WITH tallies AS MATERIALIZED {sql.BUS_METRIC_COUNTS}
SELECT metric, rank, place, count, time FROM {_totals_report_sql(sql.totals("tallies"), "tallies")}
"""


def reconcile_totals_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calculate`` on a copy of the stored totals, then reconcile them with the archive."""
    settings = _create_scratch_settings(spark, data_dir)
    tables = map(totals_table, [STATES, CITIES])
    copy_tables(
        Warehouse(spark, data_dir), Warehouse(spark, settings.warehouse), tables
    )
    run(spark, Verb.CALCULATE, Mode.ALL, settings)
    return reconcile_totals(spark, settings)


RECONCILE_TOTALS_WITH_ARCHIVE_SQL = f"""
SELECT metric, place, coalesce(earlier.count, 0) + coalesce(fed.count, 0) AS stored,
    coalesce(fed.count, 0) AS archived, coalesce(earlier.count, 0) AS difference
FROM {sql.totals(sql.STORED_TOTALS)} AS earlier
FULL JOIN {sql.totals(sql.BUS_METRIC_COUNTS)} AS fed USING (metric, place)
"""


def _create_scratch_settings(spark: SparkSession, data_dir: str) -> Settings:
    bus_source = get_recorded_bus_source(spark, data_dir)
    return Settings.under(new_scratch_path(spark, "calculate"), sources=(bus_source,))


def _run_calculate_job(spark: SparkSession, data_dir: str, mode: Mode) -> Settings:
    """Run ``calculate`` on the recorded messages and return settings pointing to the new tables."""
    settings = _create_scratch_settings(spark, data_dir)
    run(spark, Verb.CALCULATE, mode, settings)
    return settings


def _read_totals_and_statuses(spark: SparkSession, settings: Settings) -> DataFrame:
    snapshot = Warehouse(spark, settings.warehouse).snapshot()
    totals = read_metric_counts(snapshot, totals_table, [STATES, CITIES])
    status_counts = read_metric_counts(snapshot, batch_table, [STOLEN_OR_UNKNOWN])
    return totals.unionByName(status_counts).select("metric", "place", "time", "count")
