"""Archive lifecycle plans: streaming writes, reprocessing, compaction and retention."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.times import batch_time
from blotter.jobs.archive import compact, drop_repeats, expire, get_local_time_paths
from blotter.plans import shared_sql as sql
from blotter.schema import RECORD_FIELDS
from blotter.settings import Settings
from blotter.sources.datasets import read_incidents, get_recorded_bus_source
from blotter.storage.archive import Archive
from blotter.storage.scratch import new_scratch_path
from blotter.streaming.calculate import start_archiving
from blotter.streaming.runner import finish


def archive_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the message stream, partitioned by date, hour and batch, and read it back."""
    bus_source = get_recorded_bus_source(spark, data_dir)
    settings = Settings.under(new_scratch_path(spark, "archive"), sources=(bus_source,))
    finish(start_archiving(spark, settings))
    archived = Archive(spark, settings.archive).read()
    return archived.selectExpr("batch_date", "batch_hour", "time", *RECORD_FIELDS)


ARCHIVE_FEED_STREAM_SQL = f"""
SELECT strftime(received_at, '%Y-%m-%d') AS batch_date, strftime(received_at, '%H') AS batch_hour,
    {sql.hour("received_at")} AS time, {sql.RECORD_COLUMNS}
FROM {sql.BUS_RECORDS}
"""


def archive_paths_in_zone(
    spark: SparkSession, data_dir: str, time_zone: str = "America/Chicago"
) -> DataFrame:
    """Build each batch's path in local time and flag collisions when daylight saving time ends."""
    return get_local_time_paths(read_incidents(spark, data_dir), time_zone)


ARCHIVE_PATHS_IN_ZONE_SQL = """
WITH batches AS (
    SELECT date_trunc('hour', received_at) AS start, count(*) AS records FROM incidents GROUP BY 1),
named AS (
    SELECT *,
        strftime(timezone('America/Chicago', timezone('UTC', start)), '%Y-%m-%d %H:%M:%S') AS time
    FROM batches)
SELECT epoch_ms(start) AS batch_ms, time[1:10] AS batch_date, time[12:13] AS batch_hour, time,
    concat_ws('/', 'stream-data', batch_date, batch_hour, time || '.parquet') AS path, records,
    count(*) OVER (PARTITION BY time) > 1 AS clash
FROM named
"""


def archive_rewrite_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the archive's latest day, leaving other days unchanged."""
    return drop_repeats(_build_history_archive(spark, data_dir))


ARCHIVE_REWRITE_BATCHES_SQL = f"""
WITH different AS (SELECT *, count(*) AS copies FROM incidents GROUP BY ALL),
batches AS (
    SELECT {sql.hour("received_at")} AS time, sum(copies)::BIGINT AS written, count(*) AS kept
    FROM different GROUP BY 1)
SELECT time, time[1:10] = max(time[1:10]) OVER () AS rewritten, written AS records_before,
    if(rewritten, kept, written) AS records
FROM batches
"""


def archive_compact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's small files into a few per day, and return per-day counts."""
    return compact(
        _build_history_archive(spark, data_dir), new_scratch_path(spark, "compacted")
    )


def archive_expire_batches(
    spark: SparkSession, data_dir: str, retained_batches: int = 72
) -> DataFrame:
    """Expire all but the latest ``retained_batches`` batches and count the records still readable."""
    return expire(_build_history_archive(spark, data_dir), retained_batches)


ARCHIVE_EXPIRE_BATCHES_SQL = f"""
SELECT time, records, row_number() OVER (ORDER BY time DESC) <= 72 AS kept,
    if(kept, records, 0) AS remaining
FROM (SELECT {sql.hour("received_at")} AS time, count(*) AS records FROM incidents GROUP BY 1)
"""


def _build_history_archive(spark: SparkSession, data_dir: str) -> Archive:
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.add(
        read_incidents(spark, data_dir).withColumn("time", batch_time("received_at"))
    )
    return archive
