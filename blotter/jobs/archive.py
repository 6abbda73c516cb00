"""Archive maintenance, and migration from a legacy archive partitioned by local time."""

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import (
    HOUR,
    batch_start,
    extract_date,
    local_to_utc,
    extract_hour,
    utc_to_local,
    to_epoch_seconds,
    format_timestamp,
)
from blotter.schema import RECORD_SCHEMA
from blotter.storage.archive import ARCHIVED_COLUMNS, Archive, summarize_files_per_day
from blotter.storage.parquet import list_files
from blotter.storage.scratch import materialize
from blotter.storage.steps import Step

# A file below this size costs more to open than to read.
_SMALL_FILE_BYTES = 1024**2


def drop_repeats(archive: Archive, date: str | None = None) -> DataFrame:
    """Remove exact duplicates from one day of the archive, by default the latest.

    Returns each batch's ``time``, whether it was ``rewritten``, and its row counts before
    (``records_before``) and after (``records``).
    """
    sizes_before = materialize(
        archive.batch_sizes().toDF("time", "records_before"), "before"
    )
    date = date or sizes_before.agg(extract_date(F.max("time"))).first()[0]
    if date:
        archive.rewrite_day(date, _deduplicate_records)
    is_rewritten = (extract_date("time") == F.lit(date)).alias("rewritten")
    sizes = sizes_before.join(archive.batch_sizes(), "time")
    return sizes.select("time", is_rewritten, "records_before", "records")


def compact(archive: Archive, target: str, date: str | None = None) -> DataFrame:
    """Write a compacted copy of all days, or one, to ``target`` with a few large files per day.

    Returns the copy's ``batches``, ``records`` and distinct ``incidents`` per ``batch_date``,
    along with the day's ``files_before`` and ``files_after``.
    """
    compacted_df = archive.compact_into(target, date)
    daily_stats = compacted_df.groupBy("batch_date").agg(
        F.count_distinct("time").alias("batches"),
        F.count("*").alias("records"),
        F.count_distinct("incident_id").alias("incidents"),
    )
    target_files = list_files(archive.spark, target, "batch_date")
    daily_stats = (
        daily_stats.filter(F.col("batch_date") == date) if date else daily_stats
    )
    for name, files_df in (
        ("files_before", archive.files_in_use()),
        ("files_after", target_files),
    ):
        file_counts = summarize_files_per_day(files_df).select(
            "batch_date", F.col("files").alias(name)
        )
        daily_stats = daily_stats.join(file_counts, "batch_date")
    return daily_stats


def expire(archive: Archive, newest: int) -> DataFrame:
    """Retain the latest ``newest`` batches and expire the rest.

    Returns one row for every batch ever archived: its ``time``, its ``records``, whether it is
    ``kept``, and the number of records ``remaining``.
    """
    archive.retire_all_but(newest)
    remaining_sizes = archive.batch_sizes().toDF("time", "remaining")
    batches = remaining_sizes.join(archive.retired(), "time", "full").fillna(0)
    return batches.selectExpr(
        "time", "records + remaining AS records", "remaining > 0 AS kept", "remaining"
    )


def local_time_batch_path(start: Column, zone: str) -> Column:
    """Return the path of the batch starting at ``start`` in an archive partitioned by local time."""
    local_time = format_timestamp(utc_to_local(start, zone))
    return F.format_string(
        "stream-data/%s/%s/%s.parquet",
        extract_date(local_time),
        extract_hour(local_time),
        local_time,
    )


def get_local_time_paths(
    records: DataFrame, zone: str, batch_seconds: int = HOUR
) -> DataFrame:
    """Return each batch's ``path`` in a local-time archive, with collisions flagged as ``clash``.

    When daylight saving time ends, two batches get the same path and the later overwrites the
    earlier. This package's own archive uses UTC for that reason.
    """
    batches = records.groupBy(
        batch_start("received_at", batch_seconds).alias("start")
    ).count()
    local_time = format_timestamp(utc_to_local(F.col("start"), zone))
    paths_df = batches.select(
        (to_epoch_seconds(F.col("start")) * 1000).alias("batch_ms"),
        extract_date(local_time).alias("batch_date"),
        extract_hour(local_time).alias("batch_hour"),
        local_time.alias("time"),
        local_time_batch_path(F.col("start"), zone).alias("path"),
        F.col("count").alias("records"),
    )
    return paths_df.withColumn("clash", F.expr("count(*) OVER (PARTITION BY path) > 1"))


def import_local_archive(archive: Archive, folder: str, zone: str) -> None:
    """Import a legacy archive with batches stored in ``<date>/<hour>/<local time>.parquet`` folders.

    ``received_at`` is set to the batch time. For an ambiguous local time, the folder contains the
    later of the two batches with that name. The import is idempotent for a given folder.

    Records are already grouped by batch, so they are shuffled only to compact many small files.
    """
    records = archive.spark.read.schema(RECORD_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )
    folder_name = _extract_folder_name("_metadata.file_path")
    received_at = local_to_utc(F.url_decode(folder_name).cast("timestamp_ntz"), zone)
    batched_df = records.withColumns(
        {"received_at": received_at, "time": format_timestamp(received_at)}
    )
    step = Step(f"import-{zlib.crc32(folder.rstrip('/').encode()):08x}")
    archive.add(batched_df, step, grouped=not _needs_compaction(archive.spark, folder))


def _extract_folder_name(path: str) -> Column:
    return F.regexp_extract(path, r"([^/]+)\.parquet/[^/]+$", 1)


def _needs_compaction(spark: SparkSession, folder: str) -> bool:
    """Check whether compacting each batch's small files would more than halve the file count.

    Only the file listing is used; no files are opened.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    files_df = files_df.select("path", "length").coalesce(
        spark.sparkContext.defaultParallelism
    )
    small_file_batch = F.when(
        F.col("length") < _SMALL_FILE_BYTES, _extract_folder_name("path")
    )
    files_saved = F.count(small_file_batch) - F.count_distinct(small_file_batch)
    return files_df.agg(2 * files_saved > F.count("*")).first()[0]


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping the earliest ``step`` for each record."""
    return records.groupBy(*ARCHIVED_COLUMNS).agg(F.min("step").alias("step"))
