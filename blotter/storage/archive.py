"""The record archive: Parquet partitioned by date, hour and batch time.

::

    <root>/batch_date=2024-11-05/batch_hour=13/time=2024-11-05 13%3A00%3A00/step=<step>/

A batch can span several micro-batches. Each writes its own ``step`` partition within the batch, so
a replay overwrites only its own output and late records never rewrite existing files.

Retention is a soft delete. It records the steps of old batches in a log that :meth:`Archive.read`
filters on, and :meth:`Archive.unused_files` lists the files that are safe to delete. Only logged
steps are excluded: a late record for a retired batch stays visible until retention logs it too.
"""

import math
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.times import extract_date, extract_hour
from blotter.schema import RECEIVED_RECORD_SCHEMA, columns
from blotter.session import session_defaults
from blotter.storage import files
from blotter.storage.parquet import (
    UNSORTED_WRITE_CONF,
    list_files,
    create_empty_df,
    read_if_exists,
    rebalance_and_overwrite_partitions,
    overwrite_partitions,
)
from blotter.storage.steps import Step

ARCHIVED_COLUMNS = (*RECEIVED_RECORD_SCHEMA.names, "time")

# Compaction targets one output file per core, with the file size clamped to these bounds.
_MIN_FILE_BYTES = 32 * 1024**2
_MAX_FILE_BYTES = 256 * 1024**2

_BATCH_PARTITION_SCHEMA = columns(
    batch_date="string", batch_hour="string", time="string"
)
_DAY_SCHEMA = StructType([*RECEIVED_RECORD_SCHEMA, *_BATCH_PARTITION_SCHEMA])
_SCHEMA = StructType([*_DAY_SCHEMA, *columns(step="string")])
_RETIRED_SCHEMA = columns(time="string", step="string", records="long")
_SUPERSEDED_SCHEMA = columns(file="string")

_HISTORY_STEP = Step("history")


class IncompleteArchiveError(RuntimeError):
    """Raised when the archive is missing records that are counted in the totals."""


class Archive:
    """Stores typed records with their ``received_at`` and batch ``time``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._retired_log = f"{root}/_logs/retired"
        self._superseded_log = f"{root}/_logs/superseded"

    def add(
        self, records_df: DataFrame, step: Step = _HISTORY_STEP, grouped: bool = False
    ) -> None:
        """Write records to their batch partitions, overwriting the step's previous output there.

        Set ``grouped`` to skip the shuffle when each input file contains a single batch.
        """
        self._write(step.mark(records_df), grouped)

    def read(self, date: str | None = None, hour: str | None = None) -> DataFrame:
        """Read all records, or those of one date or hour, listing only that partition."""
        if hour and not date:
            raise ValueError("an hour needs its date")
        path = self.root + (f"/batch_date={date}" if date else "")
        path += f"/batch_hour={hour}" if hour else ""
        if not files.exists(self.spark, path):
            return create_empty_df(self.spark, _SCHEMA)
        reader = self.spark.read.schema(_SCHEMA).option("basePath", self.root)
        return self._current(reader.parquet(path))

    def whole_history(self) -> DataFrame:
        """Read the full history for a recount. Raise if the archive is missing or incomplete."""
        if not files.exists(self.spark, self.root):
            raise IncompleteArchiveError(f"there is no archive at {self.root}")
        if retired_until := self._retired_until():
            raise IncompleteArchiveError(
                f"the batches up to {retired_until} were retired"
            )
        return self.read()

    def batch_sizes(self) -> DataFrame:
        """Return each batch's ``time`` and ``records`` count without reading any data columns."""
        return self.read().groupBy("time").agg(F.count("*").alias("records"))

    def rewrite_day(
        self, date: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to one day's records and overwrite only that day's batches.

        ``transform`` may modify or drop records, but must preserve their ``time`` and ``step``.
        """
        existing_df = self.read(date)
        old_files = set(existing_df.inputFiles())
        self._write(transform(existing_df.selectExpr(*ARCHIVED_COLUMNS, "step")))

        # Dynamic overwrite only replaces partitions that receive rows. Readers must skip the rest.
        if stale_files := old_files.intersection(self.read(date).inputFiles()):
            superseded_df = self.spark.createDataFrame(
                zip(stale_files), _SUPERSEDED_SCHEMA
            )
            superseded_df.write.mode("append").parquet(self._superseded_log)

    def retire_all_but(self, num_batches: int) -> None:
        """Retain the latest ``num_batches`` batches and log the steps of older ones as retired."""
        if num_batches < 1:
            raise ValueError("retention must keep at least one batch")
        records_df = self.read()
        batch_times_df = records_df.select("time").distinct()
        if (
            cutoff_row := batch_times_df.orderBy(F.desc("time"))
            .offset(num_batches)
            .first()
        ):
            retired_by_step = records_df.filter(
                F.col("time") <= cutoff_row["time"]
            ).groupBy("time", "step")
            step_counts_df = retired_by_step.agg(F.count("*").alias("records"))
            step_counts_df.write.mode("append").parquet(self._retired_log)

    def retired(self) -> DataFrame:
        """Return the ``time`` and ``records`` count of each retired batch."""
        return (
            self._retired_steps().groupBy("time").agg(F.sum("records").alias("records"))
        )

    def files_in_use(self) -> DataFrame:
        """Return the ``path``, ``length`` and ``batch_date`` of every active data file."""
        files_df = list_files(self.spark, self.root, "batch_date", "time", "step")
        return self._current(files_df).select("path", "length", "batch_date")

    def compact_into(
        self,
        target_path: str,
        date: str | None = None,
        target_file_bytes: int | None = None,
    ) -> DataFrame:
        """Compact all days, or one, into daily partitions at ``target_path``; return that table.

        Files are about ``target_file_bytes`` each, but a day's file count never increases. A single
        write covers all days, with one task per file. Planning collects a row per day to the driver.
        """
        if f"{target_path}/".startswith(f"{self.root.rstrip('/')}/"):
            raise ValueError("the compacted copy must lie outside the archive")
        daily_stats = summarize_files_per_day(self.files_in_use())
        if daily_stats := (
            daily_stats.filter(F.col("batch_date") == date) if date else daily_stats
        ).collect():
            bytes_per_core = (
                sum(row["bytes"] for row in daily_stats)
                / self.spark.sparkContext.defaultParallelism
            )
            file_size = target_file_bytes or min(
                max(bytes_per_core, _MIN_FILE_BYTES), _MAX_FILE_BYTES
            )
            file_counts = [
                min(row["files"], math.ceil(row["bytes"] / file_size))
                for row in daily_stats
            ]
            dates = [row["batch_date"] for row in daily_stats]
            task_offsets = [0, *accumulate(file_counts)][:-1]
            task_ranges = pa.table(
                {
                    "batch_date": dates,
                    "first_task": task_offsets,
                    "n_tasks": file_counts,
                }
            )

            records_df = self.read(date).selectExpr(
                "*", "xxhash64(time, _metadata.row_index) AS lot"
            )
            joined_df = records_df.join(
                F.broadcast(self.spark.createDataFrame(task_ranges)), "batch_date"
            )
            partition_id = F.expr("int(first_task + pmod(lot, n_tasks))")
            repartitioned_df = joined_df.repartitionById(
                sum(file_counts), partition_id
            ).selectExpr(*_DAY_SCHEMA.names)
            with session_defaults(self.spark, UNSORTED_WRITE_CONF):
                overwrite_partitions(repartitioned_df, target_path, "batch_date")
        return read_if_exists(self.spark, target_path, _DAY_SCHEMA)

    def unused_files(self) -> DataFrame:
        """Return the ``path`` of every file that readers skip as retired or superseded."""
        files_df = list_files(self.spark, self.root, "time", "step")
        return files_df.select("path").subtract(self._current(files_df).select("path"))

    def _write(self, records_df: DataFrame, grouped: bool = False) -> None:
        partition_exprs = {
            "batch_date": extract_date("time"),
            "batch_hour": extract_hour("time"),
        }
        output_df = records_df.selectExpr(*ARCHIVED_COLUMNS, "step").withColumns(
            partition_exprs
        )
        rebalance_and_overwrite_partitions(
            output_df,
            self.root,
            *_BATCH_PARTITION_SCHEMA.names,
            "step",
            grouped=grouped,
        )

    def _current(self, df: DataFrame) -> DataFrame:
        """Filter retired steps and superseded files out of an archive scan."""
        if retired_until := self._retired_until():
            # The range filter enables partition pruning of fully retired batches.
            unretired_files_df = self._not_retired(
                list_files(self.spark, self.root, "time", "step")
            )
            late_files_df = unretired_files_df.filter(F.col("time") <= retired_until)
            min_time, max_time = late_files_df.agg(F.min("time"), F.max("time")).first()
            in_range = (F.col("time") > retired_until) | F.col("time").between(
                min_time, max_time
            )
            df = (
                self._not_retired(df.filter(in_range))
                if min_time
                else df.filter(in_range)
            )
        if files.exists(self.spark, self._superseded_log):
            superseded_df = self.spark.read.schema(_SUPERSEDED_SCHEMA).parquet(
                self._superseded_log
            )
            file_path = df.metadataColumn("_metadata")["file_path"]
            is_superseded = _archive_relative_path(file_path) == _archive_relative_path(
                superseded_df["file"]
            )
            df = df.join(superseded_df, is_superseded, "left_anti")
        return df

    def _not_retired(self, df: DataFrame) -> DataFrame:
        retired_df = self._retired_steps().toDF(
            "retired_time", "retired_step", "records"
        )
        # A log entry with a null step applies to the whole batch.
        is_retired = F.expr("time = retired_time AND step = nvl(retired_step, step)")
        return df.join(retired_df, is_retired, "left_anti")

    def _retired_steps(self) -> DataFrame:
        return read_if_exists(self.spark, self._retired_log, _RETIRED_SCHEMA)

    def _retired_until(self) -> str | None:
        if not files.exists(self.spark, self._retired_log):
            return None
        return self._retired_steps().agg(F.max("time")).first()[0]


def summarize_files_per_day(files_df: DataFrame) -> DataFrame:
    """Aggregate a file listing into a ``files`` count and total ``bytes`` per ``batch_date``."""
    files_by_day = files_df.groupBy("batch_date")
    return files_by_day.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def _archive_relative_path(path: Column) -> Column:
    """Return the path suffix that stays the same when the archive root is moved."""
    return F.substring_index(path, "/batch_date=", -1)
