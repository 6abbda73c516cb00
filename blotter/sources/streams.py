"""Streaming sources. They share one output schema, so they are interchangeable.

Each row (a delivery) has its ``source``, an envelope (``message_id``, ``published_at``,
``received_at``, ``payload``), a rejection ``reason`` (null if valid) and the record fields.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from blotter.functions.times import to_utc_ntz
from blotter.operators.joins import union_all
from blotter.schema import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RECEIVED_RECORD_SCHEMA,
    RECORD_FIELDS,
    REJECTED_SCHEMA,
    validate_identifier,
)
from blotter.sources.landing import recover_messages
from blotter.sources.parsing import parse_messages
from blotter.storage.steps import check_no_missing_files

# Caps the micro-batch input size per cluster core when processing a backlog.
MAX_TRIGGER_BYTES_PER_CORE = 64 * 1024**2


@dataclass(frozen=True)
class Source(ABC):
    """Base class for streaming job inputs.

    Attributes:
        path: Directory to watch recursively.
        name: Identifies the source within a job.
        options: Spark stream reader options, such as ``maxFilesPerTrigger``.
        parse_tasks: Repartition each micro-batch into this many tasks before parsing. This adds a
            shuffle, and helps when the input has far fewer files or partitions than there are cores.
    """

    path: str | None = None
    name: str = "source"
    options: Mapping[str, str] = field(default_factory=dict)
    parse_tasks: int | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    @abstractmethod
    def read(self, spark: SparkSession, fields: Sequence[str]) -> DataFrame:
        """Return a streaming DataFrame of deliveries with the given record fields."""

    def in_portions(self, spark: SparkSession) -> "Source":
        """Return this source rate-limited to the cluster size, unless its options set a limit."""
        if not self.path or "maxFilesPerTrigger" in self.options:
            return self
        max_bytes = spark.sparkContext.defaultParallelism * MAX_TRIGGER_BYTES_PER_CORE
        return replace(
            self, options={"maxBytesPerTrigger": str(max_bytes), **self.options}
        )

    def _files(self, spark: SparkSession) -> DataStreamReader:
        if not self.path:
            raise ValueError(f"source {self.name} needs a path")
        # By default, Spark silently skips files moved in with a modification time over a week old.
        default_options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        return spark.readStream.options(**{**default_options, **self.options})

    def _parsed(self, messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        if self.parse_tasks:
            messages_df = messages_df.repartition(self.parse_tasks)
        return parse_messages(messages_df, fields)


@dataclass(frozen=True)
class MessageBusSource(Source):
    """Reads messages whose binary payload contains one record.

    Reads Parquet files under ``path`` by default. For a broker, omit ``path``, set the connector's
    ``format`` and ``options``, and map its columns to the envelope with SQL expressions, for
    example ``columns={"payload": "value", "published_at": "timestamp", ...}``.
    """

    name: str = "bus"
    format: str = "parquet"
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, fields: Sequence[str]) -> DataFrame:
        if self.path:
            reader = self._files(spark).schema(MESSAGE_SCHEMA)
        else:
            reader = spark.readStream.options(**self.options)
        messages_df = reader.load(self.path, self.format).selectExpr(
            *(
                f"{self.columns.get(name, name)} AS {name}"
                for name in MESSAGE_SCHEMA.names
            )
        )
        tz_aware_cols = [
            name for name, dtype in messages_df.dtypes if dtype == "timestamp"
        ]
        utc_df = messages_df.withColumns(
            {name: to_utc_ntz(F.col(name)) for name in tz_aware_cols}
        )
        return self._parsed(utc_df, fields)


@dataclass(frozen=True)
class WatchedFolderSource(Source):
    """Reads text files with one record per line, processing each file once.

    ``received_at`` is the file's modification time. Copying a file changes that time, so files under
    a ``landed=<epoch seconds>`` directory use the timestamp in the path instead.
    """

    name: str = "folder"

    def read(self, spark: SparkSession, fields: Sequence[str]) -> DataFrame:
        path_epoch_seconds = F.regexp_extract(
            "_metadata.file_path", r"/landed=(-?\d+)/", 1
        ).try_cast("long")
        modified_at = F.col("_metadata.file_modification_time")
        landed_at = to_utc_ntz(
            F.coalesce(F.timestamp_seconds(path_epoch_seconds), modified_at)
        )
        lines_df = self._files(spark).text(self.path, lineSep="\n")
        return self._parsed(
            _lines_to_messages(lines_df, F.col("value"), landed_at), fields
        )


@dataclass(frozen=True)
class LineLogSource(Source):
    """Reads Parquet logs of the lines from a watched folder, each with its landing time."""

    name: str = "lines"

    def read(self, spark: SparkSession, fields: Sequence[str]) -> DataFrame:
        lines_df = self._files(spark).schema(LINE_SCHEMA).parquet(self.path)
        return self._parsed(
            _lines_to_messages(lines_df, F.col("line_text"), F.col("landed_at")), fields
        )


@dataclass(frozen=True)
class RecordFolderSource(Source):
    """Reads Parquet files of records that are already typed and include ``received_at``."""

    name: str = "records"

    def read(self, spark: SparkSession, fields: Sequence[str]) -> DataFrame:
        records_df = (
            self._files(spark).schema(RECEIVED_RECORD_SCHEMA).parquet(self.path)
        )
        return records_df.selectExpr(
            "CAST(NULL AS BIGINT) AS message_id",
            "received_at AS published_at",
            "received_at",
            "CAST(NULL AS BINARY) AS payload",
            "CAST(NULL AS STRING) AS reason",
            *fields,
        )


@dataclass(frozen=True)
class QuarantineSource(Source):
    """Leniently re-parses messages that were rejected for a type mismatch.

    ``path`` is a job's rejected-messages table. When used as a source of that same job, messages
    quarantined in one micro-batch are re-ingested in a later one as late records of their batches.
    """

    name: str = "quarantine"

    def read(self, spark: SparkSession, fields: Sequence[str]) -> DataFrame:
        check_no_missing_files(spark, self.path)
        # Use a glob, as the table may not exist yet. Step partitions are atomic and immutable.
        reader = self._files(spark).schema(REJECTED_SCHEMA)
        recovered_df = recover_messages(reader.parquet(f"{self.path}/step=*"))
        return recovered_df.selectExpr(
            *MESSAGE_SCHEMA.names, "CAST(NULL AS STRING) AS reason", *fields
        )


SOURCE_KINDS = {
    source_cls.name: source_cls
    for source_cls in (
        MessageBusSource,
        WatchedFolderSource,
        LineLogSource,
        RecordFolderSource,
        QuarantineSource,
    )
}


def read_deliveries(
    spark: SparkSession,
    sources: Sequence[Source],
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Union all sources into one stream. Spark tracks each source's offsets separately."""
    return union_all(
        source.read(spark, fields).withColumn("source", F.lit(source.name))
        for source in sources
    )


def _lines_to_messages(
    lines_df: DataFrame, text: Column, landed_at: Column
) -> DataFrame:
    return lines_df.select(
        F.lit(None).cast("long").alias("message_id"),
        landed_at.alias("published_at"),
        landed_at.alias("received_at"),
        text.cast("binary").alias("payload"),
    )
