"""Readers for the recorded feed, stored as one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from blotter.parallel import suggest_partition_count
from blotter.schema import (
    LANDING_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RECEIVED_RECORD_SCHEMA,
)
from blotter.sources.streams import LineLogSource, MessageBusSource, RecordFolderSource
from blotter.storage.parquet import read_table, table_path


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed incident records with their ``received_at`` timestamps."""
    return read_table(spark, data_dir, "incidents", RECEIVED_RECORD_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages delivered by the message bus."""
    return read_table(spark, data_dir, "feed_messages", MESSAGE_SCHEMA)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the files that landed in the watched folder."""
    return read_table(spark, data_dir, "feed_lines", LINE_SCHEMA)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bulk export using the landing schema."""
    return read_table(spark, data_dir, "incident_landing", LANDING_SCHEMA)


def get_recorded_bus_source(spark: SparkSession, data_dir: str) -> MessageBusSource:
    """Return a streaming source that reads the recorded bus messages in place."""
    num_partitions = suggest_partition_count(read_messages(spark, data_dir))
    return MessageBusSource(
        _table_glob(data_dir, "feed_messages"), parse_tasks=num_partitions
    )


def get_recorded_lines_source(spark: SparkSession, data_dir: str) -> LineLogSource:
    """Return a streaming source that reads the watched folder's recorded lines in place."""
    num_partitions = suggest_partition_count(read_lines(spark, data_dir))
    return LineLogSource(
        _table_glob(data_dir, "feed_lines"), name="folder", parse_tasks=num_partitions
    )


def get_recorded_incidents_source(data_dir: str) -> RecordFolderSource:
    """The typed records as a stream source, read where they lie."""
    return RecordFolderSource(_table_glob(data_dir, "incidents"))


def _table_glob(data_dir: str, name: str) -> str:
    # Spark's file stream source rejects a single-file path but accepts a glob that matches it.
    return table_path(data_dir, f"{{{name}}}")
