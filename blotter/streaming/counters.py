"""Streams that each incrementally maintain one table of counts.

Counts are additive, so each micro-batch is aggregated independently and merged into the table. This
requires neither streaming state nor a watermark, and late rows are always counted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions.times import (
    batch_start,
    batch_time,
    seconds_between,
    format_timestamp,
)
from blotter.metrics import STOLEN_OR_UNKNOWN
from blotter.operators.counts import count_sliding_windows
from blotter.operators.sketches import FREQUENT_SUMMARY_SCHEMA, update_frequent_summary
from blotter.schema import RECEIVED_RECORD_SCHEMA, columns
from blotter.settings import Settings
from blotter.storage.steps import SideOutputTable, Step
from blotter.storage.tables import define_sum_table
from blotter.storage.warehouse import Table, Warehouse
from blotter.streaming.runner import cached, read_record_stream, start_stream

WINDOW_COUNTS = define_sum_table(
    "window_counts",
    keys=["window_start", "window_end", "state"],
    sums=["count", "flagged"],
)

PUBLISHED_COUNTS = define_sum_table(
    "published_counts", keys=["time", "state"], sums=["on_time", "late"]
)
_ENVELOPE_SCHEMA = columns(message_id="long", published_at="timestamp_ntz")
LATE_RECORDS = SideOutputTable(
    "late", StructType([*_ENVELOPE_SCHEMA, *RECEIVED_RECORD_SCHEMA])
)

FREQUENT_CITIES = Table("frequent_cities", FREQUENT_SUMMARY_SCHEMA)
# This many counters bounds the error in any city's count to 0.05% of the total record count.
FREQUENT_CITIES_CAPACITY = 2000


def start_window_counts(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain ``window_counts``: total and stolen-or-unknown counts per state, sliding window."""

    def aggregate(records_df: DataFrame) -> DataFrame:
        return count_sliding_windows(
            records_df,
            "state",
            STOLEN_OR_UNKNOWN,
            settings.window_seconds,
            settings.slide_seconds,
        )

    stream_df = read_record_stream(
        spark, settings, "received_at", "incident_id", "state", "gun_stolen"
    )
    return _start_count_stream(stream_df, aggregate, WINDOW_COUNTS, settings)


def source_totals_table(settings: Settings) -> Table:
    """Define the state totals table, with a ``from_<name>`` column for each configured source."""
    source_cols = [f"from_{source.name}" for source in settings.sources]
    return define_sum_table(
        "state_source_totals", ["state"], [*source_cols, "count"], latest=["time"]
    )


def start_source_totals(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain ``state_source_totals``: totals per state, broken down by source."""

    def aggregate(records_df: DataFrame) -> DataFrame:
        source_counts = [
            F.count_if(F.col("source") == source.name).alias(f"from_{source.name}")
            for source in settings.sources
        ]
        totals_df = records_df.groupBy("state").agg(
            *source_counts,
            F.count("*").alias("count"),
            F.max("received_at").alias("latest"),
        )
        return totals_df.withColumn(
            "time", batch_time("latest", settings.batch_seconds)
        )

    stream_df = read_record_stream(
        spark, settings, "source", "received_at", "state"
    ).dropna(subset="state")
    return _start_count_stream(
        stream_df, aggregate, source_totals_table(settings), settings
    )


def start_published_counts(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain ``published_counts`` by publish time, and write late records to a side output.

    Lateness is determined from each delivery's own publish and arrival times. A watermark would
    depend on previously read data, making the result sensitive to row order.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    warehouse.create(PUBLISHED_COUNTS)

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        is_late = F.col("late_record").isNotNull()
        with cached(batch_df) as records_df:
            late_df = records_df.filter(is_late).select("late_record.*")
            LATE_RECORDS.append(settings.set_aside, late_df, step)
            counts_df = records_df.groupBy("start", "state").agg(
                F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late")
            )
            warehouse.merge(
                {
                    PUBLISHED_COUNTS: counts_df.withColumn(
                        "time", format_timestamp("start")
                    )
                },
                step,
            )

    elapsed_seconds = seconds_between(F.col("start"), F.col("received_at"))
    is_past_deadline = (
        elapsed_seconds >= settings.batch_seconds + settings.lateness_seconds
    )
    record_struct = F.expr(f"struct({', '.join(LATE_RECORDS.schema.names)})")
    stream_df = (
        read_record_stream(spark, settings, *LATE_RECORDS.schema.names)
        .withColumn("start", batch_start("published_at", settings.batch_seconds))
        .select(
            "start",
            "state",
            F.when(is_past_deadline, record_struct).alias("late_record"),
        )
    )
    return start_stream(stream_df, PUBLISHED_COUNTS.name, settings, write_batch)


def start_frequent_cities(
    spark: SparkSession, settings: Settings, capacity: int = FREQUENT_CITIES_CAPACITY
) -> StreamingQuery:
    """Maintain ``frequent_cities``: a heavy-hitters sketch with at most ``capacity`` counters."""
    warehouse = Warehouse(spark, settings.warehouse)
    warehouse.create(FREQUENT_CITIES)

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        snapshot = warehouse.snapshot()
        with cached(batch_df.groupBy("place").count()) as counts_df:
            summary_df = update_frequent_summary(
                snapshot.read(FREQUENT_CITIES), counts_df, capacity
            )
            snapshot.commit(step, replace={FREQUENT_CITIES: summary_df})

    stream_df = (
        read_record_stream(spark, settings, "city_or_county").dropna().toDF("place")
    )
    return start_stream(stream_df, FREQUENT_CITIES.name, settings, write_batch)


def _start_count_stream(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: Table,
    settings: Settings,
) -> StreamingQuery:
    warehouse = Warehouse(stream_df.sparkSession, settings.warehouse)
    warehouse.create(table)
    return start_stream(
        stream_df,
        table.name,
        settings,
        lambda df, step: warehouse.merge({table: aggregate(df)}, step),
    )
