"""Shared helpers for streaming jobs: input streams, triggers and micro-batch identifiers."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import to_utc_ntz
from blotter.schema import RECORD_FIELDS
from blotter.session import session_settings
from blotter.settings import Settings
from blotter.sources.parsing import filter_valid_records, fail_on_rejected
from blotter.sources.streams import read_deliveries
from blotter.storage import files
from blotter.storage.steps import Step

BatchHandler = Callable[[DataFrame, Step], None]

# Micro-batches are cached too briefly for compression to pay off. Also let AQE coalesce cached
# aggregates, so they produce as few partitions, and therefore output files, as uncached ones.
_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def read_delivery_stream(
    spark: SparkSession, settings: Settings, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Read parsed deliveries from the configured sources, including rejected ones."""
    if not settings.sources:
        raise ValueError("the settings name no source")
    if settings.live:
        # No rate limit: the trigger determines a record's batch, so it must read all pending data.
        # In a stream, current_timestamp() is the checkpointed batch time, so it is replay-safe.
        deliveries_df = read_deliveries(spark, settings.sources, fields)
        deliveries_df = deliveries_df.withColumn(
            "received_at", to_utc_ntz(F.current_timestamp())
        )
    else:
        sources = [source.in_portions(spark) for source in settings.sources]
        deliveries_df = read_deliveries(spark, sources, fields)
    return fail_on_rejected(deliveries_df) if settings.strict else deliveries_df


def read_record_stream(
    spark: SparkSession, settings: Settings, *column_names: str
) -> DataFrame:
    """Read the given envelope columns and record fields from the valid deliveries.

    Spark cannot prune columns across ``foreachBatch``, so each job selects the ones it needs here.
    """
    fields = [name for name in column_names if name in RECORD_FIELDS]
    return filter_valid_records(
        read_delivery_stream(spark, settings, fields)
    ).selectExpr(*column_names)


def start_stream(
    stream_df: DataFrame,
    name: str,
    settings: Settings,
    handler: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, resuming from the named stream's checkpoint."""
    checkpoint = f"{settings.checkpoint}/{name}"
    writer = writer_id(stream_df.sparkSession, name, settings)
    trigger = {"processingTime": f"{settings.batch_seconds} seconds"}
    # Stateful streams disable AQE even for the handler's batch queries, so restore the setting.
    aqe_conf = {_AQE_ENABLED_KEY: stream_df.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, _CACHE_CONF | aqe_conf):
            handler(batch_df, Step(writer, batch_id))

    return (
        stream_df.writeStream.queryName(f"{name}_{writer}")
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger if settings.live else {"availableNow": True})
        .start()
    )


def finish(query: StreamingQuery) -> None:
    """Wait for the query to terminate and propagate any error. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes in the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def writer_id(spark: SparkSession, name: str, settings: Settings) -> str:
    """Get or create the writer id that identifies the named stream in its steps.

    Micro-batch ids restart with a new checkpoint. Storing the writer id in the checkpoint
    directory prevents those new batches from being mistaken for replays.
    """
    path = f"{settings.checkpoint}/{name}/writer_id"
    if not files.exists(spark, path):
        files.publish_text(spark, path, f"s{uuid.uuid4().hex[:15]}")
    return files.read_text(spark, path)
