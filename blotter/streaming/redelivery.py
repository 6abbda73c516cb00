"""Deduplicated running totals: each message counts once, however often the bus redelivers it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.metrics import filter_key_metrics
from blotter.operators.totals import compute_totals
from blotter.session import session_defaults
from blotter.settings import Settings
from blotter.sources.streams import RecordFolderSource
from blotter.storage.steps import Step
from blotter.storage.tables import split_into_totals_tables, totals_tables
from blotter.storage.warehouse import Warehouse
from blotter.streaming.runner import cached, read_record_stream, start_stream

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def start_distinct_totals(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Maintain the totals tables from deduplicated deliveries. Run instead of ``calculate all``.

    A message can be redelivered at any time, so entries are never evicted from the state store.
    """
    if any(isinstance(source, RecordFolderSource) for source in settings.sources):
        raise ValueError(
            "typed records have no message id or payload to tell deliveries apart"
        )
    metrics = filter_key_metrics(settings.metrics)
    warehouse = Warehouse(spark, settings.warehouse)
    warehouse.create(*totals_tables(metrics))

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        with cached(
            compute_totals(batch_df, metrics, settings.batch_seconds)
        ) as totals_df:
            # Force evaluation: state only advances if the batch is read, and replays skip the write.
            totals_df.count()
            warehouse.merge(split_into_totals_tables(totals_df, metrics), step)

    fields = [metric.field for metric in metrics]
    deliveries_df = read_record_stream(
        spark, settings, "message_id", "payload", "received_at", *fields
    )
    with session_defaults(spark, _ROCKSDB_STATE_CONF):
        return start_stream(
            _deduplicate_deliveries(deliveries_df, fields),
            "distinct_totals",
            settings,
            write_batch,
            "update",
        )


def _deduplicate_deliveries(deliveries_df: DataFrame, fields: list[str]) -> DataFrame:
    """Emit each message only in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate to the same task, whereas an aggregation
    combines them map-side. A message is new if all its copies share one micro-batch timestamp.
    """
    timestamped_df = deliveries_df.withColumn("seen_at", F.current_timestamp())
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    messages_df = timestamped_df.groupBy("message_id", digest, *fields).agg(
        F.min("received_at").alias("received_at"),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
    )
    return messages_df.filter("is_new").select("received_at", *fields)
