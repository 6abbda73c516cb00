"""The ``calculate`` job: archive the feed by batch and write its metrics.

A batch is an arrival-time interval, not a Spark micro-batch. One micro-batch can contain many
batches (for example, when processing a backlog), and one batch can span many micro-batches. The
output is the same either way.
"""

import logging
import threading
import time
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import batch_time, format_timestamp, to_utc_ntz
from blotter.metrics import filter_condition_metrics, filter_key_metrics
from blotter.operators.counts import top_n_per_batch, filter_by_metrics, tally
from blotter.operators.totals import sum_totals
from blotter.parallel import run_concurrently
from blotter.schema import RECEIVED_RECORD_SCHEMA, REJECTED_SCHEMA, columns
from blotter.settings import Mode, Settings
from blotter.sources.parsing import filter_valid_records, rejected
from blotter.storage.archive import ARCHIVED_COLUMNS, Archive
from blotter.storage.ledger import Ledger
from blotter.storage.steps import SideOutputTable, Step
from blotter.storage.tables import (
    split_into_batch_tables,
    batch_table,
    split_into_totals_tables,
    totals_tables,
)
from blotter.storage.views import publish_views
from blotter.storage.warehouse import TableRows, Warehouse
from blotter.streaming.runner import (
    BatchHandler,
    cached,
    read_delivery_stream,
    read_record_stream,
    start_stream,
    writer_id,
)

MetricWriter = Callable[[TableRows, Step], None]

# Dead-letter table for messages that are not valid records, with their raw payloads.
REJECTED = SideOutputTable("rejected", REJECTED_SCHEMA)
# Acknowledgements of deliveries persisted by a live job, which the message bus can now discard.
RECEIPTS = SideOutputTable(
    "receipts",
    columns(source="string", message_id="long", time="string", reason="string"),
)

# One lock per warehouse, to serialize writes from micro-batches and the idle-interval thread.
_JOB_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


class CalculateJob:
    """For each micro-batch: quarantine rejects, archive records, write metrics and acknowledge.

    The last three stages are pluggable. Each receives the micro-batch's :class:`Step`, which stays
    the same when Spark replays the micro-batch after a failure.

    Args:
        archive_writer: Receives the records, each with its batch ``time``.
        metric_writer: Receives the rows for each metric table. Per-batch rows are the full contents
            of the affected batches so far; totals rows are increments, one per key.
        acknowledge: Receives ``source``, ``message_id``, ``time`` and ``reason`` for all deliveries
            once they are persisted. By default, a live job appends these to ``RECEIPTS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        mode: Mode | str,
        settings: Settings,
        archive_writer: BatchHandler | None = None,
        metric_writer: MetricWriter | None = None,
        acknowledge: BatchHandler | None = None,
    ):
        mode, metrics = Mode(mode), settings.metrics
        self._spark = spark
        self._settings = settings
        self._per_batch = (
            metrics if mode is Mode.BATCH else filter_condition_metrics(metrics)
        )
        self._totalled = filter_key_metrics(metrics) if mode is Mode.ALL else []
        if not self._per_batch and not self._totalled:
            raise ValueError(f"mode {mode} stores none of the configured metrics")
        self._warehouse = Warehouse(spark, settings.warehouse)
        self._ledger = Ledger(spark, settings.warehouse)
        self._write_archive = archive_writer or Archive(spark, settings.archive).add
        self._write_metrics = metric_writer or self._warehouse.merge
        self._acknowledge = acknowledge or (
            self._keep_receipts if settings.live else None
        )

    def start(self) -> StreamingQuery:
        """Create any missing tables, then start the stream or resume it from its checkpoint.

        Query progress reports ``received`` and ``rejected`` counts as the observed metric
        ``deliveries``. A live job also writes a zero count for each condition in idle intervals.
        """
        tables = [*map(batch_table, self._per_batch), *totals_tables(self._totalled)]
        self._warehouse.create(
            *tables, writer=writer_id(self._spark, "calculate", self._settings)
        )
        publish_views(self._spark, self._settings)
        deliveries_df = read_delivery_stream(self._spark, self._settings).withColumns(
            {
                "time": batch_time("received_at", self._settings.batch_seconds),
                "payload": F.expr("IF(reason IS NULL, NULL, payload)"),
            }
        )
        observed_df = deliveries_df.observe(
            "deliveries",
            F.count("*").alias("received"),
            F.count("reason").alias("rejected"),
        )
        query = start_stream(observed_df, "calculate", self._settings, self._store)
        if self._settings.live and filter_condition_metrics(self._per_batch):
            threading.Thread(
                target=self._watch_intervals, args=[query], daemon=True
            ).start()
        return query

    def _watch_intervals(self, query: StreamingQuery) -> None:
        """Zero-fill elapsed intervals while the query runs, as an idle stream has no micro-batches.

        Every interval gets a count of 0, which has no effect on intervals that had records.
        """
        batch_seconds = self._settings.batch_seconds
        metric_names = F.lit(
            [metric.name for metric in filter_condition_metrics(self._per_batch)]
        )
        start = format_timestamp(
            to_utc_ntz(F.timestamp_seconds(F.col("id") * batch_seconds))
        )
        zero_cols = (
            F.explode(metric_names),
            start,
            F.lit(None).cast("string"),
            F.lit(0).cast("long"),
        )
        first_pending = int(time.time() // batch_seconds)
        while query.isActive:
            if (current := int(time.time() // batch_seconds)) > first_pending:
                elapsed_df = self._spark.range(
                    first_pending, current, numPartitions=1
                ).select(*zero_cols)
                try:
                    counts_df = elapsed_df.toDF("metric", "time", "place", "count")
                    self._store_tallies(
                        counts_df, Step("idle", current * batch_seconds)
                    )
                    first_pending = current
                except Exception:
                    logging.getLogger(__name__).exception(
                        "idle intervals are not stored yet"
                    )
            time.sleep(1)

    def _store(self, deliveries_df: DataFrame, step: Step) -> None:
        records_df = filter_valid_records(deliveries_df).selectExpr(*ARCHIVED_COLUMNS)
        with cached(deliveries_df):
            # This first action parses the micro-batch and populates the cache for later actions.
            REJECTED.append(self._settings.set_aside, rejected(deliveries_df), step)
            metrics = [*self._totalled, *self._per_batch]
            counts_df = tally(records_df, metrics, self._settings.batch_seconds)
            self._store_tallies(
                counts_df, step, lambda: self._write_archive(records_df, step)
            )
            if self._acknowledge:
                self._acknowledge(deliveries_df.select(*RECEIPTS.schema.names), step)

    def _store_tallies(
        self, counts_df: DataFrame, step: Step, *pre_commit: Callable[[], None]
    ) -> None:
        """Compute the counts once, in parallel with ``pre_commit`` actions, then update tables."""
        with _JOB_LOCKS[self._settings.warehouse], cached(counts_df):
            per_batch_df = filter_by_metrics(counts_df, self._per_batch)
            batches_df = self._ledger.whole_batches(per_batch_df, step)
            _, changes, *_ = run_concurrently(
                self._spark,
                lambda: self._ledger.add(per_batch_df, step),
                lambda: self._changes(counts_df, batches_df),
                *pre_commit,
            )
            self._write_metrics(changes, step)
            publish_views(self._spark, self._settings)

    def _changes(self, counts_df: DataFrame, batches_df: DataFrame) -> TableRows:
        """Return the full rows of the affected batches and the increments to the totals."""
        key_metrics = filter_key_metrics(self._per_batch)
        condition_metrics = filter_condition_metrics(self._per_batch)
        # A recount may have retracted all records for a key, leaving a zero count.
        changes = split_into_batch_tables(
            top_n_per_batch(batches_df.filter("count > 0"), key_metrics), key_metrics
        )
        totals_df = sum_totals(counts_df, "metric", "place")
        return (
            changes
            | split_into_batch_tables(batches_df, condition_metrics)
            | split_into_totals_tables(totals_df, self._totalled)
        )

    def _keep_receipts(self, receipts_df: DataFrame, step: Step) -> None:
        RECEIPTS.append(self._settings.set_aside, receipts_df, step)


def start_archiving(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start an archive-only stream, for deployments that compute metrics from the archive."""
    records_df = read_record_stream(spark, settings, *RECEIVED_RECORD_SCHEMA.names)
    batched_df = records_df.withColumn(
        "time", batch_time("received_at", settings.batch_seconds)
    )
    return start_stream(
        batched_df, "archive", settings, Archive(spark, settings.archive).add
    )
