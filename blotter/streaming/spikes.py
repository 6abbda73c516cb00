"""Spike detection: alert when a state's count in a batch far exceeds its rolling baseline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import shift_time, to_epoch_seconds, format_timestamp
from blotter.operators.counts import count_per_batch, sum_counts
from blotter.schema import columns
from blotter.settings import Settings
from blotter.storage.steps import Step
from blotter.storage.tables import define_sum_table
from blotter.storage.warehouse import Snapshot, Table, Warehouse, append_rows
from blotter.streaming.runner import cached, read_record_stream, start_stream


def _sum_signed_alerts(signed_df: DataFrame) -> DataFrame:
    """Sum alerts per state and time. Retractions are negated rows that cancel the original."""
    sums = (F.sum(name).alias(name) for name in ("count", "previous_count"))
    return (
        signed_df.groupBy("state", "time")
        .agg(*sums)
        .filter("count != 0 OR previous_count != 0")
    )


FEED_START = Table("state_levels_start", columns(time="string"))
STATE_BATCH_COUNTS = define_sum_table(
    "state_levels", keys=["state", "time"], sums=["count"]
)
STATE_ALERTS = Table(
    "state_alerts",
    columns(state="string", time="string", count="long", previous_count="long"),
    lambda base_df, changes_df: _sum_signed_alerts(append_rows(base_df, changes_df)),
)


@dataclass(frozen=True)
class SpikeRule:
    """A spike is a count of at least ``min_count`` exceeding ``factor`` times the lookback mean."""

    lookback_batches: int = 24
    factor: int = 3
    min_count: int = 3


def find_spikes(counts_df: DataFrame, rule: SpikeRule, batch_seconds: int) -> DataFrame:
    """Filter counts per ``state`` and ``time`` to spikes, adding their ``previous_count``."""
    lookback_window = (
        Window.partitionBy("state")
        .orderBy(to_epoch_seconds(F.col("time").cast("timestamp_ntz")))
        .rangeBetween(-rule.lookback_batches * batch_seconds, -1)
    )
    previous_count = F.coalesce(F.sum("count").over(lookback_window), F.lit(0))
    windowed_df = counts_df.withColumn("previous_count", previous_count)
    exceeds_threshold = (
        F.col("count") * rule.lookback_batches > F.col("previous_count") * rule.factor
    )
    return windowed_df.filter((F.col("count") >= rule.min_count) & exceeds_threshold)


def start_spike_alerts(
    spark: SparkSession, settings: Settings, rule: SpikeRule = SpikeRule()
) -> StreamingQuery:
    """Maintain ``state_alerts``: one row for each spike in a state's count.

    A late record raises both its own batch's count and the baseline for later batches, so it can
    create, update or retract alerts. Each micro-batch therefore re-evaluates from its earliest
    batch onward, using the stored counts per state and batch, and writes only the changed alerts.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    batch_seconds = settings.batch_seconds
    warehouse.create(STATE_BATCH_COUNTS, STATE_ALERTS)

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        aggregated_df = count_per_batch(batch_df, "state", batch_seconds)
        aggregated_df = aggregated_df.select(
            "state", format_timestamp("start").alias("time"), "count"
        )
        snapshot = warehouse.snapshot()
        with cached(aggregated_df) as counts_df:
            if changed_from := counts_df.agg(F.min("time")).first()[0]:
                feed_start = min(
                    changed_from, _get_earliest_batch_time(snapshot) or changed_from
                )
                # There is no baseline until the feed covers a full lookback window.
                warmup_end = shift_time(
                    feed_start, rule.lookback_batches * batch_seconds
                )
                alerts_df = _changes(
                    snapshot,
                    counts_df,
                    max(changed_from, warmup_end),
                    rule,
                    batch_seconds,
                )
                start_update = {
                    FEED_START: spark.range(1).select(F.lit(feed_start).alias("time"))
                }
                is_start_stored = snapshot.has(FEED_START) and feed_start < changed_from
                changes = {STATE_BATCH_COUNTS: counts_df, STATE_ALERTS: alerts_df}
                snapshot.commit(
                    step,
                    merge=changes,
                    replace=None if is_start_stored else start_update,
                )

    stream_df = read_record_stream(spark, settings, "received_at", "state")
    return start_stream(stream_df, STATE_ALERTS.name, settings, write_batch)


def _get_earliest_batch_time(snapshot: Snapshot) -> str | None:
    """Return the earliest batch time, scanning the counts only if ``FEED_START`` is missing."""
    times_df = snapshot.read(
        FEED_START if snapshot.has(FEED_START) else STATE_BATCH_COUNTS
    )
    return times_df.agg(F.min("time")).first()[0]


def _changes(
    snapshot: Snapshot,
    counts_df: DataFrame,
    start_time: str,
    rule: SpikeRule,
    batch_seconds: int,
) -> DataFrame:
    """Compute the signed alert deltas from ``start_time`` onward. Both scans skip older batches."""
    lookback_start = shift_time(start_time, -rule.lookback_batches * batch_seconds)
    all_counts_df = snapshot.read(STATE_BATCH_COUNTS).unionByName(counts_df)
    recent_df = all_counts_df.dropna().filter(F.col("time") >= lookback_start)
    spikes_df = find_spikes(sum_counts(recent_df, "state", "time"), rule, batch_seconds)
    retractions_df = snapshot.read(STATE_ALERTS).selectExpr(
        "state", "time", "-count AS count", "-previous_count AS previous_count"
    )
    return _sum_signed_alerts(
        spikes_df.unionByName(retractions_df).filter(F.col("time") >= start_time)
    )
