"""Audits and rollups that use only the stored per-batch rows, without the source records."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import (
    extract_date,
    parse_timestamp,
    seconds_between,
    format_timestamp,
)
from blotter.metrics import ConditionCount, KeyCount, Metric
from blotter.operators.counts import sum_counts
from blotter.operators.timeline import RunningAggregate, with_preceding_aggregates
from blotter.storage.scratch import materialize


def audit_batches(tallies: DataFrame, metrics: Mapping[str, Metric]) -> DataFrame:
    """Return each batch's row count in every metric table, with a ``verdict`` on the batch.

    ``metrics`` maps row-count column names to metrics. A batch is ``repeated`` if it has a
    duplicate key, ``complete`` if it is present in every table, ``empty`` if it had no records and
    so wrote only zero condition counts, and ``incomplete`` otherwise.
    """
    key_stats = tallies.groupBy("metric", "time", "place").agg(
        F.count("*").alias("rows"), F.bool_and(F.col("count") == 0).alias("is_zero")
    )
    row_counts = {
        column: F.sum(
            F.when(F.col("metric") == metric.name, F.col("rows")).otherwise(0)
        )
        for column, metric in metrics.items()
    }
    condition_names = [
        metric.name for metric in metrics.values() if isinstance(metric, ConditionCount)
    ]
    verdict = (
        F.when(F.max("rows") > 1, "repeated")
        .when(
            reduce(and_, (row_count > 0 for row_count in row_counts.values())),
            "complete",
        )
        .when(
            F.bool_and(F.col("metric").isin(condition_names) & F.col("is_zero")),
            "empty",
        )
        .otherwise("incomplete")
    )
    row_count_cols = [
        row_count.alias(column) for column, row_count in row_counts.items()
    ]
    return key_stats.groupBy("time").agg(*row_count_cols, verdict.alias("verdict"))


def deduplicate_replays(tallies: DataFrame) -> DataFrame:
    """Deduplicate stored rows, recording each row's number of ``copies``.

    A replay produces exact duplicates. Rows with the same time and key but different counts come
    from two batches within the same second, so both are kept.
    """
    return tallies.groupBy("metric", "time", "place", "count").agg(
        F.count("*").alias("copies")
    )


def daily_rollup(tallies: DataFrame) -> DataFrame:
    """Return the total ``count``, number of ``batches`` and latest ``time`` per metric, day and place."""
    batch_counts = sum_counts(tallies, "metric", "time", "place")
    return batch_counts.groupBy(
        "metric", extract_date("time").alias("batch_date"), "place"
    ).agg(
        F.sum("count").alias("count"),
        F.count("*").alias("batches"),
        F.max("time").alias("time"),
    )


def compute_count_bounds(stored_rows: DataFrame, metric: KeyCount) -> DataFrame:
    """Compute the ``lower_count`` and ``upper_count`` bounds on each key's true count.

    If a key is absent from a batch with a full top N, its count there is at most the batch's
    smallest stored count. Its maximum undercount is therefore the sum of all these thresholds,
    minus those of the ``batches`` that contain it. This avoids a cross join of keys and batches.
    """
    batch_counts = materialize(
        sum_counts(stored_rows.distinct(), "time", metric.field), "listed"
    )
    threshold = F.when(F.count("*") >= metric.top_n, F.min("count")).otherwise(0)
    thresholds = materialize(
        batch_counts.groupBy("time").agg(threshold.alias("threshold")), "thresholds"
    )
    key_stats = (
        batch_counts.join(thresholds, "time")
        .groupBy(metric.field)
        .agg(
            F.count("*").alias("batches"),
            F.sum("count").alias("lower_count"),
            F.sum("threshold").alias("where_listed"),
        )
    )
    max_undercount = thresholds.agg(F.sum("threshold")).scalar() - F.col("where_listed")
    return key_stats.withColumn(
        "upper_count", F.col("lower_count") + max_undercount
    ).drop("where_listed")


def get_newest_and_oldest_batches(stored_rows: DataFrame, n: int) -> DataFrame:
    """Return the rows of the ``n`` newest and ``n`` oldest batches, tagged with ``side``."""
    batch_times = stored_rows.select("time").distinct()
    newest = (
        batch_times.orderBy(F.desc("time")).limit(n).withColumn("side", F.lit("newest"))
    )
    oldest = (
        batch_times.orderBy(F.asc("time")).limit(n).withColumn("side", F.lit("oldest"))
    )
    # The limits bound the broadcast to 2 * n rows.
    return stored_rows.join(F.broadcast(newest.unionByName(oldest)), "time")


def find_longest_gaps(stored_rows: DataFrame, n: int) -> DataFrame:
    """Find the ``n`` longest gaps between consecutive batch times, breaking ties by earliest time."""
    batch_times = (
        stored_rows.select("time")
        .distinct()
        .withColumn("moment", parse_timestamp(F.col("time")))
    )
    consecutive_times = with_preceding_aggregates(
        batch_times.dropna(), RunningAggregate("moment", F.max)
    ).dropna()
    gaps = consecutive_times.select(
        seconds_between(F.col("moment"), F.col("earlier_moment")).alias(
            "minus_seconds"
        ),
        format_timestamp("earlier_moment").alias("last_time"),
        F.col("time").alias("next_time"),
    )
    longest_gaps = gaps.orderBy("minus_seconds", "last_time").limit(n)
    sorted_gaps = longest_gaps.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("pauses")
    )
    return sorted_gaps.select(F.posexplode("pauses").alias("index", "pause")).select(
        (F.col("index") + 1).alias("rank"),
        "pause.last_time",
        "pause.next_time",
        (-F.col("pause.minus_seconds")).alias("seconds"),
    )
