"""Record counts by value, by condition, and for multiple metrics at once.

All metrics share the tally schema: ``metric``, ``time``, ``place`` (the counted value as a string;
null for a condition) and ``count``. Counts are partially aggregated within each task before any
shuffle, so a hot key costs no more than any other.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import HOUR, batch_start, format_timestamp
from blotter.metrics import (
    ConditionCount,
    KeyCount,
    Metric,
    filter_condition_metrics,
    filter_key_metrics,
)
from blotter.operators.ranking import (
    order_by_count_desc,
    add_row_numbers,
    top_n_per_group,
)


def count_by(records: DataFrame, field: str) -> DataFrame:
    """Return the ``count`` and ``rank`` of each value of a field, including null."""
    return add_row_numbers(records.groupBy(field).count(), order_by_count_desc(field))


def count_passing(records: DataFrame, metric: ConditionCount) -> DataFrame:
    """Count passing records with an incident ID (``count``) and without one (``without_id``)."""
    return records.filter(metric.passes()).agg(
        F.count("incident_id").alias("count"),
        F.count_if(F.col("incident_id").isNull()).alias("without_id"),
    )


def count_conditions(
    records: DataFrame, conditions: Sequence[ConditionCount]
) -> DataFrame:
    """Count non-null (``tested``) and passing (``count``) records per condition in one scan."""
    condition_stats = [
        F.struct(
            F.lit(condition.name).alias("condition_name"),
            F.count(condition.field).alias("tested"),
            F.count(F.when(condition.passes(), 1)).alias("count"),
        )
        for condition in conditions
    ]
    records_with_id = records.filter(F.col("incident_id").isNotNull())
    return records_with_id.agg(F.array(*condition_stats).alias("figures")).select(
        F.inline("figures")
    )


def count_per_batch(
    records: DataFrame, field: str, batch_seconds: int = HOUR
) -> DataFrame:
    """Count records per field value and batch, with the batch ``start`` as a timestamp."""
    return records.groupBy(
        field, batch_start("received_at", batch_seconds).alias("start")
    ).count()


def compute_metric_contributions(
    records: DataFrame, metrics: Sequence[Metric], *passthrough_cols: str
) -> DataFrame:
    """Unpivot each record into one row per metric: ``metric``, ``place`` and a ``count`` of 0 or 1."""

    def contribution_sql(metric: Metric) -> str:
        if isinstance(metric, KeyCount):
            return f"'{metric.name}', string({metric.field}), 1L"
        return f"'{metric.name}', string(NULL), bigint(_counts_{metric.name})"

    condition_cols = {
        f"_counts_{metric.name}": metric.counts()
        for metric in filter_condition_metrics(metrics)
    }
    stack_expr = f"stack({len(metrics)}, {', '.join(map(contribution_sql, metrics))})"
    return records.withColumns(condition_cols).selectExpr(
        *passthrough_cols, f"{stack_expr} AS (metric, place, count)"
    )


def tally(
    records: DataFrame, metrics: Sequence[Metric], batch_seconds: int = HOUR
) -> DataFrame:
    """Compute the tallies of all metrics for every non-empty batch in one scan and one shuffle."""
    batched = records.withColumn("time", batch_start("received_at", batch_seconds))
    summed = sum_counts(
        compute_metric_contributions(batched, metrics, "time"),
        "metric",
        "time",
        "place",
    )
    return summed.withColumn("time", format_timestamp("time"))


def filter_by_metrics(tallies: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Filter tallies to the given metrics."""
    return tallies.filter(F.col("metric").isin([metric.name for metric in metrics]))


def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``count`` per key."""
    return df.groupBy(*keys).agg(F.sum("count").alias("count"))


def top_n_per_batch(tallies: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Rank tallies per metric and batch, keeping each metric's ``top_n`` as per-batch tables do."""
    limits = {metric.name: metric.top_n for metric in filter_key_metrics(metrics)}
    max_limit = max(limits.values(), default=1)
    top_tallies = top_n_per_group(
        tallies, ["metric", "time"], order_by_count_desc("place"), max_limit
    )
    for name, limit in limits.items():
        if limit < max_limit:
            top_tallies = top_tallies.filter(
                (F.col("metric") != name) | (F.col("rank") <= limit)
            )
    return top_tallies


def count_sliding_windows(
    records: DataFrame,
    field: str,
    flag_metric: ConditionCount,
    window_seconds: int,
    slide_seconds: int,
) -> DataFrame:
    """Count total (``count``) and ``flagged`` records per field value and sliding window.

    Records are pre-aggregated into non-overlapping panes, so a long window with a short slide
    replicates pane counts rather than raw records.
    """
    pane = batch_start("received_at", math.gcd(window_seconds, slide_seconds))
    pane_counts = records.groupBy(pane.alias("pane"), field).agg(
        F.count("*").alias("count"),
        F.count(F.when(flag_metric.counts(), 1)).alias("flagged"),
    )
    window = F.window("pane", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    window_counts = pane_counts.groupBy(window, field).agg(
        F.sum("count").alias("count"), F.sum("flagged").alias("flagged")
    )
    bounds = [
        format_timestamp(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return window_counts.select(*bounds, field, "count", "flagged")
