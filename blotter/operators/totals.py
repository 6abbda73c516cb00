"""Running totals: one ``count`` per key, with the ``time`` of the latest batch containing the key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import normalize_name
from blotter.functions.times import HOUR, batch_time
from blotter.metrics import KeyCount
from blotter.operators.counts import compute_metric_contributions


def sum_totals(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum ``count`` and take the latest ``time`` per key."""
    return counts.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.max("time").alias("time")
    )


def merge_totals(totals: DataFrame, batch_counts: DataFrame, *keys: str) -> DataFrame:
    """Upsert batch counts into totals: increment matched keys, insert new keys and keep the rest.

    A key present in the batches takes its latest batch time, regardless of the stored time. Rows
    with duplicate keys are combined. ``added`` and ``action`` describe the change to each key. Uses
    a union and one aggregation rather than an outer join, so duplicate and hot keys are partially
    aggregated before the shuffle.
    """
    existing = totals.selectExpr(*keys, "count", "time", "false AS is_new")
    incoming = batch_counts.selectExpr(*keys, "count", "time", "true AS is_new")
    agg_exprs = [
        "sum(count) AS count",
        "coalesce(max(time) FILTER (WHERE is_new), max(time)) AS time",
        "sum(IF(is_new, count, 0)) AS added",
        """CASE WHEN bool_and(is_new) THEN 'inserted'
                WHEN bool_or(is_new) THEN 'updated'
                ELSE 'kept' END AS action""",
    ]
    return existing.union(incoming).groupBy(*keys).agg(*map(F.expr, agg_exprs))


def compute_totals(
    records: DataFrame, metrics: Sequence[KeyCount], batch_seconds: int = HOUR
) -> DataFrame:
    """Compute totals in a single pass, equivalent to merging every batch incrementally."""
    totals = (
        compute_metric_contributions(records, metrics, "received_at")
        .groupBy("metric", "place")
        .agg(F.sum("count").alias("count"), F.max("received_at").alias("latest"))
    )
    return totals.withColumn("time", batch_time("latest", batch_seconds)).drop("latest")


def totals_by_spelling(totals: DataFrame, key: str) -> DataFrame:
    """Return one total per stored spelling of a key, with its normalized name as ``folded``."""
    return sum_totals(totals, key).withColumn("folded", normalize_name(F.col(key)))


def merge_spelling_variants(spellings: DataFrame, key: str) -> DataFrame:
    """Return one total per normalized name, using the most frequent spelling as the key."""
    canonical_spelling = F.min(F.struct(-F.col("count"), key))[key]
    return spellings.groupBy("folded").agg(
        canonical_spelling.alias(key),
        F.count("*").alias("spellings"),
        F.sum("count").alias("count"),
        F.max("time").alias("time"),
    )
