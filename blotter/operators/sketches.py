"""Bounded-size sketches that can be persisted and merged, each with a documented error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from blotter.functions.times import (
    HOUR,
    batch_start,
    microseconds_between,
    format_timestamp,
)
from blotter.operators.counts import sum_counts
from blotter.operators.ranking import order_by_count_desc
from blotter.schema import columns

FREQUENT_SUMMARY_SCHEMA = columns(total="long").add(
    "counters", ArrayType(columns(place="string", count="long"))
)


def update_frequent_summary(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact counts per ``place`` into a single-row summary of at most ``capacity`` counters.

    Implements the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): sum
    the counts, then subtract the ``capacity + 1``-th largest from every counter. Regardless of merge
    order, a counter never overestimates, and underestimates by at most ``total / (capacity + 1)``.
    """
    merged_counts = sum_counts(
        summary.select(F.inline("counters")).unionByName(counts), "place"
    )
    top_counts = merged_counts.orderBy(*order_by_count_desc("place")).limit(
        capacity + 1
    )
    collected = top_counts.agg(
        F.collect_list(F.struct("place", "count")).alias("counters"),
        F.when(F.count("*") > capacity, F.min("count")).otherwise(0).alias("excess"),
    )
    decremented = F.transform(
        "counters", lambda x: x.withField("count", x["count"] - F.col("excess"))
    )
    total = (
        summary.select("total")
        .union(counts.select("count"))
        .agg(F.sum("total"))
        .scalar()
    )
    return collected.select(
        total.alias("total"),
        F.filter(decremented, lambda x: x["count"] > 0).alias("counters"),
    )


def estimate_frequent_places(
    summary: DataFrame, min_share: float, capacity: int
) -> DataFrame:
    """Return each ``place`` that may reach ``min_share`` of the ``total``, with its ``estimate``.

    There are no false negatives, and false positives fall short of the threshold by at most the
    summary's error bound.
    """
    counters = summary.select("total", F.inline("counters"))
    is_candidate = F.col("count") >= (min_share - 1 / capacity) * F.col("total")
    return counters.filter(is_candidate).select(
        "place", F.col("count").alias("estimate"), "total"
    )


def build_daily_incident_sketches(
    records: DataFrame, key: str, log_buckets: int = 14
) -> DataFrame:
    """Count ``records`` with an ID and build a ``sketch`` of the IDs per key and ``batch_date``.

    A HyperLogLog sketch with 2**14 buckets takes at most 16 kB and has a standard error under 1%.
    """
    by_key_and_date = records.filter("incident_id IS NOT NULL").groupBy(
        key, F.col("received_at").cast("date").alias("batch_date")
    )
    sketches = by_key_and_date.agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("incident_id", log_buckets).alias("sketch"),
    )
    return sketches.withColumn("batch_date", F.col("batch_date").cast("string"))


def estimate_distinct_incidents(sketches: DataFrame, key: str) -> DataFrame:
    """Estimate distinct incidents per key and ``period`` (a date or ``all``) from daily sketches."""
    periods = sketches.withColumn(
        "period", F.explode(F.array("batch_date", F.lit("all")))
    )
    return periods.groupBy(key, "period").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
    )


def delivery_latency_quantiles(
    messages: DataFrame, batch_seconds: int = HOUR, accuracy: int = 10_000
) -> DataFrame:
    """Compute the p50, p95, p99 and maximum message bus latency per batch, in microseconds.

    Each quantile is an observed latency, with a rank error of at most ``1 / accuracy`` of the
    batch's deliveries.
    """
    latency = microseconds_between(F.col("published_at"), F.col("received_at"))
    percentiles = (50, 95, 99)
    batches = messages.groupBy(
        batch_start("received_at", batch_seconds).alias("start")
    ).agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx(latency, [p / 100 for p in percentiles], accuracy).alias(
            "quantiles"
        ),
        F.max(latency).alias("max_us"),
    )
    quantiles = [
        F.col("quantiles")[i].alias(f"p{p}_us") for i, p in enumerate(percentiles)
    ]
    return batches.select(
        format_timestamp("start").alias("time"), "deliveries", *quantiles, "max_us"
    )
