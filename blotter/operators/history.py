"""Reconstruct the streaming job's per-batch state and output from historical records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import (
    HOUR,
    batch_start,
    to_epoch_seconds,
    format_timestamp,
    to_utc_ntz,
)
from blotter.metrics import ConditionCount, KeyCount
from blotter.operators.counts import top_n_per_batch, count_per_batch, tally
from blotter.operators.ranking import (
    order_by_count_desc,
    add_row_numbers,
    top_n_per_group,
)
from blotter.operators.timeline import RunningAggregate, with_preceding_aggregates

_INTERVALS_PER_CHUNK = 100_000


def running_totals(
    records: DataFrame, field: str, batch_seconds: int = HOUR
) -> DataFrame:
    """Compute each value's running total after every batch in which it appears.

    Returns the field, ``time``, ``added``, ``count`` and the value's ``previous_time``. The window
    runs over one row per batch, regardless of how many records the value has.
    """
    time_window = Window.partitionBy(field).orderBy("start")
    return count_per_batch(records, field, batch_seconds).select(
        field,
        format_timestamp("start").alias("time"),
        F.col("count").alias("added"),
        F.sum("count").over(time_window).alias("count"),
        format_timestamp(F.lag("start").over(time_window)).alias("previous_time"),
    )


def running_top_n(
    records: DataFrame, metric: KeyCount, batch_seconds: int = HOUR
) -> DataFrame:
    """Return the top N non-null values by running total after each batch; ``entered`` flags new ones.

    Totals never decrease, so a value in the top N after a batch was either there before or is in
    the top N of the values that the batch updated. Only these bounded leaderboards are carried
    forward, never the full set of values.
    """
    field, top_n = metric.field, metric.top_n
    totals = running_totals(records, field, batch_seconds)
    # Nulls are excluded from the leaderboard, but their rows preserve batches with only nulls.
    order = [F.col(field).isNull(), *order_by_count_desc(field)]
    entry = F.struct((-F.col("count")).alias("minus_count"), F.col(field).alias("name"))
    batch_candidates = (
        top_n_per_group(totals, ["time"], order, top_n)
        .groupBy("time")
        .agg(F.collect_list(F.when(F.col(field).isNotNull(), entry)).alias("board"))
    )
    leaderboards = with_preceding_aggregates(
        batch_candidates,
        RunningAggregate(
            "board",
            F.collect_list,
            lambda entry_lists: _top_entries(F.flatten(entry_lists), top_n),
        ),
    )
    ranked_entries = F.posexplode(
        _top_entries(F.concat("earlier_board", "board"), top_n)
    ).alias("index", "entry")
    return leaderboards.select("time", "earlier_board", ranked_entries).select(
        "time",
        (F.col("index") + 1).alias("rank"),
        F.col("entry.name").alias(field),
        (-F.col("entry.minus_count")).alias("count"),
        (~F.array_contains("earlier_board.name", F.col("entry.name"))).alias("entered"),
    )


def condition_history(
    records: DataFrame, metric: ConditionCount, batch_seconds: int = HOUR
) -> DataFrame:
    """Return ``records``, ``count`` and ``running_count`` per batch interval, zero-filling gaps."""
    batches = records.groupBy(
        batch_start("received_at", batch_seconds).alias("start")
    ).agg(
        F.count("*").alias("records"),
        F.count(F.when(metric.counts(), 1)).alias("count"),
    )
    batches = batches.withColumns(
        {"time": format_timestamp("start"), "start": to_epoch_seconds(F.col("start"))}
    )
    # Each batch also generates the rows for the empty intervals since the previous batch.
    gap_start = F.coalesce(F.col("earlier_start") + batch_seconds, "start")
    batches = with_preceding_aggregates(
        batches, RunningAggregate("count", F.sum), RunningAggregate("start", F.max)
    )
    # Fill gaps in chunks to bound the array size, even for a gap of centuries.
    chunk_seconds = batch_seconds * _INTERVALS_PER_CHUNK
    chunks = batches.withColumn(
        "from", F.explode(F.sequence(gap_start, "start", F.lit(chunk_seconds)))
    )
    chunk_end = F.least(F.col("from") + chunk_seconds - batch_seconds, "start")
    interval_start = F.explode(F.sequence("from", chunk_end, F.lit(batch_seconds)))
    intervals = chunks.withColumn("second", interval_start)
    has_records = F.col("second") == F.col("start")
    count = F.when(has_records, F.col("count")).otherwise(0)
    return intervals.select(
        format_timestamp(to_utc_ntz(F.timestamp_seconds("second"))).alias("time"),
        F.when(has_records, F.col("records")).otherwise(0).alias("records"),
        count.alias("count"),
        (F.coalesce("earlier_count", F.lit(0)) + count).alias("running_count"),
    )


def truncation_error(
    records: DataFrame, metrics: Sequence[KeyCount], batch_seconds: int = HOUR
) -> DataFrame:
    """Compare each value's true count and rank with those after per-batch top-N truncation."""
    tallies = tally(records, metrics, batch_seconds)
    true_counts = tallies.withColumns(
        {"true_count": F.col("count"), "stored_count": F.lit(0)}
    )
    stored_counts = top_n_per_batch(tallies, metrics).withColumns(
        {"true_count": F.lit(0), "stored_count": F.col("count")}
    )
    comparison = (
        true_counts.unionByName(stored_counts.drop("rank"))
        .groupBy("metric", "place")
        .agg(
            F.sum("true_count").alias("true_count"),
            F.sum("stored_count").alias("stored_count"),
        )
        .withColumn("lost", F.col("true_count") - F.col("stored_count"))
    )
    for prefix in ("true", "stored"):
        order = order_by_count_desc("place", f"{prefix}_count")
        comparison = add_row_numbers(
            comparison, order, f"{prefix}_rank", per_metric=True
        )
    return comparison


def cut_coverage(
    records: DataFrame,
    metrics: Sequence[KeyCount],
    top_n_values: Sequence[int],
    batch_seconds: int = HOUR,
) -> DataFrame:
    """Compute storage cost (``stored_rows``) and coverage (``stored_records``) per metric and ``top_n``.

    Tied values are interchangeable here, so only each batch's distinct counts are sorted. A batch
    of ``n`` records has at most ``sqrt(2 * n)`` distinct counts.
    """
    tallies = tally(records, metrics, batch_seconds)
    count_histogram = tallies.groupBy("metric", "time", "count").agg(
        F.count("*").alias("places")
    )
    count_window = Window.partitionBy("metric", "time").orderBy(F.desc("count"))
    ranked = count_histogram.withColumn(
        "ahead", F.sum("places").over(count_window) - F.col("places")
    )
    exploded = ranked.withColumn("top_n", F.explode(F.lit(list(top_n_values))))
    retained_rows = F.expr("least(greatest(top_n - ahead, 0), places)")
    stored_records = F.sum(retained_rows * F.col("count"))
    return exploded.groupBy("metric", "top_n").agg(
        F.sum(retained_rows).alias("stored_rows"),
        stored_records.alias("stored_records"),
        (stored_records / F.expr("sum(places * count)")).alias("stored_share"),
    )


def _top_entries(entries: Column, n: int) -> Column:
    """Return the top ``n`` entries, deduplicated by name and keeping each name's highest count."""

    def add_entry(acc: Column, entry: Column) -> Column:
        should_add = (F.size(acc) < n) & ~F.array_contains(acc["name"], entry["name"])
        return F.when(should_add, F.array_append(acc, entry)).otherwise(acc)

    empty = F.array().cast("array<struct<minus_count: bigint, name: string>>")
    return F.aggregate(F.sort_array(entries), empty, add_entry)
