"""Running aggregates over batch times that avoid processing the full history in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.storage.scratch import materialize

# Lengths of the timestamp string prefixes that identify the day and the year.
_CALENDAR_LEVELS = (len("yyyy-MM-dd"), len("yyyy"))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding batches, computed as ``finish(aggregate(column))``.

    It must be decomposable, like a sum or a maximum: aggregating partial results must give the
    same result as aggregating the underlying rows.
    """

    column: str
    aggregate: Callable[[str], Column]
    finish: Callable[[Column], Column] = lambda result: result


def with_preceding_aggregates(
    batches: DataFrame, *aggregates: RunningAggregate
) -> DataFrame:
    """Add an ``earlier_<column>`` column for each aggregate. Expects one row per ``time``.

    Each day is aggregated independently and seeded with the aggregate of all preceding days, which
    is computed the same way from yearly aggregates. No task processes more than one day's batches,
    one year's days or one row per year.
    """
    return _aggregate_preceding_by_level(
        materialize(batches, "timeline"), aggregates, _CALENDAR_LEVELS
    )


def _aggregate_preceding_by_level(
    df: DataFrame, aggregates: Sequence[RunningAggregate], prefix_lengths: Sequence[int]
) -> DataFrame:
    if not prefix_lengths:
        return _aggregate_preceding(df, aggregates)
    period = F.substring("time", 1, prefix_lengths[0])
    period_aggregates = df.groupBy(period.alias("time")).agg(
        *(agg.finish(agg.aggregate(agg.column)).alias(agg.column) for agg in aggregates)
    )
    # A seed row's time is just the period prefix, so it sorts before the other rows of its period.
    seed_rows = _aggregate_preceding_by_level(
        period_aggregates, aggregates, prefix_lengths[1:]
    ).select(
        "time",
        *(F.col(f"earlier_{agg.column}").alias(agg.column) for agg in aggregates),
    )
    seeded_df = df.unionByName(seed_rows, allowMissingColumns=True)
    return _aggregate_preceding(seeded_df, aggregates, period).filter(
        F.length("time") > prefix_lengths[0]
    )


def _aggregate_preceding(
    df: DataFrame, aggregates: Sequence[RunningAggregate], *partition_cols: Column
) -> DataFrame:
    time_window = Window.partitionBy(*partition_cols).orderBy("time")
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            f"earlier_{agg.column}": agg.finish(
                agg.aggregate(agg.column).over(preceding_window)
            )
            for agg in aggregates
        }
    )
