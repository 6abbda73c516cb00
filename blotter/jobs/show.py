"""The ``show`` job: report the top values and the overall counts from the stored metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.metrics import ConditionCount, KeyCount, Metric, filter_condition_metrics
from blotter.operators.counts import filter_by_metrics, sum_counts
from blotter.operators.joins import union_all
from blotter.operators.ranking import order_by_count_desc, top_n_per_group
from blotter.settings import Mode, Settings
from blotter.storage.tables import batch_table, totals_table
from blotter.storage.warehouse import Snapshot


def build_report(snapshot: Snapshot, mode: Mode, settings: Settings) -> DataFrame:
    """Build a report with one section per metric.

    The columns are ``metric``, ``rank``, ``heading``, ``place``, ``count`` and ``time``.

    In ``batch`` mode, a value's count is the sum of its per-batch rows. Each batch was truncated
    before it was stored, so the sum is a lower bound. In ``all`` mode, the running totals are
    reported as stored, with their timestamps. A condition's count is the sum over all batches, or
    null if no batch has run.
    """
    sort_order = [*order_by_count_desc("place"), F.desc("time")]
    sections = [
        _read_report_candidates(snapshot, mode, metric)
        .orderBy(*sort_order)
        .limit(settings.report_rows)
        .withColumns(
            {"metric": F.lit(metric.name), "heading": F.lit(_get_heading(metric))}
        )
        for metric in _get_report_metrics(mode, settings)
    ]
    ranked_df = top_n_per_group(
        union_all(sections), ["metric"], sort_order, settings.report_rows
    )
    return ranked_df.select("metric", "rank", "heading", "place", "count", "time")


def show(snapshot: Snapshot, mode: Mode, settings: Settings) -> DataFrame:
    """Print each report section under its heading and return the printed rows.

    The tables are read once, and all sections reflect the same commit.
    """
    arrow_table = build_report(snapshot, mode, settings).toArrow().sort_by("rank")
    report_df = snapshot.spark.createDataFrame(arrow_table)
    for metric in _get_report_metrics(mode, settings):
        section_df = filter_by_metrics(report_df, [metric]).select(
            *_get_display_columns(mode, metric)
        )
        section_df.show(settings.report_rows, truncate=False)
    return report_df


def _read_report_candidates(
    snapshot: Snapshot, mode: Mode, metric: Metric
) -> DataFrame:
    if isinstance(metric, ConditionCount):
        counts_df = sum_counts(snapshot.read(batch_table(metric)))
        return counts_df.selectExpr(
            "string(NULL) AS place", "count", "string(NULL) AS time"
        )
    if mode is Mode.ALL:
        return snapshot.read(totals_table(metric)).withColumnRenamed(
            metric.field, "place"
        )
    counts_df = sum_counts(snapshot.read(batch_table(metric)), metric.field)
    return counts_df.selectExpr(
        f"{metric.field} AS place", "count", "string(NULL) AS time"
    )


def _get_display_columns(mode: Mode, metric: Metric) -> list[Column | str]:
    if not isinstance(metric, KeyCount):
        return [F.col("count").alias(_get_heading(metric))]
    display_cols = [F.col("place").alias(_get_heading(metric)), "count"]
    return [*display_cols, "time"] if mode is Mode.ALL else display_cols


def _get_report_metrics(mode: Mode, settings: Settings) -> list[Metric]:
    metrics = (
        filter_condition_metrics(settings.metrics)
        if mode is Mode.STATUS
        else list(settings.metrics)
    )
    if not metrics:
        raise ValueError(f"mode {mode} reports none of the configured metrics")
    return metrics


def _get_heading(metric: Metric) -> str:
    return metric.heading or f"{metric.name}: "
