"""Metric table definitions and conversions between their stored schemas and metric counts.

=====================  =========================  ==================================
table                  columns                    contents
=====================  =========================  ==================================
``<metric>_batch``     [field,] count, time       each batch's top values, or its
                                                  count of rows matching a condition
``<metric>_totals``    field, count, time         running totals; no nulls
``<metric>_staging``   field, count, time         counts pending merge
``null_key_counts``    metric, count, time        null-key counts left out of totals
=====================  =========================  ==================================
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from blotter.metrics import KeyCount, Metric
from blotter.operators.counts import filter_by_metrics
from blotter.operators.joins import union_all
from blotter.operators.totals import merge_totals
from blotter.schema import columns
from blotter.storage.warehouse import Snapshot, Table, append_rows

NULL_KEY_COUNTS = Table(
    "null_key_counts", columns(metric="string", count="long", time="string")
)


def batch_table(metric: Metric) -> Table:
    """Define a metric's per-batch table.

    Merging appends batches. If late records cause a batch to be merged again, its latest commit
    replaces the earlier rows. The table's initial contents are never modified.
    """

    def merge(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        versions_df = changes_df.selectExpr(
            "*", "max(commit) OVER (PARTITION BY time) AS _latest"
        )
        return append_rows(
            stored_df, versions_df.filter("commit = _latest").drop("_latest")
        )

    return Table(f"{metric.name}_batch", _stored_schema(metric), merge)


def totals_table(metric: KeyCount) -> Table:
    """Define a metric's running totals table. Merging sums the counts."""
    schema = StructType(
        [
            StructField(field.name, field.dataType, False)
            for field in _stored_schema(metric)
        ]
    )
    return Table(
        f"{metric.name}_totals",
        schema,
        lambda stored_df, changes_df: merge_totals(stored_df, changes_df, metric.field),
    )


def totals_tables(metrics: Sequence[KeyCount]) -> list[Table]:
    """Return all tables that :func:`split_into_totals_tables` populates for these metrics."""
    return [*map(totals_table, metrics), NULL_KEY_COUNTS] if metrics else []


def staging_table(metric: KeyCount) -> Table:
    """Define the staging table for batch counts not yet merged into the totals. Merging appends."""
    return Table(f"{metric.name}_staging", _stored_schema(metric))


def define_sum_table(
    name: str, keys: Sequence[str], sums: Sequence[str], latest: Sequence[str] = ()
) -> Table:
    """Define a table with one row per key. Merging sums ``sums`` and takes the max of ``latest``."""

    def merge(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        agg_exprs = [
            *(F.sum(c).alias(c) for c in sums),
            *(F.max(c).alias(c) for c in latest),
        ]
        return append_rows(stored_df, changes_df).groupBy(*keys).agg(*agg_exprs)

    column_types = {
        column: "long" if column in sums else "string"
        for column in (*keys, *sums, *latest)
    }
    return Table(name, columns(**column_types), merge)


def split_into_batch_tables(
    counts_df: DataFrame, metrics: Sequence[Metric]
) -> dict[Table, DataFrame]:
    """Split metric counts into one DataFrame for each per-batch table."""
    return {
        batch_table(metric): _to_stored_rows(counts_df, metric) for metric in metrics
    }


def split_into_totals_tables(
    counts_df: DataFrame, metrics: Sequence[KeyCount]
) -> dict[Table, DataFrame]:
    """Split metric counts by totals table, routing null keys to ``null_key_counts``."""
    keyed_dfs = [
        _to_stored_rows(counts_df.filter("place IS NOT NULL"), metric)
        for metric in metrics
    ]
    null_key_df = filter_by_metrics(counts_df, metrics).filter("place IS NULL")
    return dict(
        zip(
            totals_tables(metrics),
            [*keyed_dfs, null_key_df.select("metric", "count", "time")],
        )
    )


def read_metric_counts(
    snapshot: Snapshot, get_table: Callable[[Metric], Table], metrics: Sequence[Metric]
) -> DataFrame:
    """Read the metrics' per-batch, totals or staging tables and union them as metric counts."""
    return union_all(
        _to_metric_counts(snapshot.read(get_table(metric)), metric)
        for metric in metrics
    )


def _stored_schema(metric: Metric) -> StructType:
    key_field = {metric.field: "string"} if isinstance(metric, KeyCount) else {}
    return columns(**key_field, count="long", time="string")


def _to_stored_rows(counts_df: DataFrame, metric: Metric) -> DataFrame:
    key_exprs = [f"place AS {metric.field}"] if isinstance(metric, KeyCount) else []
    return filter_by_metrics(counts_df, [metric]).selectExpr(
        *key_exprs, "count", "time"
    )


def _to_metric_counts(stored_df: DataFrame, metric: Metric) -> DataFrame:
    key_expr = metric.field if isinstance(metric, KeyCount) else "string(NULL)"
    return stored_df.selectExpr(
        f"'{metric.name}' AS metric", "time", f"{key_expr} AS place", "count"
    )
