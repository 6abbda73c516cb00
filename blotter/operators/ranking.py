"""Top-N and ranking operators that avoid shuffling an entire group or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.storage.scratch import materialize


def order_by_count_desc(key: str, count_col: str = "count") -> list[Column]:
    """Return the ranking order: count descending, then key in code point order with nulls first."""
    return [F.desc(count_col), F.asc(key)]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, by default 1000), so each task shuffles at
    most ``n`` rows even for a very large group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def max_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, treating null as lowest."""
    return top_n_per_group(df, [key], [F.desc(column) for column in order_by], 1).drop(
        "rank"
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str = "rank",
    per_metric: bool = False,
) -> DataFrame:
    """Add 1-based row numbers following a total order, globally or within each ``metric``.

    A window function would do this in a single task. Instead, rows are range-partitioned and
    numbered within each partition, and only the partition sizes are combined to compute offsets.
    """
    group_cols = ["metric"] if per_metric else []
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(position_cols), "ranges"
    )

    partition_stats = sorted_df.groupBy("_range", *group_cols).agg(
        F.count("*").alias("size"), F.min("_position").alias("start")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - F.col("size")
    offsets = partition_stats.select(
        "_range", *group_cols, (preceding_rows + 1 - F.col("start")).alias("_shift")
    )
    # Safe to broadcast: at most one row per shuffle partition and metric, regardless of data size.
    joined = sorted_df.join(F.broadcast(offsets), ["_range", *group_cols])
    return joined.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )
