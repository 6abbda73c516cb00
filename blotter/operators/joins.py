"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from blotter.storage.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_group_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's aggregates, tolerating heavily skewed groups.

    When joined directly, an aggregate keeps its partitioning, which prevents adaptive query
    execution from splitting the hot key. Once materialized, it is broadcast if its actual size
    allows, and otherwise uses a plain shuffle join whose skewed partitions Spark can split.
    """
    return df.join(materialize(summary, "summary"), list(join_keys))
