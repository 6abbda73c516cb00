"""Untruncated counts backing the per-batch tables, in Parquet partitioned by date and step.

Late records need the full counts, because a top-N result cannot be updated from the top N alone.
Spark's state store is unsuitable: any batch may still receive records, so no watermark could evict
the counts, and like the tables they must outlive the checkpoint. Steps never overwrite each other.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import extract_date
from blotter.operators.counts import sum_counts
from blotter.schema import columns
from blotter.storage import files
from blotter.storage.parquet import rebalance_and_overwrite_partitions
from blotter.storage.steps import Step, filter_up_to_steps

_KEY_COLUMNS = ("metric", "time", "place")
_SCHEMA = columns(
    metric="string",
    time="string",
    place="string",
    count="long",
    batch_date="string",
    step="string",
)


class Ledger:
    """Stores count deltas per step. A batch's counts are the sum of its deltas across all steps."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.path = f"{warehouse}/tallies"

    def add(self, counts_df: DataFrame, step: Step) -> None:
        """Write a step's counts, overwriting its previous output."""
        output_df = step.mark(counts_df).withColumn("batch_date", extract_date("time"))
        rebalance_and_overwrite_partitions(
            output_df.select(*_SCHEMA.names), self.path, "batch_date", "step"
        )

    def whole_batches(self, counts_df: DataFrame, step: Step) -> DataFrame:
        """Return a step's counts plus those stored by other steps for the same metrics and batches."""
        if (stored_df := self._entered_for(counts_df)) is None:
            return counts_df
        other_steps_df = stored_df.filter(F.col("step") != str(step)).select(
            *counts_df.columns
        )
        return sum_counts(counts_df.union(other_steps_df), *_KEY_COLUMNS)

    def correct_to(self, counts_df: DataFrame, last_steps: Mapping[str, int]) -> None:
        """Write correction deltas so the stored counts for these batches sum to ``counts_df``.

        Steps after their writer's entry in ``last_steps`` are pending replay and still add on top.
        """
        if (stored_df := self._entered_for(counts_df)) is not None:
            negated_df = filter_up_to_steps(stored_df, last_steps).selectExpr(
                *_KEY_COLUMNS, "-count AS count"
            )
            counts_df = sum_counts(counts_df.unionByName(negated_df), *_KEY_COLUMNS)
        self.add(
            counts_df.filter("count != 0"), Step(f"recount_{uuid.uuid4().hex[:12]}")
        )

    def _entered_for(self, counts_df: DataFrame) -> DataFrame | None:
        """Read the stored counts for the metrics and batches in ``counts_df``.

        Collects one row per date to the driver so that only the matching partitions are listed.
        """
        if not files.exists(self.spark, self.path):
            return None
        date_rows = counts_df.select(extract_date("time")).distinct().collect()
        partition_paths = (f"{self.path}/batch_date={date}" for (date,) in date_rows)
        if not (
            existing_paths := [
                path for path in partition_paths if files.exists(self.spark, path)
            ]
        ):
            return None
        stored_df = (
            self.spark.read.schema(_SCHEMA)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
        return stored_df.join(
            counts_df.select("metric", "time").distinct(), ["metric", "time"], "semi"
        )
