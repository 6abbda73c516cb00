"""Steps: the unit of work for exactly-once writes in this package."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.storage import files
from blotter.storage.parquet import list_files, read_if_exists, overwrite_partitions

# Holds a marker file for each completed step of a side output table, recording its file count.
_COMPLETION_LOG_DIR = "_logs/complete"


@dataclass(frozen=True)
class Step:
    """Identifies a stream's micro-batch or a one-off load. Replays reuse the writer and number."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``step`` column. Partitioning by it lets a replay overwrite only its own rows."""
        return df.withColumn("step", F.lit(str(self)))


def filter_up_to_steps(df: DataFrame, last_steps: Mapping[str, int]) -> DataFrame:
    """Drop rows whose ``step`` is later than their writer's entry in ``last_steps``."""
    step_number = F.substring_index("step", "-", -1).cast("long")
    for writer, last_step in last_steps.items():
        df = df.filter(
            ~F.col("step").startswith(f"{writer}-") | (step_number <= last_step)
        )
    return df


@dataclass(frozen=True)
class SideOutputTable:
    """An append-only Parquet table at ``<base_dir>/<name>`` for a stream's side output."""

    name: str
    schema: StructType

    def append(self, base_dir: str, df: DataFrame, step: Step) -> None:
        """Append a step's rows. Replays keep existing files, as a stream may have listed them."""
        spark = df.sparkSession
        path = f"{base_dir}/{self.name}"
        if not files.exists(spark, f"{path}/step={step}"):
            rebalanced_df = df.selectExpr(*self.schema.names).hint("rebalance")
            overwrite_partitions(step.mark(rebalanced_df), path, "step")
        num_files = files.count_files(spark, f"{path}/step={step}")
        if num_files and not files.exists(
            spark, f"{path}/{_COMPLETION_LOG_DIR}/{step}"
        ):
            files.publish_text(
                spark, f"{path}/{_COMPLETION_LOG_DIR}/{step}", f"{step},{num_files}"
            )

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read all rows written so far."""
        return read_if_exists(spark, f"{base_dir}/{self.name}", self.schema)


def check_no_missing_files(spark: SparkSession, table_path: str) -> None:
    """Raise if a completed step of the side output table has fewer files than it logged."""
    if files.exists(spark, f"{table_path}/{_COMPLETION_LOG_DIR}"):
        expected_df = spark.read.csv(
            f"{table_path}/{_COMPLETION_LOG_DIR}", "step string, written long"
        )
        actual_df = list_files(spark, table_path, "step").groupBy("step").count()
        if (
            incomplete_step := expected_df.join(actual_df, "step", "left")
            .filter("nvl(count, 0) < written")
            .first()
        ):
            raise FileNotFoundError(
                f"files of {table_path}/step={incomplete_step['step']} are lost"
            )
