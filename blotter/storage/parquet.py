"""Read and write plain Parquet tables stored at ``<base_dir>/<name>.parquet``."""

from contextlib import suppress

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.session import session_defaults, session_settings
from blotter.storage import files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# AQE coalesces partitions by size, which would leave one task to open hundreds of small files.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}
# Avoids sorting all rows by partition column when each task writes only one or two partitions.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Each task reads at most four files and may keep five writers open, so it never has to sort.
_PER_FILE_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.maxConcurrentOutputFileWriters": "5",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table with an explicit schema."""
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write a new table and read it back. Fail if the table already exists."""
    df.write.parquet(table_path(base_dir, name))
    return read_table(df.sparkSession, base_dir, name, df.schema)


def write_clean_and_quarantine(
    df: DataFrame, is_invalid: Column, base_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write new ``table=clean`` and ``table=quarantine`` tables in a single pass and return both."""
    labelled_df = df.withColumn(
        "table", F.when(is_invalid, "quarantine").otherwise("clean")
    )
    with session_defaults(df.sparkSession, UNSORTED_WRITE_CONF):
        labelled_df.write.partitionBy("table").parquet(base_dir)
    clean_df, quarantine_df = (
        read_if_exists(df.sparkSession, f"{base_dir}/table={name}", df.schema)
        for name in ("clean", "quarantine")
    )
    return clean_df, quarantine_df


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, so reruns are idempotent."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


def rebalance_and_overwrite_partitions(
    df: DataFrame, path: str, *partition_cols: str, grouped: bool = False
) -> None:
    """Like :func:`overwrite_partitions`, but write one file per small partition and split large ones.

    Set ``grouped`` if each input file belongs to a single output partition. This skips the shuffle:
    the task that reads a file, or a split of a large one, also writes it.
    """
    spark = df.sparkSession
    if grouped:
        output_df = df
        conf_context = session_settings(spark, _PER_FILE_TASKS_CONF)
    else:
        output_df = df.hint("rebalance", *partition_cols)
        conf_context = session_defaults(spark, _SMALL_PARTITIONS_CONF)
    with conf_context:
        if files.exists(spark, path):
            overwrite_partitions(output_df, path, *partition_cols)
        else:
            # Dynamic overwrite moves every partition a second time, which an initial load can skip.
            output_df.write.partitionBy(*partition_cols).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
    return create_empty_df(spark, schema)


def list_files(spark: SparkSession, path: str, *partition_cols: str) -> DataFrame:
    """List the ``path``, ``length`` and partition values of a table's files without opening them."""
    schema = ", ".join(
        [_BINARY_FILE_SCHEMA, *(f"{name} string" for name in partition_cols)]
    )
    if files.exists(spark, path):
        files_df = spark.read.schema(schema).load(path, "binaryFile")
        # With no files, partition discovery finds nothing and Spark rejects the partition columns.
        with suppress(IllegalArgumentException):
            if not files_df.isEmpty():
                return files_df.select("path", "length", *partition_cols)
    return create_empty_df(spark, StructType.fromDDL(schema)).select(
        "path", "length", *partition_cols
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<{schema.simpleString()}>)) LIMIT 0"
    )
