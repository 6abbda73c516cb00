"""Working folders under ``spark.checkpoint.dir``, which every executor can reach and outlives."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from blotter.session import session_defaults
from blotter.storage import files
from blotter.storage.parquet import write_table

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. It is not cleaned up, because results are read from it lazily."""
    return f"{_get_scratch_root(spark).rstrip('/')}/blotter/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and write it to a scratch table that survives executor loss.

    This truncates the lineage and, unlike ``checkpoint()``, gives the planner accurate size stats.
    """
    return _write(df, new_scratch_path(df.sparkSession, label), label)


def materialize_bucketed(df: DataFrame, bucket_col: str, label: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``bucket_col`` so later joins on it avoid a shuffle.

    Uses one bucket per shuffle partition. Bucketed writes require the catalog, so the table is
    registered temporarily. Dropping it keeps the files, and the returned DataFrame stays valid.
    """
    spark = df.sparkSession
    table_name = f"blotter_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(num_buckets, bucket_col).write.bucketBy(
        num_buckets, bucket_col
    )
    try:
        with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            writer.saveAsTable(
                table_name, "parquet", path=new_scratch_path(spark, label)
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    scratch_dir = new_scratch_path(spark, label)
    table_ids = count()
    try:
        yield lambda df: _write(df, scratch_dir, f"table-{next(table_ids)}")
    finally:
        files.delete_folder(spark, scratch_dir)


def _write(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(df, base_dir, name)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()
