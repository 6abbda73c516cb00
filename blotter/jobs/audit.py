"""Jobs that reconcile the data archived, stored and acknowledged by ``calculate``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.metrics import STOLEN_OR_UNKNOWN, ConditionCount, filter_key_metrics
from blotter.operators.counts import compute_metric_contributions
from blotter.operators.joins import union_all
from blotter.settings import Settings
from blotter.storage.archive import Archive
from blotter.storage.parquet import list_files
from blotter.storage.steps import filter_up_to_steps
from blotter.storage.tables import batch_table, read_metric_counts, totals_table
from blotter.storage.warehouse import Snapshot, Warehouse
from blotter.streaming.calculate import RECEIPTS


def audit_archived_batches(
    spark: SparkSession, settings: Settings, metric: ConditionCount = STOLEN_OR_UNKNOWN
) -> DataFrame:
    """Return the ``archived`` record count and the metric's stored ``count`` per batch ``time``."""
    batch_sizes = (
        Archive(spark, settings.archive)
        .batch_sizes()
        .withColumnRenamed("records", "archived")
    )
    stored_counts = Warehouse(spark, settings.warehouse).read(batch_table(metric))
    return batch_sizes.join(stored_counts, "time", "left")


def audit_acknowledged_batches(
    spark: SparkSession, settings: Settings, metric: ConditionCount = STOLEN_OR_UNKNOWN
) -> DataFrame:
    """Extend :func:`audit_archived_batches` with a live job's ``acknowledged`` delivery counts.

    No data was lost if ``acknowledged`` equals ``rejected`` plus ``archived``.
    """
    receipts_by_batch = RECEIPTS.read(spark, settings.set_aside).groupBy("time")
    ack_counts = receipts_by_batch.agg(
        F.count("*").alias("acknowledged"), F.count("reason").alias("rejected")
    )
    return ack_counts.join(
        audit_archived_batches(spark, settings, metric), "time", "left"
    ).fillna(0)


def read_counted_records(archive: Archive, snapshot: Snapshot) -> DataFrame:
    """Read the full archive, excluding micro-batches not yet committed to the tables.

    Records are archived before they are counted, so the archive can be ahead of the tables while
    a job is running or after it fails.
    """
    return filter_up_to_steps(archive.whole_history(), snapshot.steps)


def reconcile_totals(spark: SparkSession, settings: Settings) -> DataFrame:
    """Compare ``stored`` totals with ``archived`` record counts per ``metric`` and ``place``.

    Counts the tables were seeded with have no archived records and show a positive ``difference``.
    """
    metrics = filter_key_metrics(settings.metrics)
    snapshot = Warehouse(spark, settings.warehouse).snapshot()
    stored_df = read_metric_counts(snapshot, totals_table, metrics)
    archived_df = compute_metric_contributions(
        read_counted_records(Archive(spark, settings.archive), snapshot), metrics
    )
    combined_df = stored_df.selectExpr(
        "metric", "place", "count AS stored", "0L AS archived"
    ).union(
        archived_df.dropna().selectExpr(
            "metric", "place", "0L AS stored", "count AS archived"
        )
    )
    totals_df = combined_df.groupBy("metric", "place").agg(
        *(F.sum(x).alias(x) for x in ("stored", "archived"))
    )
    return totals_df.selectExpr("*", "stored - archived AS difference")


def unused_files(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the ``path`` of every file that is safe to delete once active readers have finished."""
    unused_dfs = [Archive(spark, settings.archive).unused_files()]
    commit = F.col("commit")
    for name, folders in Warehouse(spark, settings.warehouse).snapshot().tables.items():
        if active_commits := [
            x.split("commit=")[1] for x in folders if x and "commit=" in x
        ]:
            # Skip newer folders, which may belong to an in-progress commit.
            is_outdated = ~commit.isin(active_commits) & (commit < max(active_commits))
            files_df = list_files(spark, f"{settings.warehouse}/{name}", "commit")
            unused_dfs.append(files_df.filter(is_outdated).select("path"))
    return union_all(unused_dfs)
