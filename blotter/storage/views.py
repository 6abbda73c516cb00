"""Expose the metric tables as Spark catalog views, for consumers that don't use this package.

Each view selects from the currently committed directories, so refreshing it rewrites no data. Other
applications can query the views through a shared catalog, such as a Hive metastore.
"""

from pyspark.sql import SparkSession

from blotter.metrics import filter_key_metrics
from blotter.settings import Settings
from blotter.storage.tables import batch_table, totals_table
from blotter.storage.warehouse import Snapshot, Table, Warehouse

# Both queries read two CTEs: ``starting`` (base rows, null ``commit``) and ``changes`` (deltas).
_BATCH_VIEW_SQL = """
    SELECT {columns} FROM starting UNION ALL
    SELECT {columns} FROM (SELECT *, max(commit) OVER (PARTITION BY time) AS latest FROM changes)
    WHERE commit = latest"""
_TOTALS_VIEW_SQL = """
    SELECT {key}, sum(count) AS count,
        coalesce(max(time) FILTER (WHERE commit IS NOT NULL), max(time)) AS time
    FROM (SELECT * FROM starting UNION ALL SELECT * FROM changes) GROUP BY {key}"""


def publish_views(spark: SparkSession, settings: Settings) -> None:
    """Create or refresh the views in ``settings.dataset``, if set, from the latest snapshot.

    ``<dataset>.<metric>`` holds running totals and ``<dataset>.<metric>_batch`` per-batch rows.
    Up-to-date views are skipped, because defining a view lists its directories and opens its files.
    """
    if settings.dataset is None:
        return
    snapshot = Warehouse(spark, settings.warehouse).snapshot()
    views = [
        (f"{m.name}_batch", batch_table(m), _BATCH_VIEW_SQL) for m in settings.metrics
    ]
    views += [
        (m.name, totals_table(m), _TOTALS_VIEW_SQL)
        for m in filter_key_metrics(settings.metrics)
    ]
    location = f"{settings.warehouse}/_dataset".replace("\\", "\\\\").replace(
        "'", "\\'"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{settings.dataset}` LOCATION '{location}'"
    )
    for name, table, template in views:
        if snapshot.has(table):
            quoted_cols = [f"`{column}`" for column in table.schema.names]
            select_sql = template.format(
                columns=", ".join(quoted_cols), key=quoted_cols[0]
            )
            view = f"`{settings.dataset}`.`{name}`"
            query = f"{_parts(snapshot, table)} {select_sql}"
            if not _view_matches_query(spark, view, query):
                spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def _view_matches_query(spark: SparkSession, view: str, query: str) -> bool:
    if not spark.catalog.tableExists(view):
        return False
    return (
        spark.sql(f"SHOW CREATE TABLE {view}")
        .first()[0]
        .rstrip()
        .endswith(f"AS {query}")
    )


def _parts(snapshot: Snapshot, table: Table) -> str:
    def build_scan_sql(directory: str, commit_expr: str) -> str:
        path = f"{snapshot.root}/{directory}".replace("`", "``")
        casts = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in table.schema
        )
        return f"SELECT {', '.join(casts)}, {commit_expr} FROM parquet.`{path}`"

    # Start each CTE with an empty SELECT that defines the column names, even if there are no files.
    null_cols = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in table.schema
    )
    base_sql = changes_sql = (
        f"SELECT {', '.join(null_cols)}, string(NULL) AS commit WHERE false"
    )
    base_dir, *change_dirs = snapshot.folders(table)
    if base_dir:
        base_sql += f" UNION ALL {build_scan_sql(base_dir, 'NULL')}"
    if change_dirs:
        commits = ", ".join(
            f"'{directory.split('commit=')[1]}'" for directory in change_dirs
        )
        changes_sql += f" UNION ALL {build_scan_sql(table.name, 'commit')} WHERE commit IN ({commits})"
    return f"WITH starting AS ({base_sql}), changes AS ({changes_sql})"
