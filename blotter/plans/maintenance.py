"""Metric table maintenance: backfills, rebuilds, merges and repairs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs import maintenance
from blotter.jobs.take_over import migrate_tables
from blotter.metrics import CITIES, STANDARD_METRICS, STATES
from blotter.plans import shared_sql as sql
from blotter.settings import Settings
from blotter.sources.datasets import read_export, read_incidents
from blotter.storage.archive import Archive
from blotter.storage.scratch import new_scratch_path
from blotter.storage.tables import read_metric_counts, staging_table, totals_table
from blotter.storage.warehouse import Table, Warehouse


def backfill_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three per-batch tables from the full record history in one run."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "backfill"))
    incidents_df = read_incidents(spark, data_dir)
    backfilled_df = maintenance.backfill_batches(
        warehouse, incidents_df, STANDARD_METRICS
    )
    return backfilled_df.select("metric", "time", "rank", "place", "count")


BACKFILL_BATCH_METRICS_SQL = f"""
SELECT metric, time, rank, place, count FROM {sql.top_ten(sql.tallies("incidents"), "metric, time")}
"""


def rebuild_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild missing or unreliable state and city totals from the incident records."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "rebuild"))
    maintenance.rebuild_totals(
        warehouse, read_incidents(spark, data_dir), [STATES, CITIES]
    )
    totals_df = read_metric_counts(warehouse.snapshot(), totals_table, [STATES, CITIES])
    return totals_df.select("metric", "place", "count", "time")


REBUILD_TOTALS_SQL = f"FROM {sql.totals(sql.tallies('incidents'))}"


def merge_staged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged city counts into a copy of the city totals, and clear the staging copy."""
    warehouse = _copy_to_scratch_warehouse(
        spark, data_dir, [totals_table(CITIES), staging_table(CITIES)]
    )
    merged_df = maintenance.merge_staged(warehouse, CITIES)
    return merged_df.select(
        F.col("place").alias(CITIES.field), "count", "time", "action"
    )


MERGE_STAGED_TOTALS_SQL = """
WITH stored AS (
    SELECT city_or_county, sum(count)::BIGINT AS count, max(time) AS time
    FROM city_or_county_totals GROUP BY 1),
staged AS (
    SELECT city_or_county, sum(count)::BIGINT AS count, max(time) AS time
    FROM (SELECT DISTINCT * FROM city_or_county_staging WHERE city_or_county IS NOT NULL)
    GROUP BY 1)
SELECT city_or_county, coalesce(stored.count, 0) + coalesce(staged.count, 0) AS count,
    coalesce(staged.time, stored.time) AS time,
    CASE WHEN stored.time IS NULL THEN 'inserted' WHEN staged.time IS NULL THEN 'kept'
         ELSE 'updated' END AS action
FROM stored FULL JOIN staged USING (city_or_county)
"""


def load_landing_into_totals(
    spark: SparkSession, data_dir: str, batch_time: str = "2024-11-05 00:00:00"
) -> DataFrame:
    """Load the bulk export as one extra batch: archive it and add it to a copy of the totals."""
    warehouse = _copy_to_scratch_warehouse(
        spark, data_dir, map(totals_table, [STATES, CITIES])
    )
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    export_df = read_export(spark, data_dir)
    totals_df = maintenance.load_export(
        warehouse, archive, export_df, batch_time, [STATES, CITIES]
    )
    return totals_df.select("metric", "place", "added", "count", "time")


LOAD_LANDING_INTO_TOTALS_SQL = f"""
WITH loaded AS (
    SELECT metric, place, count(*) AS added
    FROM incident_landing UNPIVOT (place FOR metric IN (state, city_or_county)) GROUP BY ALL)
SELECT metric, place, coalesce(loaded.added, 0) AS added,
    coalesce(stored.count, 0) + coalesce(loaded.added, 0) AS count,
    if(loaded.added > 0, '2024-11-05 00:00:00', stored.time) AS time
FROM {sql.totals(sql.STORED_TOTALS)} AS stored FULL JOIN loaded USING (metric, place)
"""


def repair_replayed_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the per-batch tables without the duplicate rows appended by replayed batches."""
    target = Warehouse(spark, new_scratch_path(spark, "repair"))
    return maintenance.deduplicate_batch_tables(
        Warehouse(spark, data_dir), target, STANDARD_METRICS
    )


REPAIR_REPLAYED_APPENDS_SQL = (
    f"SELECT *, count(*) AS copies FROM {sql.STORED_BATCHES} GROUP BY ALL"
)


def daily_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the ever-growing per-batch tables into daily rows that produce the same report."""
    output_path = new_scratch_path(spark, "daily")
    return maintenance.fold_days(
        Warehouse(spark, data_dir), STANDARD_METRICS, output_path
    )


DAILY_METRIC_ROLLUP_SQL = f"""
SELECT metric, time[1:10] AS batch_date, place, sum(count)::BIGINT AS count,
    count(DISTINCT time) AS batches, max(time) AS time
FROM {sql.STORED_BATCHES} GROUP BY 1, 2, 3
"""


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the totals of city names that differ only in case, spacing or Unicode form."""
    output_path = new_scratch_path(spark, "spellings")
    return maintenance.consolidate_totals(
        Warehouse(spark, data_dir), CITIES, output_path
    )


PLACE_SPELLING_VARIANTS_SQL = """
SELECT trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') AS folded,
    first(name ORDER BY total DESC, name) AS city_or_county, count(*) AS spellings,
    sum(total)::BIGINT AS count, max(latest) AS time
FROM (
    SELECT city_or_county AS name, sum(count) AS total, max(time) AS latest
    FROM city_or_county_totals GROUP BY 1)
GROUP BY 1
"""


def take_over_local_time_tables(
    spark: SparkSession, data_dir: str, time_zone: str = "Australia/Sydney"
) -> DataFrame:
    """Migrate legacy metric tables, converting their local timestamps to UTC."""
    root = new_scratch_path(spark, "take_over")
    settings = Settings.under(root, earlier_warehouse=data_dir, earlier_zone=time_zone)
    return migrate_tables(spark, settings)


TAKE_OVER_LOCAL_TIME_TABLES_SQL = r"""
WITH stored(table_name, place, count, local_time) AS (
    SELECT 'state_batch', state, count, time FROM state_batch
    UNION ALL SELECT 'city_or_county_batch', city_or_county, count, time FROM city_or_county_batch
    UNION ALL SELECT 'gun_stolen_batch', NULL, count, time FROM gun_stolen_batch
    UNION ALL SELECT 'state_totals', state, count, time FROM state_totals
    UNION ALL SELECT 'city_or_county_totals', city_or_county, count, time FROM city_or_county_totals
    UNION ALL
    SELECT 'city_or_county_staging', city_or_county, count, time FROM city_or_county_staging),
parsed AS (
    SELECT *, try_strptime(local_time, '%Y-%m-%d %H:%M:%S') AS read,
        if(strftime(read, '%Y-%m-%d %H:%M:%S') = local_time AND year(read) >= 1970, read, NULL) AS t
    FROM stored),
readings AS (
    SELECT *,
        timezone('UTC', timezone('Australia/Sydney', t - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS early,
        timezone('UTC', timezone('Australia/Sydney', t + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS late,
        timezone('Australia/Sydney', timezone('UTC', early)) = t AS early_fits,
        timezone('Australia/Sydney', timezone('UTC', late)) = t AS late_fits
    FROM parsed)
SELECT table_name, place, count, local_time,
    coalesce(strftime(if(late_fits AND NOT early_fits, late, early), '%Y-%m-%d %H:%M:%S'),
        local_time) AS time,
    CASE WHEN t IS NULL THEN 'invalid' WHEN NOT (early_fits OR late_fits) THEN 'skipped'
        WHEN early_fits AND late_fits AND early <> late THEN 'ambiguous' ELSE 'plain' END AS verdict
FROM readings
"""


def _copy_to_scratch_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> Warehouse:
    scratch_warehouse = Warehouse(spark, new_scratch_path(spark, "tables"))
    maintenance.copy_tables(Warehouse(spark, data_dir), scratch_warehouse, tables)
    return scratch_warehouse
