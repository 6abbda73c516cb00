"""Streaming jobs other than ``calculate``, each run until the recorded feed is fully consumed."""

from pyspark.sql import DataFrame, SparkSession

from blotter.metrics import CITIES, STATES
from blotter.operators.sketches import estimate_frequent_places
from blotter.plans import shared_sql as sql
from blotter.settings import Settings
from blotter.sources.datasets import (
    read_incidents,
    get_recorded_bus_source,
    get_recorded_lines_source,
    get_recorded_incidents_source,
)
from blotter.sources.streams import Source
from blotter.storage.scratch import new_scratch_path
from blotter.storage.tables import read_metric_counts, totals_table
from blotter.storage.warehouse import Warehouse
from blotter.streaming import corrections, counters
from blotter.streaming.redelivery import start_distinct_totals
from blotter.streaming.runner import finish
from blotter.streaming.spikes import STATE_ALERTS, start_spike_alerts

_LATEST_REPORTS_SQL = f"""(
    FROM {sql.BUS_RECORDS} WHERE incident_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_id ORDER BY published_at DESC, message_id DESC, received_at DESC))"""


def stream_sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and stolen-or-unknown records by state in two-hour windows that slide hourly."""
    settings, warehouse = _create_scratch_deployment(
        spark, get_recorded_incidents_source(data_dir)
    )
    finish(counters.start_window_counts(spark, settings))
    return warehouse.read(counters.WINDOW_COUNTS)


STREAM_SLIDING_WINDOW_COUNTS_SQL = f"""
SELECT {sql.hour("start")} AS window_start, {sql.hour("start + INTERVAL 2 HOUR")} AS window_end,
    state, count(*) AS count, count(*) FILTER ({sql.IS_FLAGGED}) AS flagged
FROM (SELECT *, unnest([received_at, received_at - INTERVAL 1 HOUR]) AS start FROM incidents)
GROUP BY 1, 2, 3
"""


def combined_sources_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the message bus and the watched folder into a single table of state totals."""
    sources = get_recorded_bus_source(spark, data_dir), get_recorded_lines_source(
        spark, data_dir
    )
    settings, warehouse = _create_scratch_deployment(spark, *sources)
    finish(counters.start_source_totals(spark, settings))
    return warehouse.read(counters.source_totals_table(settings))


COMBINED_SOURCES_TOTALS_SQL = f"""
SELECT state, count(*) FILTER (by_bus) AS from_bus, count(*) FILTER (NOT by_bus) AS from_folder,
    count(*) AS count, {sql.hour("max(received_at)")} AS time
FROM (
    SELECT state, received_at, true AS by_bus FROM {sql.BUS_RECORDS}
    UNION ALL SELECT state, landed_at, false FROM {sql.LINE_RECORDS})
WHERE state IS NOT NULL GROUP BY state
"""


def stream_counts_without_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain state and city totals, deduplicating redelivered messages."""
    settings, warehouse = _create_scratch_deployment(
        spark, get_recorded_bus_source(spark, data_dir)
    )
    finish(start_distinct_totals(spark, settings))
    return read_metric_counts(
        warehouse.snapshot(), totals_table, [STATES, CITIES]
    ).drop("time")


STREAM_COUNTS_WITHOUT_REDELIVERY_SQL = f"""
SELECT metric, place, count(*) AS count
FROM (SELECT DISTINCT message_id, payload, state, city_or_county FROM {sql.BUS_RECORDS})
UNPIVOT (place FOR metric IN (state, city_or_county)) GROUP BY ALL
"""


def stream_publish_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late-arriving records by publish hour and state."""
    settings, warehouse = _create_scratch_deployment(
        spark, get_recorded_bus_source(spark, data_dir)
    )
    finish(counters.start_published_counts(spark, settings))
    return warehouse.read(counters.PUBLISHED_COUNTS)


STREAM_PUBLISH_HOUR_COUNTS_SQL = f"""
SELECT {sql.hour("published_at")} AS time, state,
    count(*) FILTER (received_at < date_trunc('hour', published_at) + INTERVAL 90 MINUTE)
        AS on_time,
    count(*) - on_time AS late
FROM {sql.BUS_RECORDS} GROUP BY 1, 2
"""


def stream_upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each incident's latest version: seed from the archive, then upsert the feed."""
    settings, warehouse = _create_scratch_deployment(
        spark, get_recorded_bus_source(spark, data_dir)
    )
    corrections.seed_incidents(warehouse, read_incidents(spark, data_dir))
    finish(corrections.start_upserts(spark, settings))
    return corrections.read_current_incidents(warehouse).select(
        "incident_id",
        "state",
        "city_or_county",
        "n_killed",
        "n_injured",
        "gun_stolen",
        "origin",
    )


STREAM_UPSERT_INCIDENTS_SQL = f"""
WITH archived AS (
    FROM incidents WHERE incident_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY incident_id ORDER BY received_at DESC,
        n_killed DESC, n_injured DESC, state DESC, city_or_county DESC, gun_stolen DESC)),
versions AS (
    SELECT *, 'archive' AS origin FROM archived
    UNION ALL BY NAME SELECT *, 'feed' AS origin FROM {_LATEST_REPORTS_SQL})
SELECT incident_id, state, city_or_county, n_killed, n_injured, gun_stolen, origin
FROM versions QUALIFY origin = max(origin) OVER (PARTITION BY incident_id)
"""


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain state totals where corrections replace earlier reports, even across states."""
    settings, warehouse = _create_scratch_deployment(
        spark, get_recorded_bus_source(spark, data_dir)
    )
    finish(corrections.start_corrected_totals(spark, settings))
    return corrections.read_corrected_totals(warehouse)


STREAM_CORRECTED_TOTALS_SQL = f"""
SELECT state, count(*) AS incidents, sum(greatest(n_killed, 0))::BIGINT AS killed,
    sum(greatest(n_injured, 0))::BIGINT AS injured
FROM {_LATEST_REPORTS_SQL} WHERE state IS NOT NULL GROUP BY state
"""


def stream_state_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a state's hourly count exceeds three times its trailing 24-hour mean."""
    settings, warehouse = _create_scratch_deployment(
        spark, get_recorded_incidents_source(data_dir)
    )
    finish(start_spike_alerts(spark, settings))
    return warehouse.read(STATE_ALERTS)


STREAM_STATE_SPIKES_SQL = f"""
WITH counts AS (
    SELECT state, date_trunc('hour', received_at) AS start, count(*) AS count
    FROM incidents GROUP BY ALL)
SELECT judged.state, {sql.hour("judged.start")} AS time, judged.count,
    coalesce(sum(earlier.count), 0)::BIGINT AS previous_count
FROM counts AS judged LEFT JOIN counts AS earlier ON earlier.state = judged.state
    AND earlier.start >= judged.start - INTERVAL 24 HOUR AND earlier.start < judged.start
WHERE judged.state IS NOT NULL
    AND judged.start >= (SELECT min(start) FROM counts) + INTERVAL 24 HOUR
GROUP BY 1, 2, 3 HAVING judged.count >= 3 AND 8 * judged.count > previous_count
"""


def approx_frequent_cities(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, capacity: int = 2000
) -> DataFrame:
    """Find heavy-hitter cities reaching ``min_share`` in bounded memory, with no false negatives."""
    settings, warehouse = _create_scratch_deployment(
        spark, get_recorded_incidents_source(data_dir)
    )
    finish(counters.start_frequent_cities(spark, settings, capacity))
    frequent_df = estimate_frequent_places(
        warehouse.read(counters.FREQUENT_CITIES), min_share, capacity
    )
    return frequent_df.withColumnRenamed("place", "city_or_county")


def _create_scratch_deployment(
    spark: SparkSession, *sources: Source
) -> tuple[Settings, Warehouse]:
    settings = Settings.under(new_scratch_path(spark, "stream"), sources=sources)
    return settings, Warehouse(spark, settings.warehouse)
