"""Feed health plans: rejected messages, duplicate deliveries and schema drift."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.deliveries import (
    summarize_feed_health,
    measure_duplicate_inflation,
    find_resent_files,
    find_unknown_fields,
)
from blotter.parallel import repartition_small_scan
from blotter.plans import shared_sql as sql
from blotter.schema import RECORD_FIELDS
from blotter.sources.datasets import read_lines, read_messages
from blotter.sources.parsing import filter_valid_records, parse_messages


def repeat_inflation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered messages and duplicate reports inflate each state's count."""
    deliveries = parse_messages(
        repartition_small_scan(read_messages(spark, data_dir)), ["incident_id", "state"]
    )
    return measure_duplicate_inflation(filter_valid_records(deliveries), "state")


REPEAT_INFLATION_BY_STATE_SQL = f"""
SELECT state, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT incident_id) AS incidents,
    count(*) / nullif(count(DISTINCT incident_id), 0) AS inflation
FROM {sql.BUS_RECORDS} GROUP BY state
"""


def feed_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and redelivered messages per hour, to detect publisher or bus failures."""
    return summarize_feed_health(repartition_small_scan(read_messages(spark, data_dir)))


FEED_HEALTH_BY_HOUR_SQL = f"""
SELECT {sql.hour("received_at")} AS time, count(*) AS deliveries,
    count(*) FILTER (reason = 'blank') AS blank,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'wrong_type') AS wrong_type,
    count(*) FILTER (attempt > 1) AS redelivered
FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at) AS attempt
    FROM {sql.PARSED_MESSAGES})
GROUP BY 1
"""


def unknown_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payload fields that are not in the record schema, with first and last seen times."""
    return find_unknown_fields(repartition_small_scan(read_messages(spark, data_dir)))


UNKNOWN_FEED_FIELDS_SQL = f"""
SELECT field, count(*) AS records, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT received_at, unnest(list_distinct(names)) AS field FROM {sql.BUS_RECORDS})
WHERE field NOT IN {RECORD_FIELDS} GROUP BY field
"""


def resent_folder_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate lines from an earlier file, which causes double counting."""
    return find_resent_files(read_lines(spark, data_dir))


RESENT_FOLDER_FILES_SQL = """
SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines,
    count(*) FILTER (file_name <> origin) AS resent, resent / lines AS resent_share
FROM (
    SELECT *, first(file_name) OVER (PARTITION BY line_text ORDER BY landed_at, file_name) AS origin
    FROM feed_lines)
GROUP BY file_name HAVING resent > 0
"""
