"""Queries on the stored per-batch tables: integrity checks, count bounds and feed gaps."""

from pyspark.sql import DataFrame, SparkSession

from blotter.metrics import CITIES, STANDARD_METRICS, STATES, STOLEN_OR_UNKNOWN
from blotter.operators.stored import (
    audit_batches,
    compute_count_bounds,
    get_newest_and_oldest_batches,
    find_longest_gaps,
)
from blotter.plans import shared_sql as sql
from blotter.storage.tables import batch_table, read_metric_counts
from blotter.storage.warehouse import Warehouse


def audit_stored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that were partially written by an interrupted job or duplicated by a replay."""
    batches_df = read_metric_counts(
        Warehouse(spark, data_dir).snapshot(), batch_table, STANDARD_METRICS
    )
    metrics_by_column = {
        "state_rows": STATES,
        "city_rows": CITIES,
        "status_rows": STOLEN_OR_UNKNOWN,
    }
    return audit_batches(batches_df, metrics_by_column)


AUDIT_STORED_BATCHES_SQL = f"""
SELECT time,
    count(*) FILTER (metric = 'state') AS state_rows,
    count(*) FILTER (metric = 'city_or_county') AS city_rows,
    count(*) FILTER (metric = 'gun_stolen') AS status_rows,
    CASE WHEN count(*) > count(DISTINCT (metric, place)) THEN 'repeated'
         WHEN count(DISTINCT metric) = 3 THEN 'complete'
         WHEN count(*) = status_rows AND max(count) = 0 THEN 'empty'
         ELSE 'incomplete' END AS verdict
FROM {sql.STORED_BATCHES} GROUP BY time
"""


def newest_and_oldest_batches(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the stored state counts for the ``n`` newest and ``n`` oldest batches."""
    batches_df = Warehouse(spark, data_dir).read(batch_table(STATES))
    return get_newest_and_oldest_batches(batches_df, n).select(
        "side", "time", "state", "count"
    )


NEWEST_AND_OLDEST_BATCHES_SQL = """
SELECT 'newest' AS side, time, state, count FROM state_batch
QUALIFY dense_rank() OVER (ORDER BY time DESC) <= 3
UNION ALL
SELECT 'oldest', time, state, count FROM state_batch QUALIFY dense_rank() OVER (ORDER BY time) <= 3
"""


def stored_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each city's true count from the stored top-ten rows."""
    return compute_count_bounds(
        Warehouse(spark, data_dir).read(batch_table(CITIES)), CITIES
    )


STORED_COUNT_BOUNDS_SQL = """
WITH listed AS (
    SELECT time, city_or_county, sum(count) AS count
    FROM (SELECT DISTINCT * FROM city_or_county_batch) GROUP BY ALL),
cuts AS (SELECT time, if(count(*) >= 10, min(count), 0) AS threshold FROM listed GROUP BY time)
SELECT city_or_county, count(*) AS batches, sum(count)::BIGINT AS lower_count,
    (sum(count - threshold) + (SELECT sum(threshold) FROM cuts))::BIGINT AS upper_count
FROM listed JOIN cuts USING (time) GROUP BY 1
"""


def longest_feed_pauses(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Find the longest outages in the status table, which has a row for every batch that ran."""
    return find_longest_gaps(
        Warehouse(spark, data_dir).read(batch_table(STOLEN_OR_UNKNOWN)), n
    )


LONGEST_FEED_PAUSES_SQL = r"""
WITH times AS (
    SELECT DISTINCT time, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS moment FROM gun_stolen_batch
    WHERE regexp_full_match(time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND year(moment) > 0),
pauses AS (
    SELECT lag(time) OVER in_order AS last_time, time AS next_time,
        date_diff('second', lag(moment) OVER in_order, moment) AS seconds
    FROM times WINDOW in_order AS (ORDER BY time))
SELECT row_number() OVER (ORDER BY seconds DESC, last_time)::INT AS rank, *
FROM pauses WHERE seconds IS NOT NULL QUALIFY rank <= 10
"""
