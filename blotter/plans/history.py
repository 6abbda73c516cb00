"""Plans that recompute per-batch metric history from the records."""

from pyspark.sql import DataFrame, SparkSession

from blotter.metrics import CITIES, STATES, STOLEN_OR_UNKNOWN
from blotter.operators import history
from blotter.plans import shared_sql as sql
from blotter.sources.datasets import read_incidents

_TOP_N_CUTOFFS = (1, 3, 10, 30, 100, 300, 1000)


def status_count_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly stolen-or-unknown count and its running total, with 0 for empty hours."""
    return history.condition_history(read_incidents(spark, data_dir), STOLEN_OR_UNKNOWN)


STATUS_COUNT_PER_BATCH_SQL = f"""
WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(received_at)), max(received_at), INTERVAL 1 HOUR)) AS start
    FROM incidents),
counted AS (
    SELECT {sql.hour("start")} AS time, count(received_at) AS records,
        count(*) FILTER ({sql.IS_FLAGGED}) AS count
    FROM hours LEFT JOIN incidents ON date_trunc('hour', received_at) = start GROUP BY 1)
SELECT *, (sum(count) OVER (ORDER BY time))::BIGINT AS running_count FROM counted
"""


def running_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's running total after every batch that changed it."""
    return history.running_totals(
        read_incidents(spark, data_dir).dropna(subset="state"), "state"
    )


RUNNING_TOTALS_HISTORY_SQL = f"""
SELECT state, time, added, (sum(added) OVER in_time)::BIGINT AS count,
    lag(time) OVER in_time AS previous_time
FROM (
    SELECT state, {sql.hour("received_at")} AS time, count(*) AS added
    FROM incidents WHERE state IS NOT NULL GROUP BY ALL)
WINDOW in_time AS (PARTITION BY state ORDER BY time)
"""


def top_cities_after_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by running total as of each batch."""
    return history.running_top_n(read_incidents(spark, data_dir), CITIES)


TOP_CITIES_AFTER_EACH_BATCH_SQL = f"""
WITH counts AS (
    SELECT {sql.hour("received_at")} AS time, city_or_county AS place, count(*) AS count
    FROM incidents GROUP BY ALL),
batches AS (SELECT time, row_number() OVER (ORDER BY time) AS number FROM counts GROUP BY time),
standings AS (
    SELECT batches.time, number, place, sum(count)::BIGINT AS count
    FROM batches JOIN counts ON counts.time <= batches.time WHERE place IS NOT NULL GROUP BY ALL)
SELECT time, rank, place AS city_or_county, count,
    lag(number) OVER (PARTITION BY place ORDER BY number) IS DISTINCT FROM number - 1 AS entered
FROM {sql.top_ten("standings", "time")}
"""


def top_ten_truncation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much per-batch top-ten truncation undercounts each place and changes its rank."""
    return history.truncation_error(read_incidents(spark, data_dir), [STATES, CITIES])


TOP_TEN_TRUNCATION_ERROR_SQL = f"""
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY metric, time ORDER BY count DESC, place NULLS FIRST) AS rank
    FROM {sql.tallies("incidents")} WHERE metric <> 'gun_stolen'),
compared AS (
    SELECT metric, place, sum(count)::BIGINT AS true_count,
        sum(if(rank <= 10, count, 0))::BIGINT AS stored_count
    FROM ranked GROUP BY ALL)
SELECT *, true_count - stored_count AS lost,
    row_number() OVER (PARTITION BY metric ORDER BY true_count DESC, place NULLS FIRST)
        AS true_rank,
    row_number() OVER (PARTITION BY metric ORDER BY stored_count DESC, place NULLS FIRST)
        AS stored_rank
FROM compared
"""


def top_n_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each per-batch top-N cutoff would store and the records it would cover."""
    return history.cut_coverage(
        read_incidents(spark, data_dir), [STATES, CITIES], _TOP_N_CUTOFFS
    )


TOP_N_COVERAGE_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric, time ORDER BY count DESC) AS rank
    FROM {sql.tallies("incidents")} WHERE metric <> 'gun_stolen')
SELECT metric, top_n, count(*) FILTER (rank <= top_n) AS stored_rows,
    (sum(count) FILTER (rank <= top_n))::BIGINT AS stored_records,
    stored_records / sum(count) AS stored_share
FROM (SELECT *, unnest({list(_TOP_N_CUTOFFS)}) AS top_n FROM ranked) GROUP BY 1, 2
"""
