"""Reporting lag and correction statistics, which indicate how reliable recent figures are."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.reports import count_field_corrections, reporting_lag
from blotter.plans import shared_sql as sql
from blotter.schema import RECORD_FIELDS
from blotter.sources.datasets import read_incidents

_LAG_THRESHOLDS_DAYS = (2, 7, 30, 365)
_CORRECTABLE_FIELDS = tuple(name for name in RECORD_FIELDS if name != "incident_id")


def reporting_lag_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reporting lag by state, to estimate when a month's data is nearly complete."""
    return reporting_lag(read_incidents(spark, data_dir), "state", _LAG_THRESHOLDS_DAYS)


REPORTING_LAG_BY_STATE_SQL = f"""
WITH firsts AS (
    SELECT *, received_at::DATE - try_cast(date AS DATE) AS days
    FROM incidents WHERE incident_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_id ORDER BY received_at, date NULLS FIRST, state NULLS FIRST))
SELECT state, count(*) AS incidents,
    {", ".join(f"count(*) FILTER (days <= {n}) AS within_{n}_days" for n in _LAG_THRESHOLDS_DAYS)},
    max(days)::INT AS max_days
FROM firsts WHERE {sql.IS_VALID_DATE} AND days >= 0 GROUP BY state
"""


def corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected incidents per field, to show which metrics later reports would affect."""
    return count_field_corrections(read_incidents(spark, data_dir), _CORRECTABLE_FIELDS)


CORRECTED_FIELDS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS field, count(*) AS reported_again, count(*) FILTER (versions > 1) AS changed
FROM (
    SELECT count(DISTINCT [{name}]) AS versions FROM incidents WHERE incident_id IS NOT NULL
    GROUP BY incident_id HAVING count(*) > 1)
""" for name in _CORRECTABLE_FIELDS)
