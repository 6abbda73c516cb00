"""Plans that explode and aggregate the delimited gun and participant fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.breakdowns import count_participant_outcomes, status_by_gun_type
from blotter.operators.unpack import (
    GUN_FIELDS,
    PARTICIPANT_FIELDS,
    guns,
    explode_participants,
)
from blotter.sources.datasets import read_incidents


def _unpacked_sql(fields: Sequence[str]) -> str:
    first_value_exprs = ", ".join(
        f"arg_min(value, position) FILTER (field = '{x}') AS {x}" for x in fields
    )
    return rf"""(
    WITH packed AS (
        FROM (SELECT *, row_number() OVER () AS record FROM incidents)
        UNPIVOT (text FOR field IN ({", ".join(fields)}))),
    pieces AS (
        SELECT record, incident_id, received_at, field, unnest(string_split(text, '|')) AS piece,
            generate_subscripts(string_split(text, '|'), 1) AS position
        FROM packed),
    entries AS (
        SELECT *, try_cast(split_part(piece, ':', 1) AS INT) AS number,
            regexp_replace(piece, '^\d+::?', '') AS value
        FROM pieces WHERE regexp_matches(piece, '^\d{{1,9}}:'))
    SELECT incident_id, received_at, number, {first_value_exprs}
    FROM entries GROUP BY record, incident_id, received_at, number)"""


def unpack_guns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the gun fields into one row per gun."""
    return guns(read_incidents(spark, data_dir))


UNPACK_GUNS_SQL = f"""
SELECT incident_id, received_at, number AS gun_index, gun_stolen AS status, gun_type
FROM {_unpacked_sql(GUN_FIELDS)}
"""


def unpack_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the seven participant fields into one row per participant."""
    return explode_participants(read_incidents(spark, data_dir))


UNPACK_PARTICIPANTS_SQL = rf"""
SELECT *
    REPLACE (try_cast(regexp_extract(participant_age, '^\d{{1,3}}$') AS INT) AS participant_age)
    RENAME (number AS person_index)
FROM {_unpacked_sql(PARTICIPANT_FIELDS)}
"""


def gun_status_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count guns by type and status, to see which types are stolen most often."""
    return status_by_gun_type(guns(read_incidents(spark, data_dir)))


GUN_STATUS_BY_TYPE_SQL = f"""
SELECT gun_type, count(*) AS guns, count(*) FILTER (status = 'Stolen') AS n_stolen,
    count(*) FILTER (status = 'Not-stolen') AS n_not_stolen,
    count(*) FILTER (status = 'Unknown') AS n_unknown,
    n_stolen / nullif(n_stolen + n_not_stolen, 0) AS stolen_share
FROM ({UNPACK_GUNS_SQL}) GROUP BY gun_type
"""


def outcomes_by_role_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count killed, injured and arrested participants by role (victim or suspect) and age group."""
    group_cols = ["participant_type", "participant_age_group"]
    return count_participant_outcomes(
        explode_participants(read_incidents(spark, data_dir)), *group_cols
    )


OUTCOMES_BY_ROLE_AND_AGE_SQL = f"""
SELECT participant_type, participant_age_group, count(*) AS people,
    count(*) FILTER (participant_status LIKE '%Killed%') AS killed,
    count(*) FILTER (participant_status LIKE '%Injured%') AS injured,
    count(*) FILTER (participant_status LIKE '%Arrested%') AS arrested
FROM ({UNPACK_PARTICIPANTS_SQL}) GROUP BY ALL
"""
