"""Plans that compute metrics and their breakdowns over the full dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.packed import split_entries
from blotter.metrics import STOLEN_OR_UNKNOWN, ConditionCount
from blotter.operators import breakdowns
from blotter.operators.counts import count_by, count_conditions, count_passing
from blotter.plans import shared_sql as sql
from blotter.sources.datasets import read_incidents


def _count_by_sql(field: str) -> str:
    return f"""
    SELECT {field}, count(*) AS count,
        row_number() OVER (ORDER BY count(*) DESC, {field} NULLS FIRST) AS rank
    FROM incidents GROUP BY 1"""


def count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per state, and rank the states."""
    return count_by(read_incidents(spark, data_dir), "state")


COUNT_BY_STATE_SQL = _count_by_sql("state")


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per city or county name, and rank all names."""
    return count_by(read_incidents(spark, data_dir), "city_or_county")


COUNT_BY_CITY_SQL = _count_by_sql("city_or_county")


def stolen_or_unknown_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in which a gun was stolen or its status is unknown."""
    return count_passing(read_incidents(spark, data_dir), STOLEN_OR_UNKNOWN)


STOLEN_OR_UNKNOWN_COUNT_SQL = f"""
SELECT count(incident_id) AS count, count(*) - count(incident_id) AS without_id
FROM incidents WHERE {sql.has_status("Unknown|Stolen")}
"""


def custom_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records matching custom conditions, each a regex or a predicate on a packed field."""

    def has_minor(ages: Column) -> Column:
        age_pattern = r"\A\d+::(\d{1,3})\z"
        return F.exists(
            split_entries(ages),
            lambda x: F.regexp_extract(x, age_pattern, 1).try_cast("int") < 18,
        )

    conditions = [
        ConditionCount("handgun", "gun_type", r"::(Handgun|Revolver)(\|\||\z)"),
        ConditionCount("person_killed", "participant_status", r"::Killed(\|\||\z)"),
        ConditionCount("minor_involved", "participant_age", has_minor),
    ]
    return count_conditions(read_incidents(spark, data_dir), conditions)


CUSTOM_CONDITION_COUNTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS condition_name, count({field}) AS tested,
    count(*) FILTER (list_bool_or([{predicate} FOR entry IN string_split({field}, '||')])) AS count
FROM incidents WHERE incident_id IS NOT NULL
"""
    for name, field, predicate in [
        (
            "handgun",
            "gun_type",
            "suffix(entry, '::Handgun') OR suffix(entry, '::Revolver')",
        ),
        ("person_killed", "participant_status", "suffix(entry, '::Killed')"),
        (
            "minor_involved",
            "participant_age",
            r"entry SIMILAR TO '\d+::(0?1[0-7]|0{0,2}\d)'",
        ),
    ]
)


def stolen_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the stolen-or-unknown count by state, separating stolen from unknown-only."""
    return breakdowns.stolen_share(read_incidents(spark, data_dir), "state")


STOLEN_SHARE_BY_STATE_SQL = f"""
SELECT state, count(*) AS records, count(*) FILTER ({sql.IS_FLAGGED}) AS flagged,
    count(*) FILTER ({sql.has_status("Stolen")}) AS stolen,
    flagged - stolen AS unknown_only, flagged / records AS flagged_share
FROM incidents WHERE incident_id IS NOT NULL GROUP BY state
"""


def status_pattern_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gun statuses that mean stolen or unknown but do not match the strict pattern."""
    return breakdowns.find_unmatched_statuses(read_incidents(spark, data_dir))


STATUS_PATTERN_MISSES_SQL = rf"""
SELECT gun_stolen, count(*) AS records, count(incident_id) AS with_id
FROM incidents
WHERE NOT {sql.has_status("Unknown|Stolen")} AND list_has_any(['stolen', 'unknown'], [
    translate(trim(string_split(piece, ':')[-1], E' \t\r\n'), 'STOLENUKW', 'stolenukw')
    FOR piece IN string_split(gun_stolen, '|')])
GROUP BY 1
"""


def top_cities_per_state(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` cities per state, showing which names occur in multiple states."""
    return breakdowns.leading_cities_per_state(read_incidents(spark, data_dir), n)


TOP_CITIES_PER_STATE_SQL = """
SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city_or_county)::INT AS rank,
    city_or_county, count(*) AS count,
    (sum(count(*)) OVER (PARTITION BY city_or_county))::BIGINT AS name_count,
    count(*) OVER (PARTITION BY city_or_county) AS name_states
FROM incidents WHERE state IS NOT NULL AND city_or_county IS NOT NULL
GROUP BY state, city_or_county QUALIFY rank <= 3
"""


def casualties_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, deaths and injuries by state and month from each incident's latest report."""
    return breakdowns.monthly_casualties(read_incidents(spark, data_dir))


CASUALTIES_BY_STATE_MONTH_SQL = f"""
WITH latest AS (
    FROM incidents
    QUALIFY incident_id IS NULL OR 1 = row_number() OVER (PARTITION BY incident_id
        ORDER BY received_at DESC, n_killed DESC, n_injured DESC, state DESC, date DESC))
SELECT state, CASE WHEN {sql.IS_VALID_DATE} THEN date[1:7] END AS month, count(*) AS incidents,
    sum(greatest(n_killed, 0))::BIGINT AS killed, sum(greatest(n_injured, 0))::BIGINT AS injured
FROM latest GROUP BY 1, 2
"""


def casualty_mismatches_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per state whose casualty counts do not match their participant statuses."""
    return breakdowns.count_casualty_mismatches(
        read_incidents(spark, data_dir), "state"
    )


CASUALTY_MISMATCHES_BY_STATE_SQL = """
SELECT state, count(*) AS compared, count(*) FILTER (killed) AS killed_differs,
    count(*) FILTER (injured) AS injured_differs, avg((killed OR injured)::INT) AS mismatch_share
FROM (
    SELECT state, n_killed <> len(string_split(participant_status, 'Killed')) - 1 AS killed,
        n_injured <> len(string_split(participant_status, 'Injured')) - 1 AS injured
    FROM incidents)
WHERE killed IS NOT NULL AND injured IS NOT NULL GROUP BY state
"""
