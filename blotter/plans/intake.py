"""From raw messages, lines and exports to typed records, and the state these arrive in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from blotter.functions.text import (
    count_nan_replacements,
    has_nan_inside_word,
    nan_to_null,
)
from blotter.jobs.intake import route_messages, route_records
from blotter.operators.quality import daily_completeness, standard_rules
from blotter.parallel import repartition_small_scan
from blotter.plans import shared_sql as sql
from blotter.schema import (
    ALL_STRING_SCHEMA,
    LANDING_SCHEMA,
    RECORD_FIELDS,
    RECORD_SCHEMA,
)
from blotter.sources.datasets import (
    read_export,
    read_incidents,
    read_lines,
    read_messages,
)
from blotter.sources.landing import cast_export, recover_messages
from blotter.sources.parsing import filter_valid_records, parse_messages, rejected
from blotter.storage.parquet import write_table
from blotter.storage.scratch import new_scratch_path


def parse_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the bus's payloads into typed records, leaving out the messages that are none."""
    records = filter_valid_records(
        parse_messages(repartition_small_scan(read_messages(spark, data_dir)))
    )
    return records.selectExpr("message_id", "received_at", *RECORD_FIELDS)


PARSE_FEED_RECORDS_SQL = (
    f"SELECT message_id, received_at, {sql.RECORD_COLUMNS} FROM {sql.BUS_RECORDS}"
)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with the rejection reason and raw payload for repair and replay."""
    messages = repartition_small_scan(read_messages(spark, data_dir))
    _, quarantined = route_messages(messages, new_scratch_path(spark, "messages"))
    return quarantined.select("message_id", "received_at", "reason", "payload")


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT message_id, received_at, reason, payload FROM {sql.PARSED_MESSAGES} WHERE reason IS NOT NULL
"""


def sanitize_nan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``NaN`` with ``null`` in each raw line, and flag lines where this corrupts a word."""
    line = F.col("line_text")
    return read_lines(spark, data_dir).select(
        "file_name",
        "line_no",
        nan_to_null(line).alias("clean_text"),
        count_nan_replacements(line).alias("replaced"),
        has_nan_inside_word(line).alias("damages_word"),
    )


SANITIZE_NAN_LINES_SQL = """
SELECT file_name, line_no, replace(line_text, 'NaN', 'null') AS clean_text,
    (len(string_split(line_text, 'NaN')) - 1)::INT AS replaced,
    regexp_matches(line_text, '[A-Za-z]NaN|NaN[A-Za-z]') AS damages_word
FROM feed_lines
"""


def cast_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bulk export as typed records, each naming the fields that did not convert."""
    records = cast_export(read_export(spark, data_dir))
    return write_table(records, new_scratch_path(spark, "export"), "records")


def _cast_sql(field: StructField) -> str:
    trimmed = f"trim({field.name}, ' ')"
    if isinstance(field.dataType, BooleanType):
        return (
            f"CASE lower({trimmed}) WHEN 'true' THEN true WHEN 'false' THEN false END"
        )
    cast_expr = f"try_cast({trimmed} AS {field.dataType.simpleString()})"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite({cast_expr}) AND try_cast({trimmed} AS DOUBLE) = {cast_expr} THEN {cast_expr} END"""


def _cast_all_fields_sql(source_sql: str, source_schema: StructType) -> str:
    casts = {
        field.name: _cast_sql(field)
        for field in RECORD_SCHEMA
        if field not in source_schema
    }
    failure_exprs = [
        f"CASE WHEN trim({name}, ' ') NOT IN ('', 'NaN') AND ({cast}) IS NULL THEN '{name}' END"
        for name, cast in casts.items()
    ]
    return f"""(
        SELECT * REPLACE ({", ".join(f"{cast} AS {name}" for name, cast in casts.items())}),
            concat_ws(',', {", ".join(failure_exprs)}) AS failed_fields
        FROM {source_sql})"""


CAST_LANDING_RECORDS_SQL = f"""
SELECT * REPLACE (
    if(isnan(congressional_district), NULL, congressional_district) AS congressional_district)
FROM {_cast_all_fields_sql("incident_landing", LANDING_SCHEMA)}
"""


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from messages that were rejected only for a quoted value or type mismatch."""
    quarantined = rejected(
        parse_messages(
            repartition_small_scan(read_messages(spark, data_dir)), fields=()
        )
    )
    records = recover_messages(quarantined)
    return records.selectExpr(
        "message_id", "received_at", *RECORD_FIELDS, "failed_fields"
    )


_MISTYPED_SQL = f"""(
    SELECT message_id, received_at, payload FROM {sql.PARSED_MESSAGES} WHERE reason = 'wrong_type')"""

RECOVER_QUARANTINED_MESSAGES_SQL = f"""
SELECT message_id, received_at, {sql.RECORD_COLUMNS}, failed_fields
FROM {_cast_all_fields_sql(sql.parsed(_MISTYPED_SQL, sql.PAYLOAD_TEXT, ALL_STRING_SCHEMA), ALL_STRING_SCHEMA)}
"""


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records that would distort the metrics, and count failures per rule."""
    records = read_incidents(spark, data_dir)
    return route_records(
        records, standard_rules(), new_scratch_path(spark, "validated")
    )


VALIDATE_INCIDENTS_SQL = f"""
SELECT rule, checked, failed FROM (
    SELECT count(*) AS checked,
        count(*) FILTER (incident_id IS NULL) AS missing_id,
        count(*) FILTER (coalesce(trim(state, ' '), '') = '') AS missing_state,
        count(*) FILTER (coalesce(trim(city_or_county, ' '), '') = '') AS missing_city,
        count(*) FILTER (NOT {sql.IS_VALID_DATE}) AS bad_date,
        count(*) FILTER ({sql.IS_VALID_DATE} AND date > strftime(received_at, '%Y-%m-%d'))
            AS future_date,
        count(*) FILTER (n_killed < 0 OR n_injured < 0) AS negative_casualties,
        count(*) FILTER (coalesce(latitude, longitude) IS NOT NULL AND NOT {sql.HAS_VALID_COORDINATES})
            AS bad_position
    FROM incidents
) UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked))))
"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each field's daily completeness, to detect when a publisher stops sending it."""
    return daily_completeness(read_incidents(spark, data_dir))


FIELD_COMPLETENESS_SQL = " UNION ALL ".join(f"""
SELECT strftime(received_at, '%Y-%m-%d') AS batch_date, '{field.name}' AS field,
    count(*) AS records,
    count(*) FILTER ({field.name} IS NULL
        OR {f"isnan({field.name})" if isinstance(field.dataType, DoubleType) else "false"}
    ) AS missing,
    count(*) FILTER (
        {f"trim({field.name}, ' ') = ''" if isinstance(field.dataType, StringType) else "false"}
    ) AS blank,
    (records - missing - blank) / records AS filled_share
FROM incidents GROUP BY 1
""" for field in RECORD_SCHEMA)
