"""Shared SQL fragments for the DuckDB reference queries that define each plan's expected output."""

from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from blotter.schema import RECORD_FIELDS, RECORD_SCHEMA

RECORD_COLUMNS = ", ".join(RECORD_FIELDS)

# Matches hex-encoded bytes: an ASCII run, the longest valid prefix of a multi-byte UTF-8 sequence,
# or any single byte.
_UTF8_SEQUENCE_PATTERN = (
    "(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|.."
)
PAYLOAD_TEXT = f"""coalesce(try(decode(payload)), array_to_string([
    CASE WHEN encode(decode(unhex(piece), 'ignore')) = unhex(piece)
         THEN decode(unhex(piece), 'ignore') ELSE chr(65533) END
    FOR piece IN regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE_PATTERN}')], ''))"""

HAS_VALID_COORDINATES = """coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND (latitude <> 0 OR longitude <> 0), false)"""

IS_VALID_DATE = r"""coalesce(regexp_full_match(date, '\d{4}-\d\d-\d\d')
    AND year(try_strptime(date, '%Y-%m-%d')) > 0, false)"""


def hour(timestamp_expr: str) -> str:
    """Build an expression that truncates a timestamp to the hour and formats it as a string."""
    return f"strftime({timestamp_expr}, '%Y-%m-%d %H:00:00')"


def has_status(statuses: str) -> str:
    """Build a predicate that strictly matches any ``|``-separated status in ``gun_stolen``."""
    end_pattern = r"(\|\||(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$)"
    return f"coalesce(regexp_matches(gun_stolen, '::({statuses}){end_pattern}'), false)"


IS_FLAGGED = f"(incident_id IS NOT NULL AND {has_status('Unknown|Stolen')})"


def parsed(table: str, json_expr: str, schema: StructType = RECORD_SCHEMA) -> str:
    """Build a subquery that parses each row's JSON against a schema.

    Adds the JSON keys as ``names``, the typed record fields and a rejection ``reason``.
    """
    has_type_mismatch = " OR ".join(
        f"json_type({_json_value_sql(field)}) NOT IN ('NULL', {_allowed_json_types(field)})"
        for field in schema
        if not isinstance(field.dataType, StringType)
    )
    return rf"""(
        WITH texts AS (SELECT *, replace({json_expr}, 'NaN', 'null') AS text FROM {table}),
        objects AS (
            SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*{{')
                AND NOT regexp_matches(
                    regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[]}}]|nan|inf')
                THEN text END AS object
            FROM texts),
        members AS MATERIALIZED (
            SELECT *, list_reverse(json_keys(object)) AS names,
                list_reverse(json_extract(object, '$.*')) AS contents
            FROM objects)
        SELECT * EXCLUDE (text, object, contents),
            CASE WHEN NOT regexp_matches(coalesce(text, ''), '[^ \t\r\n]') THEN 'blank'
                 WHEN object IS NULL THEN 'malformed'
                 WHEN {has_type_mismatch or "false"} THEN 'wrong_type' END AS reason,
            {", ".join(f"{_typed_value_sql(field)} AS {field.name}" for field in schema)}
        FROM members)"""


def tallies(table: str, arrival_col: str = "received_at") -> str:
    """Build a subquery of hourly standard metrics: ``metric``, ``time``, ``place``, ``count``."""
    return f"""(
        WITH batched AS MATERIALIZED (SELECT *, {hour(arrival_col)} AS time FROM {table})
        SELECT 'state' AS metric, time, state AS place, count(*) AS count FROM batched GROUP BY ALL
        UNION ALL
        SELECT 'city_or_county', time, city_or_county, count(*) FROM batched GROUP BY ALL
        UNION ALL
        SELECT 'gun_stolen', time, NULL, count(*) FILTER ({IS_FLAGGED})
        FROM batched GROUP BY time)"""


def top_ten(table: str, partition_by: str, ties: str = "place NULLS FIRST") -> str:
    """Build a subquery of the top ten rows by ``count`` in each partition, with their ``rank``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY count DESC, {ties})::INT AS rank
        FROM {table} QUALIFY rank <= 10)"""


def totals(batch_counts: str) -> str:
    """Build a subquery that sums batch counts into running totals per metric and non-null place."""
    return f"""(
        SELECT metric, place, sum(count)::BIGINT AS count, max(time) AS time
        FROM {batch_counts} WHERE place IS NOT NULL GROUP BY ALL)"""


def _json_value_sql(field: StructField) -> str:
    return f"contents[list_position(names, '{field.name}')]"


def _allowed_json_types(field: StructField) -> str:
    is_boolean = isinstance(field.dataType, BooleanType)
    return "'BOOLEAN'" if is_boolean else "'BIGINT', 'UBIGINT', 'DOUBLE'"


def _typed_value_sql(field: StructField) -> str:
    string_expr = f"({_json_value_sql(field)} ->> '$')"
    cast_expr = f"try_cast({string_expr} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, IntegralType):
        return f"CASE WHEN try_cast({string_expr} AS DOUBLE) = {cast_expr} THEN {cast_expr} END"
    return cast_expr


PARSED_MESSAGES = parsed("feed_messages", PAYLOAD_TEXT)
BUS_RECORDS = f"(SELECT * EXCLUDE (reason) FROM {PARSED_MESSAGES} WHERE reason IS NULL)"
LINE_RECORDS = (
    f"(SELECT * FROM {parsed('feed_lines', 'line_text')} WHERE reason IS NULL)"
)
BUS_METRIC_COUNTS = tallies(BUS_RECORDS)

STORED_BATCHES = """(
    SELECT 'state' AS metric, time, state AS place, count FROM state_batch
    UNION ALL SELECT 'city_or_county', time, city_or_county, count FROM city_or_county_batch
    UNION ALL SELECT 'gun_stolen', time, NULL, count FROM gun_stolen_batch)"""

STORED_TOTALS = """(
    SELECT 'state' AS metric, state AS place, count, time FROM state_totals
    UNION ALL SELECT 'city_or_county', city_or_county, count, time FROM city_or_county_totals)"""
