"""Explicit schemas for incident records and the tables that store them.

This package never infers a schema from data: a publisher's mistake must surface as a
rejected message, not as a changed column type.
"""

import json
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from blotter.storage import files


def validate_identifier(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not safe to use unquoted in a table or column name."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )


def columns(**column_types: str) -> StructType:
    """Build a schema of nullable columns from column names and Spark type names."""
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


# The fields of the feed's wire format, in the order in which publishers list them.
RECORD_SCHEMA = columns(
    incident_id="long",
    date="string",
    state="string",
    city_or_county="string",
    address="string",
    n_killed="integer",
    n_injured="integer",
    incident_url="string",
    incident_url_fields_missing="boolean",
    congressional_district="double",
    gun_stolen="string",
    gun_type="string",
    incident_characteristics="string",
    latitude="double",
    location_description="string",
    longitude="double",
    n_guns_involved="string",
    notes="string",
    participant_age="string",
    participant_age_group="string",
    participant_gender="string",
    participant_name="string",
    participant_relationship="string",
    participant_status="string",
    participant_type="string",
    sources="string",
    state_house_district="double",
    state_senate_district="double",
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)

_ALL_STRING_TYPES = dict.fromkeys(RECORD_FIELDS, "string")
ALL_STRING_SCHEMA = columns(**_ALL_STRING_TYPES)

# Bulk exports store every field as a string, except the congressional district.
LANDING_SCHEMA = columns(**_ALL_STRING_TYPES | {"congressional_district": "double"})

RECEIVED_RECORD_SCHEMA = StructType(
    [*RECORD_SCHEMA, *columns(received_at="timestamp_ntz")]
)

MESSAGE_SCHEMA = columns(
    message_id="long",
    published_at="timestamp_ntz",
    received_at="timestamp_ntz",
    payload="binary",
)

REJECTED_SCHEMA = StructType(
    [*columns(source="string", reason="string"), *MESSAGE_SCHEMA]
)

LINE_SCHEMA = columns(
    file_name="string", line_no="long", landed_at="timestamp_ntz", line_text="string"
)


def save_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write a schema to a file in Spark's JSON schema format."""
    files.publish_text(spark, path, json.dumps(schema.jsonValue(), indent=2))


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Load a Spark JSON schema file, so a feed's schema can evolve without a release."""
    return StructType.fromJson(json.loads(files.read_text(spark, path)))
