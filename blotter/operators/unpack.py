"""Explode packed ``index::value`` fields into one row per gun or participant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.packed import extract_entry_indexes, extract_entry_values
from blotter.schema import RECORD_FIELDS

GUN_FIELDS = ("gun_stolen", "gun_type")
PARTICIPANT_FIELDS = tuple(
    name for name in RECORD_FIELDS if name.startswith("participant_")
)

_REPORT_KEY_COLUMNS = ("incident_id", "received_at")


def explode_packed_fields(
    records: DataFrame, fields: Sequence[str], index_col: str, keep: Sequence[str]
) -> DataFrame:
    """Return one row per record and index found in any of ``fields``, with each field's value.

    Values are matched by index, not by position. A field without the index yields null, and the
    first entry is used if an index is duplicated. Does not trigger a shuffle.
    """
    parsed = records.select(
        *keep,
        *(
            extract_entry_indexes(F.col(name)).alias(f"{name}_indexes")
            for name in fields
        ),
        *(extract_entry_values(F.col(name)).alias(f"{name}_values") for name in fields),
    )
    distinct_indexes = F.array_distinct(
        F.concat(*(f"{name}_indexes" for name in fields))
    )
    value_exprs = [
        f"get({name}_values, CAST(array_position({name}_indexes, {index_col}) AS INT) - 1) AS {name}"
        for name in fields
    ]
    return parsed.withColumn(index_col, F.explode(distinct_indexes)).selectExpr(
        *keep, index_col, *value_exprs
    )


def guns(records: DataFrame) -> DataFrame:
    """Return one row per gun, with its ``status`` and ``gun_type``."""
    exploded = explode_packed_fields(
        records, GUN_FIELDS, "gun_index", keep=_REPORT_KEY_COLUMNS
    )
    return exploded.withColumnRenamed("gun_stolen", "status")


def explode_participants(records: DataFrame) -> DataFrame:
    """Return one row per participant. Ages of one to three digits are cast to int, others to null."""
    participants = explode_packed_fields(
        records, PARTICIPANT_FIELDS, "person_index", keep=_REPORT_KEY_COLUMNS
    )
    age = F.col("participant_age")
    return participants.withColumn(
        "participant_age", F.when(age.rlike(r"\A\d{1,3}\z"), age.cast("int"))
    )
