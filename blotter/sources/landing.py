"""From records whose fields are text to typed records: bulk exports, and mistyped messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from blotter.functions.casts import try_cast_string
from blotter.functions.text import decode_utf8
from blotter.schema import ALL_STRING_SCHEMA, RECORD_SCHEMA
from blotter.sources.parsing import WRONG_TYPE, parse_text


def cast_export(export_df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Cast an export to ``schema``. Values that fail to cast become null; no rows are dropped.

    ``failed_fields`` is a comma-separated list of the fields that failed. Exports encode missing
    values as an empty string or ``NaN``, so these become null without counting as failures.
    """
    input_schema = export_df.schema
    fields_to_cast = [
        field for field in schema if input_schema[field.name].dataType != field.dataType
    ]
    double_cols = [
        name
        for name in schema.names
        if isinstance(input_schema[name].dataType, DoubleType)
    ]
    trimmed_cols = {f"_{field.name}": F.trim(field.name) for field in fields_to_cast}
    cast_cols = {
        field.name: try_cast_string(f"_{field.name}", field.dataType)
        for field in fields_to_cast
    }
    failure_exprs = [
        F.expr(f"IF(`{name}` IS NULL AND `_{name}` NOT IN ('', 'NaN'), '{name}', NULL)")
        for name in cast_cols
    ]
    return (
        export_df.withColumns(trimmed_cols)
        .withColumns(
            cast_cols | {name: F.nanvl(name, F.lit(None)) for name in double_cols}
        )
        .withColumn("failed_fields", F.concat_ws(",", *failure_exprs))
        .drop(*trimmed_cols)
    )


def recover_messages(quarantine_df: DataFrame) -> DataFrame:
    """Recover records from quarantined messages that were rejected only for a type mismatch.

    Fields are cast as for an export, so quoted numbers convert and fields that still fail are
    listed in ``failed_fields``. Blank and malformed messages contain no record and are excluded.
    """
    wrong_type_df = quarantine_df.filter(F.col("reason") == WRONG_TYPE).drop("reason")
    parsed_df = parse_text(
        wrong_type_df, decode_utf8(F.col("payload")), ALL_STRING_SCHEMA
    )
    return cast_export(parsed_df.drop("reason"))
