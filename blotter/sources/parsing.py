"""From JSON text to typed records, with a reason for every text that is not one.

``from_json`` alone cannot decide that. It ignores whatever follows the first value, takes ``2.0``
in an integer field for an error, and does not say what kind of error it met. So:

* the text is parsed inside an envelope that closes properly only around exactly one object;
* integers are read as doubles and narrowed afterwards;
* the few texts with an error, or with a number that a double would not give back digit for digit,
  are parsed a second time. For that, numbers and booleans are first turned into marked strings, so
  every value is judged by the very characters that were sent.
"""

import re
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.functions.casts import try_cast_integer_sql
from blotter.functions.text import decode_utf8, nan_to_null
from blotter.schema import RECORD_FIELDS, RECORD_SCHEMA

BLANK = "blank"
MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
REASONS = (BLANK, MALFORMED, WRONG_TYPE)

# Randomized so that a message cannot close the envelope early and hide trailing content.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '2147483647',
    'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', 'error')"""

# Maps each supported field type to the type it is initially parsed as.
_PARSE_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "double": "double",
    "int": "double",
    "bigint": "double",
}

# Regexes for JSON text. Those starting with \G skip whole strings, so they never match inside one.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LITERAL_PATTERN = r"true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_LITERAL_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\dtf-]++)*+)({_LITERAL_PATTERN})(?!\s*+:)'
)
# Spark cannot be configured to accept keys this long, and no schema field has such a name.
_LONG_KEY_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\[u]\p{XDigit}{4}){12000,}+"(?=\s*+:)'
)
_NEXT_LONG_KEY_PATTERN = (
    rf'\G((?:(?!{_LONG_KEY_PATTERN}){_STRING_PATTERN}|[^"]++)*+){_LONG_KEY_PATTERN}'
)
# Numbers that a double represents precisely enough and that Java formats exactly as written.
_PLAIN_NUMBER_PATTERN = (
    r"(?:0|-?[1-9]\d{0,14}|-?(?!0\.000)\d{1,7}\.(?:0|\d{0,7}[1-9]))(?![\d.eE])"
)


def parse_text(
    df: DataFrame,
    text_col: Column,
    schema: StructType = RECORD_SCHEMA,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse ``text_col`` as JSON, adding the record fields and a nullable rejection ``reason``.

    The reason is ``blank``, ``malformed`` (not exactly one strict JSON object) or ``wrong_type``
    (a numeric or boolean field has another type, such as a quoted number). Missing fields are null,
    as are fractional or overflowing values in integer fields. String fields accept any JSON value.
    Selecting a subset of ``fields`` saves work and does not affect validation.
    """
    field_types = {field.name: field.dataType.simpleString() for field in schema}
    if unsupported_types := set(field_types.values()) - _PARSE_TYPES.keys():
        raise TypeError(
            f"record fields cannot be of type {', '.join(sorted(unsupported_types))}"
        )
    output_fields = {
        name: field_types[name] for name in (schema.names if fields is None else fields)
    }
    validated_fields = {
        name: dtype for name, dtype in field_types.items() if dtype != "string"
    }
    parsed_fields = output_fields | validated_fields

    marked_sql = f"regexp_replace(_text, r'{_NEXT_LONG_KEY_PATTERN}', '$1\"\"')"
    marked_sql = f"regexp_replace({marked_sql}, r'{_NEXT_LITERAL_PATTERN}', '$1\"{_SENTINEL_FIELD}$2\"')"
    reason_sql = rf"""CASE
        WHEN record IS NOT NULL THEN IF({_has_wrong_type_sql(validated_fields)}, '{WRONG_TYPE}', NULL)
        WHEN _text RLIKE '[^ \t\r\n]' THEN '{MALFORMED}'
        ELSE '{BLANK}' END"""
    fallback_exprs = ", ".join(
        [
            reason_sql,
            *(_decode_marked_value_sql(*field) for field in output_fields.items()),
        ]
    )
    fallback_sql = _parse_json_sql(
        marked_sql, dict.fromkeys(parsed_fields, "string"), f"struct({fallback_exprs})"
    )

    fast_path_exprs = ", ".join(
        ["string(NULL)", *(_narrow_type_sql(*field) for field in output_fields.items())]
    )
    needs_fallback = (
        f"record IS NULL OR _text RLIKE r'{_non_plain_number_pattern(field_types)}'"
    )
    result_sql = f"IF({needs_fallback}, {fallback_sql}[0], struct({fast_path_exprs}))"
    parse_sql = _parse_json_sql(
        "_text",
        {name: _PARSE_TYPES[dtype] for name, dtype in parsed_fields.items()},
        result_sql,
    )
    # Use a generator expression (inline). With a regular expression column, predicate pushdown
    # would duplicate the whole parse into every downstream filter.
    aliases = ", ".join(f"`{name}`" for name in ["reason", *output_fields])
    return df.withColumn("_text", nan_to_null(text_col)).selectExpr(
        "* EXCEPT (_text)", f"inline({parse_sql}) AS ({aliases})"
    )


def parse_messages(
    messages_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Decode the binary ``payload`` column as UTF-8 and parse it with :func:`parse_text`."""
    return parse_text(messages_df, decode_utf8(F.col("payload")), fields=fields)


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return parsed_df.filter("reason IS NULL").drop("reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their input columns and ``reason``."""
    return parsed_df.filter("reason IS NOT NULL").drop(*RECORD_FIELDS)


def fail_on_rejected(parsed_df: DataFrame) -> DataFrame:
    """Make the job fail on the first invalid row."""
    error = F.raise_error(F.concat(F.lit("strict mode: a message is "), "reason"))
    return parsed_df.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), error).cast("string")
    )


def _parse_json_sql(
    text_sql: str, field_types: Mapping[str, str], result_sql: str
) -> str:
    """Build SQL for a one-element array of ``result_sql`` over ``record`` (null if parsing fails)."""
    fields_ddl = "".join(f"`{name}`: {dtype}, " for name, dtype in field_types.items())
    envelope_schema = f"{_SENTINEL_FIELD} array<struct<{fields_ddl}{_SENTINEL_FIELD}: boolean>>, error string"
    wrapped_sql = f"""concat('{{"{_SENTINEL_FIELD}":[', {text_sql}, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    parsed_sql = (
        f"array(from_json({wrapped_sql}, '{envelope_schema}', {_STRICT_JSON_OPTIONS}))"
    )
    is_single_object = (
        f"parsed.error IS NULL AND get(parsed.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD}"
    )
    record_sql = f"transform({parsed_sql}, parsed -> IF({is_single_object}, get(parsed.{_SENTINEL_FIELD}, 0), NULL))"
    return f"transform({record_sql}, record -> {result_sql})"


def _non_plain_number_pattern(field_types: Mapping[str, str]) -> str:
    """Build a regex for numbers that may not round-trip, unless harmless for their field's type."""
    double_fields, integer_fields = (
        "|".join(
            re.escape(name) for name, dtype in field_types.items() if dtype in dtypes
        )
        for dtypes in (["double"], ["int", "bigint"])
    )
    whole_number_pattern = rf'(?<="(?:{integer_fields})":)\s*+-?\d{{1,15}}\.0(?![\deE])'
    exclusions = rf'(?!\s*+{_PLAIN_NUMBER_PATTERN})(?<!"(?:{double_fields})":)(?!{whole_number_pattern})'
    return rf"[:,\[](?=\s*+-?\d){exclusions}\s*+(?:{_LITERAL_PATTERN})\s*+[,\]}}]"


def _has_wrong_type_sql(field_types: Mapping[str, str]) -> str:
    """Build a SQL predicate for any field that is not a sentinel-prefixed literal of its type."""
    conditions = [
        f"record.`{name}` NOT RLIKE '^{_SENTINEL_FIELD}{'[tf]' if dtype == 'boolean' else '[^tf]'}'"
        for name, dtype in field_types.items()
    ]
    return " OR ".join(conditions) or "false"


def _narrow_type_sql(name: str, dtype: str) -> str:
    """Build SQL that casts a field from its initial parse type to its declared type."""
    value_sql = f"record.`{name}`"
    if dtype != _PARSE_TYPES[dtype]:
        value_sql = f"IF({value_sql} = rint({value_sql}), try_cast({value_sql} AS {dtype}), NULL)"
    return f"{value_sql} AS `{name}`"


def _decode_marked_value_sql(name: str, dtype: str) -> str:
    """Build SQL that strips sentinel prefixes from a field and casts it to its declared type."""
    if dtype == "string":
        return f"""regexp_replace(record.`{name}`, '^{_SENTINEL_FIELD}|"{_SENTINEL_FIELD}([^"]*)"', '$1') AS `{name}`"""
    raw_value_sql = f"substring(record.`{name}`, {len(_SENTINEL_FIELD) + 1})"
    if dtype != _PARSE_TYPES[dtype]:
        return f"{try_cast_integer_sql(raw_value_sql, dtype)} AS `{name}`"
    return f"try_cast({raw_value_sql} AS {dtype}) AS `{name}`"
