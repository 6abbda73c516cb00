"""Text decoding and cleaning."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8. Invalid bytes become U+FFFD, whereas ``decode`` would fail the task."""
    return F.make_valid_utf8(payload.cast("string"))


def nan_to_null(line: Column) -> Column:
    """Replace the bare ``NaN`` that publishers write for missing values with JSON ``null``.

    The replacement runs on the raw string, so it also changes words that contain ``NaN``. Stored
    metrics were computed this way, and new counts must use the same keys.
    """
    return F.replace(line, F.lit("NaN"), F.lit("null"))


def count_nan_replacements(line: Column) -> Column:
    """Count the replacements that :func:`nan_to_null` makes."""
    return F.regexp_count(line, F.lit("NaN"))


def has_nan_inside_word(line: Column) -> Column:
    """Check whether :func:`nan_to_null` would change a word rather than a missing value."""
    return line.rlike("NaN(?:[A-Za-z]|(?<=[A-Za-z]NaN))")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces; null for null input."""
    return F.trim(text) == ""


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC, with spaces trimmed and collapsed."""

    # Spark has no Unicode normalization. The UDF is nested so executors need not import this package.
    @F.pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda x: unicodedata.normalize("NFC", x).lower(), na_action="ignore"
        )

    return F.trim(F.regexp_replace(to_lowercase_nfc(name), " {2,}", " "))
