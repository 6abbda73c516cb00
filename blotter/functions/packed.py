"""Parsing of list fields encoded as delimited strings.

Entries are delimited by ``||``. In the gun and participant fields each entry is ``index::value``,
and an index identifies the same gun or person across fields. Older publishers use ``|`` and ``:``.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTRY_INDEX_PATTERN = r"\|(\d{1,9}+):"
_ENTRY_VALUE_PATTERN = r"\|\d{1,9}+::?+([^|]*+)"


def status_pattern(*statuses: str) -> str:
    """Build a regex matching a field in which any entry has one of the statuses.

    Matching is strict: it is case-sensitive and accepts only ``::`` and ``||`` as delimiters.
    Java's ``$`` allows one trailing line break.
    """
    return rf"::({'|'.join(map(re.escape, statuses))})(\|\||$)"


def contains_status(field: Column, *statuses: str) -> Column:
    """Check whether any entry has one of the statuses, ignoring case, padding and delimiter style."""
    padding = r"[ \t\r\n]*+"
    alternatives = "|".join(map(re.escape, statuses))
    return field.rlike(rf"(?i)(\A|[|:]){padding}({alternatives}){padding}(\||\z)")


def split_entries(field: Column) -> Column:
    """Split on ``||`` without trimming or validating the entries."""
    return F.split(field, r"\|\|")


def extract_entry_indexes(field: Column) -> Column:
    """Return the indexes of the well-formed entries in order; empty for a null field."""
    return _extract_entry_parts(field, _ENTRY_INDEX_PATTERN).cast("array<int>")


def extract_entry_values(field: Column) -> Column:
    """Return the values of the well-formed entries, aligned with :func:`extract_entry_indexes`."""
    return _extract_entry_parts(field, _ENTRY_VALUE_PATTERN)


def labels(field: Column) -> Column:
    """Return the distinct non-empty labels of an unindexed list; empty for a null field."""
    return F.array_distinct(
        F.regexp_extract_all(F.coalesce(field, F.lit("")), F.lit("[^|]+"), 0)
    )


def extract_links(field: Column) -> Column:
    """Return the distinct non-empty links, trimmed. A single ``|`` can be part of a link."""
    return F.array_remove(
        F.array_distinct(F.transform(split_entries(field), lambda x: F.trim(x))), ""
    )


def _extract_entry_parts(field: Column, pattern: str) -> Column:
    pipe_prefixed = F.concat_ws("|", F.lit(""), field)
    return F.regexp_extract_all(pipe_prefixed, F.lit(pattern), 1)
