"""Strict casts from strings. Values that do not convert exactly return null instead of raising.

Spark's built-in casts are too lenient for exports (``'yes'`` is true, ``'1d'`` and ``'Infinity'``
are doubles) and too strict for ``'7.0'``, the usual form of an integer once stored as a float.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegralType

_NUMBER_PATTERN = r"r'\A[+-]?(\d++)(?:\.(\d++))?(?:[eE]([+-]?\d++))?\z'"
_PLAIN_INTEGER_PATTERN = r"r'\A[+-]?\d++(?:\.0++)?\z'"
_BOOLEAN_PATTERN = r"r'(?i)\A(true|false)\z'"


def try_cast_string(column: str, data_type: DataType) -> Column:
    """Cast a string column to a boolean, a finite double or an in-range integer."""
    quoted_col = f"`{column}`"
    if isinstance(data_type, BooleanType):
        return F.expr(
            f"IF({quoted_col} RLIKE {_BOOLEAN_PATTERN}, try_cast({quoted_col} AS BOOLEAN), NULL)"
        )
    if isinstance(data_type, DoubleType):
        value = f"try_cast({quoted_col} AS DOUBLE)"
        return F.expr(
            f"IF({quoted_col} RLIKE {_NUMBER_PATTERN} AND abs({value}) < double('inf'), {value}, NULL)"
        )
    if isinstance(data_type, IntegralType):
        return F.expr(try_cast_integer_sql(quoted_col, data_type.simpleString()))
    raise TypeError(f"no strict conversion from text to {data_type.simpleString()}")


def try_cast_integer_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string to an integer type if it is a whole number within range."""
    # Detect fractions from the digits: a double or decimal would round away a very small one.
    integer_part, fraction, exponent = (
        f"regexp_extract(number, {_NUMBER_PATTERN}, {n})" for n in (1, 2, 3)
    )
    significant_digits = f"length(trim(TRAILING '0' FROM {integer_part} || {fraction}))"
    integer_digits = f"bigint(length({integer_part})) + try_cast({exponent} AS INT)"
    fallback_sql = f"""CASE
        WHEN {significant_digits} = 0 THEN CAST(0 AS {sql_type})
        WHEN {significant_digits} <= {integer_digits}
            THEN try_cast(try_cast(number AS DECIMAL(20, 0)) AS {sql_type})
        END"""
    # The lambda keeps the rare formats out of codegen. If they were inlined, the generated code for
    # a full record would exceed the JVM's JIT size limit and run at less than half the speed.
    return f"""CASE
        WHEN {expr} RLIKE {_PLAIN_INTEGER_PATTERN}
            THEN try_cast(substring_index({expr}, '.', 1) AS {sql_type})
        WHEN {expr} RLIKE {_NUMBER_PATTERN} THEN transform(array({expr}), number -> {fallback_sql})[0]
        END"""
