"""Checks on typed records: faults that distort the metrics, and fields that go missing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from blotter.functions.positions import has_valid_coordinates
from blotter.functions.text import is_blank
from blotter.functions.times import parse_date
from blotter.schema import RECORD_SCHEMA


def standard_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a record violates it."""
    date = parse_date(F.col("date"))
    has_any_coordinate = F.col("latitude").isNotNull() | F.col("longitude").isNotNull()
    return {
        "missing_id": F.col("incident_id").isNull(),
        "missing_state": F.col("state").isNull() | is_blank(F.col("state")),
        "missing_city": F.col("city_or_county").isNull()
        | is_blank(F.col("city_or_county")),
        "bad_date": date.isNull(),
        "future_date": date > F.col("received_at").cast("date"),
        "negative_casualties": (F.col("n_killed") < 0) | (F.col("n_injured") < 0),
        "bad_position": has_any_coordinate & ~has_valid_coordinates(),
    }


def with_broken_rules(records: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rules``: the comma-separated names of violated rules, or null if there are none."""
    violations = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return records.withColumn("broken_rules", F.nullif(violations, F.lit("")))


def summarize_rule_failures(
    checked_records: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    """Count the ``checked`` and ``failed`` records per ``rule``."""
    stat_exprs = [
        f"""struct('{rule}' AS rule, count(*) AS checked,
            count_if(find_in_set('{rule}', broken_rules) > 0) AS failed)"""
        for rule in rule_names
    ]
    return checked_records.selectExpr(f"inline(array({', '.join(stat_exprs)}))")


def daily_completeness(records: DataFrame) -> DataFrame:
    """Count ``missing`` and ``blank`` values per arrival date and ``field``."""
    daily_stats = records.groupBy(F.col("received_at").cast("date").alias("day")).agg(
        F.count("*").alias("records"),
        F.array(*map(_count_missing_and_blank, RECORD_SCHEMA)).alias("fields"),
    )
    return daily_stats.select("day", "records", F.inline("fields")).select(
        F.col("day").cast("string").alias("batch_date"),
        "field",
        "records",
        "missing",
        "blank",
        F.expr("(records - missing - blank) / records").alias("filled_share"),
    )


def count_populated_fields(records: DataFrame) -> DataFrame:
    """Count total ``records`` and non-null (``filled``) values per ``field``."""
    stat_exprs = [
        f"struct('{name}' AS field, count(*) AS records, count(`{name}`) AS filled)"
        for name in records.columns
    ]
    return records.selectExpr(f"inline(array({', '.join(stat_exprs)}))")


def _count_missing_and_blank(field: StructField) -> Column:
    missing_predicate = f"`{field.name}` IS NULL"
    blank_count_expr = "0L"
    if isinstance(field.dataType, DoubleType):
        missing_predicate += f" OR isnan(`{field.name}`)"
    if isinstance(field.dataType, StringType):
        blank_count_expr = f"count_if(ltrim(`{field.name}`) = '')"
    return F.expr(
        f"struct('{field.name}' AS field, count_if({missing_predicate}) AS missing, {blank_count_expr} AS blank)"
    )
