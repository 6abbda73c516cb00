"""Ingestion jobs that validate raw input and separate valid records from invalid ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import union_all
from blotter.operators.quality import (
    count_populated_fields,
    summarize_rule_failures,
    with_broken_rules,
)
from blotter.schema import RECORD_FIELDS, load_schema
from blotter.sources.parsing import (
    filter_valid_records,
    parse_messages,
    parse_text,
    fail_on_rejected,
)
from blotter.storage.parquet import write_clean_and_quarantine


def route_messages(
    messages: DataFrame, folder: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write valid records and quarantined messages to separate tables and read both back.

    Each message is parsed once and written to exactly one table. The quarantine keeps the raw
    payload and rejection reason. With ``strict``, an invalid message fails the job and neither
    table is written.
    """
    parsed_df = parse_messages(messages)
    if strict:
        parsed_df = fail_on_rejected(parsed_df)
    is_rejected = F.isnotnull("reason")
    output_df = parsed_df.withColumn("payload", F.when(is_rejected, F.col("payload")))
    clean_df, quarantine_df = write_clean_and_quarantine(output_df, is_rejected, folder)
    return clean_df.drop("reason", "payload"), quarantine_df.drop(*RECORD_FIELDS)


def route_records(
    records: DataFrame, rules: Mapping[str, Column], folder: str
) -> DataFrame:
    """Write the clean and quarantined records, and return the failure count for each rule.

    Quarantined records include ``broken_rules``. The summary is computed from the written tables.
    """
    validated_df = with_broken_rules(records, rules)
    clean_df, quarantine_df = write_clean_and_quarantine(
        validated_df, F.isnotnull("broken_rules"), folder
    )
    return summarize_rule_failures(clean_df.union(quarantine_df), list(rules))


def read_json_lines(spark: SparkSession, folder: str, schema_file: str) -> DataFrame:
    """Read a folder of JSON Lines files, keeping records that match the schema in ``schema_file``."""
    schema = load_schema(spark, schema_file)
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).toDF(
        "_line"
    )
    return filter_valid_records(
        parse_text(lines, F.make_valid_utf8("_line"), schema)
    ).drop("_line")


def compare_schema_files(
    spark: SparkSession, folder: str, schema_files: Mapping[str, str]
) -> DataFrame:
    """Compare the field coverage of candidate schemas on a folder of JSON Lines files.

    Returns, per ``schema_name`` and ``field``, the number of valid ``records`` and how many of
    them have the field populated (``filled``).
    """
    return union_all(
        count_populated_fields(read_json_lines(spark, folder, schema_file)).select(
            F.lit(name).alias("schema_name"), "*"
        )
        for name, schema_file in schema_files.items()
    )
