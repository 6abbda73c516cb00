"""Feed health diagnostics: rejected messages, duplicate deliveries and unknown fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import decode_utf8, nan_to_null
from blotter.functions.times import HOUR, batch_start, format_timestamp
from blotter.schema import RECORD_FIELDS
from blotter.sources.parsing import REASONS, filter_valid_records, parse_messages


def measure_duplicate_inflation(deliveries: DataFrame, key: str) -> DataFrame:
    """Compare the ``deliveries`` counted by metrics with distinct messages and incidents, per key."""
    counts = deliveries.groupBy(key).agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.count_distinct("incident_id").alias("incidents"),
    )
    return counts.withColumn("inflation", F.try_divide("deliveries", "incidents"))


def summarize_feed_health(messages: DataFrame, batch_seconds: int = HOUR) -> DataFrame:
    """Count ``deliveries``, rejections by reason and ``redelivered`` messages per batch.

    Every delivery of a message after the first is a redelivery. Subtracting first deliveries from
    the total avoids comparing deliveries with each other, however many a message has.
    """
    start = batch_start("received_at", batch_seconds).alias("start")
    rejection_counts = [
        F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS
    ]
    parsed_by_batch = parse_messages(messages, fields=()).groupBy(start)
    batches = parsed_by_batch.agg(F.count("*").alias("deliveries"), *rejection_counts)
    first_deliveries = messages.groupBy("message_id").agg(
        F.min("received_at").alias("received_at")
    )
    return batches.join(
        first_deliveries.groupBy(start).count(), "start", "left"
    ).select(
        format_timestamp("start").alias("time"),
        "deliveries",
        *REASONS,
        F.expr("deliveries - coalesce(count, 0) AS redelivered"),
    )


def find_unknown_fields(messages: DataFrame) -> DataFrame:
    """Find each top-level payload ``field`` that is not in the schema and is dropped on parsing."""
    payload_keys = F.json_object_keys(nan_to_null(decode_utf8(F.col("payload"))))
    unknown_field = F.explode(
        F.array_except(payload_keys, F.lit(list(RECORD_FIELDS)))
    ).alias("field")
    occurrences = filter_valid_records(parse_messages(messages, fields=())).select(
        "received_at", unknown_field
    )
    return occurrences.groupBy("field").agg(
        F.count("*").alias("records"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files with ``resent`` lines, i.e. lines that already landed under another file name.

    A watched directory tracks files by name only, so it double-counts these lines. Ties in landing
    time are broken by file name. Only line digests are shuffled, not the text.
    """
    digest = F.unhex(F.sha2("line_text", 256)).alias("digest")
    digest_counts = lines.groupBy(digest, "file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count("*").alias("new")
    )
    earliest = F.min(F.struct("landed_at", "file_name", "new")).alias("first")
    new_lines = (
        digest_counts.groupBy("digest")
        .agg(earliest)
        .selectExpr("first.*", "0L AS lines")
    )
    all_lines = lines.selectExpr("landed_at", "file_name", "0L AS new", "1L AS lines")
    by_file = all_lines.unionByName(new_lines).groupBy("file_name")
    file_stats = by_file.agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("lines").alias("lines"),
        F.expr("sum(lines - new) AS resent"),
    )
    return file_stats.filter("resent > 0").selectExpr(
        "*", "resent / lines AS resent_share"
    )
