"""Upsert streams in which a later report of an incident supersedes the earlier one.

Reports are ordered by publish time rather than arrival time, so neither a late delivery nor a
replay can restore a stale version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.operators.breakdowns import casualty_sums
from blotter.operators.ranking import max_row_per_key
from blotter.schema import MESSAGE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA
from blotter.settings import Settings
from blotter.storage.steps import SideOutputTable, Step
from blotter.storage.tables import define_sum_table
from blotter.storage.warehouse import Snapshot, Table, Warehouse
from blotter.streaming.runner import cached, read_record_stream, start_stream

_REPORT_ORDER = ("published_at", "message_id", "received_at")
_ARCHIVE_ORDER = (
    "received_at",
    "n_killed",
    "n_injured",
    "state",
    "city_or_county",
    "gun_stolen",
)
_COUNTED_FIELDS = ("incident_id", "state", "n_killed", "n_injured")

# Broadcast up to this many ids (8 bytes each) to filter the stored versions without a shuffle.
# Larger micro-batches fall back to a shuffle join against the versions within their id range.
MAX_BROADCAST_IDS = 2_000_000


def _define_versions_table(name: str, fields: Sequence[str]) -> Table:
    """Define an upsert table keyed by incident. Any report takes precedence over the base row."""

    def upsert(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            changes_df.select("incident_id"), "incident_id", "left_anti"
        )
        return unchanged_df.unionByName(_get_latest_reports(changes_df.drop("commit")))

    envelope_fields = [MESSAGE_SCHEMA[name] for name in _REPORT_ORDER]
    schema = StructType([*(RECORD_SCHEMA[name] for name in fields), *envelope_fields])
    return Table(name, schema.add("fingerprint", "long"), upsert)


CURRENT_INCIDENTS = _define_versions_table("current_incidents", RECORD_FIELDS)
RECORDS_WITHOUT_ID = SideOutputTable("without_id", CURRENT_INCIDENTS.schema)

COUNTED_VERSIONS = _define_versions_table("counted_versions", _COUNTED_FIELDS)
CORRECTED_TOTALS = define_sum_table(
    "corrected_totals", ["state"], ["incidents", "killed", "injured"]
)


def seed_incidents(warehouse: Warehouse, archive_df: DataFrame) -> None:
    """Create ``current_incidents`` from each incident's latest archived record, if it is absent."""
    snapshot = warehouse.snapshot()
    if snapshot.has(CURRENT_INCIDENTS):
        return
    records_df = archive_df.filter("incident_id IS NOT NULL").select(
        "*", _fingerprint(RECORD_FIELDS)
    )
    latest_df = max_row_per_key(
        records_df, "incident_id", [*_ARCHIVE_ORDER, "fingerprint"]
    )
    seed_df = latest_df.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS published_at",
        "CAST(NULL AS BIGINT) AS message_id",
    )
    snapshot.commit(replace={CURRENT_INCIDENTS: seed_df})


def start_upserts(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start a stream that upserts the latest report of each incident into ``current_incidents``.

    Each micro-batch writes only its own reports and never rewrites the whole table.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    warehouse.create(CURRENT_INCIDENTS)

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        with cached(batch_df) as reports_df:
            RECORDS_WITHOUT_ID.append(
                settings.set_aside, reports_df.filter("incident_id IS NULL"), step
            )
            latest_df = _get_latest_reports(
                reports_df.filter("incident_id IS NOT NULL")
            )
            warehouse.merge({CURRENT_INCIDENTS: latest_df}, step)

    stream_df = _read_report_stream(spark, settings, RECORD_FIELDS)
    return start_stream(stream_df, CURRENT_INCIDENTS.name, settings, write_batch)


def read_current_incidents(warehouse: Warehouse) -> DataFrame:
    """Read the current version of each incident, with its ``origin`` (``feed`` or ``archive``)."""
    origin = F.expr("IF(published_at IS NULL, 'archive', 'feed')")
    return (
        warehouse.read(CURRENT_INCIDENTS)
        .withColumn("origin", origin)
        .drop("fingerprint")
    )


def start_corrected_totals(
    spark: SparkSession, settings: Settings, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> StreamingQuery:
    """Maintain ``corrected_totals``: incidents and casualties per state, from current versions.

    When a newer report arrives, the previously counted version is retracted from the totals and
    the new one is added. Totals and versions are committed atomically.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    warehouse.create(COUNTED_VERSIONS, CORRECTED_TOTALS)

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        snapshot = warehouse.snapshot()
        with cached(_get_latest_reports(batch_df)) as reports_df:
            delta_df = _compute_totals_delta(
                counted_versions(snapshot, reports_df, max_broadcast_ids), reports_df
            )
            sorted_df = reports_df.orderBy("incident_id")
            snapshot.commit(
                step, merge={CORRECTED_TOTALS: delta_df, COUNTED_VERSIONS: sorted_df}
            )

    stream_df = _read_report_stream(spark, settings, _COUNTED_FIELDS).dropna(
        subset="incident_id"
    )
    return start_stream(stream_df, CORRECTED_TOTALS.name, settings, write_batch)


def counted_versions(
    snapshot: Snapshot,
    reports_df: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the version currently counted in the totals for each incident in ``reports_df``.

    Versions are stored sorted by id, so the scan can skip data outside the reports' id range. The
    rest is semi-joined on id before deduplication, so unrelated incidents are never sorted.
    """
    ids_df, id_col = reports_df.select("incident_id"), F.col("incident_id")
    n_ids, min_id, max_id = ids_df.agg(
        F.count("*"), F.min(id_col), F.max(id_col)
    ).first()
    ids_df = F.broadcast(ids_df) if n_ids <= max_broadcast_ids else ids_df
    base_df, changes_df = (
        df.filter(id_col.between(min_id, max_id)).join(
            ids_df, "incident_id", "left_semi"
        )
        for df in snapshot.parts(COUNTED_VERSIONS)
    )
    return COUNTED_VERSIONS.merge(base_df, changes_df)


def read_corrected_totals(warehouse: Warehouse) -> DataFrame:
    """Read the totals for states that still have at least one incident."""
    return warehouse.read(CORRECTED_TOTALS).filter("incidents > 0")


def _read_report_stream(
    spark: SparkSession, settings: Settings, fields: Sequence[str]
) -> DataFrame:
    return read_record_stream(spark, settings, *fields, *_REPORT_ORDER).select(
        "*", _fingerprint(fields)
    )


def _fingerprint(fields: Sequence[str]) -> Column:
    """Hash the fields as a deterministic tiebreaker, so every retry picks the same version."""
    return F.expr(f"xxhash64({', '.join(fields)}) AS fingerprint")


def _get_latest_reports(reports_df: DataFrame) -> DataFrame:
    return max_row_per_key(reports_df, "incident_id", [*_REPORT_ORDER, "fingerprint"])


def _compute_totals_delta(counted_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Compute the net change in per-state totals, given at most two versions per incident."""
    versions_df = counted_df.withColumn("was_counted", F.lit(1)).unionByName(
        reports_df.withColumn("was_counted", F.lit(0))
    )
    newest_first = Window.partitionBy("incident_id").orderBy(
        *map(F.desc, [*_REPORT_ORDER, "fingerprint"])
    )
    is_current = (F.row_number().over(newest_first) == 1).cast("int")
    signed_df = versions_df.withColumn("sign", is_current - F.col("was_counted"))
    return (
        signed_df.dropna(subset="state")
        .groupBy("state")
        .agg(*casualty_sums(weight="sign"))
    )
