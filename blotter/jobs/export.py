"""Look up warehouse tables by name, for export to tools that read plain Parquet."""

from pyspark.sql import DataFrame, SparkSession

from blotter.metrics import filter_key_metrics
from blotter.settings import Settings
from blotter.storage.tables import batch_table, staging_table, totals_tables
from blotter.storage.warehouse import MissingTableError, Table, Warehouse
from blotter.streaming import corrections, counters, spikes

# Custom readers for tables that contain internal data that should not be exposed.
_READERS = {
    corrections.CURRENT_INCIDENTS: corrections.read_current_incidents,
    corrections.CORRECTED_TOTALS: corrections.read_corrected_totals,
}
# State tables read only by the streaming jobs that write them.
_INTERNAL_TABLES = (
    spikes.FEED_START,
    spikes.STATE_BATCH_COUNTS,
    corrections.COUNTED_VERSIONS,
)


def list_known_tables(settings: Settings) -> list[Table]:
    """List all tables that a job with these settings may maintain."""
    return [
        *map(batch_table, settings.metrics),
        *totals_tables(filter_key_metrics(settings.metrics)),
        *map(staging_table, filter_key_metrics(settings.metrics)),
        counters.WINDOW_COUNTS,
        counters.PUBLISHED_COUNTS,
        counters.FREQUENT_CITIES,
        counters.source_totals_table(settings),
        spikes.STATE_ALERTS,
        *_INTERNAL_TABLES,
        *_READERS,
    ]


def read_table_by_name(spark: SparkSession, settings: Settings, name: str) -> DataFrame:
    """Read the current rows of the named table, regardless of which job maintains it."""
    warehouse = Warehouse(spark, settings.warehouse)
    existing_tables = filter(warehouse.snapshot().has, list_known_tables(settings))
    public_tables = {
        table.name: table for table in existing_tables if table not in _INTERNAL_TABLES
    }
    if name not in public_tables:
        raise MissingTableError(
            f"no table {name}; there are: {', '.join(public_tables) or 'none'}"
        )
    reader = _READERS.get(public_tables[name])
    return reader(warehouse) if reader else warehouse.read(public_tables[name])
