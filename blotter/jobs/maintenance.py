"""Ad hoc maintenance of the metric tables. Each job commits once and is safe to rerun."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import HOUR
from blotter.metrics import KeyCount, Metric
from blotter.operators.counts import top_n_per_batch, tally
from blotter.operators.stored import daily_rollup, deduplicate_replays
from blotter.operators.totals import (
    totals_by_spelling,
    merge_totals,
    merge_spelling_variants,
    compute_totals,
)
from blotter.parallel import run_concurrently
from blotter.sources.landing import cast_export
from blotter.storage.archive import Archive
from blotter.storage.ledger import Ledger
from blotter.storage.parquet import (
    read_if_exists,
    rebalance_and_overwrite_partitions,
    write_table,
)
from blotter.storage.scratch import materialize
from blotter.storage.steps import Step
from blotter.storage.tables import (
    NULL_KEY_COUNTS,
    split_into_batch_tables,
    batch_table,
    read_metric_counts,
    staging_table,
    split_into_totals_tables,
    totals_table,
    totals_tables,
)
from blotter.storage.warehouse import Snapshot, Table, TableRows, Warehouse


def copy_tables(
    source: Warehouse,
    target: Warehouse,
    tables: Iterable[Table],
    merge_duplicate_keys: bool = False,
) -> None:
    """Copy the tables from a consistent snapshot of ``source`` to ``target``.

    With ``merge_duplicate_keys``, duplicate keys in totals tables are combined during the copy
    instead of on the first merge.
    """
    snapshot = source.snapshot()
    target.replace(
        {
            x: x.merge(*snapshot.parts(x)) if merge_duplicate_keys else snapshot.read(x)
            for x in tables
        }
    )


def restate(tables: Snapshot, contents: TableRows, step: Step | None = None) -> None:
    """Replace the tables' base data, keeping their deltas compacted into one folder each."""
    tables_with_deltas = [table for table in contents if tables.folders(table)[1:]]
    tables.commit(
        step,
        replace=contents,
        merge={x: _read_compacted(tables, x) for x in tables_with_deltas},
    )


def compact_tables(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Compact each table's delta folders into one, so that readers open fewer files."""
    snapshot = warehouse.snapshot()
    if fragmented_tables := [table for table in tables if snapshot.folders(table)[2:]]:
        restate(
            snapshot, {table: snapshot.parts(table)[0] for table in fragmented_tables}
        )


def backfill_batches(
    warehouse: Warehouse,
    records: DataFrame,
    metrics: Sequence[Metric],
    batch_seconds: int = HOUR,
) -> DataFrame:
    """Recompute and store the metrics for all batches in ``records``; return the ranked counts.

    All existing rows for these batches are overwritten, regardless of which job wrote them. Late
    records that the stream receives afterwards are added to the recomputed counts.
    """
    snapshot = warehouse.snapshot()
    counts = materialize(tally(records, metrics, batch_seconds), "backfill")
    top_counts = top_n_per_batch(counts, metrics)
    batch_times = counts.select("time").distinct()
    deltas = split_into_batch_tables(top_counts, metrics)
    base_data = {}
    for table, df in deltas.items():
        if snapshot.folders(table)[0]:
            base_data[table] = snapshot.parts(table)[0].join(
                batch_times, "time", "anti"
            )
            deltas[table] = (
                _read_compacted(snapshot, table)
                .join(batch_times, "time", "anti")
                .unionByName(df)
            )
    run_concurrently(
        warehouse.spark,
        lambda: Ledger(warehouse.spark, warehouse.root).correct_to(
            counts, snapshot.steps
        ),
        lambda: snapshot.commit(replace=base_data, merge=deltas),
    )
    return top_counts


def rebuild_totals(
    warehouse: Warehouse,
    records: DataFrame,
    metrics: Sequence[KeyCount],
    batch_seconds: int = HOUR,
) -> None:
    """Overwrite the metrics' totals and null-key counts with values recomputed from ``records``."""
    warehouse.create(*totals_tables(metrics))
    snapshot = warehouse.snapshot()
    table_rows = split_into_totals_tables(
        materialize(compute_totals(records, metrics, batch_seconds), "totals"), metrics
    )
    is_rebuilt = F.col("metric").isin([metric.name for metric in metrics])
    other_metrics_df = snapshot.read(NULL_KEY_COUNTS).filter(~is_rebuilt)
    table_rows[NULL_KEY_COUNTS] = other_metrics_df.unionByName(
        table_rows[NULL_KEY_COUNTS]
    )
    snapshot.commit(replace=table_rows)


def merge_staged(warehouse: Warehouse, metric: KeyCount) -> DataFrame:
    """Merge a metric's staged counts into its totals, truncate staging and return the new totals.

    Exact duplicates in staging come from a replayed append and are counted once. The merge and the
    truncation are one atomic commit, so a failure between them leaves both tables unchanged.
    """
    snapshot = warehouse.snapshot()
    staging = staging_table(metric)
    staged_df = read_metric_counts(snapshot, staging_table, [metric]).distinct()
    merged_df = _merge_with_stored_totals(snapshot, staged_df, [metric])
    empty_staging = {staging: snapshot.read(staging).limit(0)}
    snapshot.commit(
        merge=_null_key_rows(staged_df, [metric]),
        replace=_non_null_key_rows(merged_df, [metric]) | empty_staging,
    )
    return merged_df


def load_export(
    warehouse: Warehouse,
    archive: Archive,
    export_df: DataFrame,
    time: str,
    metrics: Sequence[KeyCount],
) -> DataFrame:
    """Archive a bulk export under the given batch time, add it to the totals and return them.

    ``time`` is the idempotency key: if it was already loaded, nothing is archived or added.
    """
    timestamp = datetime.fromisoformat(time)
    step = Step(f"export-{timestamp:%Y%m%d%H%M%S}")
    batch_time = F.lit(f"{timestamp:%Y-%m-%d %H:%M:%S}")
    warehouse.create(*totals_tables(metrics), writer=step.writer)
    snapshot = warehouse.snapshot()
    records = cast_export(
        export_df.limit(0) if snapshot.includes(step) else export_df
    ).withColumns({"time": batch_time, "received_at": batch_time.cast("timestamp_ntz")})
    counts = compute_totals(records, metrics, batch_seconds=1)
    _, merged_df = run_concurrently(
        warehouse.spark,
        lambda: archive.add(records, step),
        lambda: materialize(
            _merge_with_stored_totals(snapshot, counts, metrics), "merged"
        ),
    )
    snapshot.commit(
        step,
        merge=_null_key_rows(counts, metrics),
        replace=_non_null_key_rows(merged_df, metrics),
    )
    return merged_df


def deduplicate_batch_tables(
    source: Warehouse, target: Warehouse, metrics: Sequence[Metric]
) -> DataFrame:
    """Deduplicate the per-batch rows from earlier runs and return them with a ``copies`` count.

    ``source`` and ``target`` may be the same. Batches added since by ``calculate`` contain no
    replayed rows. They are carried over unchanged, and late records can still update them.
    """
    snapshot = source.snapshot()
    tables = [batch_table(metric) for metric in metrics]
    base_snapshot = replace(
        snapshot,
        tables={name: folders[:1] for name, folders in snapshot.tables.items()},
    )
    stored_df = read_metric_counts(base_snapshot, batch_table, metrics)
    deduplicated_df = materialize(deduplicate_replays(stored_df), "repaired")
    base_data = split_into_batch_tables(deduplicated_df, metrics)
    if source.root == target.root:
        restate(
            snapshot,
            {table: base_data[table] for table in tables if snapshot.folders(table)[0]},
        )
    else:
        deltas = {
            table: _read_compacted(snapshot, table)
            for table in tables
            if snapshot.folders(table)[1:]
        }
        target.snapshot().commit(replace=base_data, merge=deltas)
    return deduplicated_df


def fold_days(
    warehouse: Warehouse, metrics: Sequence[Metric], path: str, date: str | None = None
) -> DataFrame:
    """Overwrite the daily rollup partitions for all days or for one, and return the full table."""
    stored_df = read_metric_counts(warehouse.snapshot(), batch_table, metrics)
    daily_df = daily_rollup(
        stored_df.filter(F.col("time").startswith(date)) if date else stored_df
    )
    rebalance_and_overwrite_partitions(daily_df, path, "batch_date")
    # Spark reads an empty-string partition value back as null.
    return read_if_exists(warehouse.spark, path, daily_df.schema).fillna(
        "", "batch_date"
    )


def consolidate_totals(
    warehouse: Warehouse, metric: KeyCount, folder: str
) -> DataFrame:
    """Merge totals across spelling variants of a key and return the result.

    Writes the merged totals to ``reunited`` and the variant-to-canonical mapping to ``spellings``.
    """
    key = metric.field
    variants_df = materialize(
        totals_by_spelling(warehouse.read(totals_table(metric)), key), "folded"
    )
    consolidated_df = write_table(
        merge_spelling_variants(variants_df, key), folder, "reunited"
    )
    canonical_df = consolidated_df.select("folded", F.col(key).alias("chosen"))
    write_table(
        variants_df.join(canonical_df, "folded").select(key, "chosen"),
        folder,
        "spellings",
    )
    return consolidated_df


def _read_compacted(tables: Snapshot, table: Table) -> DataFrame:
    """Merge all of a table's deltas into one DataFrame, excluding its base data."""
    base_df, deltas = tables.parts(table)
    return table.merge(base_df.limit(0), deltas).select(*table.schema.names)


def _merge_with_stored_totals(
    tables: Snapshot, counts: DataFrame, metrics: Sequence[KeyCount]
) -> DataFrame:
    stored_df = read_metric_counts(tables, totals_table, metrics)
    return merge_totals(stored_df, counts.dropna(subset="place"), "metric", "place")


def _non_null_key_rows(
    counts: DataFrame, metrics: Sequence[KeyCount]
) -> dict[Table, DataFrame]:
    table_rows = split_into_totals_tables(counts, metrics)
    return {table: table_rows[table] for table in map(totals_table, metrics)}


def _null_key_rows(counts: DataFrame, metrics: Sequence[KeyCount]) -> TableRows:
    return {NULL_KEY_COUNTS: split_into_totals_tables(counts, metrics)[NULL_KEY_COUNTS]}
