"""Tests for the warehouse: idempotent writes, atomic multi-table commits and snapshot isolation."""

from pathlib import Path

import pytest

from blotter.jobs.audit import unused_files
from blotter.jobs.maintenance import compact_tables
from blotter.metrics import CITIES, STATES
from blotter.storage.steps import Step
from blotter.storage.tables import batch_table, totals_table
from blotter.storage.warehouse import ConcurrentWriteError, MissingTableError, Table
from tests.support import (
    to_multiset,
    batch,
    get_data_file_mtimes,
    make_df,
    collect_local_paths,
    write_rows,
)

TOTALS = totals_table(STATES)
BATCHES = batch_table(STATES)
CITY_TOTALS = totals_table(CITIES)


@pytest.fixture
def rows(spark):
    def make_changes(table: Table, *values: tuple) -> dict:
        return {table: make_df(spark, values, table.schema.toNullable())}

    return make_changes


def write_preexisting_table(warehouse, table: Table, *values: tuple) -> None:
    write_rows(Path(warehouse.root) / f"{table.name}.parquet", values, table.schema)


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(TOTALS)
    warehouse.create(TOTALS)
    assert warehouse.read(TOTALS).columns == ["state", "count", "time"]
    assert warehouse.read(TOTALS).isEmpty()


def test_merge_adds_to_preexisting_totals(warehouse, rows):
    write_preexisting_table(
        warehouse, TOTALS, ("A", 5, batch(9)), ("A", 1, batch(1)), ("B", 2, batch(1))
    )
    original_mtimes = get_data_file_mtimes(warehouse.root)
    warehouse.create(TOTALS)
    warehouse.merge(rows(TOTALS, ("A", 1, batch(3)), ("C", 1, batch(3))))
    warehouse.merge(rows(TOTALS, ("A", 1, batch(2))))
    expected = [("A", 8, batch(3)), ("B", 2, batch(1)), ("C", 1, batch(3))]
    assert to_multiset(warehouse.read(TOTALS)) == to_multiset(expected)
    assert original_mtimes.items() <= get_data_file_mtimes(warehouse.root).items()


def test_merge_is_idempotent_per_writer_and_step(warehouse, rows):
    for step in (Step("a", 0), Step("a", 0), Step("a", 1), Step("a", 0), Step("b", 0)):
        warehouse.merge(rows(TOTALS, ("A", 1, batch(0))), step)
    assert to_multiset(warehouse.read(TOTALS)) == to_multiset([("A", 3, batch(0))])


def test_merge_overwrites_revised_batch_but_keeps_preexisting_rows(warehouse, rows):
    write_preexisting_table(warehouse, BATCHES, ("Old", 1, batch(0)))
    warehouse.merge(rows(BATCHES, ("A", 1, batch(0)), ("A", 1, batch(1))))
    warehouse.merge(rows(BATCHES, ("B", 2, batch(0))))
    expected = [("Old", 1, batch(0)), ("B", 2, batch(0)), ("A", 1, batch(1))]
    assert to_multiset(warehouse.read(BATCHES)) == to_multiset(expected)


def test_null_key_aborts_entire_commit(warehouse, rows):
    warehouse.create(TOTALS, CITY_TOTALS)
    changes = rows(TOTALS, (None, 1, batch(0))) | rows(CITY_TOTALS, ("X", 1, batch(0)))
    with pytest.raises(Exception, match="state_totals.state must not be null"):
        warehouse.merge(changes, Step("a"))
    assert warehouse.read(CITY_TOTALS).isEmpty()
    assert not warehouse.snapshot().includes(Step("a"))


def test_snapshot_is_isolated_from_later_commits(warehouse, rows):
    warehouse.merge(rows(TOTALS, ("A", 1, batch(0))))
    snapshot = warehouse.snapshot()
    warehouse.replace(rows(TOTALS, ("B", 7, batch(1))))
    assert to_multiset(snapshot.read(TOTALS)) == to_multiset([("A", 1, batch(0))])
    assert to_multiset(snapshot.latest().read(TOTALS)) == to_multiset(
        [("B", 7, batch(1))]
    )


def test_concurrent_writes_conflict_only_on_same_table(warehouse, rows):
    stale_snapshot = warehouse.snapshot()
    warehouse.merge(rows(TOTALS, ("A", 1, batch(0))))
    stale_snapshot.commit(merge=rows(CITY_TOTALS, ("X", 1, batch(0))))
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.commit(replace=rows(TOTALS))
    assert warehouse.read(TOTALS).count() == warehouse.read(CITY_TOTALS).count() == 1


def test_compaction_reduces_folder_count_and_preserves_results(warehouse, rows):
    for i in range(13):
        revised_row = ("A", i, batch(i % 2))
        warehouse.merge(rows(TOTALS, ("A", 1, batch(i))) | rows(BATCHES, revised_row))
        if i == 11:
            compact_tables(warehouse, [TOTALS, BATCHES])
    assert to_multiset(warehouse.read(TOTALS)) == to_multiset([("A", 13, batch(12))])
    assert to_multiset(warehouse.read(BATCHES)) == to_multiset(
        [("A", 12, batch(0)), ("A", 11, batch(1))]
    )
    assert len(warehouse.snapshot().folders(TOTALS)) == 3


def test_unused_files_lists_only_files_from_superseded_commits(
    spark, settings, warehouse, rows
):
    write_preexisting_table(warehouse, BATCHES, ("Old", 1, batch(0)))
    warehouse.create(BATCHES)
    warehouse.merge(rows(TOTALS, ("A", 1, batch(0))))
    superseded_files = set(get_data_file_mtimes(Path(warehouse.root) / TOTALS.name))
    warehouse.replace(rows(TOTALS, ("B", 1, batch(0))))
    warehouse.merge(rows(TOTALS, ("B", 1, batch(1))))
    uncommitted_file = (
        Path(warehouse.root) / TOTALS.name / "commit=0000000005-a" / "part-0.parquet"
    )
    write_rows(uncommitted_file, [("B", 1, batch(2))], TOTALS.schema)
    assert collect_local_paths(unused_files(spark, settings)) == superseded_files
