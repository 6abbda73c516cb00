"""Tests for the output and idempotency of the metric table maintenance jobs."""

from dataclasses import replace

import pytest

from blotter.jobs import maintenance
from blotter.jobs.take_over import AMBIGUOUS_TIMES, migrate_tables
from blotter.metrics import CITIES, STANDARD_METRICS, STATES
from blotter.schema import LANDING_SCHEMA
from blotter.storage import files
from blotter.storage.tables import (
    NULL_KEY_COUNTS,
    batch_table,
    read_metric_counts,
    staging_table,
    totals_table,
)
from blotter.storage.warehouse import Warehouse
from tests.support import (
    at,
    to_multiset,
    batch,
    get_data_file_mtimes,
    make_df,
    write_rows,
)

BATCHES = batch_table(CITIES)
TOTALS = totals_table(CITIES)
STAGING = staging_table(CITIES)


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, rows, BATCHES.schema)


@pytest.fixture
def records(spark):
    arrivals = [("X", 0), ("X", 1.5), (None, 1)]
    return make_df(
        spark,
        [
            {"city_or_county": city, "received_at": at(hours)}
            for city, hours in arrivals
        ],
    )


def test_backfill_is_idempotent(warehouse, records):
    for _ in range(2):
        ranked_df = maintenance.backfill_batches(warehouse, records, STANDARD_METRICS)
    stored_df = read_metric_counts(warehouse.snapshot(), batch_table, STANDARD_METRICS)
    assert stored_df.count() == 7
    assert to_multiset(stored_df) == to_multiset(ranked_df.select(*stored_df.columns))


def test_backfill_overwrites_matching_batches_from_replace_and_merge(
    warehouse, records, counts
):
    warehouse.replace({BATCHES: counts(("X", 1, batch(0)), ("Old", 3, batch(7)))})
    warehouse.merge({BATCHES: counts(("Wrong", 9, batch(1)), ("New", 2, batch(8)))})
    maintenance.backfill_batches(warehouse, records, [CITIES])
    backfilled = [("X", 1, batch(0)), ("X", 1, batch(1)), (None, 1, batch(1))]
    unchanged = [("Old", 3, batch(7)), ("New", 2, batch(8))]
    assert to_multiset(warehouse.read(BATCHES)) == to_multiset(backfilled + unchanged)


def test_deduplication_into_another_warehouse_includes_merged_batches(
    warehouse, counts, tmp_path
):
    warehouse.replace({BATCHES: counts(("X", 1, batch(0)), ("X", 1, batch(0)))})
    warehouse.merge({BATCHES: counts(("Y", 1, batch(1)))})
    target = Warehouse(warehouse.spark, str(tmp_path / "repaired"))
    maintenance.deduplicate_batch_tables(warehouse, target, [CITIES])
    assert to_multiset(target.read(BATCHES)) == to_multiset(
        [("X", 1, batch(0)), ("Y", 1, batch(1))]
    )


def test_rebuild_totals_overwrites_only_the_given_metrics(warehouse, records, counts):
    maintenance.rebuild_totals(warehouse, records, [STATES, CITIES])
    warehouse.merge({TOTALS: counts(("Wrong", 9, batch(0)))})
    maintenance.rebuild_totals(warehouse, records, [CITIES])
    assert to_multiset(warehouse.read(TOTALS)) == to_multiset([("X", 2, batch(1))])
    null_key_counts = [("state", 3, batch(1)), ("city_or_county", 1, batch(1))]
    assert to_multiset(warehouse.read(NULL_KEY_COUNTS)) == to_multiset(null_key_counts)


def test_staged_counts_are_merged_exactly_once_across_failures_and_reruns(
    warehouse, counts, monkeypatch
):
    staged_df = counts(
        ("X", 2, batch(1)), ("X", 2, batch(1)), ("Y", 1, batch(2)), (None, 4, batch(2))
    )
    warehouse.replace({TOTALS: counts(("X", 5, batch(3))), STAGING: staged_df})

    def raise_interrupt(*_) -> None:
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish_text", raise_interrupt)
        maintenance.merge_staged(warehouse, CITIES)
    for _ in range(2):
        maintenance.merge_staged(warehouse, CITIES)

    assert to_multiset(warehouse.read(TOTALS)) == to_multiset(
        [("X", 7, batch(1)), ("Y", 1, batch(2))]
    )
    assert to_multiset(warehouse.read(NULL_KEY_COUNTS)) == to_multiset(
        [("city_or_county", 4, batch(2))]
    )
    assert warehouse.read(STAGING).isEmpty()


def test_load_export_archives_typed_records_and_is_idempotent(
    spark, warehouse, archive
):
    rows = [{"city_or_county": "X", "n_killed": " 2.0"}, {"n_killed": "n/a"}]
    export_df = make_df(spark, rows, LANDING_SCHEMA)
    for expected_added in (1, 0):
        merged_df = maintenance.load_export(
            warehouse, archive, export_df, batch(3), [CITIES]
        )
        assert to_multiset(merged_df.select("place", "added")) == to_multiset(
            [("X", expected_added)]
        )
    assert to_multiset(warehouse.read(TOTALS)) == to_multiset([("X", 1, batch(3))])
    assert to_multiset(warehouse.read(NULL_KEY_COUNTS)) == to_multiset(
        [("city_or_county", 1, batch(3))]
    )
    assert to_multiset(archive.read().select("n_killed", "time")) == to_multiset(
        [(2, batch(3)), (None, batch(3))]
    )


def test_batch_can_be_upserted_after_deduplication(warehouse, counts):
    warehouse.replace(
        {BATCHES: counts(("X", 1, batch(0)), ("X", 1, batch(0)), ("X", 2, batch(0)))}
    )
    warehouse.merge({BATCHES: counts(("Y", 1, batch(1)))})
    maintenance.deduplicate_batch_tables(warehouse, warehouse, [CITIES])
    warehouse.merge({BATCHES: counts(("Y", 5, batch(1)))})
    expected = [("X", 1, batch(0)), ("X", 2, batch(0)), ("Y", 5, batch(1))]
    assert to_multiset(warehouse.read(BATCHES)) == to_multiset(expected)


def test_daily_rollup_rerun_overwrites_only_the_given_partition(
    warehouse, counts, tmp_path
):
    daily_path = tmp_path / "daily"
    warehouse.merge({BATCHES: counts(("X", 1, batch(0)), ("X", 2, batch(24)))})
    maintenance.fold_days(warehouse, [CITIES], str(daily_path))
    first_day_mtimes = get_data_file_mtimes(daily_path / "batch_date=2024-11-05")
    warehouse.merge({BATCHES: counts(("X", 3, batch(25)))})
    daily_df = maintenance.fold_days(warehouse, [CITIES], str(daily_path), "2024-11-06")
    expected = [(1, 1, batch(0)), (5, 2, batch(25))]
    assert to_multiset(daily_df.select("count", "batches", "time")) == to_multiset(
        expected
    )
    assert (
        get_data_file_mtimes(daily_path / "batch_date=2024-11-05") == first_day_mtimes
    )


def test_spelling_variants_map_to_the_most_frequent_spelling(
    spark, warehouse, counts, tmp_path
):
    name_counts = {"Port Ava": 3, "port  ava ": 1, "Pórt Ava": 1}
    warehouse.replace(
        {
            TOTALS: counts(
                *((name, count, batch(0)) for name, count in name_counts.items())
            )
        }
    )
    consolidated_df = maintenance.consolidate_totals(warehouse, CITIES, str(tmp_path))
    assert dict(consolidated_df.select(CITIES.field, "count").collect()) == {
        "Port Ava": 4,
        "Pórt Ava": 1,
    }
    spellings = dict(spark.read.parquet(str(tmp_path / "spellings.parquet")).collect())
    assert spellings == {
        "Port Ava": "Port Ava",
        "port  ava ": "Port Ava",
        "Pórt Ava": "Pórt Ava",
    }


def test_migration_converts_local_times_to_utc_and_is_idempotent(
    spark, settings, warehouse, counts, tmp_path
):
    cases = {
        "2024-07-01 12:00:00": ("2024-07-01 02:00:00", "plain"),
        "2024-10-06 02:30:00": ("2024-10-05 16:30:00", "skipped"),
        "2024-10-06 03:30:00": ("2024-10-05 16:30:00", "plain"),
        "2024-04-07 02:30:00": ("2024-04-06 15:30:00", "ambiguous"),
        **{
            x: (x, "invalid")
            for x in ("2024-02-30 00:00:00", "1969-12-31 23:00:00", "2024-07-01")
        },
    }
    legacy_path = tmp_path / "old"
    write_rows(
        legacy_path / f"{BATCHES.name}.parquet",
        [("X", 1, x) for x in cases],
        BATCHES.schema,
    )
    warehouse.merge({BATCHES: counts(("New", 2, batch(0)))})
    settings = replace(
        settings, earlier_warehouse=str(legacy_path), earlier_zone="Australia/Sydney"
    )
    for _ in range(2):
        report_df = migrate_tables(spark, settings).select(
            "local_time", "time", "verdict"
        )
    assert to_multiset(report_df) == to_multiset(
        [(local, *expected) for local, expected in cases.items()]
    )
    converted = [("X", 1, time) for time, _ in cases.values()]
    assert to_multiset(warehouse.read(BATCHES)) == to_multiset(
        [*converted, ("New", 2, batch(0))]
    )
    assert AMBIGUOUS_TIMES.read(spark, settings.set_aside).count() == 5
