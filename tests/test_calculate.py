"""Tests for ``calculate`` and ``show``: late records, failure recovery and live mode."""

import os
import time
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from blotter.app import calculate_and_report, run
from blotter.jobs.audit import (
    audit_acknowledged_batches,
    read_counted_records,
    reconcile_totals,
)
from blotter.jobs.maintenance import backfill_batches, rebuild_totals
from blotter.metrics import CITIES, STATES, STOLEN_OR_UNKNOWN, KeyCount
from blotter.plans.application import show_all_job
from blotter.settings import Settings
from blotter.sources import streams
from blotter.sources.streams import (
    MessageBusSource,
    QuarantineSource,
    WatchedFolderSource,
)
from blotter.storage.ledger import Ledger
from blotter.storage.tables import NULL_KEY_COUNTS, batch_table, totals_table
from blotter.storage.views import publish_views
from blotter.streaming.calculate import REJECTED, CalculateJob
from blotter.streaming.runner import finish
from tests.support import (
    at,
    to_multiset,
    batch,
    get_data_file_mtimes,
    add_stream_file,
    make_df,
    simulate_crash_before_commit,
    make_message,
)

STATUS = batch_table(STOLEN_OR_UNKNOWN)

# Synthetic message with a truncated JSON payload.
MALFORMED_MESSAGE = make_message(99, 0) | {"payload": b'{"state": "A'}
EARLY_MESSAGES = [
    make_message(1, 0, state="A", incident_id=1, gun_stolen="0::Stolen"),
    make_message(2, 1),
    MALFORMED_MESSAGE,
]
LATE_MESSAGES = [
    make_message(3, 0.5, state="B"),
    make_message(4, 0.9, state="B"),
    make_message(5, 2, state="A"),
]


class Outage(RuntimeError):
    """A failure injected by a test."""


def fail(*_) -> None:
    raise Outage


def fail_after(writer):
    return lambda *args: fail(writer(*args))


def test_late_records_update_top_n_of_their_batch(spark, settings, inbox, warehouse):
    top_state = KeyCount("state", top_n=1)
    add_stream_file(
        inbox,
        [
            make_message(1, 0, state="A"),
            make_message(2, 0, state="A"),
            make_message(3, 0, state="B"),
        ],
    )
    run(spark, "calculate", "batch", replace(settings, metrics=(top_state,)))
    assert to_multiset(warehouse.read(batch_table(top_state))) == to_multiset(
        [("A", 2, batch(0))]
    )

    # B fell outside the stored top N, but its first record must still be counted.
    add_stream_file(inbox, LATE_MESSAGES)
    run(spark, "calculate", "batch", replace(settings, metrics=(top_state,)))
    assert to_multiset(warehouse.read(batch_table(top_state))) == to_multiset(
        [("B", 3, batch(0)), ("A", 1, batch(2))]
    )


@pytest.mark.parametrize("mode", ["batch", "all"])
def test_processes_exactly_once_after_failure_at_any_stage(
    spark, settings, inbox, warehouse, archive, mode
):
    add_stream_file(inbox, LATE_MESSAGES)
    run(spark, "calculate", mode, settings)
    add_stream_file(inbox, EARLY_MESSAGES)
    for failing_writers in (
        {"archive_writer": fail},
        {"archive_writer": fail_after(archive.add)},
        {"metric_writer": fail_after(warehouse.merge)},
    ):
        with pytest.raises(StreamingQueryException, match="Outage"):
            run(spark, "calculate", mode, settings, **failing_writers)
    run(spark, "calculate", mode, settings)

    assert dict(archive.batch_sizes().collect()) == {
        batch(0): 3,
        batch(1): 1,
        batch(2): 1,
    }
    assert to_multiset(warehouse.read(STATUS)) == to_multiset(
        [(1, batch(0)), (0, batch(1)), (0, batch(2))]
    )
    rejected_df = REJECTED.read(spark, settings.set_aside).select("reason", "payload")
    assert to_multiset(rejected_df) == to_multiset(
        [("malformed", MALFORMED_MESSAGE["payload"])]
    )
    if mode == "batch":
        expected = [
            ("A", 1, batch(0)),
            ("B", 2, batch(0)),
            (None, 1, batch(1)),
            ("A", 1, batch(2)),
        ]
        assert to_multiset(warehouse.read(batch_table(STATES))) == to_multiset(expected)
    else:
        expected = [("A", 2, batch(2)), ("B", 2, batch(0))]
        assert to_multiset(warehouse.read(totals_table(STATES))) == to_multiset(
            expected
        )
        null_key_counts_df = (
            warehouse.read(NULL_KEY_COUNTS).groupBy("metric").sum("count")
        )
        assert to_multiset(null_key_counts_df) == to_multiset(
            [("state", 1), ("city_or_county", 5)]
        )


def test_rebuild_skips_partially_written_micro_batch_pending_replay(
    spark, settings, inbox, warehouse, archive
):
    add_stream_file(inbox, EARLY_MESSAGES)
    run(spark, "calculate", "all", settings)
    add_stream_file(inbox, LATE_MESSAGES)
    with pytest.raises(StreamingQueryException, match="Outage"):
        run(spark, "calculate", "all", settings, metric_writer=fail)
    rebuild_totals(
        warehouse, read_counted_records(archive, warehouse.snapshot()), [STATES]
    )
    run(spark, "calculate", "all", settings)
    expected = [("A", 2, batch(2)), ("B", 2, batch(0))]
    assert to_multiset(warehouse.read(totals_table(STATES))) == to_multiset(expected)


def test_rebuild_does_not_double_count_failed_first_micro_batch(
    spark, settings, inbox, warehouse, archive
):
    add_stream_file(inbox, [make_message(1, 0, state="A")])
    with pytest.raises(StreamingQueryException, match="Outage"):
        run(spark, "calculate", "all", settings, metric_writer=fail)
    rebuild_totals(
        warehouse, read_counted_records(archive, warehouse.snapshot()), [STATES]
    )
    run(spark, "calculate", "all", settings)
    assert to_multiset(warehouse.read(totals_table(STATES))) == to_multiset(
        [("A", 1, batch(0))]
    )
    ledger_df = spark.read.parquet(Ledger(spark, settings.warehouse).path)
    assert to_multiset(ledger_df.select("metric")) == to_multiset(
        [(STOLEN_OR_UNKNOWN.name,)]
    )


def test_late_record_is_added_to_a_backfilled_batch(spark, settings, inbox, warehouse):
    settings = replace(settings, metrics=(STATES,))
    add_stream_file(
        inbox, [make_message(1, 0, state="A"), make_message(2, 0, state="Withdrawn")]
    )
    run(spark, "calculate", "batch", settings)
    backfill_df = make_df(spark, [{"state": "A", "received_at": at(0)}] * 5)
    for _ in range(2):
        backfill_batches(warehouse, backfill_df, [STATES])
    add_stream_file(inbox, [make_message(3, 0, state="B")])
    run(spark, "calculate", "batch", settings)
    assert to_multiset(warehouse.read(batch_table(STATES))) == to_multiset(
        [("A", 5, batch(0)), ("B", 1, batch(0))]
    )


def test_query_progress_reports_rejected_deliveries(spark, settings, inbox):
    add_stream_file(inbox, EARLY_MESSAGES)
    query = CalculateJob(spark, "status", settings).start()
    finish(query)
    observed = query.recentProgress[0].observedMetrics["deliveries"]
    assert (observed["received"], observed["rejected"]) == (3, 1)


def test_restart_without_new_input_writes_nothing(spark, settings, inbox, tmp_path):
    add_stream_file(inbox, EARLY_MESSAGES)
    run(spark, "calculate", "all", settings)
    mtimes_before = get_data_file_mtimes(tmp_path)
    run(spark, "calculate", "all", settings)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_job_with_new_checkpoint_adds_to_existing_tables(
    spark, settings, inbox, warehouse, tmp_path
):
    add_stream_file(inbox, EARLY_MESSAGES)
    run(spark, "calculate", "all", settings)
    other_bus = MessageBusSource(str(tmp_path / "other"))
    add_stream_file(other_bus.path, LATE_MESSAGES)
    new_settings = replace(
        settings, sources=(other_bus,), checkpoint=str(tmp_path / "new_checkpoint")
    )
    run(spark, "calculate", "all", new_settings)
    expected = [("state", "A", 2, 2, 0), ("state", "B", 2, 2, 0)]
    assert to_multiset(reconcile_totals(spark, settings)) == to_multiset(expected)
    assert to_multiset(warehouse.read(STATUS)) == to_multiset(
        [(1, batch(0)), (0, batch(1)), (0, batch(2))]
    )


def test_records_are_archived_then_counted_then_acknowledged(spark, settings, inbox):
    add_stream_file(inbox, EARLY_MESSAGES)
    calls = []
    writers = {
        "archive_writer": lambda records, _: calls.append(("archive", records.count())),
        "metric_writer": lambda updates, _: calls.append(
            ("metrics", [table.name for table in updates])
        ),
        "acknowledge": lambda deliveries, _: calls.append(
            ("acknowledge", deliveries.count())
        ),
    }
    run(spark, "calculate", "status", settings, **writers)
    assert calls == [("archive", 2), ("metrics", [STATUS.name]), ("acknowledge", 3)]


def test_status_mode_writes_only_the_status_table(spark, settings, inbox, warehouse):
    add_stream_file(inbox, EARLY_MESSAGES)
    run(spark, "calculate", "status", settings)
    assert list(warehouse.snapshot().tables) == [STATUS.name]
    assert to_multiset(
        run(spark, "show", "status", settings).select("count")
    ) == to_multiset([(1,)])


def test_strict_mode_fails_before_any_write(spark, settings, inbox, warehouse, archive):
    add_stream_file(inbox, EARLY_MESSAGES)
    with pytest.raises(
        StreamingQueryException, match="strict mode: a message is malformed"
    ):
        run(spark, "calculate", "all", replace(settings, strict=True))
    assert archive.read().isEmpty() and warehouse.read(STATUS).isEmpty()


def test_live_job_uses_processing_time_and_preserves_it_on_replay(
    spark, settings, inbox
):
    live_settings = replace(settings, live=True, batch_seconds=1)

    def run_and_audit() -> list:
        query = CalculateJob(spark, "all", live_settings).start()
        try:
            query.processAllAvailable()
            assert query.isActive
        finally:
            query.stop()
        return audit_acknowledged_batches(spark, live_settings).collect()

    add_stream_file(inbox, EARLY_MESSAGES)
    started_at = f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}"
    (audit_row,) = run_and_audit()
    assert audit_row["time"] >= started_at
    assert (
        audit_row["acknowledged"],
        audit_row["rejected"],
        audit_row["archived"],
    ) == (3, 1, 2)
    simulate_crash_before_commit(live_settings.checkpoint)
    assert run_and_audit() == [audit_row]


def test_live_job_processes_entire_backlog_in_one_batch(
    spark, settings, inbox, monkeypatch
):
    monkeypatch.setattr(streams, "MAX_TRIGGER_BYTES_PER_CORE", 1)
    live_settings = replace(
        settings, sources=(MessageBusSource(str(inbox)),), live=True, batch_seconds=1
    )
    for message_id in range(3):
        add_stream_file(inbox, [make_message(message_id, 0, state="A")])
    query = CalculateJob(spark, "batch", live_settings).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        audit_acknowledged_batches(spark, live_settings).select("archived")
    ) == to_multiset([(3,)])


def test_watched_folder_ingests_each_file_once_across_restarts(
    spark, settings, inbox, warehouse
):
    def write_input_file(name: str, text: str, hours: float) -> None:
        (inbox / name).parent.mkdir(exist_ok=True)
        (inbox / name).write_bytes(text.encode())
        mtime = at(hours).replace(tzinfo=UTC).timestamp()
        os.utime(inbox / name, (mtime, mtime))

    folder_settings = replace(settings, sources=(WatchedFolderSource(str(inbox)),))
    write_input_file(
        "first drop.json", '{"state": "A"}\r\n{"state":\r"A"}\n\n', hours=500.5
    )
    run(spark, "calculate", "batch", folder_settings)
    write_input_file("weeks older.json", '{"state": "B"}', hours=1)
    write_input_file("landed=3600/copied.json", '{"state": "C"}', hours=2)
    run(spark, "calculate", "batch", folder_settings)

    expected = [
        ("A", 2, batch(500)),
        ("B", 1, batch(1)),
        ("C", 1, "1970-01-01 01:00:00"),
    ]
    assert to_multiset(warehouse.read(batch_table(STATES))) == to_multiset(expected)
    assert to_multiset(
        REJECTED.read(spark, settings.set_aside).select("reason")
    ) == to_multiset([("blank",)])


def test_recovered_message_is_counted_once_when_rejection_is_replayed(
    spark, settings, inbox, warehouse
):
    quarantine = QuarantineSource(f"{settings.set_aside}/{REJECTED.name}")
    recovery_settings = replace(settings, sources=(*settings.sources, quarantine))
    add_stream_file(
        inbox,
        [
            make_message(1, 0, state="A"),
            make_message(2, 1, state="A", n_killed="2"),
            MALFORMED_MESSAGE,
        ],
    )
    run(spark, "calculate", "all", recovery_settings)
    simulate_crash_before_commit(settings.checkpoint)
    for _ in range(3):
        run(spark, "calculate", "all", recovery_settings)
    assert to_multiset(warehouse.read(totals_table(STATES))) == to_multiset(
        [("A", 2, batch(1))]
    )


def test_missing_quarantine_file_raises(spark, settings, inbox, tmp_path):
    add_stream_file(inbox, [make_message(1, 0, state="A", n_killed="2")])
    run(spark, "calculate", "status", settings)
    quarantine = QuarantineSource(f"{settings.set_aside}/{REJECTED.name}")
    recovery_settings = Settings.under(
        str(tmp_path / "recovery"), sources=(quarantine,)
    )
    with pytest.raises(StreamingQueryException, match="Outage"):
        run(spark, "calculate", "status", recovery_settings, archive_writer=fail)
    for path in get_data_file_mtimes(quarantine.path):
        path.unlink()
    with pytest.raises(FileNotFoundError, match="are lost"):
        run(spark, "calculate", "status", recovery_settings)


def test_message_bus_source_supports_any_connector(spark, settings, warehouse):
    rate_source = MessageBusSource(
        format="rate-micro-batch",
        options={"rowsPerBatch": "3"},
        columns={
            "message_id": "value",
            "published_at": "timestamp",
            "received_at": "timestamp",
            "payload": "binary(to_json(named_struct('state', string(value % 2))))",
        },
    )
    run(spark, "calculate", "all", replace(settings, sources=(rate_source,)))
    expected = [("0", 2, "1970-01-01 00:00:00"), ("1", 1, "1970-01-01 00:00:00")]
    assert to_multiset(warehouse.read(totals_table(STATES))) == to_multiset(expected)


@pytest.mark.parametrize(("verb", "mode"), [("calculate", "every"), ("count", "all")])
def test_unknown_verb_or_mode_raises(spark, settings, verb, mode):
    with pytest.raises(ValueError, match="is not a valid"):
        run(spark, verb, mode, settings)


@pytest.mark.parametrize(
    ("sources", "error"), [((), "no source"), ((WatchedFolderSource(),), "a path")]
)
def test_missing_source_or_path_raises(spark, settings, sources, error):
    with pytest.raises(ValueError, match=error):
        run(spark, "calculate", "all", replace(settings, sources=sources))


def test_show_prints_sections_in_order_and_writes_nothing(spark, odd_data, capsys):
    files_before = set(os.listdir(odd_data))
    show_all_job(spark, odd_data)
    stdout = capsys.readouterr().out
    heading_offsets = [
        stdout.index(metric.heading) for metric in (STATES, CITIES, STOLEN_OR_UNKNOWN)
    ]
    assert heading_offsets == sorted(heading_offsets)
    assert set(os.listdir(odd_data)) == files_before


def test_reports_read_consistent_snapshots_while_job_is_running(
    spark, settings, inbox, tmp_path
):
    record = {
        "incident_id": 1,
        "state": "A",
        "city_or_county": "X",
        "gun_stolen": "0::Stolen",
    }
    for hour in range(5):
        add_stream_file(inbox, [make_message(hour, hour, **record)] * 3)
        if hour == 0:
            run(spark, "calculate", "all", settings)
    reports_df = calculate_and_report(
        spark, "all", settings, str(tmp_path / "reports"), 0.01
    )
    pivoted_df = (
        reports_df.groupBy("report").pivot("metric").sum("count").orderBy("report")
    )
    counts = [tuple(row[1:]) for row in pivoted_df.collect()]
    assert len(counts) > 2 and counts == sorted(counts)
    assert (counts[0], counts[-1]) == ((3, 3, 3), (15, 15, 15))
    assert set(counts) <= {(n, n, n) for n in range(3, 16, 3)}


def test_catalog_views_stay_current_after_many_merges(
    spark, settings, inbox, warehouse
):
    dataset_settings = replace(settings, dataset="incident_metrics")
    reader_session = spark.newSession()
    totals = totals_table(STATES)
    for hour in range(8):
        warehouse.merge(
            {totals: make_df(spark, [("A", 1, batch(hour))], totals.schema)}
        )
    publish_views(spark, dataset_settings)
    assert to_multiset(reader_session.table("incident_metrics.state")) == to_multiset(
        [("A", 8, batch(7))]
    )
    for _ in range(2):
        add_stream_file(inbox, EARLY_MESSAGES[:1])
    run(spark, "calculate", "all", dataset_settings)
    assert reader_session.table("incident_metrics.state").columns == totals.schema.names
    assert to_multiset(reader_session.table("incident_metrics.state")) == to_multiset(
        [("A", 10, batch(7))]
    )
    assert to_multiset(
        reader_session.table("incident_metrics.gun_stolen_batch")
    ) == to_multiset([(2, batch(0))])
    assert reader_session.table("incident_metrics.city_or_county").isEmpty()


def test_idle_live_intervals_are_zero_filled_without_gaps(
    spark, settings, inbox, warehouse
):
    add_stream_file(inbox, EARLY_MESSAGES)
    query = CalculateJob(
        spark, "status", replace(settings, live=True, batch_seconds=1)
    ).start()
    try:
        query.processAllAvailable()
        deadline = time.monotonic() + 60
        while warehouse.read(STATUS).count() < 6 and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    counts, times = zip(*warehouse.read(STATUS).orderBy("time").collect())
    first, last = map(datetime.fromisoformat, (times[0], times[-1]))
    assert (
        sum(counts) == 1
        and 6 <= len(set(times)) == len(times) == (last - first).seconds + 1
    )
