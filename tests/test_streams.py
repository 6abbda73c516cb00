"""Tests for streams other than ``calculate``, with a simulated crash and replay between runs."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import pytest

from blotter.functions.times import MINUTE
from blotter.metrics import STATES
from blotter.sources.streams import RecordFolderSource
from blotter.storage.tables import totals_table
from blotter.streaming import corrections, counters
from blotter.streaming.redelivery import start_distinct_totals
from blotter.streaming.runner import finish
from blotter.streaming.spikes import STATE_ALERTS, SpikeRule, start_spike_alerts
from tests.support import (
    at,
    to_multiset,
    batch,
    add_stream_file,
    make_df,
    simulate_crash_before_commit,
    make_message,
)


@pytest.fixture
def feed(spark, settings, inbox) -> Callable:
    def run_stream(start_stream: Callable, *messages: dict, **overrides) -> None:
        """Run a stream on new messages, then simulate a crash so the next run replays them."""
        add_stream_file(inbox, messages)
        finish(start_stream(spark, replace(settings, **overrides)))
        simulate_crash_before_commit(settings.checkpoint)

    return run_stream


def test_deduplication_state_survives_restart(feed, warehouse):
    feed(
        start_distinct_totals,
        make_message(1, 0, state="A"),
        make_message(1, 1, state="A"),
    )
    other_id = make_message(2, 3, state="A")
    other_payload = make_message(1, 2, state="A", n_killed=1)
    feed(
        start_distinct_totals, make_message(1, 900, state="A"), other_id, other_payload
    )
    assert to_multiset(warehouse.read(totals_table(STATES))) == to_multiset(
        [("A", 3, batch(3))]
    )


def test_stateful_stream_writes_small_totals_as_one_file(feed, warehouse):
    feed(
        start_distinct_totals,
        *(make_message(n, 0, state=f"State {n}") for n in range(50)),
    )
    assert len(warehouse.read(totals_table(STATES)).inputFiles()) == 1


def test_deduplication_rejects_typed_record_source(spark, settings, inbox):
    with pytest.raises(ValueError, match="typed records"):
        start_distinct_totals(
            spark, replace(settings, sources=(RecordFolderSource(str(inbox)),))
        )


def test_upsert_never_overwrites_newer_report_with_older(
    spark, settings, feed, warehouse
):
    archived_rows = [
        {"incident_id": n, "state": "Old", "received_at": at(99)} for n in (1, 2, None)
    ]
    corrections.seed_incidents(warehouse, make_df(spark, archived_rows))
    feed(
        corrections.start_upserts,
        make_message(1, 5, incident_id=1, notes="new"),
        make_message(2, 5),
    )
    stale_message = make_message(3, 9, published=4, incident_id=1, state="Stale")
    feed(
        corrections.start_upserts,
        stale_message,
        make_message(4, 9, incident_id=3, state="C"),
    )
    corrections.seed_incidents(warehouse, make_df(spark, archived_rows))

    current_df = corrections.read_current_incidents(warehouse)
    expected = [
        (1, None, "new", "feed"),
        (2, "Old", None, "archive"),
        (3, "C", None, "feed"),
    ]
    assert to_multiset(
        current_df.select("incident_id", "state", "notes", "origin")
    ) == to_multiset(expected)
    missing_id_df = corrections.RECORDS_WITHOUT_ID.read(spark, settings.set_aside)
    assert to_multiset(missing_id_df.select("message_id")) == to_multiset([(2,)])


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_correction_moves_incident_to_another_state(feed, warehouse, max_broadcast_ids):
    start_stream = partial(
        corrections.start_corrected_totals, max_broadcast_ids=max_broadcast_ids
    )
    second_message = make_message(
        2, 2, incident_id=2, state="B", n_killed=1, n_injured=-4
    )
    feed(
        start_stream,
        make_message(1, 1, incident_id=1, state="A", n_killed=2),
        second_message,
    )
    totals_df = corrections.read_corrected_totals(warehouse)
    assert to_multiset(totals_df) == to_multiset([("A", 1, 2, 0), ("B", 1, 1, 0)])

    stale_message = make_message(4, 4, published=0, incident_id=2, state="C")
    feed(
        start_stream,
        make_message(3, 3, incident_id=1, state="B", n_injured=3),
        stale_message,
        second_message,
    )
    assert to_multiset(corrections.read_corrected_totals(warehouse)) == to_multiset(
        [("B", 2, 1, 3)]
    )


def test_stored_versions_are_filtered_before_any_shuffle(
    spark, feed, warehouse, capsys
):
    for i in range(3):
        feed(corrections.start_corrected_totals, make_message(i, i, incident_id=i % 2))
    reports_df = make_df(spark, [(0,)], "incident_id long")
    versions_df = corrections.counted_versions(warehouse.snapshot(), reports_df)
    versions_df.explain()
    plan_above_scan, scan_plan = capsys.readouterr().out.split("FileScan parquet")
    assert "GreaterThanOrEqual(incident_id,0)" in scan_plan
    assert "Exchange" not in plan_above_scan.rsplit("BroadcastHashJoin", 1)[1]
    assert to_multiset(versions_df.select("message_id")) == to_multiset([(2,)])


def test_window_duration_need_not_be_multiple_of_slide(feed, warehouse):
    window_settings = {"window_seconds": 90 * MINUTE, "slide_seconds": 60 * MINUTE}
    feed(counters.start_window_counts, make_message(1, 1.25), **window_settings)
    feed(counters.start_window_counts, make_message(2, 1.5), **window_settings)
    counts_df = warehouse.read(counters.WINDOW_COUNTS).select(
        "window_start", "window_end", "count"
    )
    assert to_multiset(counts_df) == to_multiset(
        [(batch(0), str(at(1.5)), 1), (batch(1), str(at(2.5)), 2)]
    )


def test_message_is_late_once_delay_reaches_allowed_lateness(
    spark, settings, feed, warehouse
):
    feed(
        counters.start_published_counts,
        make_message(1, 1.5, published=0),
        make_message(2, -1, published=0),
    )
    feed(counters.start_published_counts, make_message(3, 1.499, published=0.9))
    assert to_multiset(warehouse.read(counters.PUBLISHED_COUNTS)) == to_multiset(
        [(batch(0), None, 2, 1)]
    )
    late_df = counters.LATE_RECORDS.read(spark, settings.set_aside)
    assert to_multiset(late_df.select("message_id")) == to_multiset([(1,)])


def test_late_records_can_raise_and_retract_alerts(feed, warehouse):
    start_stream = partial(start_spike_alerts, rule=SpikeRule(lookback_batches=2))
    feed(
        start_stream,
        make_message(0, 0),
        *[make_message(1, 2, state="A")] * 3,
        *[make_message(2, 5, state="B")] * 3,
    )
    assert to_multiset(warehouse.read(STATE_ALERTS)) == to_multiset(
        [("A", batch(2), 3, 0), ("B", batch(5), 3, 0)]
    )
    feed(start_stream, *[make_message(3, 4, state="B")] * 4)
    assert to_multiset(warehouse.read(STATE_ALERTS)) == to_multiset(
        [("A", batch(2), 3, 0), ("B", batch(4), 4, 0)]
    )


def test_micro_batch_writes_only_changed_alerts(feed, warehouse):
    start_stream = partial(start_spike_alerts, rule=SpikeRule(lookback_batches=2))
    feed(
        start_stream,
        *[make_message(1, 2, state="A")] * 3,
        *[make_message(2, 5, state="B")] * 3,
    )
    # An earlier message extends the feed's history, giving the first batch a baseline.
    feed(start_stream, make_message(0, 0))
    feed(start_stream, make_message(3, 4, state="B"))
    raised_alerts = [("A", batch(2), 3, 0), ("B", batch(5), 3, 0)]
    _, written_df = warehouse.snapshot().parts(STATE_ALERTS)
    assert to_multiset(written_df.drop("commit")) == to_multiset(
        [*raised_alerts, ("B", batch(5), 0, 1)]
    )
    assert to_multiset(warehouse.read(STATE_ALERTS)) == to_multiset(
        [raised_alerts[0], ("B", batch(5), 3, 1)]
    )


def test_frequent_cities_stay_within_capacity_and_error_bound(feed, warehouse):
    start_stream = partial(counters.start_frequent_cities, capacity=4)
    for stage in range(3):
        cities = ["Steady"] * 12 + [
            f"Brief {stage} {n}" for n in range(7) for _ in range(n)
        ]
        feed(
            start_stream,
            *(make_message(0, stage, city_or_county=city) for city in cities),
        )
    (summary,) = warehouse.read(counters.FREQUENT_CITIES).collect()
    assert summary["total"] == 99 and len(summary["counters"]) <= 4
    assert 36 - 99 / 5 <= dict(summary["counters"])["Steady"] <= 36
