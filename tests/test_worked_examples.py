"""Tests that compare analyses of small synthetic datasets with hand-computed results."""

from pathlib import Path

import pytest

from blotter.jobs.intake import route_records
from blotter.operators.quality import standard_rules
from blotter.plans import find_plans
from tests.odd_feed import SCHEMAS
from tests.support import at, to_multiset, batch, make_df, make_message, write_rows


def report(
    incident_id: int | None, hours: float, state: str | None, city: str, **fields
) -> dict:
    location = {"state": state, "city_or_county": city}
    return {"incident_id": incident_id, "received_at": at(hours), **location, **fields}


GUN_FIELDS = {
    "gun_stolen": "0::Stolen||2::Not-stolen",
    "gun_type": "2::Rifle||0::Rifle||5::Bow",
}
PARTICIPANT_FIELDS = {
    "participant_age": "0::31||1::3.5",
    "participant_age_group": "0::Adult||1::Adult",
    "participant_status": "0::Killed||1::Injured",
    "participant_type": "0::Victim||1::Victim",
}
INCIDENTS = [
    report(
        1,
        0,
        "A",
        "X",
        date="2024-11-04",
        n_killed=1,
        n_injured=0,
        **GUN_FIELDS,
        **PARTICIPANT_FIELDS,
    ),
    report(
        1,
        2.5,
        "A",
        "X",
        date="2024-11-04",
        n_killed=2,
        n_injured=0,
        gun_stolen="0::Unknown",
    ),
    report(
        2,
        0.5,
        "B",
        "X",
        date="2024-10-30",
        n_killed=-1,
        n_injured=4,
        gun_stolen="0:stolen",
    ),
    report(None, 2, "A", "Y", date="2024-02-30", gun_stolen="0::Stolen"),
]
TABLES = {
    "incidents": INCIDENTS,
    "feed_messages": [
        make_message(1, 0, incident_id=7, state="A", desk="night"),
        make_message(1, 1, incident_id=7, state="A", desk="night"),
        make_message(2, 1.5, incident_id=7, state="A"),
        make_message(3, 1.5, state="B"),
        make_message(4, 1.5, n_killed="two", rumour=True),
        make_message(5, 0) | {"payload": b" "},
    ],
    "feed_lines": [
        ("a", 1, at(0), "{}"),
        ("b", 1, at(1), "{}"),
        ("b", 2, at(1), "{ }"),
    ],
    "state_batch": [("A", 1, batch(hour)) for hour in (0, 1, 1, 2, 3)],
    "city_or_county_batch": [
        *((f"C{n}", n + 2, batch(0)) for n in range(10)),
        ("Z", 1, batch(2)),
    ],
    "gun_stolen_batch": [(4, batch(0)), (1, batch(1)), (0, batch(5))],
}

# Maps each plan name to a SQL filter on its output and the rows expected after filtering.
EXPECTED = {
    "stolen_share_by_state": ("true", [("A", 2, 2, 1, 1, 1.0), ("B", 1, 0, 0, 0, 0.0)]),
    "status_pattern_misses": ("true", [("0:stolen", 1, 1)]),
    "top_cities_per_state": (
        "true",
        [("A", 1, "X", 2, 3, 2), ("A", 2, "Y", 1, 1, 1), ("B", 1, "X", 1, 3, 2)],
    ),
    "casualties_by_state_month": (
        "true",
        [("A", "2024-11", 1, 2, 0), ("B", "2024-10", 1, 0, 4), ("A", None, 1, 0, 0)],
    ),
    "casualty_mismatches_by_state": ("true", [("A", 1, 0, 1, 1.0)]),
    "repeat_inflation_by_state": ("true", [("A", 3, 2, 1, 3.0), ("B", 1, 1, 0, None)]),
    "feed_health_by_hour": (
        "true",
        [(batch(0), 2, 1, 0, 0, 0), (batch(1), 4, 0, 0, 1, 1)],
    ),
    "unknown_feed_fields": ("true", [("desk", 2, at(0), at(1))]),
    "resent_folder_files": ("true", [("b", at(1), 2, 1, 0.5)]),
    "reporting_lag_by_state": (
        "true",
        [("A", 1, 1, 1, 1, 1, 1), ("B", 1, 0, 1, 1, 1, 6)],
    ),
    "corrected_fields": (
        "field IN ('state', 'n_killed')",
        [("state", 1, 0), ("n_killed", 1, 1)],
    ),
    "validate_incidents": (
        "failed > 0",
        [("missing_id", 4, 1), ("bad_date", 4, 1), ("negative_casualties", 4, 1)],
    ),
    "field_completeness": (
        "field = 'incident_id'",
        [("2024-11-05", "incident_id", 4, 1, 0, 0.75)],
    ),
    "unpack_guns": (
        "gun_type IS NOT NULL OR incident_id = 2",
        [
            (1, at(0), 0, "Stolen", "Rifle"),
            (1, at(0), 2, "Not-stolen", "Rifle"),
            (1, at(0), 5, None, "Bow"),
            (2, at(0.5), 0, "stolen", None),
        ],
    ),
    "unpack_participants": (
        "true",
        [
            (1, at(0), 0, 31, "Adult", None, None, None, "Killed", "Victim"),
            (1, at(0), 1, None, "Adult", None, None, None, "Injured", "Victim"),
        ],
    ),
    "gun_status_by_type": (
        "true",
        [
            ("Rifle", 2, 1, 1, 0, 0.5),
            ("Bow", 1, 0, 0, 0, None),
            (None, 3, 1, 0, 1, 1.0),
        ],
    ),
    "outcomes_by_role_and_age": ("true", [("Victim", "Adult", 2, 1, 1, 0)]),
    "audit_stored_batches": (
        "true",
        [
            (batch(0), 1, 10, 1, "complete"),
            (batch(1), 2, 0, 1, "repeated"),
            (batch(2), 1, 1, 0, "incomplete"),
            (batch(3), 1, 0, 0, "incomplete"),
            (batch(5), 0, 0, 1, "empty"),
        ],
    ),
    "newest_and_oldest_batches": (
        "true",
        [("oldest", batch(hour), "A", 1) for hour in (0, 1, 1, 2)]
        + [("newest", batch(hour), "A", 1) for hour in (1, 1, 2, 3)],
    ),
    "stored_count_bounds": (
        "city_or_county > 'C8'",
        [("C9", 1, 11, 11), ("Z", 1, 1, 3)],
    ),
    "longest_feed_pauses": (
        "true",
        [(1, batch(1), batch(5), 14_400), (2, batch(0), batch(1), 3600)],
    ),
    "status_count_per_batch": (
        "true",
        [(batch(0), 2, 1, 1), (batch(1), 0, 0, 1), (batch(2), 2, 1, 2)],
    ),
    "top_n_coverage": (
        "metric = 'city_or_county' AND top_n = 1",
        [("city_or_county", 1, 2, 3, 0.75)],
    ),
}


def write_data_folder(folder: Path, **tables: list) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(spark, tmp_path, name):
    condition, expected = EXPECTED[name]
    result_df = find_plans()[name](spark, write_data_folder(tmp_path, **TABLES))
    assert to_multiset(result_df.filter(condition)) == to_multiset(expected)


def test_top_ten_truncation_drops_city_always_ranked_eleventh(spark, tmp_path):
    top_ten_rows = [
        report(1, hour, "A", f"C{hour}{n}") for hour in range(3) for n in range(10)
    ] * 2
    eleventh_rows = [report(1, hour, "A", "Steady") for hour in range(3)]
    folder = write_data_folder(tmp_path, incidents=top_ten_rows + eleventh_rows)
    errors_df = find_plans()["top_ten_truncation_error"](spark, folder)
    assert to_multiset(errors_df.filter("lost > 0")) == to_multiset(
        [("city_or_county", "Steady", 3, 0, 3, 1, 31)]
    )


def test_archive_paths_collide_when_dst_ends(spark, tmp_path):
    folder = write_data_folder(
        tmp_path, incidents=[report(1, n, "A", "X") for n in (-42, -41, -40)]
    )
    paths_df = find_plans()["archive_paths_in_zone"](spark, folder).select(
        "path", "clash"
    )
    path_1am, path_2am = (
        f"stream-data/2024-11-03/0{n}/2024-11-03 0{n}:00:00.parquet" for n in (1, 2)
    )
    assert to_multiset(paths_df) == to_multiset(
        [(path_1am, True), (path_1am, True), (path_2am, False)]
    )


def test_records_are_routed_to_clean_or_quarantined_with_failed_rules(spark, tmp_path):
    route_records(make_df(spark, INCIDENTS), standard_rules(), str(tmp_path / "sorted"))
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "sorted" / f"table={name}"))
        for name in ("clean", "quarantine")
    )
    assert to_multiset(clean_df.drop("broken_rules")) == to_multiset(
        make_df(spark, INCIDENTS[:2])
    )
    expected = [(2, "negative_casualties"), (None, "missing_id,bad_date")]
    assert to_multiset(
        quarantine_df.select("incident_id", "broken_rules")
    ) == to_multiset(expected)
