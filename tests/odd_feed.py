"""A small feed of edge cases: nulls, ties, duplicates, hot keys and malformed messages.

All data, including the corrupted payloads, is synthetic. The timestamps span the start of
daylight saving time in the United States.
"""

import json
import math
import random
from datetime import datetime, timedelta

from blotter.schema import (
    LANDING_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    RECEIVED_RECORD_SCHEMA,
    columns,
)

_STATE_COUNTS_SCHEMA = columns(state="string", count="long", time="string")
_CITY_COUNTS_SCHEMA = columns(city_or_county="string", count="long", time="string")
SCHEMAS = {
    "incidents": RECEIVED_RECORD_SCHEMA,
    "feed_messages": MESSAGE_SCHEMA,
    "feed_lines": LINE_SCHEMA,
    "incident_landing": LANDING_SCHEMA,
    "state_batch": _STATE_COUNTS_SCHEMA,
    "city_or_county_batch": _CITY_COUNTS_SCHEMA,
    "gun_stolen_batch": columns(count="long", time="string"),
    "state_totals": _STATE_COUNTS_SCHEMA,
    "city_or_county_totals": _CITY_COUNTS_SCHEMA,
    "city_or_county_staging": _CITY_COUNTS_SCHEMA,
}

_START = datetime(2024, 3, 9)
_HOURS = [0, 1, 5, 23, 24, 25, 26, 26, 26, 27, 31, 32, 49, 50]
_MICROSECONDS = [0, 1, 1_799_999_999, 1_800_000_000, 3_599_999_999]

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
_PLACE_NAMES = [
    None,
    "",
    " ",
    "Ava",
    "ava",
    " Ava",
    "A  va",
    "A va",
    "NaNo",
    "null",
    "a/b=c",
    "O'Hare",
]
_PLACE_NAMES += ["Ére", "E\u0301re", "\uff5a", "\U0001d4b5"]
_FIELD_VALUES = {
    "incident_id": [None, -5, 0, 2**53 + 1, *range(1, 40), *[7] * 20],
    "date": [
        *("2024-02-29", "2024-03-10", "2031-01-01"),
        *(None, "", "2023-02-29", "2024-3-1", "1/2/24"),
    ],
    "state": [*_PLACE_NAMES, *["Hot"] * 8],
    "city_or_county": [*_PLACE_NAMES, *(f"Town {n}" for n in range(12)), *["Hot"] * 14],
    "n_killed": [None, -1, 0, 0, 1, 2, 2**31 - 1],
    "n_injured": [None, -3, 0, 1],
    "incident_url_fields_missing": [None, True, False],
    "congressional_district": [None, math.nan, 3.0],
    "gun_stolen": [
        *(
            None,
            "",
            "0::Stolen",
            "0::Unknown",
            "0::Not-stolen",
            "0::Not-stolen||1::Unknown",
        ),
        *(
            "::Unknown",
            "0:Stolen",
            "0::unknown",
            "0::Unknown|1::x",
            "0::Stolen ",
            "Stolen",
        ),
        *(
            "0::Stolen\n",
            "0::Stolen\r\n",
            "0::Stolen\u2028",
            "0::Stolen\n\n",
            "0::a||0::Stolen||",
        ),
    ],
    "gun_type": [
        None,
        "0::Handgun",
        "1::Revolver||0::Rifle",
        "0:Handgun|2:",
        "00::Handgun\n",
    ],
    "incident_characteristics": [
        None,
        "",
        "|",
        "a",
        "a||b",
        "b|a|a",
        "a||b|| c",
        "d||b",
    ],
    "latitude": [None, math.nan, 0.0, -0.001, 0.001, 0.011, 0.29, 90.0, 90.5],
    "longitude": [None, 0.0, -0.001, 0.011, 180.0, -180.5],
    "location_description": [None, "", "bar", "park", "school"],
    "n_guns_involved": [None, "1.0", "2.0", "2", "10.0", "3.0", ""],
    "notes": [None, " ", 'a "NaN"\nb', "€" * 50],
    "participant_age": [
        *(None, "0::17", "0::18||1::017"),
        *("0::1000", "0::2.5", "0:9", "1234567890::3"),
    ],
    "participant_age_group": [None, "0::Adult||1::Teen", "5::Child"],
    "participant_name": [None, "0::A::B||0::C", "x::y||1:::z"],
    "participant_status": [
        *(None, "0::Killed"),
        *("0::Injured, Arrested||1::Killed", "0:Killed|1:Killed"),
    ],
    "participant_type": [None, "0::Victim||1::Suspect"],
    "sources": [
        *[None] * 20,
        "",
        " || ",
        "u|v",
        *(f" link{n} ||link{n + 1}" for n in range(30)),
    ],
}
_MALFORMED_TEXTS = [
    *(
        "",
        " \t",
        "ping",
        "null",
        "[]",
        "[{}]",
        "{}",
        '{"state": "A',
        '{"state": "A"} x',
        "{}{}",
    ),
    *(
        '{"state": "A",}',
        "{'state': 'A'}",
        '{"latitude": Infinity}',
        '{"latitude": "1.5"}',
    ),
    *(
        '{"incident_id": "7", "state": "Ava"}',
        '{"n_killed": true}',
        '{"n_killed": 2.5}',
    ),
    *('{"incident_url_fields_missing": "no"}', '{"incident_id": 1e30}', '{"state": 5}'),
    *(
        '{"state": "A", "state": "B"}',
        '{"desk": {"state": "A"}, "State": "B", "n_injured": 2.0}',
    ),
]
_MALFORMED_PAYLOADS = [
    None,
    b"\xff\xfe",
    b'{"state": "A\xffva", "incident_id": 3}',
    b"\r\n",
]
_EXPORTED_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "7",
    " 7.0 ",
    "-7",
    "2.7",
    "41,5",
    "n/a",
    "1e2",
]
_EXPORTED_NUMBERS += ["9" * 20]
_EXPORTED_BOOLEANS = [None, "", "TRUE", " false", "yes", "1"]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table in a data directory."""
    rng = random.Random(7)
    records = [
        _random_record(rng) | {"received_at": _random_timestamp(rng)}
        for _ in range(400)
    ]
    return {
        "incidents": _with_duplicates(records),
        "feed_messages": _make_messages(rng),
        "feed_lines": _make_lines(rng),
        "incident_landing": _with_duplicates(
            [_random_export_row(rng) for _ in range(60)]
        ),
        "state_batch": _make_stored_counts(rng, 200, "state", null_keys=True),
        "city_or_county_batch": _make_stored_counts(
            rng, 200, "city_or_county", null_keys=True
        ),
        "gun_stolen_batch": _make_stored_counts(rng, 12, "state", null_keys=True),
        "state_totals": _make_stored_counts(rng, 12, "state", null_keys=False),
        "city_or_county_totals": _make_stored_counts(
            rng, 40, "city_or_county", null_keys=False
        ),
        "city_or_county_staging": _make_stored_counts(
            rng, 40, "city_or_county", null_keys=True
        ),
    }


def _random_record(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _FIELD_VALUES.items()}


def _random_timestamp(rng: random.Random) -> datetime:
    hours = rng.choice(_HOURS)
    microseconds = rng.choice(_MICROSECONDS)
    return _START + timedelta(hours=hours, microseconds=microseconds)


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::9]


def _make_json_texts(rng: random.Random, n_records: int) -> list[str]:
    return [
        json.dumps(_random_record(rng), ensure_ascii=n % 2) for n in range(n_records)
    ] + _MALFORMED_TEXTS


def _make_messages(rng: random.Random) -> list[dict]:
    payloads = [
        text.encode() for text in _make_json_texts(rng, 250)
    ] + _MALFORMED_PAYLOADS
    deliveries = []
    for message_id, payload in enumerate(payloads + payloads[:5]):
        message = {
            "message_id": message_id,
            "published_at": _random_timestamp(rng),
            "payload": payload,
        }
        for delay in rng.sample([-1, 0, 30, 60, 600], rng.choice([1, 1, 1, 3])):
            received_at = message["published_at"] + timedelta(minutes=delay)
            deliveries.append(message | {"received_at": received_at})
    return _with_duplicates(deliveries)


def _make_lines(rng: random.Random) -> list[dict]:
    texts, lines = _make_json_texts(rng, 80), []
    for file_index in range(12):
        file_metadata = {
            "file_name": f"drop {file_index}.json",
            "landed_at": _random_timestamp(rng),
        }
        content = rng.choices(texts, k=rng.choice([1, 5, 40]))
        lines += [
            file_metadata | {"line_no": n, "line_text": text}
            for n, text in enumerate(content, 1)
        ]
    return lines


def _random_export_row(rng: random.Random) -> dict:
    string_columns = [
        field.name for field in LANDING_SCHEMA if field not in RECEIVED_RECORD_SCHEMA
    ]
    row = _random_record(rng) | {
        name: rng.choice(_EXPORTED_NUMBERS) for name in string_columns
    }
    return row | {"incident_url_fields_missing": rng.choice(_EXPORTED_BOOLEANS)}


def _make_stored_counts(
    rng: random.Random, n_rows: int, key_column: str, null_keys: bool
) -> list[dict]:
    times = [str(_START - timedelta(hours=7 * hours)) for hours in _HOURS]
    times += [
        "2024-03-10 02:00:00",
        "2031-01-01 00:00:00",
        "2024-02-30 00:00:00",
        "soon",
        "",
    ]
    keys = [name for name in _FIELD_VALUES[key_column] if null_keys or name is not None]
    return _with_duplicates(
        [
            {
                key_column: rng.choice(keys),
                "count": rng.randrange(4),
                "time": rng.choice(times),
            }
            for _ in range(n_rows)
        ]
    )
