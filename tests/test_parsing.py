"""Tests for parsing raw text into records. All malformed and corrupted messages are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.jobs.intake import compare_schema_files, route_messages
from blotter.schema import MESSAGE_SCHEMA, RECORD_SCHEMA, columns, save_schema
from blotter.sources.landing import recover_messages
from blotter.sources.parsing import BLANK, MALFORMED, WRONG_TYPE, parse_text
from tests.support import to_multiset, get_data_file_mtimes, make_df, make_message

FIELD_TYPES = {field.name: field.dataType.simpleString() for field in RECORD_SCHEMA}

TEXTS_BY_REASON = {
    None: [
        "{}",
        ' \n{"state": "A"}\t',
        '{"n_killed": NaN}',
        '{"desk": {"n_killed": "x"}}',
    ],
    BLANK: [None, "", " \t\r\n"],
    MALFORMED: [
        *(
            "ping",
            "null",
            "NaN",
            "7",
            '"x"',
            "[]",
            "[{}]",
            "\u00a0",
            "\ufeff{}",
            '{"state": "A',
        ),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{}]}",
            '{}], "x": [{}',
            "{'state': 'A'}",
            "{state: 1}",
        ),
        *(
            "{1: 2}",
            "{true: 2}",
            '{"a": 1.}',
            '{"a": -}',
            '{"a": truex}',
            '{"a": 1.50 2}',
        ),
        *(
            '{"a": 1,}',
            '{"a": 01}',
            '{"a": Infinity}',
            '{"a": "\t"}',
            '{"n_killed": "7"} x',
        ),
    ],
    WRONG_TYPE: [
        *('{"incident_id": "7"}', '{"incident_id": [7]}', '{"incident_id": true}'),
        *('{"n_killed": {"a": 1, "a": 2}}', '{"state": 1.50, "n_killed": false}'),
        *('{"n_killed": ""}', '{"latitude": "Infinity"}', '{"longitude": {}}'),
        *(
            '{"incident_url_fields_missing": "true"}',
            '{"incident_url_fields_missing": 0}',
        ),
    ],
}


def parse(spark, texts, *fields: str) -> dict:
    """Map each input text to a tuple of its rejection reason and the requested field values."""
    parsed_df = parse_text(
        make_df(spark, [(x,) for x in texts], "x string"), F.col("x"), fields=fields
    )
    return {
        row[0]: tuple(row[1:])
        for row in parsed_df.select("x", "reason", *fields).collect()
    }


@pytest.mark.parametrize(
    "fields", [(), ("state",), tuple(FIELD_TYPES)], ids=["none", "one", "all"]
)
def test_rejection_reason_is_independent_of_selected_fields(spark, fields):
    expected = {
        text: reason for reason, texts in TEXTS_BY_REASON.items() for text in texts
    }
    assert {
        text: row[0] for text, row in parse(spark, expected, *fields).items()
    } == expected


@pytest.mark.parametrize(
    ("field", "values"),
    [
        (
            "n_killed",
            {"2": 2, "2.0": 2, "2e1": 20, "-0.0": 0, "2.5": None, "2147483648": None},
        ),
        (
            "incident_id",
            {"9007199254740993": 2**53 + 1, "9007199254740993.0": 2**53 + 1},
        ),
        (
            "incident_id",
            {"1e3": 1000, "7.5": None, "9223372036854775808": None, "1e400": None},
        ),
        (
            "n_killed",
            {"2.00000000000000000001": None, "1e-400": None, "2.50e1": 25, "-0": 0},
        ),
        (
            "incident_id",
            {"9007199254740993e0": 2**53 + 1, "123456789012345.0": 123456789012345},
        ),
        (
            "state",
            {
                x: x
                for x in ("12345678.5", "0.0001", "1.50", "1e400", "-0", '[1.0e1,"2"]')
            },
        ),
        ("latitude", {"3": 3.0, "-1.5e1": -15.0, "null": None}),
        ("state", {'" A "': " A ", '"NaNo"': "nullo", r'"\u00e9\n"': "é\n", '""': ""}),
        (
            "state",
            {"5": "5", "2.0": "2.0", "true": "true", "[1,2]": "[1,2]", "NaN": None},
        ),
    ],
)
def test_values_are_cast_to_field_type(spark, field, values):
    expected = {f'{{"{field}": {raw}}}': (None, value) for raw, value in values.items()}
    assert parse(spark, expected, field) == expected


def test_oversized_numbers_become_null_without_rejecting_record(spark):
    text = f'{{"incident_id": {"9" * 5000}, "n_killed": {"9" * 5000}, "state": "A"}}'
    assert parse(spark, [text], "incident_id", "n_killed", "state")[text] == (
        None,
        None,
        None,
        "A",
    )


def test_large_or_deeply_nested_records_are_accepted(spark):
    extra_fields = [f'"n_killed": {"9" * 100_001}', f'"a": {"[" * 5000}{"]" * 5000}']
    extra_fields += [f'"{"n" * 60_000}": 1', f'"a": {{"{"é" * 60_000}": 1}}']
    texts = [f'{{{extra}, "state": "A"}}' for extra in extra_fields]
    assert [*parse(spark, texts, "state").values()] == [(None, "A")] * 4


def test_long_strings_are_not_truncated(spark):
    notes = 'é"\n' * 100_000
    assert [*parse(spark, [json.dumps({"notes": notes})], "notes").values()] == [
        (None, notes)
    ]


def test_duplicate_json_keys_use_last_value(spark):
    expected = {
        '{"n_killed": 1, "state": "A", "n_killed": 2, "state": null}': (None, 2, None),
        '{"n_killed": "1", "state": "A", "n_killed": 2}': (None, 2, "A"),
        '{"n_killed": [1], "state": "A", "n_killed": 2, "State": "B"}': (None, 2, "A"),
    }
    assert parse(spark, expected, "n_killed", "state") == expected


def test_fuzzed_messages_match_python_json_reference(spark):
    valid_json = """{"incident_id": 12.0, "state": "A\\"b", "desk": {"n": [1, null]}, "n_killed": NaN,
        "latitude": -1.5, "incident_url_fields_missing": false}"""
    rng, texts = random.Random(3), []
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        insertion = rng.choice(
            ["", "", *'{}[]",:\\ 0-.e', "null", '"7"', ', "n_killed": "x"']
        )
        texts.append(
            valid_json[:start]
            + insertion
            + valid_json[start + rng.choice([0, 1, 3, 4, 500]) :]
        )
    actual = parse(spark, texts, "incident_id")
    assert {row[0] for row in actual.values()} >= {None, MALFORMED, WRONG_TYPE}
    for text, (reason, incident_id) in actual.items():
        assert (reason, None if reason else incident_id) == reference_parse(text), text


def reference_parse(text: str) -> tuple[str | None, int | None]:
    if not text.strip(" \t\r\n"):
        return BLANK, None
    try:
        record = json.loads(
            text.replace("NaN", "null"), parse_float=Decimal, parse_int=Decimal
        )
    except ValueError:
        return MALFORMED, None
    if not isinstance(record, dict):
        return MALFORMED, None
    for name, type_name in FIELD_TYPES.items():
        allowed_type = {"string": object, "boolean": bool}.get(type_name, Decimal)
        if not isinstance(record.get(name), allowed_type | None):
            return WRONG_TYPE, None
    incident_id = record.get("incident_id")
    is_valid_long = (
        incident_id is not None
        and abs(incident_id) < 2**63
        and incident_id == int(incident_id)
    )
    return None, int(incident_id) if is_valid_long else None


@pytest.fixture
def messages(spark):
    truncated = make_message(3, 0) | {"payload": b'{"state": "\xff'}
    rows = [
        make_message(1, 0, state="A"),
        make_message(2, 0, n_killed="2", latitude="north"),
        truncated,
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def test_every_message_is_parsed_or_quarantined_with_raw_payload(messages, tmp_path):
    records_df, quarantine_df = route_messages(messages, str(tmp_path / "sorted"))
    assert to_multiset(records_df.select("message_id", "state")) == to_multiset(
        [(1, "A")]
    )
    assert to_multiset(quarantine_df.select("message_id", "reason")) == to_multiset(
        [(2, WRONG_TYPE), (3, MALFORMED)]
    )
    assert to_multiset(quarantine_df.drop("reason")) == to_multiset(
        messages.filter("message_id > 1")
    )

    recovered_df = recover_messages(quarantine_df).select(
        "message_id", "n_killed", "failed_fields"
    )
    assert to_multiset(recovered_df) == to_multiset([(2, 2, "latitude")])


def test_strict_routing_fails_on_invalid_message_and_writes_no_data(messages, tmp_path):
    with pytest.raises(Exception, match="strict mode"):
        route_messages(messages.coalesce(1), str(tmp_path / "sorted"), strict=True)
    assert not get_data_file_mtimes(tmp_path)


def test_schema_files_control_parsing(spark, tmp_path, inbox):
    (inbox / "a.json").write_text(
        '{"shots": 2.0}\n{"shots": "many"}\n{"shots": NaN}\n{"sh\n'
    )
    schema_files = {
        name: str(tmp_path / f"{name}.json") for name in ("integer", "string")
    }
    for name, path in schema_files.items():
        save_schema(spark, columns(shots=name), path)
    comparison_df = compare_schema_files(spark, str(inbox), schema_files)
    assert to_multiset(comparison_df) == to_multiset(
        [("integer", "shots", 2, 1), ("string", "shots", 3, 2)]
    )


def test_schema_with_unsupported_type_is_rejected(spark):
    with pytest.raises(TypeError, match="date"):
        parse_text(make_df(spark, [], "x string"), F.col("x"), columns(day="date"))
