"""Table-driven tests for the column expressions."""

from collections.abc import Callable, Mapping
from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType

from blotter.functions import packed, text, times
from blotter.functions.casts import try_cast_string
from blotter.functions.positions import grid_cell, has_valid_coordinates
from tests.support import to_multiset, make_df


@pytest.fixture
def x(spark) -> Column:
    """Return the input column populated by ``check``."""
    return F.col("x")


@pytest.fixture
def check(spark) -> Callable:
    def assert_results(
        expression: Column, cases: Mapping, input_type: str = "string"
    ) -> None:
        input_df = make_df(spark, [(value,) for value in cases], f"x {input_type}")
        actual = input_df.select("x", expression.alias("y")).toArrow().to_pydict()
        assert dict(zip(actual["x"], actual["y"])) == cases

    return assert_results


def test_integer_cast_accepts_only_whole_numbers_in_range(check):
    valid = {
        "7": 7,
        "+7": 7,
        "-7.00": -7,
        "007": 7,
        "1e2": 100,
        "1.5E1": 15,
        "100e-2": 1,
    }
    valid |= {"0e-9": 0, "2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = [
        "2.7",
        "1e-1",
        "7." + "0" * 40 + "1",
        "2147483648",
        "1e10",
        "1e99999999999",
    ]
    invalid += ["7.", ".0", "41,5", "7\n", "0x7", "\u0667", "", None]
    check(try_cast_string("x", IntegerType()), valid | dict.fromkeys(invalid))


def test_long_cast_preserves_precision(check):
    cases = {"9007199254740993.0": 2**53 + 1, "9.223372036854775807e18": 2**63 - 1}
    check(try_cast_string("x", LongType()), cases | {"9223372036854775808": None})


def test_double_cast_accepts_only_finite_decimal_literals(check):
    invalid = ["1e999", "Infinity", "NaN", "1d", "0x1p3", ".5", "n/a"]
    check(
        try_cast_string("x", DoubleType()),
        {"-41.5": -41.5, "4E-1": 0.4} | dict.fromkeys(invalid),
    )


def test_boolean_cast_accepts_only_true_and_false(check):
    check(
        try_cast_string("x", BooleanType()),
        {"TRUE": True, "fAlse": False, "yes": None, "1": None},
    )


def test_cast_to_unsupported_type_raises(spark):
    with pytest.raises(TypeError, match="date"):
        try_cast_string("x", DateType())


def test_status_pattern_is_strict(check, x):
    matches = [
        "0::Unknown",
        "0::Stolen||1::Not-stolen",
        "0::Not-stolen||1::Unknown",
        "::Unknown",
    ]
    matches += [
        "0::a\n1::Stolen",
        *(f"0::Stolen{end}" for end in ("\n", "\r\n", "\x85", " ")),
    ]
    non_matches = [
        "Unknown",
        "0:Stolen",
        "0::unknown",
        "0::Not-stolen",
        "0::Unknown|1::x",
        "",
    ]
    non_matches += ["0::Stolen ", "0::Stolen\nzz", "0::Stolen\n\n"]
    cases = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    check(x.rlike(packed.status_pattern("Unknown", "Stolen")), cases)


def test_contains_status_ignores_case_whitespace_and_delimiters(check, x):
    matches = ["stolen", "0:STOLEN", "0::x|1:: Stolen\t", "0::Stolen\n\n"]
    non_matches = ["0::Not-stolen", "Stolen:0", "0::Stolen gun", "\u017ftolen"]
    cases = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    check(packed.contains_status(x, "Stolen"), cases)


def test_packed_entries_require_an_index(check, x):
    field = "0::a||x::b|007:c||1234567890::d||3:::e|| 4::f||5::"
    check(packed.extract_entry_indexes(x), {field: [0, 7, 3, 5], "": [], None: []})
    check(
        packed.extract_entry_values(x), {field: ["a", "c", ":e", ""], "": [], None: []}
    )


def test_labels_split_on_any_pipe_and_links_only_on_double_pipe(check, x):
    check(packed.labels(x), {"a||b|a|| a": ["a", "b", " a"], "|": [], None: []})
    check(
        packed.extract_links(x), {" u|v ||w||w || ": ["u|v", "w"], "": [], None: None}
    )


def test_nan_is_replaced_in_raw_text(check, x):
    check(
        text.nan_to_null(x),
        {"[NaN,nan]": "[null,nan]", "NaNcy": "nullcy", "NaNaN": "nullaN"},
    )
    check(text.count_nan_replacements(x), {"NaNaN": 1, "NaN NaN": 2, "": 0})
    check(
        text.has_nan_inside_word(x),
        {"NaNcy": True, "aNaN": True, ": NaN,": False, "éNaN1": False},
    )


def test_invalid_bytes_become_replacement_characters(check, x):
    check(
        text.decode_utf8(x),
        {b"a\xffb": "a\ufffdb", "é".encode(): "é", None: None},
        "binary",
    )


def test_normalize_name_preserves_accents(check, x):
    check(
        text.normalize_name(x),
        {"  E\u0301RE   Bay ": "ére bay", "Ere": "ere", " ": "", None: None},
    )


def test_batch_time_aligns_to_utc_during_dst_gap(check, x):
    cases = {
        datetime(2024, 3, 10, 2, 59, 59, 999_999): "2024-03-10 02:00:00",
        datetime(2024, 3, 10, 3): "2024-03-10 03:00:00",
        datetime(1969, 12, 31, 23, 30): "1969-12-31 23:00:00",
    }
    check(times.batch_time(x), cases, "timestamp_ntz")


def test_durations_ignore_dst_transitions(check, x):
    start = F.expr("TIMESTAMP_NTZ '2024-03-10 01:00:00'")
    later = datetime(2024, 3, 10, 4, 0, 0, 7)
    earlier = datetime(2024, 3, 10, 0, 59, 59)
    check(
        times.seconds_between(start, x), {later: 3 * 3600, earlier: -1}, "timestamp_ntz"
    )
    microseconds = {later: 3 * 3600 * 10**6 + 7, earlier: -(10**6)}
    check(times.microseconds_between(start, x), microseconds, "timestamp_ntz")


def test_date_and_timestamp_parsing_requires_valid_values_in_exact_format(check, x):
    invalid = ["2023-02-29", "2024-3-1", "2024-03-01 ", "0000-01-01", "2024-03-01T", ""]
    check(
        times.parse_date(x), {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )
    invalid = ["2024-03-10 24:00:00", "2024-03-10T02:00:00", "2024-03-10 02:00"]
    valid = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(times.parse_timestamp(x), valid | dict.fromkeys(invalid))


def test_invalid_coordinates_are_filtered_and_grid_cells_round_down(spark):
    valid = [(90.0, -180.0), (0.0, -0.001)]
    invalid = [
        (0.0, 0.0),
        (90.1, 1.0),
        (None, 1.0),
        (float("nan"), 1.0),
        (1.0, float("inf")),
    ]
    coordinates_df = make_df(
        spark, valid + invalid, "latitude double, longitude double"
    )
    cells_df = coordinates_df.filter(has_valid_coordinates()).select(*grid_cell(100))
    assert to_multiset(cells_df) == to_multiset([(9000, -18000), (0, -1)])
