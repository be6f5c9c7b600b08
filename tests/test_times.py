"""Tests for event time and expiry date functions. The invalid inputs are synthetic."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowline.functions import times
from tests.support import make_df, settings

EVENT_TIMES = {
    "2024-03-01T10:00:00Z": datetime(2024, 3, 1, 13),
    "2024-03-01T10:00:00+03:00": datetime(2024, 3, 1, 10),
    "2024-03-01 10:00:00": datetime(2024, 3, 1, 13),
    "2024-03-01": datetime(2024, 3, 1, 3),
    "2024-03-01T10:00Z": datetime(2024, 3, 1, 13),
    "2024-03-01T10:00-0530": datetime(2024, 3, 1, 18, 30),
    "20240301T100000Z": datetime(2024, 3, 1, 13),
    "20240301T100000+18:00": datetime(2024, 2, 29, 19),
    "2024-12-31T22:30:00.9999999Z": datetime(2025, 1, 1, 1, 30),
    "2012-06-01T00:00:00Z": datetime(2012, 6, 1, 3),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 5, 30),
    "2024-03-09T23:30:00Z": datetime(2024, 3, 10, 2, 30),
    "1969-12-31T20:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59),
    "0001-01-01": datetime(1, 1, 1, 3),
}
INVALID_EVENT_TIMES = [
    "",
    "junk",
    "now",
    "10:00:00",
    "2024-03",
    "20240301",
    "2024-03-01Z",
    "2024-03-01T10",
    "2024-02-30T10:00:00Z",
    "0000-01-01",
    "2024-03-01T24:00:00",
    "2024-03-01T23:59:60Z",
    "2024-03-01t10:00:00z",
    "2024-03-01T10:00:00.",
    "2024-03-01T10:00:00.1234567890",
    "2024-03-01T10:00:00+03",
    "2024-03-01T10:00:00+18:01",
    "2024-03-01T10:00Zjunk",
    "20240301T100000Zjunk",
    " 2024-03-01",
    "2024-03-01\n",
    "２０２４-03-01",
]
EXPIRIES = {
    "2025-06-30T23:59:59-05:00": datetime(2025, 6, 30),
    "2025-06-30 or later": datetime(2025, 6, 30),
    "2270-01-01T00:00:00Z": datetime(2260, 1, 1),
    "2270-02-29": datetime(2260, 2, 29),
    "2271-01-01": datetime(2271, 1, 1),
    "9999-12-31": datetime(9999, 12, 31),
}
INVALID_EXPIRIES = ["", "junk", "2025-02-30", "2025-6-3", " 2025-06-30", "0000-01-01"]

INSTANTS = st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1))
OFFSET_MINUTES = st.integers(-18 * 60, 18 * 60)


def evaluate_on_inputs(spark, column_fn, inputs, data_type="string"):
    """Apply a column function and return a dict mapping each input to its result."""
    df = make_df(spark, [(value,) for value in inputs], f"given {data_type}")
    result = df.select("given", column_fn(F.col("given")).alias("result")).toArrow()
    return dict(zip(result["given"].to_pylist(), result["result"].to_pylist()))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_parse_event_time_is_independent_of_session_time_zone(spark, zone):
    expected = EVENT_TIMES | dict.fromkeys([*INVALID_EVENT_TIMES, None])
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_on_inputs(spark, times.parse_event_time, expected) == expected


def test_parse_expiry_handles_valid_and_invalid_dates(spark):
    expected = EXPIRIES | dict.fromkeys([*INVALID_EXPIRIES, None])
    assert evaluate_on_inputs(spark, times.parse_expiry, expected) == expected


@given(st.lists(st.tuples(INSTANTS, OFFSET_MINUTES), min_size=80))
def test_parse_utc_round_trips_timestamps_with_any_offset(spark, cases):
    def format_with_offset(utc, minutes):
        return (
            utc.replace(tzinfo=timezone.utc)
            .astimezone(timezone(timedelta(minutes=minutes)))
            .isoformat()
        )

    expected = {format_with_offset(utc, minutes): utc for utc, minutes in cases}
    assert evaluate_on_inputs(spark, times.parse_utc, expected) == expected


def test_floor_time_aligns_to_epoch_before_and_after_1970(spark):
    expected = {
        datetime(1970, 1, 1, 0, 0, 49, 999999): datetime(1970, 1, 1),
        datetime(1970, 1, 1, 0, 0, 50): datetime(1970, 1, 1, 0, 0, 50),
        datetime(1969, 12, 31, 23, 59, 59, 999999): datetime(1969, 12, 31, 23, 59, 10),
    }
    assert (
        evaluate_on_inputs(
            spark, lambda col: times.floor_time(col, 50), expected, "timestamp_ntz"
        )
        == expected
    )


def test_offset_and_never_expires_year_are_configurable(spark):
    shifted = evaluate_on_inputs(
        spark,
        lambda col: times.to_destination_time(times.parse_utc(col), -5),
        ["2024-03-01"],
    )
    replaced = evaluate_on_inputs(
        spark,
        lambda col: times.replace_never_expires(col, "9999", "2099"),
        ["9999-12-31"],
    )
    assert shifted == {"2024-03-01": datetime(2024, 2, 29, 19)}
    assert replaced == {"9999-12-31": "2099-12-31"}
