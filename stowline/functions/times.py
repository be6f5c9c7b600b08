"""Parse and convert event times and expiry dates.

All returned timestamps are TIMESTAMP_NTZ and independent of the session time zone. This rules out
`date_trunc` and `timestamp_diff`, which convert through that zone and mishandle its DST gaps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.schemas import TIME

# Destination conventions: UTC offset, sentinel date for "unknown" and sentinel year for "never expires".
DESTINATION_OFFSET_HOURS = 3
UNKNOWN_DATE = "1970-01-01"
NEVER_EXPIRES_SOURCE_YEAR = "2270"
NEVER_EXPIRES_DESTINATION_YEAR = "2260"

MINUTE, HOUR, DAY = 60, 3600, 86400

# Accepted ISO-8601 formats. Spark's cast then rejects invalid dates and times of day.
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00))?\z"
_DATE_ONLY = _DATE + r"\z"
_WITH_MINUTES = _DATE + r"[T ]\d\d:\d\d" + _ZONE
_WITH_SECONDS = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?" + _ZONE
_WITHOUT_SEPARATORS = r"\A(?!0000)\d{8}T\d{6}" + _ZONE
_HAS_ZONE = r"\A.{15,}[Z+-]"

_YEAR_ZERO = "0000-01-01"
_DAYS_FROM_YEAR_ZERO_TO_1970 = 719_528


def time_literal(text: str) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(text).cast(TIME)


def default_timestamp() -> Column:
    """Return the Unix epoch, which the destination stores in place of a null timestamp."""
    return time_literal(UNKNOWN_DATE)


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), default_timestamp())


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down even before 1970."""
    return (timestamp - time_literal(_YEAR_ZERO)).cast(
        "long"
    ) - _DAYS_FROM_YEAR_ZERO_TO_1970 * DAY


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the `seconds`-wide bucket containing `timestamp`, counted from the Unix epoch."""
    return F.floor(epoch_seconds(timestamp) / seconds)


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round `timestamp` down to the start of its `seconds`-wide bucket."""
    return F.timestamp_add(
        "SECOND", time_bucket(timestamp, seconds) * seconds, default_timestamp()
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference `end - start` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def shift_seconds(timestamp: Column, seconds: int) -> Column:
    """Shift `timestamp` by a fixed number of seconds."""
    return timestamp + F.make_dt_interval(secs=F.lit(seconds))


def parse_utc(text: Column) -> Column:
    """Parse an ISO-8601 string to UTC, truncated to microseconds; null if invalid. The zone defaults to UTC."""
    normalized = (
        F.when(text.rlike(_WITH_SECONDS), text)
        .when(text.rlike(_WITH_MINUTES), F.overlay(text, F.lit(":00"), 17, 0))
        .when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00")))
        .when(
            text.rlike(_WITHOUT_SEPARATORS),
            F.regexp_replace(text, r"\A(....)(..)(..)T(..)(..)", "$1-$2-$3T$4:$5:"),
        )
    )
    default_zone = F.when(text.rlike(_HAS_ZONE), "").otherwise("Z")
    return to_utc_ntz(F.concat(normalized, default_zone).try_cast("timestamp_ltz"))


def to_destination_time(
    utc_time: Column, offset_hours: int = DESTINATION_OFFSET_HOURS
) -> Column:
    """Convert a UTC timestamp to the destination's fixed offset, truncated to whole seconds."""
    return F.timestamp_add(
        "SECOND", epoch_seconds(utc_time) + offset_hours * HOUR, default_timestamp()
    )


def from_destination_time(
    destination_time: Column, offset_hours: int = DESTINATION_OFFSET_HOURS
) -> Column:
    """Convert a destination timestamp to UTC."""
    return shift_seconds(destination_time, -offset_hours * HOUR)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 string to destination time; null if invalid."""
    return to_destination_time(parse_utc(text))


def date_part(text: Column) -> Column:
    """Return the first ten characters, discarding any time and zone without converting them."""
    return F.substring(text, 1, 10)


def replace_never_expires(
    text: Column,
    source_year: str = NEVER_EXPIRES_SOURCE_YEAR,
    destination_year: str = NEVER_EXPIRES_DESTINATION_YEAR,
) -> Column:
    """Replace the producers' "never expires" sentinel year with the destination's."""
    return F.replace(text, F.lit(source_year), F.lit(destination_year))


def parse_midnight(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date to a timestamp at midnight; null for any other input."""
    return F.when(text.rlike(_DATE_ONLY), text.try_cast(TIME))


def parse_expiry(text: Column) -> Column:
    """Parse an expiry date using the destination's conventions; null if the input is null or invalid."""
    return parse_midnight(replace_never_expires(date_part(text)))
