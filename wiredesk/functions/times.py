"""UTC timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex components of an ISO-8601 timestamp.
_DATE_HOUR_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Epoch seconds for the start of year 1 and the end of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(instant: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor_div(unix_micros(instant), to_micros(period))


def period_start(instant: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_micros(period_index(instant, period) * to_micros(period))


def epoch_day(instant: Column | str) -> Column:
    """Return the UTC date as days since the Unix epoch."""
    return period_index(instant, DAY)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(epoch_day(instant).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(period_index(instant, HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because Spark's cast also accepts year-only strings, time-only
    strings and time zone names.
    """
    normalised = (
        when(
            text.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_ZONE_OFFSET_PATTERN}\z"),
            regexp_replace(text, _DATE_HOUR_MINUTE_PATTERN, "$0:00"),
        )
        .when(text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}\z"), concat(text, lit(":00Z")))
    )
    return normalised.try_cast("timestamp")


def from_epoch_seconds(raw_seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    seconds = raw_seconds.try_cast("bigint")
    return timestamp_seconds(when(seconds.between(*_EPOCH_RANGE), seconds))
