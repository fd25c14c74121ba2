"""Timestamp expressions. Timestamps are ``timestamp_ntz`` values in UTC, regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    regexp_extract,
    substring,
    substring_index,
    trunc,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
YEAR = timedelta(days=365)

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_EVENT_TIME_PATTERN = rf"\A({_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def subtract_or_none(moment: datetime, duration: timedelta) -> datetime | None:
    """Return ``moment - duration``, or ``None`` (unbounded) if the result would precede ``datetime.min``."""
    return moment - duration if duration <= moment - datetime.min else None


def timestamp_lit(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{naive_utc(moment).isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Create an interval literal with microsecond precision."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def whole_units(elapsed: Column, unit: timedelta) -> Column:
    """Return the number of whole units in an interval."""
    return call_function("div", elapsed, interval(unit))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return whole_units(timestamp - timestamp_lit(_EPOCH), MICROSECOND)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_lit(_EPOCH) + interval(MICROSECOND) * micros


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window of length ``step``."""
    return timestamp - interval(MICROSECOND) * pmod(
        to_micros(timestamp), lit(step // MICROSECOND)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(timestamp.cast("date"), "month")


def within(
    timestamp: Column, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Check whether a timestamp is between ``start`` and ``end``, inclusive. ``None`` leaves that side unbounded."""
    start_condition = lit(True) if start is None else timestamp >= timestamp_lit(start)
    return (
        start_condition
        if end is None
        else start_condition & (timestamp <= timestamp_lit(end))
    )


def in_trailing_window(timestamp: Column, length: timedelta, end: datetime) -> Column:
    """Check whether a timestamp is in the half-open window ``(end - length, end]``."""
    return (timestamp > timestamp_lit(end - length)) & (timestamp <= timestamp_lit(end))


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for invalid input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC, returning null for invalid input.

    The date and time are separated by ``T`` or a space. Fractional seconds (up to six digits) and a time zone
    (``Z`` or an offset such as ``+02:00``) are optional. The time zone defaults to UTC.
    """
    local_time = regexp_extract(text, _EVENT_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    utc_offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return when(
        substring(text, -6, 1).isin("+", "-"), local_time - utc_offset
    ).otherwise(local_time)
