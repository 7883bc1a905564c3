"""Date, timestamp, epoch and time zone expressions.

Timestamps are wall-clock values (`timestamp_ntz`) unless documented as instants. No function reads
the system clock or time zone: the current time is always passed as an argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    concat,
    date_add,
    date_format,
    expr,
    lit,
    pmod,
    sequence,
    split,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

ISO_DATE_FORMAT = "yyyy-MM-dd"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
DATETIME_PATTERN = f"{_DATE_PATTERN} {_TIME_PATTERN}"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND

# IANA names that Spark accepts although Java does not list them as region IDs.
_FIXED_OFFSET_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """Create a `timestamp_ntz` literal. Timezone-aware datetimes are converted to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd` date. Return null for invalid input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_datetime(text: Column, *, allow_date: bool = False) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`. With `allow_date`, date-only input means midnight."""
    pattern = (
        rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"
        if allow_date
        else rf"\A{DATETIME_PATTERN}\z"
    )
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_leading_datetime(text: Column) -> Column:
    """Parse a timestamp, ignoring anything after the seconds. Date-only input means midnight."""
    return parse_datetime(substring(concat(text, lit(" 00:00:00")), 1, 19))


def parse_utc_time(text: Column, data_type: str = "timestamp") -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.fraction]Z` with microsecond precision."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]++)?Z\z"),
        text.try_cast(data_type),
    )


def format_datetime(timestamp: Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`. Avoids `date_format`, which uses the session time zone."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_date(value: Column, pattern: str = ISO_DATE_FORMAT) -> Column:
    """Format the date part of a date or timestamp using a Spark datetime pattern."""
    date = value.cast("date")
    return (
        date.cast("string")
        if pattern == ISO_DATE_FORMAT
        else date_format(date, pattern)
    )


def subtract_one_day(now: Column) -> Column:
    """Subtract 24 hours, preserving the time of day."""
    return now - expr("INTERVAL 24 HOURS")


def day_offset(now: Column, days: int) -> Column:
    """Return the date `days` days after `now`, or before it if `days` is negative."""
    return date_add(now.cast("date"), days)


def date_window(now: Column, offset: int, rollback: int) -> tuple[Column, Column]:
    """Return the start and end dates of a lookback window.

    The window ends `offset` days from `now` and starts `rollback` days before that.
    """
    return day_offset(now, offset - rollback), day_offset(now, offset)


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `start` is later."""
    return when(start <= end, sequence(start, end))


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed number of microseconds between two timestamps or dates."""
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return call_function("div", interval, _microsecond())


def days_between(start: Column, end: Column) -> Column:
    """Count signed 24-hour periods, rounded down. `datediff` would count calendar days."""
    return _floor_div(micros_between(start, end), _MICROS_PER_DAY)


def epoch_micros(utc_timestamp: Column) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), utc_timestamp)


def floor_time(timestamp: Column, step: dt.timedelta) -> Column:
    """Round a timestamp down to a multiple of `step`, such as a second or an hour."""
    remainder = pmod(epoch_micros(timestamp), lit(step // dt.timedelta(microseconds=1)))
    return timestamp - _microsecond() * remainder


def utc_ntz_to_timestamp(utc_timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to an instant (`timestamp`)."""
    return timestamp_micros(epoch_micros(utc_timestamp))


def timestamp_to_utc_ntz(instant: Column) -> Column:
    """Convert an instant (`timestamp`) to a UTC `timestamp_ntz`."""
    return _epoch() + _microsecond() * unix_micros(instant)


def epoch_to_time(epoch: Column, zone: str = "UTC") -> Column:
    """Convert epoch seconds (10 characters) or milliseconds (13) to a timestamp, otherwise null."""
    value = epoch.cast("bigint")
    length = F.length(value.cast("string"))
    micros = when(length == 10, value * _MICROS_PER_SECOND).when(
        length == 13, value * 1000
    )
    return convert_timezone(_epoch() + _microsecond() * micros, "UTC", zone)


def time_to_epoch(timestamp: Column, zone: str = "UTC") -> Column:
    """Convert a timestamp or date in `zone` to whole epoch seconds."""
    utc_timestamp = convert_timezone(timestamp.cast("timestamp_ntz"), zone, "UTC")
    return _floor_div(epoch_micros(utc_timestamp), _MICROS_PER_SECOND)


def convert_timezone(
    timestamp: Column, source: Column | str, target: Column | str | None
) -> Column:
    """Convert a wall-clock timestamp between time zones. An empty target is a no-op.

    Nonexistent or ambiguous times, such as at a DST transition, use the offset before the change.
    A null zone returns null and an unknown zone raises an error, so validate zones that come from
    data with `valid_timezone_or_null`.
    """
    if not isinstance(target, Column):
        if not target or (isinstance(source, str) and source == target):
            return timestamp
    source, target = lit(source), lit(target)
    return F.convert_timezone(
        source, when(target == "", source).otherwise(target), timestamp
    )


def valid_timezone_or_null(zone: Column) -> Column:
    """Return `zone` if it is a valid IANA time zone name, otherwise null.

    The check scans the full zone list, so apply it to a dimension table before joining to facts.
    """
    jvm = SparkSession.active()._jvm
    region_ids = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zone_names = [name for name in region_ids if not name.startswith("SystemV/")]
    valid_zones = split(lit(",".join([*zone_names, *_FIXED_OFFSET_ZONES])), ",")
    return when(array_contains(valid_zones, zone), zone)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def _floor_div(number: Column, divisor: int) -> Column:
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))
