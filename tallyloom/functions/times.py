"""Timestamp, window and date expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from tallyloom.functions.numbers import integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
_MICROS_PER_SECOND = 1_000_000

# JSON and CSV options that preserve microsecond precision in timestamps.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert non-negative epoch nanoseconds to a timestamp, truncated to microseconds."""
    return timestamp_micros(integer_divide(nanos, 1000))


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("bigint") * _MICROS_PER_SECOND
    )


def window_start(instant: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing a timestamp."""
    if seconds <= 0:
        raise ValueError(f"a window must last at least one second, not {seconds}")
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(seconds * _MICROS_PER_SECOND)))


def window_end(instant: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing a timestamp."""
    return add_seconds(window_start(instant, seconds), seconds)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded toward negative infinity."""
    micros = unix_micros(end) - unix_micros(start)
    return integer_divide(micros - pmod(micros, lit(1000)), 1000)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY).cast("int"))


def time_text(instant: Column | str) -> Column:
    """Format a timestamp as whole UTC seconds plus a literal `.000`: `2025-03-14 22:05:00.000`."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp = timestamp_add("SECOND", unix_seconds(instant), epoch)
    return concat(utc_timestamp.cast("string"), lit(".000"))
