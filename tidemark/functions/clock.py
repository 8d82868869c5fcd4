"""Date and time helpers for the exchange's local (wall-clock) time.

All timestamps are ``TIMESTAMP_NTZ``. ``date_trunc`` and ``date_format`` would convert them through
the session time zone and shift values that fall in a daylight-saving gap, so this module uses
interval arithmetic instead.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_sub,
    expr,
    extract,
    floor,
    hour,
    lit,
    minute,
    pmod,
    substring,
    weekday,
    when,
)

from tidemark.functions.columns import ColumnOrName, as_column

DateLike = date | str
Zone = timedelta | str

# Vietnam is on UTC+7 all year. A fixed offset is also much cheaper than a named time zone.
LOCAL_ZONE = timedelta(hours=7)

_UNIX_EPOCH = datetime(1970, 1, 1)
# Spark stores timestamps as 64-bit microseconds, which overflow just beyond +/- this many seconds.
_MAX_EPOCH = 9 * 10**12
_FIRST_MONDAY = datetime(1, 1, 1)


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ``yyyy-MM-dd`` string to a date."""
    if isinstance(value, datetime):
        return value.date()
    return value if isinstance(value, date) else date.fromisoformat(value)


def date_literal(value: DateLike) -> Column:
    """Create a date literal column."""
    return lit(as_date(value).isoformat()).cast("date")


def time_literal(value: datetime | DateLike) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal column. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_interval(seconds: Column) -> Column:
    """Convert a number of seconds to an interval."""
    return expr("INTERVAL 1 SECOND") * seconds


def date_of(time: ColumnOrName) -> Column:
    """Return the date part of a local timestamp."""
    return as_column(time).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(day).cast("timestamp_ntz")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week that contains ``day``."""
    return date_sub(day, weekday(day))


def epoch_to_local(epoch: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to a local timestamp in ``zone`` (a UTC offset or time zone name).

    Values outside the timestamp range, about 285,000 years from the epoch, become null.
    """
    epoch = as_column(epoch)
    elapsed = seconds_interval(when(epoch.between(-_MAX_EPOCH, _MAX_EPOCH), epoch))
    if isinstance(zone, timedelta):
        return time_literal(_UNIX_EPOCH + zone) + elapsed
    return convert_timezone(lit("UTC"), lit(zone), time_literal(_UNIX_EPOCH) + elapsed)


def local_to_epoch(time: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert a local timestamp to epoch seconds. Inverse of :func:`epoch_to_local`."""
    if isinstance(zone, timedelta):
        return (as_column(time) - time_literal(_UNIX_EPOCH + zone)).cast("bigint")
    return local_to_epoch(convert_timezone(lit(zone), lit("UTC"), time), timedelta(0))


def to_minute_index(time: ColumnOrName) -> Column:
    """Return the number of whole minutes since a fixed origin.

    The origin is a Monday at midnight, so day and week boundaries fall on multiples of their length.
    """
    elapsed = (as_column(time) - time_literal(_FIRST_MONDAY)).cast("bigint")
    return floor(elapsed / 60)


def from_minute_index(minute_index: ColumnOrName) -> Column:
    """Convert a minute index to a timestamp. Inverse of :func:`to_minute_index`."""
    return time_literal(_FIRST_MONDAY) + seconds_interval(as_column(minute_index) * 60)


def bucket_start(
    time: ColumnOrName, minutes: int, origin: datetime = _FIRST_MONDAY
) -> Column:
    """Floor ``time`` to its bucket. By default, days start at midnight and weeks on Monday."""
    minute_index = to_minute_index(time)
    offset = (origin - _FIRST_MONDAY) // timedelta(minutes=1)
    return from_minute_index(minute_index - pmod(minute_index - offset, lit(minutes)))


def exact_minute_of_day(time: ColumnOrName) -> Column:
    """Return minutes since midnight, or null if ``time`` is not on a minute boundary."""
    is_whole_minute = extract(lit("SECOND"), time) == 0
    return when(is_whole_minute, hour(time) * 60 + minute(time))


def clock_text(time: ColumnOrName) -> Column:
    """Format the time of day as ``HH:mm``."""
    return substring(as_column(time).cast("string"), 12, 5)
