"""Lookback windows: the dates that each run reprocesses to pick up late-arriving changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    greatest,
    least,
    sequence,
    transform,
    unix_date,
    when,
)

from tidemark.functions.clock import (
    DateLike,
    date_literal,
    date_of,
    local_to_epoch,
    start_of_day,
)
from tidemark.functions.columns import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400


def first_covered_date(run_date: ColumnOrName, back_days: ColumnOrName) -> Column:
    """Return the first of the ``back_days`` dates ending on ``run_date``, or null if none."""
    run_date = as_column(run_date)
    back_days = as_column(back_days)
    offset_days = least(back_days - 1, datediff(run_date, date_literal(date.min)))
    return when(back_days > 0, date_sub(run_date, offset_days))


def covered_dates(run_date: ColumnOrName, back_days: ColumnOrName) -> Column:
    """Return an array of the ``back_days`` dates ending on ``run_date``, or null if none."""
    return date_range(first_covered_date(run_date, back_days), as_column(run_date))


def is_covered(
    time: ColumnOrName, run_date: ColumnOrName, back_days: ColumnOrName
) -> Column:
    """Check whether ``time`` falls on one of the :func:`covered_dates`."""
    age_days = datediff(run_date, date_of(time))
    return (age_days >= 0) & (age_days < as_column(back_days))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))


def request_epochs(
    run_date: ColumnOrName, back_days: ColumnOrName
) -> dict[str, Column]:
    """Return ``from_epoch`` and ``to_epoch`` for a market data request ending at local 23:59:59."""
    end_epoch = local_to_epoch(start_of_day(run_date)) + (_SECONDS_PER_DAY - 1)
    lookback_seconds = as_column(back_days).cast("bigint") * _SECONDS_PER_DAY
    return {"from_epoch": end_epoch - lookback_seconds, "to_epoch": end_epoch}


def lookback_window(
    run_date: ColumnOrName, days: int, lag: int = 0, earliest: DateLike | None = None
) -> tuple[Column, Column]:
    """Return the start and end dates of a lookback window.

    The window ends ``lag`` days before ``run_date`` and starts ``days`` days before its end, but no
    earlier than ``earliest``.
    """
    end = date_sub(run_date, lag)
    start = date_sub(end, days)
    return (start if earliest is None else greatest(start, date_literal(earliest))), end


def is_in_lookback_window(
    time: ColumnOrName,
    run_date: ColumnOrName,
    days: int,
    lag: int = 0,
    earliest: DateLike | None = None,
) -> Column:
    """Check whether the date of ``time`` is within the :func:`lookback_window`, inclusive."""
    return date_of(time).between(*lookback_window(run_date, days, lag, earliest))
