"""Trading sessions: align intraday bars to an exchange's minute grid."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    from_json,
    get,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    zip_with,
)

from tidemark.functions.clock import (
    date_of,
    exact_minute_of_day,
    start_of_day,
    to_minute_index,
    seconds_interval,
)
from tidemark.functions.columns import (
    case_when,
    with_columns_evaluated_once,
    replace_nan_with_null,
)
from tidemark.operators.bars import OHLCV
from tidemark.operators.keyed import latest_by_key

#: Maps each exchange to its ordered sessions, as inclusive ``HH:mm`` start and end times.
Calendar = Mapping[str, Sequence[Sequence[str]]]

# Trading hours of the Vietnamese exchanges; 14:45 is the closing auction.
SESSIONS: Calendar = {
    "hose_stock": (("09:15", "11:30"), ("13:00", "14:30"), ("14:45", "14:45")),
    "hnx_stock": (("09:00", "11:30"), ("13:00", "14:30"), ("14:45", "14:45")),
    "hnx_derivative": (("09:00", "11:30"), ("13:00", "14:30"), ("14:45", "14:45")),
    "upcom_stock": (("09:00", "11:30"), ("13:00", "15:00")),
}


def _minute_of_day(clock: str) -> int:
    hours, minutes = clock.split(":")
    return int(hours) * 60 + int(minutes)


def _session_slots(sessions: Sequence[Sequence[str]], step: int) -> list[int]:
    bounds = [list(map(_minute_of_day, session)) for session in sessions]
    return [minute for first, last in bounds for minute in range(first, last + 1, step)]


def _array_literal(values: list, kind: str) -> Column:
    """Build a large array as a single literal; ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{kind}>")


def session_grid(calendar: Calendar = SESSIONS, step: int = 1) -> Column:
    """Return the expected bar times for ``exchange`` as minutes of the day, or null if unknown.

    The ``step`` restarts at each session's first minute. The arrays are query plan constants.
    """

    def build_grid(sessions: Sequence[Sequence[str]]) -> Column:
        ranges = [(*map(_minute_of_day, session), step) for session in sessions]
        return concat(*(sequence(*map(lit, bounds)) for bounds in ranges))

    return case_when(
        "exchange", {name: build_grid(sessions) for name, sessions in calendar.items()}
    )


def is_on_grid(time: Column, calendar: Calendar = SESSIONS, step: int = 1) -> Column:
    """Check whether ``time`` is exactly on the :func:`session_grid`, using an index lookup."""

    def build_mask(sessions: Sequence[Sequence[str]]) -> Column:
        slots = set(_session_slots(sessions, step))
        return _array_literal([minute in slots for minute in range(24 * 60)], "boolean")

    masks = {name: build_mask(sessions) for name, sessions in calendar.items()}
    return get(case_when("exchange", masks), exact_minute_of_day(time))


def has_sessions(calendar: Calendar = SESSIONS) -> Column:
    """Check whether the row's ``exchange`` is in the calendar."""
    return col("exchange").isNotNull() & col("exchange").isin(*calendar)


def _symbol_exchanges(listings: DataFrame, calendar: Calendar) -> DataFrame:
    return listings.filter(has_sessions(calendar)).select("symbol", "exchange")


def symbols_without_sessions(
    bars: DataFrame, listings: DataFrame, calendar: Calendar = SESSIONS
) -> DataFrame:
    """Return the symbols in ``bars`` that have no session grid, each with a ``reason``."""
    symbols = bars.select("symbol").distinct().join(listings, "symbol", "left")
    reason = (
        when(isnull("exchange"), "unlisted")
        .otherwise("unknown exchange")
        .alias("reason")
    )
    return symbols.filter(~has_sessions(calendar)).select("symbol", "exchange", reason)


def fill_gaps(
    bars: DataFrame,
    version: Sequence[str],
    listings: DataFrame | None = None,
    *,
    series: Sequence[str] = ("symbol",),
    calendar: Calendar = SESSIONS,
    step: int = 1,
    numbered: bool = False,
    hold: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one bar per session minute for every date on which a series has any bar.

    Bars with the same timestamp are deduplicated by highest ``version``, and values from off-grid
    bars are ignored. Missing volume defaults to 0, close is forward-filled within the date, and
    other missing prices default to that minute's close. ``is_gap`` flags minutes with no input bar.
    The exchange comes from ``listings`` if given, otherwise from a column of ``bars``; symbols
    without a known exchange are dropped. If ``numbered`` is set, each bar also gets its
    :func:`to_minute_index` as ``minute_no``.

    Only traded minutes are shuffled and sorted, at most one day per window partition. Each is then
    exploded to fill the gap up to the next, so the dense result is never shuffled. Callers that
    reuse the result can pass a ``hold`` function to cache the traded minutes instead.
    """
    exchange_cols = ["exchange"] if listings is None else []
    day_key = [*series, *exchange_cols, "_day"]
    keyed = bars.withColumns(
        {"_day": date_of("bar_time"), "_at": exact_minute_of_day("bar_time")}
    )
    traded = latest_by_key(
        keyed.select(*day_key, "_at", *version, *OHLCV), [*day_key, "_at"], version
    )
    if listings is not None:
        traded = traded.join(_symbol_exchanges(listings, calendar), "symbol")
    traded = replace_nan_with_null(traded.filter(has_sessions(calendar)))

    # Slots are 1-based. Off-grid bars all get slot 0, so they sort first.
    grid = session_grid(calendar, step)
    slot = col("_slot")
    grid_position = coalesce(array_position(grid, col("_at")).cast("int"), lit(0))
    day_window = Window.partitionBy(*day_key).orderBy("_slot", "_at")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    span_cols = {
        "_first": when((row_number().over(day_window) == 1) | (slot == 0), 1).otherwise(
            slot
        ),
        "_last": coalesce(lead(slot).over(day_window) - 1, array_size(grid)),
        "_carry": F.last(when(slot > 0, col("close")), ignorenulls=True).over(
            running_window
        ),
    }
    midnight_cols = {
        "_midnight": start_of_day("_day"),
        "_midnight_no": to_minute_index(start_of_day("_day")),
    }
    spans = (
        traded.withColumn("_slot", grid_position)
        .withColumns(span_cols)
        .filter(col("_first") <= col("_last"))
        .withColumns(midnight_cols)
        .select(
            *dict.fromkeys(
                [*series, "exchange", "_slot", *midnight_cols, *span_cols, *OHLCV]
            )
        )
    )
    spans = spans if hold is None else hold(spans)
    dense = spans.withColumn("_filled", explode(sequence("_first", "_last")))

    has_bar = col("_filled") == slot
    close = when(col("_filled") >= slot, col("_carry"))
    fallback = {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "volume": lit(0.0),
    }
    minute = element_at(grid, col("_filled"))
    return dense.select(
        *series,
        (col("_midnight") + seconds_interval(minute * 60)).alias("bar_time"),
        *(
            coalesce(when(has_bar, col(name)), fallback[name]).alias(name)
            for name in OHLCV
        ),
        (~has_bar).alias("is_gap"),
        *([(col("_midnight_no") + minute).alias("minute_no")] if numbered else []),
    )


def session_coverage(
    bars: DataFrame, listings: DataFrame, calendar: Calendar = SESSIONS
) -> DataFrame:
    """Report expected and present minutes, off-grid bars and the longest gap per symbol and date.

    The minutes on either side of a session break are treated as consecutive.
    """
    symbol_days = (
        bars.select("symbol", "bar_time")
        .distinct()
        .groupBy("symbol", date_of("bar_time").alias("bar_date"))
        .agg(
            count("*").alias("_times"),
            # Bounded at 1,440 values, regardless of how many bars the day has.
            collect_set(exact_minute_of_day("bar_time")).alias("_minutes"),
        )
        .join(_symbol_exchanges(listings, calendar), "symbol")
    )
    grid = session_grid(calendar)
    expected = array_size(grid)
    slots = transform(
        "_minutes", lambda minute: array_position(grid, minute).cast("int")
    )
    # Occupied slots, plus sentinels before the first slot and after the last.
    boundaries = sort_array(array_union(slots, array(lit(0), expected + 1)))
    present = array_size("_posts") - 2
    next_boundaries = F.slice("_posts", 2, present + 1)
    gaps = zip_with("_posts", next_boundaries, lambda start, end: end - start - 1)
    return with_columns_evaluated_once(symbol_days, {"_posts": boundaries}).select(
        "symbol",
        "bar_date",
        "exchange",
        expected.alias("expected_minutes"),
        present.alias("present_minutes"),
        (col("_times") - present).cast("int").alias("off_grid_bars"),
        array_max(gaps).alias("longest_gap"),
    )
