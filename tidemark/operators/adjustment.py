"""Back-adjustment of prices for dividends, bonus shares and rights issues.

A corporate action's *rate* is its theoretical ex-price divided by the previous close. A bar's
*factor* is the product of the rates of all later actions for its symbol. A bar on an ex-date is not
adjusted for that action, since its prices already reflect it. Volume is never adjusted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    isnull,
    lead,
    lit,
    product,
    try_divide,
    when,
)

from tidemark.functions.clock import (
    DateLike,
    as_date,
    date_literal,
    date_of,
    time_literal,
    week_start,
)
from tidemark.functions.columns import nan_to_null, replace_nan_with_null
from tidemark.operators.bars import (
    DAILY_KEY,
    OHLCV,
    PRICES,
    has_price,
    ohlcv_aggregates,
)
from tidemark.operators.intervals import join_date_ranges
from tidemark.operators.keyed import concat_batches, latest_by_key
from tidemark.operators.ticks import daily_bars_from_ticks

ACTION_KEY = ("symbol", "ex_date")

# Start date of each symbol's first adjustment range.
FIRST_RANGE_START = "1970-01-01"

# Range join bin sizes: large enough to limit range replication, small enough to spread a symbol's
# rows across partitions.
_DAILY_BIN_DAYS, _INTRADAY_BIN_DAYS = 128, 2


def current_actions(stored_actions: DataFrame) -> DataFrame:
    """Return the last inserted row for each corporate action, with missing values filled in.

    Fills nulls in ``adjust_price``, ``adjust_rate`` and ``is_active``, and adds ``is_valid`` to
    indicate whether the rate is usable.
    """
    ex_value = (
        col("ref_price") - col("cash_amount") + col("issue_price") * col("issue_rate")
    )
    shares = 1 + col("bonus_rate") + col("issue_rate")
    price = coalesce("adjust_price", nan_to_null(try_divide(ex_value, shares)))
    rate = coalesce("adjust_rate", nan_to_null(try_divide(price, col("ref_price"))))
    derived_cols = {
        "adjust_price": price,
        "adjust_rate": rate,
        "is_active": coalesce("is_active", lit(True)),
        "is_valid": (rate > 0).eqNullSafe(True),
    }
    latest = latest_by_key(stored_actions, ACTION_KEY, ["insert_seq"]).drop(
        "insert_seq"
    )
    return replace_nan_with_null(latest).withColumns(derived_cols)


def usable_rates(
    actions: DataFrame, as_of: DateLike | None = None, active_only: bool = False
) -> DataFrame:
    """Return ``symbol``, ``ex_date`` and ``adjust_rate`` for the valid current actions.

    Future and inactive actions are included unless filtered out by ``as_of`` or ``active_only``.
    """
    usable = actions.filter("is_valid")
    if as_of is not None:
        usable = usable.filter(col("ex_date") <= date_literal(as_of))
    if active_only:
        usable = usable.filter("is_active")
    return usable.select(*ACTION_KEY, "adjust_rate")


def stored_rates(stored_actions: DataFrame) -> DataFrame:
    """Return :func:`usable_rates` for an append-only table, keeping future and inactive actions."""
    return usable_rates(current_actions(stored_actions))


def changed_rates(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Return each symbol whose rates changed, with the ``last_ex_date`` among its changes."""
    changed = (
        old_rates.unionByName(new_rates)
        .groupBy(*ACTION_KEY, "adjust_rate")
        .count()
        .filter("count = 1")
    )
    return changed.groupBy("symbol").agg(F.max("ex_date").alias("last_ex_date"))


def _product_of_later_rates(*newest_first: Column) -> Column:
    window = Window.partitionBy("symbol").orderBy(*newest_first)
    return product("adjust_rate").over(window.rowsBetween(Window.unboundedPreceding, 0))


def adjustment_ranges(rates: DataFrame) -> DataFrame:
    """Build the factor lookup table, with one inclusive date range preceding each action."""
    newest_first = desc("ex_date")
    previous_ex_date = lead("ex_date").over(
        Window.partitionBy("symbol").orderBy(newest_first)
    )
    return rates.select(
        "symbol",
        coalesce(previous_ex_date, date_literal(FIRST_RANGE_START)).alias("min_date"),
        date_sub("ex_date", 1).alias("max_date"),
        col("adjust_rate").alias("base_adjust_rate"),
        _product_of_later_rates(newest_first).alias("adjust_cum_rate"),
    )


def with_factor(daily: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``factor`` to a DataFrame that is unique on ``symbol`` and ``bar_date``.

    Bars and actions are unioned and processed in one window pass in descending date order, which
    is cheaper than comparing every bar with every range for its symbol.
    """
    rate_rows = rates.select("symbol", col("ex_date").alias("bar_date"), "adjust_rate")
    cumulative_rate = _product_of_later_rates(
        desc("bar_date"), asc_nulls_first("adjust_rate")
    )
    return (
        daily.unionByName(rate_rows, allowMissingColumns=True)
        .withColumn("factor", coalesce(cumulative_rate, lit(1.0)))
        .filter(isnull("adjust_rate"))
        .drop("adjust_rate")
    )


def look_up_factor(
    df: DataFrame, date_col: Column, ranges: DataFrame, bin_days: int
) -> DataFrame:
    """Add ``factor`` with a range join to :func:`adjustment_ranges` on ``symbol`` and ``date_col``.

    Equivalent to :func:`with_factor`, but supports any number of rows per date and does not move
    all of a symbol's rows to one partition. Each symbol's first range has no lower bound.
    """
    has_earlier_range = col("max_date") > F.min("max_date").over(
        Window.partitionBy("symbol")
    )
    start = when(has_earlier_range, col("min_date")).alias("min_date")
    factors = ranges.select(
        "symbol", start, "max_date", col("adjust_cum_rate").alias("factor")
    )
    joined = join_date_ranges(
        df, date_col, factors, ("min_date", "max_date"), ["symbol"], bin_days
    )
    return joined.withColumn("factor", coalesce("factor", lit(1.0)))


def _scaled_prices(prefix: str = "") -> dict[str, Column]:
    return {f"{prefix}{name}": col(name) * col("factor") for name in PRICES}


def with_adjusted_prices(daily: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add an ``adjusted_*`` column next to each raw price. ``daily`` must include ``factor``."""
    price_cols = [column for name in PRICES for column in (name, f"adjusted_{name}")]
    adjusted = daily.withColumns(_scaled_prices("adjusted_"))
    return adjusted.select(*DAILY_KEY, "factor", *price_cols, "volume", *keep)


def adjusted_history(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return current daily bars with raw and adjusted prices, using :func:`adjustment_ranges`."""
    return with_adjusted_prices(
        look_up_factor(daily, col("bar_date"), ranges, _DAILY_BIN_DAYS)
    )


def adjusted_daily_bars(daily: DataFrame, rates: DataFrame) -> DataFrame:
    """Replace the raw prices of current daily bars with adjusted prices."""
    return (
        with_factor(daily, rates)
        .withColumns(_scaled_prices())
        .select(*DAILY_KEY, *OHLCV)
    )


def adjusted_closes(closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Return ``symbol``, ``bar_date`` and ``adjusted_close`` for each daily close."""
    adjusted_close = (col("close") * col("factor")).alias("adjusted_close")
    return with_factor(closes, rates).select(*DAILY_KEY, adjusted_close)


def adjusted_intraday_bars(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Adjust intraday prices using :func:`adjustment_ranges`, and add the applied ``factor``."""
    bars_with_factor = look_up_factor(
        bars, date_of("bar_time"), ranges, _INTRADAY_BIN_DAYS
    )
    return bars_with_factor.withColumns(_scaled_prices()).select(
        "symbol", "bar_time", "factor", *OHLCV
    )


def adjusted_weekly_bars(daily: DataFrame, rates: DataFrame) -> DataFrame:
    """Build weekly bars from adjusted prices, so a midweek ex-date does not distort the range."""
    monday = week_start("bar_date").alias("week_start")
    day_count = count("*").cast("int").alias("trading_days")
    by_week = adjusted_daily_bars(daily, rates).groupBy("symbol", monday)
    return by_week.agg(*ohlcv_aggregates("bar_date"), day_count).filter(has_price())


def history_plus_live(
    daily: DataFrame,
    rates: DataFrame,
    ticks: DataFrame,
    today: DateLike,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union the adjusted history before ``today`` with unadjusted bars built from live ticks.

    ``keep`` lists extra history columns to include. They come last and are null for live bars.
    """
    today = as_date(today)
    past_bars = with_factor(daily.filter(col("bar_date") < date_literal(today)), rates)
    history = past_bars.withColumns({**_scaled_prices(), "is_live": lit(False)})
    live = daily_bars_from_ticks(ticks.filter(col("tick_time") >= time_literal(today)))
    columns = (*DAILY_KEY, *OHLCV, "is_live", *keep)
    return concat_batches(
        history.select(*columns), live.withColumn("is_live", lit(True))
    )
