"""Queries over corporate actions and adjusted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import DateLike, date_literal, date_of
from tidemark.operators import adjustment
from tidemark.operators.audits import check_reference_prices
from tidemark.operators.bars import (
    current_daily_bars,
    current_minute_bars,
    priced_closes,
)
from tidemark.operators.indicators import with_exponential_averages, with_returns
from tidemark.plans import adjustments
from tidemark.queries import DEFAULT_RUN_DATE
from tidemark.sources.landing import read_table
from tidemark.warehouse import Warehouse


def _read_bars_and_actions(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "daily_bars"), read_table(
        spark, folder, "corporate_actions"
    )


def _read_adjusted_closes(spark: SparkSession, folder: str) -> DataFrame:
    daily_bars, actions = _read_bars_and_actions(spark, folder)
    return adjustment.adjusted_closes(
        priced_closes(daily_bars), adjustment.stored_rates(actions)
    )


def action_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corporate action with its theoretical ex-price and adjustment rate."""
    actions = adjustment.current_actions(read_table(spark, folder, "corporate_actions"))
    value_columns = ("adjust_price", "adjust_rate", "is_active", "is_valid")
    return actions.select(*adjustment.ACTION_KEY, *value_columns)


def adjustment_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lookup table of date ranges and cumulative factors per symbol."""
    actions = read_table(spark, folder, "corporate_actions")
    return adjustments.publish_adjustment_ranges(actions, Warehouse.scratch(spark))


def adjusted_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily bars with both raw and back-adjusted prices."""
    daily_bars, actions = _read_bars_and_actions(spark, folder)
    return adjustments.publish_adjusted_history(
        daily_bars, actions, Warehouse.scratch(spark)
    )


def history_plus_live(
    spark: SparkSession, folder: str, today: DateLike = DEFAULT_RUN_DATE
) -> DataFrame:
    """Combine each symbol's adjusted daily history with today's bar from the live feed."""
    daily_bars, actions = _read_bars_and_actions(spark, folder)
    ticks = read_table(spark, folder, "live_ticks")
    return adjustments.publish_history_plus_live(daily_bars, actions, ticks, today)


def adjusted_minute_bars(
    spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return point-in-time adjusted minute bars for ``as_of``, avoiding look-ahead in backtests."""
    minute_bars = read_table(spark, folder, "minute_bars")
    bars_as_of = current_minute_bars(
        minute_bars.filter(date_of("bar_time") <= date_literal(as_of))
    )
    actions = read_table(spark, folder, "corporate_actions")
    warehouse = Warehouse.scratch(spark)
    ranges = adjustments.publish_adjustment_ranges(
        actions, warehouse, as_of, active_only=True
    )
    return adjustment.adjusted_intraday_bars(bars_as_of, ranges)


def adjusted_weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate adjusted daily prices into weekly bars."""
    daily_bars, actions = _read_bars_and_actions(spark, folder)
    rates = adjustment.stored_rates(actions)
    return adjustment.adjusted_weekly_bars(current_daily_bars(daily_bars), rates)


def adjustment_refresh(
    spark: SparkSession,
    folder: str,
    built_as_of: DateLike = "2026-05-29",
    as_of: DateLike = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the rows restated by refreshing adjusted history from ``built_as_of`` to ``as_of``."""
    warehouse = Warehouse.scratch(spark)
    daily_bars, actions = _read_bars_and_actions(spark, folder)
    adjustments.build_adjusted_table(daily_bars, actions, warehouse, built_as_of)
    return adjustments.refresh_adjusted_table(actions, warehouse, as_of)


def adjusted_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily gross return, moving average, volatility and drawdown of adjusted closes."""
    return with_returns(_read_adjusted_closes(spark, folder))


def adjusted_close_ema(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages of adjusted closes over each symbol's full history."""
    return with_exponential_averages(_read_adjusted_closes(spark, folder))


def action_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each action's reference price against the last close before its ex-date."""
    daily_bars, actions = _read_bars_and_actions(spark, folder)
    return check_reference_prices(
        adjustment.current_actions(actions), priced_closes(daily_bars)
    )
