"""Queries over index futures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.models.hedging import hedge_ratios
from tidemark.operators import futures
from tidemark.operators.adjustment import adjusted_closes, stored_rates
from tidemark.operators.bars import current_daily_bars, priced_closes
from tidemark.operators.daily import market_days
from tidemark.sources.landing import read_table


def contract_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each alias to its contract for every calendar day in the daily bars' date range."""
    days = futures.calendar_days(read_table(spark, folder, "daily_bars"), "bar_date")
    return futures.contract_calendar(days)


def continuous_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Build a continuous daily series for each alias, with roll-adjusted growth."""
    return futures.continuous_series(
        current_daily_bars(read_table(spark, folder, "daily_bars"))
    )


def futures_hedge_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stock's beta and alpha against the front-month future."""
    daily_bars = read_table(spark, folder, "daily_bars")
    rates = stored_rates(read_table(spark, folder, "corporate_actions"))
    closes = adjusted_closes(priced_closes(daily_bars), rates)
    return hedge_ratios(
        closes, market_days(daily_bars), read_table(spark, folder, "listings")
    )
