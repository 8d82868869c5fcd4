"""Estimate each stock's beta to the front-month index future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    log,
    regr_intercept,
    regr_slope,
    try_divide,
)

from tidemark.functions.futures import contract_code, front_month
from tidemark.operators.futures import BASE_STOCK, filter_contract_rows
from tidemark.operators.joins import join_per_date


def daily_returns(closes: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute each symbol's ``log_return`` from adjusted closes on consecutive ``trading_days``.

    No return is produced if the symbol has no close on the previous trading day.
    """
    close = col("adjusted_close")
    symbol_window = Window.partitionBy("symbol").orderBy("bar_date")
    returns = closes.select(
        "symbol",
        "bar_date",
        lag("bar_date").over(symbol_window).alias("previous_day"),
        log(try_divide(close, lag(close).over(symbol_window))).alias("log_return"),
    )
    consecutive_returns = join_per_date(
        returns, trading_days, ["bar_date", "previous_day"], "left_semi"
    )
    return consecutive_returns.filter(isnotnull("log_return")).select(
        "symbol", "bar_date", "log_return"
    )


def hedge_ratios(
    closes: DataFrame, trading_days: DataFrame, listings: DataFrame, min_days: int = 30
) -> DataFrame:
    """Estimate ``beta`` and ``alpha`` by OLS regression of each stock's returns on market returns.

    The market return for a day is the return of that day's front-month contract, so a contract roll
    is never counted as a price move. A stock needs at least ``min_days`` days with both returns.
    """
    is_front_month = col("symbol") == contract_code(front_month("bar_date"))
    front_month_returns = daily_returns(
        filter_contract_rows(closes), trading_days
    ).filter(is_front_month)
    market_returns = front_month_returns.select(
        "bar_date", col("log_return").alias("_market")
    )
    regressions = (
        join_per_date(daily_returns(closes, trading_days), market_returns, ["bar_date"])
        .groupBy("symbol")
        .agg(
            count("*").alias("day_count"),
            regr_slope("log_return", "_market").alias("beta"),
            regr_intercept("log_return", "_market").alias("alpha"),
            (F.min("_market") < F.max("_market")).alias("_market_moved"),
        )
    )
    valid_regressions = regressions.filter(
        col("_market_moved") & (col("day_count") >= min_days)
    )
    stocks = listings.filter(col("market_type") == BASE_STOCK).select("symbol")
    return valid_regressions.drop("_market_moved").join(stocks, "symbol")
