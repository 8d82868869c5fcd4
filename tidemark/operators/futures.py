"""Rolling futures aliases: contract calendar, request planning and continuous series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, last, lit, try_divide, when

from tidemark.functions.columns import case_when
from tidemark.functions.futures import (
    ALIASES,
    CODE_PREFIX,
    contract_code,
    contract_expiry,
    contract_month,
    resolve_alias,
)
from tidemark.functions.lookback import date_range, request_epochs
from tidemark.operators.bars import OHLCV

BASE_STOCK = "base_stock"
DERIVATIVE = "derivative"


def _explode_aliases() -> Column:
    return explode(lit(list(ALIASES)))


def calendar_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return one ``base_date`` row per date from the minimum to the maximum ``date_col``."""
    bounds_df = df.agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    return bounds_df.select(
        explode(date_range(col("_first"), col("_last"))).alias("base_date")
    )


def contract_calendar(dates_df: DataFrame) -> DataFrame:
    """Return the contract month, expiry date and code for each ``base_date`` and alias."""
    return (
        dates_df.withColumn("alias", _explode_aliases())
        .withColumn("contract_month", contract_month("alias", "base_date"))
        .withColumn("expiry_date", contract_expiry("contract_month"))
        .withColumn("contract_code", contract_code("contract_month"))
    )


def resolved_symbol() -> Column:
    """Return the symbol to fetch on ``run_date``: a stock symbol or an alias's contract code.

    The result is null for any other derivative and for any other ``market_type``.
    """
    contract = resolve_alias("symbol", "run_date")
    return case_when("market_type", {BASE_STOCK: col("symbol"), DERIVATIVE: contract})


def plan_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``resolved_symbol``, ``from_epoch`` and ``to_epoch``.

    ``requests_df`` must have ``symbol``, ``market_type``, ``run_date`` and ``back_days``.
    """
    epochs = request_epochs("run_date", "back_days")
    return requests_df.withColumns({"resolved_symbol": resolved_symbol(), **epochs})


def filter_contract_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose symbol has the contract code prefix. The filter is pushed down to the scan."""
    return df.filter(col("symbol").startswith(CODE_PREFIX))


def continuous_series(daily_df: DataFrame) -> DataFrame:
    """Build a continuous daily series per alias from the current bars of its resolved contracts.

    ``rolled`` flags a contract rollover. ``growth`` compares each close with the same contract's
    previous close, so the price gap between two contracts is never counted as a return.
    """
    close = when(col("close") > 0, col("close"))
    contract_window = Window.partitionBy("symbol").orderBy("bar_date")
    preceding_window = contract_window.rowsBetween(Window.unboundedPreceding, -1)
    growth = try_divide(close, last(close, ignorenulls=True).over(preceding_window))
    resolved_df = (
        filter_contract_rows(daily_df)
        .withColumn("growth", growth)
        .withColumn("alias", _explode_aliases())
        .filter(resolve_alias("alias", "bar_date") == col("symbol"))
    )
    previous_symbol = lag("symbol").over(
        Window.partitionBy("alias").orderBy("bar_date")
    )
    rolled = (col("symbol") != previous_symbol).eqNullSafe(True).alias("rolled")
    code = col("symbol").alias("contract_code")
    return resolved_df.select("alias", "bar_date", code, *OHLCV, rolled, "growth")
