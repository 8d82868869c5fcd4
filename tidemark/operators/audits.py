"""Data quality checks on stored market data: revisions, missing days and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    shiftright,
    struct,
    when,
)

from tidemark.functions.clock import date_of
from tidemark.functions.columns import ColumnOrName, replace_nan_with_null
from tidemark.operators.adjustment import ACTION_KEY
from tidemark.operators.bars import DAILY_KEY, OHLCV, ohlcv_aggregates
from tidemark.operators.daily import market_days, trading_days, with_prior_bar
from tidemark.operators.joins import join_per_date
from tidemark.operators.ordered import with_previous

# Maximum absolute difference at which two prices are considered equal.
PRICE_TOLERANCE = 1e-6

# insert_seq is unique, so each block holds at most 2**20 versions of a bar.
_BLOCK_BITS = 20


def bar_revisions(stored_daily: DataFrame) -> DataFrame:
    """Return one row per ``field`` changed by a later insert, with its old and new values."""
    block = shiftright("insert_seq", _BLOCK_BITS)
    versions = with_previous(
        replace_nan_with_null(stored_daily), DAILY_KEY, "insert_seq", block, OHLCV
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            col(f"previous.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in OHLCV
    ]
    return (
        versions.filter(isnotnull("previous"))
        .select("insert_seq", *DAILY_KEY, inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("insert_seq", "field", *DAILY_KEY, "old_value", "new_value")
    )


def missing_trading_days(daily: DataFrame) -> DataFrame:
    """Return each gap of consecutive missing market days between a symbol's first and last bar."""
    symbol_days = join_per_date(trading_days(daily), market_days(daily), ["bar_date"])
    window = Window.partitionBy("symbol").orderBy("day_number")
    gaps = symbol_days.select(
        "symbol",
        lag("next_day").over(window).alias("gap_start"),
        col("previous_day").alias("gap_end"),
        (col("day_number") - lag("day_number").over(window) - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def reconcile_daily_bars(minute_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Reconcile current daily bars with current minute bars on the dates that have minute data.

    Daily volume includes off-book trades, so it may exceed the summed minute volume but must not
    be lower.
    """

    def prefix_columns(bars: DataFrame, prefix: str) -> DataFrame:
        value_cols = [
            col(name).alias(f"{prefix}_{name}") for name in ("close", "volume")
        ]
        return bars.select(*DAILY_KEY, *value_cols, lit(True).alias(f"_{prefix}"))

    with_date = minute_bars.withColumn("bar_date", date_of("bar_time"))
    minute_rollup = with_date.groupBy(*DAILY_KEY).agg(
        *ohlcv_aggregates("bar_time", ["close", "volume"])
    )
    daily_in_scope = join_per_date(
        daily_bars, with_date.select("bar_date").distinct(), ["bar_date"], "left_semi"
    )
    close_diff = F.abs(col("minute_close") - col("daily_close"))
    verdict = (
        when(isnull("_daily"), "no_daily")
        .when(isnull("_minute"), "no_minutes")
        .when(close_diff.isNull(), "no_close")
        .when(close_diff > PRICE_TOLERANCE, "close_differs")
        .when(col("daily_volume") < col("minute_volume"), "volume_short")
        .otherwise("ok")
    )
    joined = prefix_columns(minute_rollup, "minute").join(
        prefix_columns(daily_in_scope, "daily"), list(DAILY_KEY), "full"
    )
    value_cols = ("minute_close", "daily_close", "minute_volume", "daily_volume")
    return joined.select(*DAILY_KEY, *value_cols, verdict.alias("verdict"))


def check_reference_prices(actions: DataFrame, closes: DataFrame) -> DataFrame:
    """Compare each current action's manually entered ``ref_price`` with the previous close."""
    is_match = F.abs(col("ref_price") - col("prior.close")) <= PRICE_TOLERANCE
    verdict = (
        when(isnull("prior"), "no_price").when(is_match, "ok").otherwise("mismatch")
    )
    return with_prior_bar(
        actions.select(*ACTION_KEY, "ref_price"), "ex_date", closes
    ).select(
        *ACTION_KEY,
        "ref_price",
        col("prior.bar_date").alias("prior_date"),
        col("prior.close").alias("prior_close"),
        verdict.alias("verdict"),
    )


def counts_before_and_after(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[ColumnOrName], prefix: str
) -> DataFrame:
    """Count rows by ``keys`` in both DataFrames, as ``<prefix>_before`` and ``<prefix>_after``."""
    is_after = col("_is_after")
    combined = before_df.select(*keys, lit(False).alias("_is_after")).union(
        after_df.select(*keys, lit(True))
    )
    return combined.groupBy(*combined.columns[:-1]).agg(
        count_if(~is_after).alias(f"{prefix}_before"),
        count_if(is_after).alias(f"{prefix}_after"),
    )
