"""Aggregate ticks into bars using partial states that can be merged in any order.

A *state* is a bar that also tracks which ticks set its open and close. Merging states gives the
same bar however the ticks are partitioned, so a late-arriving tick can still become the open.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    make_dt_interval,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tidemark.functions.clock import date_of
from tidemark.functions.columns import ColumnOrName, nan_to_null, total
from tidemark.operators.bars import DAILY_KEY, OHLCV

_TRADE_COLUMNS = ("tick_id", "symbol", "tick_time", "price", "volume")
_SUM_COLUMNS = ("volume", "turnover", "priced_volume", "ticks")


def deduplicate_ticks(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct ticks with their trade columns and ``extra_cols``.

    Duplicate deliveries of a tick match in every column, so whole rows can be compared. This uses a
    hash aggregation, whereas picking one row per ID would require a sort.
    """
    return ticks.select(*_TRADE_COLUMNS, *extra_cols).distinct()


def is_late(allowed_lateness: timedelta) -> Column:
    """Check whether a tick was received more than ``allowed_lateness`` after its trade time."""
    return col("received_at") - col("tick_time") > make_dt_interval(
        secs=lit(allowed_lateness.total_seconds())
    )


def bar_states(ticks: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Aggregate already deduplicated ticks into one state per value of ``keys``."""
    price = nan_to_null("price")
    volume = nan_to_null("volume")
    initial_state = {
        **dict.fromkeys(("open_time", "close_time"), col("tick_time")),
        **dict.fromkeys(("open_tick", "close_tick"), col("tick_id")),
        **dict.fromkeys(("open", "high", "low", "close"), price),
        "volume": volume,
        "turnover": price * volume,
        "priced_volume": when(price.isNotNull(), volume),
        "ticks": lit(1),
    }
    return merge_states(ticks.withColumns(initial_state), keys).drop("states")


def merge_states(states: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Merge states by ``keys``; the ``states`` output column counts the merged inputs."""

    def endpoint_struct(name: str) -> Column:
        return when(isnotnull(name), struct(f"{name}_time", f"{name}_tick", name))

    merged = states.groupBy(*keys).agg(
        F.min(endpoint_struct("open")).alias("_open"),
        F.max(endpoint_struct("close")).alias("_close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *(total(name).alias(name) for name in _SUM_COLUMNS),
        count("*").alias("states"),
    )
    return merged.select("*", "_open.*", "_close.*").drop("_open", "_close")


def finalize_bars(states: DataFrame) -> DataFrame:
    """Drop states without a price and add the volume-weighted average price as ``vwap``."""
    priced = states.filter(isnotnull("close"))
    return priced.withColumn("vwap", try_divide("turnover", "priced_volume"))


def trade_date() -> Column:
    """Return a tick's trade date as ``bar_date``, regardless of when it was received."""
    return date_of("tick_time").alias("bar_date")


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and build one bar per symbol and trade date that has a price."""
    states = bar_states(deduplicate_ticks(ticks), ["symbol", trade_date()])
    return finalize_bars(states).select(*DAILY_KEY, *OHLCV)


def delay_quantiles(ticks: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return the p50, p95, p99 and maximum tick arrival delay per symbol, in milliseconds.

    The quantiles use mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    elapsed = (col("received_at") - col("tick_time")).cast("decimal(18,6)")
    delay = floor(elapsed * 1000).cast("bigint").alias("_delay")
    delays = ticks.select("tick_id", "symbol", delay).distinct()
    levels = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    summary = delays.groupBy("symbol").agg(
        count("*").alias("ticks"),
        percentile_approx("_delay", list(levels.values()), accuracy).alias(
            "_quantiles"
        ),
        F.max("_delay").alias("max_ms"),
    )
    quantiles = [
        col("_quantiles")[index].alias(name) for index, name in enumerate(levels)
    ]
    return summary.select("symbol", "ticks", *quantiles, "max_ms")
