"""Returns and trend indicators over adjusted daily closes, one row per symbol and date."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    greatest,
    lag,
    least,
    lit,
    log,
    stddev_samp,
    try_divide,
    when,
)

# Cap weights at e**200 so that multiplying them by prices cannot overflow a double.
_MAX_LOG_WEIGHT = 200


def _symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("bar_date")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_returns(closes_df: DataFrame, window_size: int = 20) -> DataFrame:
    """Add ``growth``, ``peak_ratio``, and a moving average and volatility over ``window_size`` rows.

    Volatility is the sample standard deviation of log growth. Both rolling metrics are null until
    they have ``window_size`` values. ``peak_ratio`` is the close divided by its running maximum.
    """
    close = col("adjusted_close")
    rolling_window = _symbol_date_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    row_number = F.row_number().over(_symbol_date_window())
    volatility = stddev_samp(log("growth")).over(rolling_window)
    metrics = {
        f"average_{window_size}": when(
            row_number >= window_size, avg(close).over(rolling_window)
        ),
        f"volatility_{window_size}": when(row_number > window_size, volatility),
        "peak_ratio": try_divide(
            close, F.max(close).over(_cumulative_window(_symbol_date_window()))
        ),
    }
    growth = try_divide(close, lag(close).over(_symbol_date_window()))
    return closes_df.withColumn("growth", growth).withColumns(metrics)


def with_exponential_averages(
    closes_df: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Add ``ema_<span>``, an exponential moving average seeded with the first close and using a
    smoothing factor of 2 / (span + 1).

    The recursion is unrolled into a running sum with geometrically growing weights, so it runs in
    the JVM. The weights would overflow on a long history, so they reset for each block of rows, and
    the decayed results of the preceding blocks are added back.
    """
    if min(spans) < 2:
        raise ValueError("An exponential average needs a span of at least 2.")
    decays = {f"ema_{span}": (span - 1) / (span + 1) for span in spans}
    block_size = int(_MAX_LOG_WEIGHT / -math.log(min(decays.values())))
    close = col("adjusted_close")
    row_index = col("_row")
    offset = col("_row") % block_size
    history_window = _cumulative_window(_symbol_date_window())
    block_window = _cumulative_window(
        Window.partitionBy("symbol", "_stretch").orderBy("bar_date")
    )

    def compute_block_ema(decay: float) -> Column:
        weight = when(row_index == 0, 1.0).otherwise(1 - decay) * F.pow(decay, -offset)
        return F.sum(close * weight).over(block_window) * F.pow(decay, offset)

    def add_carryover(name: str, decay: float) -> Column:
        preceding_window = _symbol_date_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        block_ends = collect_list(when(offset == block_size - 1, col(name))).over(
            preceding_window
        )
        carryover = aggregate(
            block_ends, lit(0.0), lambda acc, x: acc * decay**block_size + x
        )
        ema = col(name) + carryover * F.pow(decay, offset + 1)
        # Clamp to the running min and max close, which floating-point error could otherwise exceed.
        return least(
            greatest(ema, F.min(close).over(history_window)),
            F.max(close).over(history_window),
        )

    return (
        closes_df.withColumn("_row", F.row_number().over(_symbol_date_window()) - 1)
        .withColumn("_stretch", row_index - offset)
        .withColumns({name: compute_block_ema(decay) for name, decay in decays.items()})
        .withColumns(
            {name: add_carryover(name, decay) for name, decay in decays.items()}
        )
        .drop("_row", "_stretch")
    )
