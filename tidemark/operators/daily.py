"""Building blocks for daily time series.

With one row per symbol and date, a symbol's row count is bounded by the number of calendar days,
regardless of the raw data volume. Window functions partitioned by symbol are therefore safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    last,
    posexplode,
    sort_array,
    struct,
)


def market_days(daily: DataFrame) -> DataFrame:
    """Infer the trading calendar from the dates on which any symbol has a bar.

    Returns each ``bar_date`` with its ``day_number``, ``previous_day`` and ``next_day``.
    """
    dates = daily.select("bar_date").distinct()
    calendar = dates.agg(sort_array(collect_list("bar_date")).alias("_days"))
    indexed = calendar.select(
        "_days", posexplode("_days").alias("day_number", "bar_date")
    )
    return indexed.select(
        "bar_date",
        "day_number",
        get("_days", col("day_number") - 1).alias("previous_day"),
        get("_days", col("day_number") + 1).alias("next_day"),
    )


def trading_days(daily: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``symbol`` and ``bar_date``."""
    return daily.select("symbol", "bar_date").distinct()


def with_prior_bar(df: DataFrame, date_col: str, bars: DataFrame) -> DataFrame:
    """Add a ``prior`` struct with the symbol's latest row in ``bars`` strictly before ``date_col``.

    Both inputs must be unique on symbol and date. This as-of join uses a union and a date-ordered
    window, so no row is paired with more than one bar.
    """
    bar_struct = struct(*(name for name in bars.columns if name != "symbol"))
    history = bars.select(
        "symbol", col("bar_date").alias(date_col), bar_struct.alias("_bar")
    )
    window = Window.partitionBy("symbol").orderBy(date_col, isnotnull("_bar"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.unionByName(history, allowMissingColumns=True)
        .withColumn("prior", last("_bar", ignorenulls=True).over(running_window))
        .filter(isnull("_bar"))
        .drop("_bar")
    )
