"""Deduplication and resampling of OHLCV bars."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    when,
)

from tidemark.functions.clock import (
    date_of,
    start_of_day,
    to_minute_index,
    from_minute_index,
)
from tidemark.functions.columns import (
    ColumnOrName,
    as_column,
    case_when,
    total,
    replace_nan_with_null,
)
from tidemark.functions.resolutions import MINUTES_PER_WEEK, get_derivable_resolutions
from tidemark.functions.typed import read_number
from tidemark.operators.keyed import latest_by_key
from tidemark.session import num_partitions_for_files

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")

MINUTE_KEY = ("symbol", "bar_time")
MINUTE_VERSION = ("row_version", "insert_seq")
DAILY_KEY = ("symbol", "bar_date")
DAILY_VERSION = ("insert_seq",)

# In memory, the buckets for all resolutions take about 80x the on-disk size of the input bars.
_RESAMPLED_BYTES_PER_TASK = 2 << 20


def current_minute_bars(stored_minute: DataFrame) -> DataFrame:
    """Return the highest version of each minute bar, even if an older one was inserted later."""
    return replace_nan_with_null(
        latest_by_key(stored_minute, MINUTE_KEY, MINUTE_VERSION)
    )


def current_daily_bars(stored_daily: DataFrame) -> DataFrame:
    """Return the last inserted row for each daily bar."""
    return replace_nan_with_null(
        latest_by_key(stored_daily, DAILY_KEY, DAILY_VERSION)
    ).drop(*DAILY_VERSION)


def priced_closes(stored_daily: DataFrame) -> DataFrame:
    """Return ``symbol``, ``bar_date`` and ``close`` for current daily bars with ``close > 0``."""
    closes = current_daily_bars(
        stored_daily.select(*DAILY_KEY, *DAILY_VERSION, "close")
    )
    return closes.filter(col("close") > 0)


def with_midnight_bar_time(daily: DataFrame) -> DataFrame:
    """Convert daily bars to the common bar schema, replacing ``bar_date`` with ``bar_time``."""
    return daily.select("symbol", start_of_day("bar_date").alias("bar_time"), *OHLCV)


def conform_bars(raw_df: DataFrame, time: str = "bar_time") -> DataFrame:
    """Conform bars to the standard schema; invalid values and missing columns become null."""
    dtypes = dict(raw_df.dtypes)

    def to_double(name: str) -> Column:
        if dtypes.get(name) == "string":
            return read_number(name)
        return (col(name) if name in dtypes else lit(None)).cast("double")

    value_cols = [to_double(name).alias(name) for name in OHLCV]
    time_cols = [col(time).alias("bar_time"), date_of(time).alias("bar_date")]
    return replace_nan_with_null(raw_df.select("symbol", *time_cols, *value_cols))


def sort_bars(bars: DataFrame, time: str = "bar_time") -> DataFrame:
    """Sort bars by symbol and time for output. No operator requires sorted input."""
    return bars.orderBy("symbol", time)


def has_price() -> Column:
    """Return a predicate that is true when at least one OHLC price is non-null."""
    return coalesce(*PRICES).isNotNull()


def ohlcv_aggregates(
    time: ColumnOrName, columns: Sequence[str] = OHLCV
) -> list[Column]:
    """Return aggregate expressions that roll up the given OHLCV ``columns``, ignoring nulls."""
    time = as_column(time)
    aggregates = {
        "open": min_by("open", when(isnotnull("open"), time)),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": max_by("close", when(isnotnull("close"), time)),
        "volume": total("volume"),
    }
    return [aggregates[name].alias(name) for name in columns]


def merge_bars(
    bars: DataFrame,
    minutes: int,
    series: Sequence[str] = ("symbol",),
    numbered: bool = False,
) -> DataFrame:
    """Aggregate bars into buckets of ``minutes``.

    Buckets without a price are kept, because coarser resolutions need their volume. Set
    ``numbered`` if the bars are minute-aligned and have a ``minute_no`` column, which is faster.
    """
    minute = col("minute_no") if numbered else to_minute_index("bar_time")
    buckets = bars.groupBy(
        *series, (minute - pmod(minute, lit(minutes))).alias("_start")
    )
    merged = buckets.agg(*ohlcv_aggregates(minute if numbered else "bar_time"))
    return merged.select(*series, from_minute_index("_start").alias("bar_time"), *OHLCV)


def resample(
    bars: DataFrame, minutes: int, series: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Resample to bars of ``minutes``, labelled by start time, and drop those without a price.

    One minute is the finest resolution; at that resolution bars pass through unchanged.
    """
    if minutes <= 1:
        return bars.select(*series, "bar_time", *OHLCV)
    return merge_bars(bars, minutes, series).filter(has_price())


def resample_to_all(
    bars: DataFrame, resolutions: Iterable[str], base: str = "1m"
) -> DataFrame:
    """Resample to all ``resolutions`` derivable from ``base``, adding a ``resolution`` column.

    No bucket spans a week boundary, so bars are repartitioned by symbol and week *before* being
    exploded by resolution, and the final aggregation needs no shuffle. Each symbol-week group is
    bounded because it is first aggregated to one row per minute. A task holds all its buckets in
    memory, so the partition count scales with the input file size to keep partitions small.
    """
    widths = get_derivable_resolutions(resolutions, base)
    if not widths:
        return bars.select(lit("").alias("resolution"), *MINUTE_KEY, *OHLCV).filter(
            lit(False)
        )
    minute, width = col("_minute"), col("_width")
    num_partitions = num_partitions_for_files(bars, _RESAMPLED_BYTES_PER_TASK)
    partition_args = (
        [num_partitions]
        if num_partitions > bars.sparkSession.sparkContext.defaultParallelism
        else []
    )
    with_minute = bars.withColumn("_minute", to_minute_index("bar_time"))
    partitioned_by_week = (
        (
            with_minute.repartition(*partition_args, "symbol", "_minute")
            if partition_args
            else with_minute
        )
        .groupBy("symbol", "_minute")
        .agg(*ohlcv_aggregates("bar_time"))
        .withColumn("_week", minute - minute % MINUTES_PER_WEEK)
        .repartition(*partition_args, "symbol", "_week")
    )
    buckets = (
        partitioned_by_week.withColumn("_width", explode(lit(list(widths.values()))))
        .groupBy("symbol", "_week", "_width", (minute - minute % width).alias("_start"))
        .agg(*ohlcv_aggregates(minute))
        .filter(has_price())
    )
    label = case_when(width, {size: name for name, size in widths.items()})
    start = from_minute_index("_start").alias("bar_time")
    return buckets.select(label.alias("resolution"), "symbol", start, *OHLCV)
