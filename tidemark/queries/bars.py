"""Queries over the stored minute and daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, replace, substring

from tidemark.functions.clock import DateLike, date_of
from tidemark.functions.columns import nan_to_null, total
from tidemark.models.volume_profiles import cluster_symbols
from tidemark.operators import audits, sessions
from tidemark.operators.bars import (
    MINUTE_KEY,
    MINUTE_VERSION,
    OHLCV,
    conform_bars,
    current_daily_bars,
    current_minute_bars,
    resample_to_all,
    sort_bars,
)
from tidemark.plans import bar_history
from tidemark.plans.extracts import extract_session_bars
from tidemark.sinks.layout import by_day
from tidemark.sinks.loading import delete_dates_from
from tidemark.sources.landing import read_table, stream_table
from tidemark.streaming import market
from tidemark.warehouse import Warehouse


def latest_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of every minute bar."""
    latest_bars = current_minute_bars(read_table(spark, folder, "minute_bars"))
    return latest_bars.select(*MINUTE_KEY, *OHLCV, *MINUTE_VERSION)


def sorted_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return current minute bars in the standard schema, sorted by symbol and time for export."""
    return sort_bars(
        conform_bars(current_minute_bars(read_table(spark, folder, "minute_bars")))
    )


def fill_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled bars, one per session minute of each symbol's trading days."""
    minute_bars, listings = (
        read_table(spark, folder, name) for name in ("minute_bars", "listings")
    )
    return extract_session_bars(minute_bars, listings, Warehouse.scratch(spark))


def session_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report minute bar completeness per symbol and trading day."""
    minute_bars, listings = (
        read_table(spark, folder, name) for name in ("minute_bars", "listings")
    )
    return sessions.session_coverage(minute_bars, listings)


def multi_resolution_bars(
    spark: SparkSession,
    folder: str,
    resolutions: Sequence[str] = ("3m", "5m", "15m", "30m", "1h", "2h", "1d", "1w"),
) -> DataFrame:
    """Resample the minute bars to each of the given resolutions."""
    latest_bars = current_minute_bars(read_table(spark, folder, "minute_bars"))
    return resample_to_all(latest_bars, resolutions)


def compact_bar_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the bar tables and report before and after statistics per table and period."""
    warehouse = Warehouse.scratch(spark)
    minute_bars, daily_bars = (
        read_table(spark, folder, name) for name in ("minute_bars", "daily_bars")
    )
    bar_history.append_bar_history(minute_bars, daily_bars, warehouse)
    bar_history.compact_bar_history(warehouse)

    def build_report(table_name: str, raw_bars: DataFrame, period: Column) -> DataFrame:
        period = period.alias("period")
        before = raw_bars.groupBy(period).agg(count("*").alias("rows_before"))
        after = warehouse.table(table_name).read().groupBy(period)
        after = after.agg(
            count("*").alias("rows_after"),
            count_distinct("symbol").alias("symbols"),
            total(nan_to_null("volume")).alias("volume"),
        )
        return before.join(after, "period").select(
            lit(table_name).alias("table_name"), "*"
        )

    day = replace(date_of("bar_time").cast("string"), lit("-"))
    year = substring(col("bar_date").cast("string"), 1, 4)
    return build_report("minute_bars", minute_bars, day).unionByName(
        build_report("daily_bars", daily_bars, year)
    )


def delete_symbol_dates(
    spark: SparkSession,
    folder: str,
    dates: Sequence[DateLike | None] = ("2026-06-15", "2026-06-16", "2026-06-31", None),
    exchange: str = "hose_stock",
) -> DataFrame:
    """Delete an exchange's bars on ``dates``, ignoring invalid dates.

    Return the row counts per symbol and date before and after the delete.
    """
    minute_bars, listings = (
        read_table(spark, folder, name) for name in ("minute_bars", "listings")
    )
    layout = {"split": [by_day("bar_time")], "order": MINUTE_KEY}
    table = Warehouse.scratch(spark).table("minute_bars", **layout)
    table.overwrite(minute_bars)
    delete_dates_from(table, dates, listings.filter(col("exchange") == exchange))
    keys = ["symbol", date_of("bar_time").alias("bar_date")]
    return audits.counts_before_and_after(minute_bars, table.read(), keys, "rows")


def bar_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return every correction made to a daily bar after its initial load."""
    return audits.bar_revisions(read_table(spark, folder, "daily_bars"))


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of consecutive trading days on which a symbol has no daily bar."""
    return audits.missing_trading_days(read_table(spark, folder, "daily_bars"))


def reconcile_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily bars against minute bars, returning a status per symbol and date."""
    minute_bars, daily_bars = (
        read_table(spark, folder, name).drop("open", "high", "low")
        for name in ("minute_bars", "daily_bars")
    )
    return audits.reconcile_daily_bars(
        current_minute_bars(minute_bars), current_daily_bars(daily_bars)
    )


def stream_bar_rollup(
    spark: SparkSession, folder: str, resolution: str = "30m"
) -> DataFrame:
    """Stream all minute bars and their corrections, and return the rollup at ``resolution``."""
    warehouse = Warehouse.scratch(spark)
    revisions = stream_table(spark, folder, "minute_bars")
    market.stream_bar_rollup(
        revisions, warehouse, resolution=resolution
    ).awaitTermination()
    return warehouse.bars("rollup", resolution).read().select(*MINUTE_KEY, *OHLCV)


def volume_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each symbol to one of five clusters by its intraday volume profile."""
    return cluster_symbols(
        read_table(spark, folder, "minute_bars"), Warehouse.scratch(spark)
    )
