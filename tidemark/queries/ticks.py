"""Queries over trade ticks from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import date_of
from tidemark.operators.bars import DAILY_KEY, OHLCV
from tidemark.operators.ticks import delay_quantiles
from tidemark.plans import live_bars
from tidemark.plans.maintenance import import_daily_bars
from tidemark.sources.landing import read_table, stream_table
from tidemark.streaming import ticks
from tidemark.warehouse import Warehouse


def merge_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert live bars into the daily table and return all rows with their merge action."""
    warehouse = Warehouse.scratch(spark)
    import_daily_bars(read_table(spark, folder, "daily_bars"), warehouse)
    merged = live_bars.merge_live_bars(
        read_table(spark, folder, "live_ticks"), warehouse
    ).rows
    return merged.select(
        "symbol", date_of("bar_time").alias("bar_date"), *OHLCV, "action"
    )


def merge_partial_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Store partial aggregates per arrival hour and merge them into daily bars."""
    warehouse = Warehouse.scratch(spark)
    live_bars.store_partial_bars(read_table(spark, folder, "live_ticks"), warehouse)
    merged = live_bars.read_partial_bars(warehouse)
    return merged.select(*DAILY_KEY, "open_time", "close_time", *OHLCV, "states")


def approx_tick_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of tick arrival delay per symbol."""
    return delay_quantiles(read_table(spark, folder, "live_ticks"))


def stream_live_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all ticks and return the resulting daily bars."""
    warehouse = Warehouse.scratch(spark)
    trades = stream_table(spark, folder, "live_ticks")
    ticks.stream_daily_bars(trades, warehouse).awaitTermination()
    return ticks.read_daily_bars(warehouse)


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all ticks and return the resulting minute bars, excluding late ticks."""
    warehouse = Warehouse.scratch(spark)
    trades = stream_table(spark, folder, "live_ticks")
    ticks.stream_minute_bars(trades, warehouse).awaitTermination()
    return ticks.read_minute_bars(warehouse)


def stream_provisional_bars(
    spark: SparkSession, folder: str, resolution: str = "5m"
) -> DataFrame:
    """Stream all ticks, including late ones, and return the bars at ``resolution``."""
    warehouse = Warehouse.scratch(spark)
    trades = stream_table(spark, folder, "live_ticks")
    ticks.stream_provisional_bars(
        trades, warehouse, resolution=resolution
    ).awaitTermination()
    return ticks.read_provisional_bars(warehouse, resolution)
