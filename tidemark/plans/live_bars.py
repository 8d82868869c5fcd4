"""Batch jobs over the live feed: partial bar states, and the end-of-day merge into history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidemark.functions.clock import bucket_start
from tidemark.operators.bars import DAILY_KEY, MINUTE_KEY, with_midnight_bar_time
from tidemark.operators.ticks import (
    bar_states,
    daily_bars_from_ticks,
    deduplicate_ticks,
    finalize_bars,
    merge_states,
    trade_date,
)
from tidemark.plans.price_job import STOCKS
from tidemark.sinks.layout import by_day
from tidemark.sinks.loading import UpsertReport, upsert_with_report
from tidemark.sinks.table import Table
from tidemark.warehouse import Warehouse


def _partial_bars_table(warehouse: Warehouse) -> Table:
    return warehouse.table("partial_bars", split=[by_day("bar_date")], order=DAILY_KEY)


def store_partial_bars(ticks: DataFrame, warehouse: Warehouse) -> int:
    """Store one partial state per symbol, trade date and delivery hour; return the row count."""
    keys = [
        "symbol",
        trade_date(),
        bucket_start("received_at", 60).alias("delivery_hour"),
    ]
    states = bar_states(deduplicate_ticks(ticks, "received_at"), keys)
    return _partial_bars_table(warehouse).overwrite(states)


def read_partial_bars(warehouse: Warehouse) -> DataFrame:
    """Read the stored partial states and merge them into one bar per symbol and date."""
    return finalize_bars(merge_states(_partial_bars_table(warehouse).read(), DAILY_KEY))


def merge_live_bars(ticks: DataFrame, warehouse: Warehouse) -> UpsertReport:
    """Upsert bars aggregated from ticks into the daily table with null ``run_date`` and ``job``."""
    null_lineage = {"run_date": lit(None).cast("date"), "job": lit(None).cast("string")}
    bars = with_midnight_bar_time(daily_bars_from_ticks(ticks)).withColumns(
        null_lineage
    )
    return upsert_with_report(warehouse.bars(STOCKS.name, "1d"), bars, MINUTE_KEY)
