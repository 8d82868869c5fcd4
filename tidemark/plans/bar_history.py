"""Append-only bar history tables, where a correction is a newer version of the same bar.

Rows are shuffled once, on append. After that, both reading the current bars and compacting the
history run per bucket.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.columns import replace_nan_with_null
from tidemark.operators import bars
from tidemark.session import run_in_parallel
from tidemark.sinks.bucketed_table import BucketedTable
from tidemark.sinks.layout import by_day, by_year
from tidemark.sources.landing import SCHEMAS
from tidemark.warehouse import Warehouse

# Key columns, version columns and partition granularity for each history table.
HISTORY_SPECS = {
    "minute_bars": (bars.MINUTE_KEY, bars.MINUTE_VERSION, by_day),
    "daily_bars": (bars.DAILY_KEY, bars.DAILY_VERSION, by_year),
}


def history_table(warehouse: Warehouse, name: str) -> BucketedTable:
    """Return the history table ``minute_bars`` (partitioned by day) or ``daily_bars`` (by year)."""
    key, _, partition_by = HISTORY_SPECS[name]
    layout = {
        "keys": key,
        "buckets": warehouse.buckets,
        "split": [partition_by(key[-1])],
    }
    return BucketedTable(warehouse.spark, warehouse.path(name), SCHEMAS[name], **layout)


def append_bar_history(
    minute_bars: DataFrame, daily_bars: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Append bars and corrections to the history tables; return the number of rows added to each.

    Duplicate rows do not affect the current bars and are removed by the next compaction.
    """
    inputs = {"minute_bars": minute_bars, "daily_bars": daily_bars}
    writes = [
        partial(history_table(warehouse, name).append, inputs[name]) for name in inputs
    ]
    return dict(zip(inputs, run_in_parallel(warehouse.spark, *writes)))


def current_bars(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the latest version of each bar in a history, with ``part_day`` or ``part_year``."""
    _, version, _ = HISTORY_SPECS[name]
    return replace_nan_with_null(history_table(warehouse, name).latest(version))


def compact_bar_history(warehouse: Warehouse) -> dict[str, int]:
    """Remove superseded versions from partitions with new rows; return the written row counts.

    Each file is sorted by symbol and time. Compaction is atomic per table: an interruption leaves
    it either unchanged or fully compacted.
    """
    compactions = [
        partial(history_table(warehouse, name).compact, version)
        for name, (_, version, _) in HISTORY_SPECS.items()
    ]
    return dict(zip(HISTORY_SPECS, run_in_parallel(warehouse.spark, *compactions)))
