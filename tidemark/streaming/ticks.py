"""Streaming jobs that aggregate trade ticks into live bars."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.clock import bucket_start
from tidemark.functions.resolutions import resolution_minutes
from tidemark.operators.bars import DAILY_KEY, MINUTE_KEY, OHLCV
from tidemark.operators.ticks import (
    bar_states,
    finalize_bars,
    is_late,
    merge_states,
    trade_date,
)
from tidemark.session import cached
from tidemark.sinks.layout import by_day, by_time_of_day
from tidemark.sinks.table import Table
from tidemark.streaming.batches import Batch, start_stream
from tidemark.warehouse import Warehouse

_SEEN_TICKS_SCHEMA = "tick_id BIGINT, tick_time TIMESTAMP_NTZ"


def _partial_bars_table(
    warehouse: Warehouse, name: str, key: Sequence[str] = MINUTE_KEY
) -> Table:
    return warehouse.table(name, split=[by_day(key[-1])], order=key)


def _merged(states: DataFrame, key: Sequence[str] = MINUTE_KEY) -> DataFrame:
    return merge_states(states, key).drop("states")


@contextmanager
def _deduplicate_ticks(batch: Batch, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield the ticks not yet seen by this stream, and mark them as seen on successful exit.

    Duplicates of a tick share its timestamp, so only the hourly partitions present in the batch are
    read. A tick redelivered much later adds only its own partition to the lookup.
    """
    layout = {
        "split": [by_day("tick_time"), by_time_of_day("tick_time")],
        "order": ["tick_id"],
    }
    seen_ticks_table = warehouse.table(
        f"state/{batch.stream}_ticks", _SEEN_TICKS_SCHEMA, **layout
    )
    seen_ids_df = seen_ticks_table.read_like(batch.rows).select("tick_id")
    with cached(
        batch.rows.distinct().join(seen_ids_df, "tick_id", "left_anti")
    ) as new_ticks_df:
        yield new_ticks_df
        batch.append(seen_ticks_table, new_ticks_df)


def _append_partial_bars(
    batch: Batch, table: Table, ticks: DataFrame, bucket_minutes: int
) -> None:
    """Append partial bars for ``ticks``. They are merged on read to avoid rewriting stored bars."""
    bar_time = bucket_start("tick_time", bucket_minutes).alias("bar_time")
    batch.append(table, bar_states(ticks, ["symbol", bar_time]), _merged)


def stream_daily_bars(
    ticks: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily bars per symbol, counting each tick once even if it is late or duplicated."""
    table = _partial_bars_table(warehouse, "live_daily_bars", DAILY_KEY)

    def merge_daily_states(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return _merged(existing_df.unionByName(incoming_df), DAILY_KEY)

    def process_batch(batch: Batch) -> None:
        with _deduplicate_ticks(batch, warehouse) as new_ticks_df:
            batch.combine(
                table,
                bar_states(new_ticks_df, ["symbol", trade_date()]),
                DAILY_KEY,
                merge_daily_states,
            )

    return start_stream("live_daily_bars", ticks, warehouse, process_batch, interval)


def read_daily_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bars written by :func:`stream_daily_bars`, with the tick count in ``ticks``."""
    states = warehouse.table("live_daily_bars").read()
    return finalize_bars(states).select(*DAILY_KEY, *OHLCV, "ticks")


def stream_minute_bars(
    ticks: DataFrame,
    warehouse: Warehouse,
    *,
    late_minutes: float = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one-minute bars, routing ticks more than ``late_minutes`` late to ``late_ticks``.

    Lateness is computed from each tick's event time and arrival time. Unlike a watermark, this is
    independent of micro-batch boundaries.
    """
    table = _partial_bars_table(warehouse, "live_minute_bars")
    late_ticks_table = warehouse.table("late_ticks", split=[by_day("tick_time")])
    is_late_tick = is_late(timedelta(minutes=late_minutes))

    def process_batch(batch: Batch) -> None:
        with _deduplicate_ticks(batch, warehouse) as new_ticks_df:
            _append_partial_bars(batch, table, new_ticks_df.filter(~is_late_tick), 1)
            batch.append(late_ticks_table, new_ticks_df.filter(is_late_tick))

    return start_stream("live_minute_bars", ticks, warehouse, process_batch, interval)


def read_minute_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bars written by :func:`stream_minute_bars`, including their ``vwap``."""
    states = _merged(_partial_bars_table(warehouse, "live_minute_bars").read())
    return finalize_bars(states).select(*MINUTE_KEY, *OHLCV, "vwap")


def stream_provisional_bars(
    ticks: DataFrame,
    warehouse: Warehouse,
    *,
    resolution: str = "1d",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain provisional bars at any resolution until a batch load supplies the final ones.

    Each tick is counted once even if it is late or duplicated, so arrival order does not matter.
    """
    bucket_minutes = resolution_minutes(resolution)
    name = f"provisional_bars_{resolution.lower()}"

    def process_batch(batch: Batch) -> None:
        with _deduplicate_ticks(batch, warehouse) as new_ticks_df:
            _append_partial_bars(
                batch,
                _partial_bars_table(warehouse, name),
                new_ticks_df,
                bucket_minutes,
            )

    return start_stream(name, ticks, warehouse, process_batch, interval)


def read_provisional_bars(warehouse: Warehouse, resolution: str = "1d") -> DataFrame:
    """Read the bars written by :func:`stream_provisional_bars`."""
    states = _merged(
        _partial_bars_table(warehouse, f"provisional_bars_{resolution.lower()}").read()
    )
    return finalize_bars(states).select(*MINUTE_KEY, *OHLCV)
