"""Tests that streams match their batch equivalents across micro-batches and a mid-batch failure."""

import random
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import builders as b
from tests.support import (
    connect_duckdb,
    write_landing_table,
    rows_of,
    get_sample_folder,
)
from tidemark import Warehouse
from tidemark.sinks.loading import fold_crowded_parts
from tidemark.sources.landing import read_table, stream_table
from tidemark.streaming import batches, market, marketing, ticks


@dataclass(frozen=True)
class StreamTestCase:
    """A streaming job, the table it commits last in each batch, and its expected side output."""

    source: str
    start: Callable
    result: Callable
    last_commit: str
    side_table: str | None = None
    side_rows: str | None = None


def _stream_alerts(stream_df, warehouse):
    known_events_df = read_table(
        warehouse.spark, get_sample_folder("sf0.01"), "market_events"
    )
    return market.stream_event_alerts(stream_df, known_events_df, warehouse)


def test_provisional_bars_include_arbitrarily_late_ticks(
    spark, warehouse, landing, monkeypatch
):
    monkeypatch.setattr(
        batches, "fold_crowded_parts", partial(fold_crowded_parts, max_folders=1)
    )

    def ingest_and_read_bars(*new_ticks):
        write_landing_table(landing, "live_ticks", new_ticks)
        stream_df = stream_table(spark, landing, "live_ticks")
        ticks.stream_provisional_bars(stream_df, warehouse).awaitTermination()
        return rows_of(
            ticks.read_provisional_bars(warehouse),
            "bar_time",
            "open",
            "close",
            "volume",
        )

    first_tick = b.make_tick("AAA", "2026-06-22 23:30:00", 2.0)
    assert ingest_and_read_bars(first_tick) == [("2026-06-22 00:00:00", 2, 2, 1)]
    late_ticks = b.make_tick("AAA", "2026-06-22 00:30:00", 1.0), b.make_tick(
        "AAA", "2025-06-19 10:00:00", 9.0
    )
    assert ingest_and_read_bars(first_tick, *late_ticks) == [
        ("2025-06-19 00:00:00", 9, 9, 1),
        ("2026-06-22 00:00:00", 1, 2, 2),
    ]
    assert warehouse.table("provisional_bars_1d").read().count() == 2


def test_rows_written_per_batch_stay_bounded_over_a_day(spark, warehouse, landing):
    for half_hour in range(20):
        time = f"2026-06-22 {half_hour // 2:02d}:{half_hour % 2 * 30:02d}:00"
        write_landing_table(
            landing, "live_ticks", [b.make_tick(symbol, time, 1.0) for symbol in "ABC"]
        )
        write_landing_table(
            landing,
            "minute_bars",
            [b.make_minute_bar(symbol, time, 1.0) for symbol in "ABC"],
        )
    streams = {
        "live_minute_bars": (ticks.stream_minute_bars, "live_ticks", 3),
        "live_daily_bars": (ticks.stream_daily_bars, "live_ticks", 3),
        "rollup_bars_30m": (market.stream_bar_rollup, "minute_bars", 6),
    }
    queries = [
        start_stream(stream_table(spark, landing, source, batch_bytes=1), warehouse)
        for start_stream, source, _ in streams.values()
    ]
    for query, (table, (*_, max_rows)) in zip(queries, streams.items()):
        query.awaitTermination()
        row_counts = Counter()
        for write_dir in Path(warehouse.path(table)).glob("write-*"):
            row_counts[write_dir] = sum(
                pq.read_metadata(f).num_rows for f in write_dir.rglob("*.parquet")
            )
        assert (len(row_counts), max(row_counts.values())) == (20, max_rows)


def test_stream_with_trigger_interval_stays_active(spark, warehouse, landing):
    write_landing_table(landing, "ad_rows", [b.make_ad_row("7 promo", 1)])
    stream_df = stream_table(spark, landing, "ad_rows")
    query = marketing.stream_ad_spend(stream_df, warehouse, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows_of(marketing.campaign_totals_table(warehouse).read(), "line_count") == [
        (1,)
    ]
