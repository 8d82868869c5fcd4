"""Tests for gap filling, resampling and aggregating ticks into bars."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests import builders as b
from tests.support import NAN, assert_same_rows, create_df, rows_of, stage_sizes
from tidemark.operators import bars, sessions, ticks
from tidemark.plans.extracts import extract_session_bars

TRADED_BARS_SCHEMA = """
    symbol STRING, exchange STRING, position INT, bar_time TIMESTAMP_NTZ,
    open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE
"""
INTRADAY_BARS = [
    ("09:16", 10, 11, 9, 10.5, 100),
    ("09:18", 10.5, 12, 10, 11, 200),
    ("09:18", 10.6, 12.5, 10.2, 12, 250),
    ("12:00", 99, 99, 99, 99, 999),
    ("14:45", 13, 13, 13, 13, 500),
]


@pytest.fixture
def traded(spark):
    rows = [
        ("AAA", "hose_stock", n, f"2024-10-01 {time}", *bar)
        for n, (time, *bar) in enumerate(INTRADAY_BARS)
    ]
    return create_df(spark, TRADED_BARS_SCHEMA, rows)


def collect_bars_by_time(df):
    return {
        time[11:16]: tuple(bar) for time, *bar in rows_of(df, "bar_time", *bars.OHLCV)
    }


def test_fill_gaps_forward_fills_close_across_lunch_but_not_before_first_trade(traded):
    filled = collect_bars_by_time(sessions.fill_gaps(traded, ["position"]))
    assert len(filled) == 228
    assert filled["09:15"] == (None, None, None, None, 0)
    assert filled["09:17"] == (10.5, 10.5, 10.5, 10.5, 0)
    assert filled["09:18"] == (10.6, 12.5, 10.2, 12, 250)
    assert filled["13:00"] == (12, 12, 12, 12, 0)


def test_fill_gaps_is_idempotent(traded):
    filled_df = sessions.fill_gaps(traded, ["position"])
    refilled_df = sessions.fill_gaps(
        filled_df.withColumn("exchange", lit("hose_stock")), []
    )
    assert collect_bars_by_time(refilled_df) == collect_bars_by_time(filled_df)


def test_custom_calendar_steps_from_each_session_start(traded):
    calendar = {"hose_stock": [("09:13", "09:19"), ("12:00", "12:04")]}
    filled = collect_bars_by_time(
        sessions.fill_gaps(traded, ["position"], calendar=calendar, step=3)
    )
    closes = {time: bar[3] for time, bar in filled.items()}
    assert closes == {
        "09:13": None,
        "09:16": 10.5,
        "09:19": 10.5,
        "12:00": 99,
        "12:03": 99,
    }


def test_symbols_without_sessions_are_reported(spark, warehouse):
    bar_rows = [
        b.make_minute_bar(symbol, "2026-06-15 09:30:00", 1.0)
        for symbol in ("HNX", "OTC", "NEW")
    ]
    listing_rows = [
        ("HNX", "hnx_stock", "base_stock"),
        ("OTC", "otc_board", "base_stock"),
    ]
    filled_df = extract_session_bars(
        create_df(spark, "minute_bars", bar_rows),
        create_df(spark, "listings", listing_rows),
        warehouse,
    )
    assert filled_df.count() == 243
    report_df = warehouse.table("reports/symbols_without_sessions").read()
    assert rows_of(report_df, "symbol", "reason") == [
        ("NEW", "unlisted"),
        ("OTC", "unknown exchange"),
    ]


def test_resample_aggregates_ohlcv(traded):
    filled_df = sessions.fill_gaps(traded, ["position"])
    bars_5m, bars_30m, bars_1d = (
        collect_bars_by_time(bars.resample(filled_df, minutes))
        for minutes in (5, 30, 1440)
    )
    assert (len(bars_5m), len(bars_30m)) == (48, 10)
    assert bars_5m["09:15"] == bars_30m["09:00"] == (10, 12.5, 9, 12, 350)
    assert bars_30m["14:30"] == (12, 13, 12, 13, 500)
    assert bars_1d == {"00:00": (10, 13, 9, 13, 850)}
    assert (
        collect_bars_by_time(bars.resample(bars.resample(filled_df, 5), 30)) == bars_30m
    )


def test_resample_skips_resolutions_that_are_not_multiples_of_base(traded):
    resampled_df = bars.resample_to_all(traded, ["3m", "15M", "1W"], base="5m")
    assert rows_of(resampled_df.select("resolution").distinct()) == [("15m",), ("1w",)]
    assert bars.resample_to_all(traded, ["1m"], base="1d").count() == 0


def test_resample_task_count_scales_with_input_size(
    spark, traded, tmp_path, monkeypatch
):
    traded.coalesce(1).write.parquet(str(tmp_path / "bars"))
    stored_df, (file,) = spark.read.parquet(str(tmp_path / "bars")), tmp_path.glob(
        "bars/*.parquet"
    )
    deduplicated_df = stored_df.filter("position <> 1")
    expected = rows_of(bars.resample_to_all(deduplicated_df, ["5m", "1w"]))
    monkeypatch.setattr(bars, "_RESAMPLED_BYTES_PER_TASK", 16, raising=False)
    with stage_sizes(spark) as task_counts:
        assert rows_of(bars.resample_to_all(deduplicated_df, ["5m", "1w"])) == expected
    assert sorted(task_counts)[-2] >= file.stat().st_size / 16


def test_conforms_and_sorts_external_bars(spark):
    late = "2026-06-16 09:15:00"
    early = "2026-06-15 09:15:00"
    schema = "symbol STRING, time TIMESTAMP_NTZ, open STRING, close DOUBLE, volume INT"
    raw_df = create_df(
        spark, schema, [("A", late, "n/a", NAN, 5), ("A", early, "1.5", 2.0, None)]
    )
    conformed_df = bars.sort_bars(bars.conform_bars(raw_df, "time")).select(*bars.OHLCV)
    assert conformed_df.collect() == [
        (1.5, None, None, 2.0, None),
        (None, None, None, None, 5.0),
    ]


def test_merged_partial_states_match_single_pass_aggregation(spark):
    rng = random.Random(3)
    trades = [
        b.make_tick(
            rng.choice("AB"),
            f"2026-06-22 09:{rng.randrange(4):02d}:00",
            rng.choice([None, NAN, *range(1, 9)]),
            rng.choice([None, 1, 2]),
        )
        for _ in range(200)
    ]
    ticks_df = create_df(spark, "live_ticks", trades)
    expected_df = ticks.bar_states(ticks_df, ["symbol"])
    partial_states_df = ticks.bar_states(
        ticks_df, ["symbol", pmod(F.hash("tick_id"), lit(50)).alias("piece")]
    )
    assert_same_rows(
        ticks.merge_states(partial_states_df, ["symbol"]).drop("states").collect(),
        expected_df.collect(),
    )
