"""Tests for price jobs that share tables, and for retrying a run's failed symbols."""

import gzip
import json
from pathlib import Path

import pytest

from tests import builders as b
from tests.support import create_df, get_physical_plan, rows_of, settings
from tidemark import Warehouse
from tidemark.plans import fetching, prices
from tidemark.plans.price_retry import retry_failed_prices
from tidemark.plans.price_warehouse import PRICE_JOBS, price_job_reports, run_price_jobs
from tidemark.plans.staging import PRICE_RECORDS_SCHEMA, StagingArea
from tidemark.sinks.loading import overwrite_slices
from tidemark.sources.remote import Service

MONDAY = "2026-06-22"
TUESDAY = "2026-06-23"
WEDNESDAY = "2026-06-24"
BACKFILL, COARSE, MINUTE = PRICE_JOBS


def make_response(symbol, run_date, price, *days, resolution="1m", back_days=1):
    body = b.make_price_arrays(
        *((f"{day} 09:15:00", price) for day in days or [run_date])
    )
    return b.make_price_response(
        symbol, body, run_date, resolution=resolution, back_days=back_days
    )


def listed(spark):
    return create_df(
        spark, "listings", [(symbol, "hose_stock", "base_stock") for symbol in "ABCD"]
    )


def test_price_jobs_stage_reloadable_gzipped_csv(spark, warehouse):
    responses_df = create_df(spark, "market_responses", [make_response("A", MONDAY, 1)])
    actions_df, ticks_df = (
        create_df(spark, name, []) for name in ("corporate_actions", "live_ticks")
    )
    inputs = (
        responses_df,
        create_df(spark, "coarse_responses", []),
        listed(spark),
        actions_df,
        ticks_df,
    )
    run_price_jobs(*inputs, warehouse, WEDNESDAY, jobs=[MINUTE], resolutions=["1d"])
    (part_file,) = Path(warehouse.path("staging/stock_1m/records")).rglob("part-*")
    header, *lines = gzip.decompress(part_file.read_bytes()).decode().splitlines()
    assert (part_file.suffixes[-2:], header, len(lines)) == (
        [".csv", ".gz"],
        b.STOCK_HEADER,
        228,
    )
    prices.reload_prices(warehouse, resolutions=["1m"])
    assert (
        rows_of(warehouse.bars("stock", "1m").read(), "symbol", "close")
        == [("A", 1)] * 228
    )


def test_retry_reprocesses_only_failed_symbols_after_interruption(
    spark, warehouse, stopping_at
):
    initial_responses = [
        make_response("A", MONDAY, 1),
        make_response("C", TUESDAY, 1, back_days=2),
    ]
    initial_responses += [
        b.make_price_response(symbol, None, MONDAY, error="timeout") for symbol in "BCD"
    ]
    retry_responses = [make_response(symbol, MONDAY, 2) for symbol in "ABC"] + [
        make_response("C", TUESDAY, 2)
    ]
    retry_responses += [b.make_price_response("D", "<html>", MONDAY)]

    def retry(run_dates=None):
        responses_df = create_df(
            spark, "market_responses", initial_responses + retry_responses
        )
        inputs = (responses_df, listed(spark), warehouse, run_dates)
        return retry_failed_prices(*inputs, resolutions=["1d"])

    with pytest.raises(FileNotFoundError, match="no manifest"):
        retry()
    responses_df = create_df(spark, "market_responses", initial_responses)
    prices.update_prices(responses_df, listed(spark), warehouse, resolutions=["1d"])
    manifest = StagingArea(warehouse, "stock_1m", PRICE_RECORDS_SCHEMA).manifest
    ((staged_dir,),) = rows_of(manifest.read().filter("symbol = 'A'"), "file_path")
    original_files = {
        file: file.read_bytes() for file in Path(staged_dir).glob("*.csv")
    }
    with pytest.raises(FileNotFoundError, match=WEDNESDAY):
        retry(WEDNESDAY)
    with stopping_at("reports/stock_1m"):
        retry()

    for _ in range(2):
        assert rows_of(retry()) == [
            (MONDAY, "1d", 3, 3, 1, 0),
            (TUESDAY, "1d", 1, 1, 0, 0),
        ]
    entries_df = manifest.read().filter(f"run_date = '{MONDAY}'")
    assert rows_of(
        entries_df, "symbol", "retried", "error", "success_count", "failed_count"
    ) == [
        ("A", False, None, 3, 1),
        ("B", True, None, 3, 1),
        ("C", True, None, 3, 1),
        ("D", True, "the body is not JSON", 3, 1),
    ]
    assert rows_of(entries_df.filter("symbol = 'A'"), "file_path") == [(staged_dir,)]
    assert (
        {file: file.read_bytes() for file in Path(staged_dir).glob("*.csv")}
        == original_files
        != {}
    )
    # For C, Tuesday's run already covers Monday, so it takes precedence over the retry.
    bars = rows_of(warehouse.bars("stock", "1d").read(), "symbol", "run_date", "close")
    assert bars == [("A", MONDAY, 1), ("B", MONDAY, 2), ("C", TUESDAY, 1)]


def test_only_failed_symbols_are_refetched(spark, warehouse):
    rows = [
        make_response("A", MONDAY, 1),
        b.make_price_response("B", "<html>", MONDAY, back_days=3),
    ]
    responses_df = create_df(spark, "market_responses", rows)
    prices.update_prices(responses_df, listed(spark), warehouse, resolutions=["1d"])
    service = Service('data:,["{symbol}",{from_epoch}]', connections=1)
    ((body,),) = rows_of(
        fetching.fetch_failed_prices(listed(spark), warehouse, service), "body"
    )
    assert json.loads(body) == ["B", b.epoch("2026-06-19 23:59:59")]


def test_load_caches_traded_minutes_and_each_rollup_once(spark, warehouse, monkeypatch):
    responses_df = create_df(spark, "market_responses", [make_response("A", MONDAY, 1)])
    cached_row_counts = []
    original_unpersist = type(responses_df).unpersist

    def count_and_unpersist(df):
        cached_row_counts.append(df.count())
        return original_unpersist(df)

    monkeypatch.setattr(type(responses_df), "unpersist", count_and_unpersist)
    report_df = prices.update_prices(responses_df, listed(spark), warehouse)
    assert rows_of(report_df, "total_exported") == [(1,), (10,), (48,), (228,)]
    assert sorted(cached_row_counts) == [1, 1, 10, 48]


def test_overwriting_few_slices_does_not_shuffle_existing_rows_for_anti_join(
    spark, warehouse, monkeypatch
):
    table = warehouse.bars("stock", "1m")
    physical_plans = []
    bars_df = create_df(
        spark, "symbol STRING, bar_time TIMESTAMP_NTZ", [("A", MONDAY), ("B", MONDAY)]
    )
    table.overwrite(bars_df)
    slices_df = create_df(spark, "symbol STRING, day DATE", [("A", MONDAY)])
    monkeypatch.setattr(
        table,
        "replace",
        lambda _, new_df: physical_plans.append(get_physical_plan(new_df)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        overwrite_slices(table, bars_df.filter("symbol = 'A'"), slices_df, "bar_time")
    assert (
        "LeftAnti" in physical_plans[0] and "hashpartitioning" not in physical_plans[0]
    )
