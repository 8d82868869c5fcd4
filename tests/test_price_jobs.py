"""Tests for the price jobs: staging, loading, reporting and failure recovery."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import builders as b
from tests.support import create_df, write_landing_table, rows_of
from tidemark.plans import price_job, prices
from tidemark.plans.extracts import extract_bars
from tidemark.plans.staging import PRICE_RECORDS_SCHEMA, StagingArea
from tidemark.sources.landing import read_table

MONDAY, TUESDAY = "2026-06-22", "2026-06-23"


def make_price_payload(price, *days):
    return b.make_price_arrays(*((f"{day} 09:15:00", price) for day in days))


@pytest.fixture
def listings(spark):
    stocks = [(symbol, "hose_stock", "base_stock") for symbol in ("AAA", "BBB")]
    futures = [
        (alias, "hnx_derivative", "derivative") for alias in ("VN30F1M", "VN30F9M")
    ]
    return create_df(
        spark, "listings", [*stocks, *futures, ("OTC", "otc_board", "base_stock")]
    )


@pytest.fixture
def responses(spark):
    rows = [
        *(
            b.make_price_response(s, make_price_payload(1, MONDAY))
            for s in ("AAA", "BBB", "OTC", "VN30F1M", "VN30F9M")
        ),
        b.make_price_response(
            "AAA", make_price_payload(2, TUESDAY), TUESDAY, back_days=2
        ),
        b.make_price_response("BBB", "<html>", TUESDAY, back_days=2),
    ]
    return create_df(spark, "market_responses", rows)


def read_daily_closes(warehouse, market="stock"):
    rows = rows_of(warehouse.bars(market, "1d").read(), "symbol", "bar_time", "close")
    return [(symbol, bar_time[:10], close) for symbol, bar_time, close in rows]


def test_later_run_overwrites_its_date_range_after_interruption(
    responses, listings, warehouse, stopping_at
):
    def run_update(run_date):
        return prices.update_prices(
            responses,
            listings,
            warehouse,
            run_date,
            resolutions=["1m", "1d"],
            keep_days=1,
        )

    assert rows_of(run_update(MONDAY)) == [
        (MONDAY, "1d", 2, 2, 1, 0),
        (MONDAY, "1m", 456, 2, 1, 0),
    ]
    with stopping_at("stock_bars_1d"):
        run_update(TUESDAY)
    assert read_daily_closes(warehouse) == [("AAA", MONDAY, 1), ("BBB", MONDAY, 1)]

    run_update(TUESDAY)
    assert read_daily_closes(warehouse) == [("AAA", TUESDAY, 2), ("BBB", MONDAY, 1)]
    assert warehouse.bars("stock", "1m").read().count() == 456
    assert warehouse.bars("stock", "1m").parts() == {(MONDAY,), (TUESDAY,)}
    assert warehouse.bars("stock", "1d").parts() == {("2026",)}
    assert StagingArea(warehouse, "stock_1m", PRICE_RECORDS_SCHEMA).run_dates() == [
        date(2026, 6, 23)
    ]


def test_replaying_old_run_does_not_overwrite_later_run(responses, listings, warehouse):
    for run_date in (TUESDAY, MONDAY):
        prices.update_prices(
            responses, listings, warehouse, run_date, resolutions=["1d"]
        )
    assert read_daily_closes(warehouse) == [("AAA", TUESDAY, 2), ("BBB", MONDAY, 1)]


def test_single_symbol_rerun_preserves_other_symbols(
    spark, responses, listings, warehouse
):
    prices.update_prices(responses, listings, warehouse, MONDAY, resolutions=["1d"])
    manifest = StagingArea(warehouse, "stock_1m", PRICE_RECORDS_SCHEMA).manifest
    other_entries = rows_of(manifest.read().filter("symbol <> 'BBB'"))

    retry_df = create_df(
        spark,
        "market_responses",
        [b.make_price_response("BBB", make_price_payload(7, MONDAY))],
    )
    report_df = prices.update_prices(
        retry_df, listings, warehouse, symbols=["BBB"], resolutions=["1d"]
    )
    assert rows_of(report_df) == [(MONDAY, "1d", 2, 2, 1, 0)]
    assert rows_of(manifest.read().filter("symbol <> 'BBB'")) == other_entries
    assert read_daily_closes(warehouse) == [("AAA", MONDAY, 1), ("BBB", MONDAY, 7)]

    assert rows_of(
        prices.reload_prices(warehouse, resolutions=["1m"]), "total_exported"
    ) == [(456,)]
    minute_bars_df = prices.read_market(
        warehouse, prices.STOCKS, ["1m"], (MONDAY, MONDAY)
    )
    assert rows_of(minute_bars_df.select("symbol", "close").distinct()) == [
        ("AAA", 1),
        ("BBB", 7),
    ]


def test_30m_bars_do_not_modify_5m_table(spark, listings, warehouse, stopping_at):
    payload_30m = b.make_price_arrays(
        (f"{MONDAY} 09:30:00", 8), (f"{MONDAY} 13:30:00", 9)
    )
    rows = [
        b.make_price_response("AAA", make_price_payload(1, MONDAY), resolution="5m"),
        b.make_price_response(
            "AAA", payload_30m, TUESDAY, resolution="30m", back_days=2
        ),
    ]
    responses_df = create_df(spark, "coarse_responses", rows)
    with stopping_at("stock_bars_30m"):
        prices.update_coarse_prices(responses_df, listings, warehouse)
    assert rows_of(prices.update_coarse_prices(responses_df, listings, warehouse)) == [
        (MONDAY, "1d", 1, 1, 0, 0),
        (MONDAY, "30m", 10, 1, 0, 0),
        (MONDAY, "5m", 48, 1, 0, 0),
        (TUESDAY, "1d", 1, 1, 0, 1),
        (TUESDAY, "30m", 3, 1, 0, 1),
        (TUESDAY, "5m", 0, 0, 1, 0),
    ]
    bars_df = prices.read_market(warehouse, prices.STOCKS, ["5m", "30m", "1d"])
    assert rows_of(bars_df.groupBy("resolution", "open").count()) == [
        ("1d", 9, 1),
        ("30m", 9, 3),
        ("5m", 1, 48),
    ]


def test_gap_filling_and_time_zone_are_configurable(responses, listings, warehouse):
    options = {"resolutions": ["1m"], "fill": False, "zone": "Europe/Berlin"}
    prices.update_prices(responses, listings, warehouse, MONDAY, **options)
    assert rows_of(warehouse.bars("stock", "1m").read(), "symbol", "bar_time") == [
        (symbol, f"{MONDAY} 04:15:00") for symbol in ("AAA", "BBB", "OTC")
    ]


def test_out_of_range_epochs_do_not_drop_valid_bars(spark, listings, warehouse):
    # One epoch is in milliseconds, and another overflows the timestamp range.
    epoch_seconds = b.epoch(f"{MONDAY} 09:15:00")
    body = {
        **make_price_payload(3, MONDAY, MONDAY, MONDAY),
        "t": [epoch_seconds, epoch_seconds * 1000, 10**17],
    }
    responses_df = create_df(
        spark, "market_responses", [b.make_price_response("AAA", body)]
    )
    years_df = extract_bars(responses_df, warehouse).selectExpr(
        "position", "year(bar_date)"
    )
    assert rows_of(years_df) == [(1, 2026), (2, 58442), (3, None)]
    report_df = prices.update_prices(
        responses_df, listings, warehouse, resolutions=["1d"]
    )
    assert rows_of(report_df) == [(MONDAY, "1d", 1, 1, 0, 2)]
    prices.reload_prices(warehouse, resolutions=["1d"])
    assert read_daily_closes(warehouse) == [("AAA", MONDAY, 3)]


def test_staged_runs_can_be_reloaded_at_another_resolution(
    responses, listings, warehouse
):
    prices.update_prices(
        responses, listings, warehouse, MONDAY, symbols=["BBB"], resolutions=["1d"]
    )
    prices.reload_prices(warehouse, resolutions=["2H"])
    bars_2h = rows_of(warehouse.bars("stock", "2h").read(), "symbol", "bar_time")
    assert bars_2h == [
        ("BBB", f"{MONDAY} {hour}:00:00") for hour in ("08", "10", "12", "14")
    ]
    with pytest.raises(FileNotFoundError, match=TUESDAY):
        prices.reload_prices(warehouse, TUESDAY)


def test_weekly_bar_includes_days_from_earlier_runs(spark, listings, warehouse):
    rows = [
        b.make_price_response("AAA", make_price_payload(1, MONDAY)),
        b.make_price_response("AAA", make_price_payload(2, TUESDAY), TUESDAY),
    ]
    for run_date in (MONDAY, TUESDAY):
        responses_df = create_df(spark, "market_responses", rows)
        prices.update_prices(
            responses_df, listings, warehouse, run_date, resolutions=["1w"]
        )
    weekly_bars_df = warehouse.bars("stock", "1w").read()
    assert rows_of(weekly_bars_df, "bar_time", "open", "close", "volume") == [
        (f"{MONDAY} 00:00:00", 1, 2, 2)
    ]


def test_futures_are_stored_by_contract(responses, listings, warehouse):
    prices.update_prices(
        responses, listings, warehouse, MONDAY, market_type="derivative"
    )
    assert read_daily_closes(warehouse, "futures") == [("41I1G7000", MONDAY, 1)]
    manifest_df = StagingArea(
        warehouse, "futures_1m", PRICE_RECORDS_SCHEMA
    ).manifest.read()
    assert rows_of(manifest_df, "symbol", "status") == [
        ("VN30F1M", "success"),
        ("VN30F9M", "failed"),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"market_type": "bond"},
        {"resolutions": ["7m"]},
        {"base_resolution": "1d", "resolutions": ["5m"]},
    ],
)
def test_invalid_options_raise_before_any_write(
    responses, listings, warehouse, options
):
    with pytest.raises(ValueError):
        prices.update_prices(responses, listings, warehouse, **options)
    assert not Path(warehouse.root).exists()


def test_staging_writes_csv_and_json_manifest_and_overwrites_on_rerun(
    responses, listings, warehouse
):
    prices.stage_price_runs(responses, listings, warehouse, MONDAY)
    prices.stage_price_runs(
        responses.filter("symbol IN ('AAA', 'OTC')"), listings, warehouse, MONDAY
    )

    (manifest_dir,) = StagingArea(
        warehouse, "prices", PRICE_RECORDS_SCHEMA
    ).manifest.folders()
    (manifest_file,) = Path(manifest_dir).glob("*.json")
    success_entry, failed_entry = map(
        json.loads, manifest_file.read_text().splitlines()
    )
    assert (
        success_entry["total_symbols"],
        success_entry["success_count"],
        success_entry["failed_count"],
    ) == (2, 1, 1)
    assert (success_entry["error"], failed_entry["file_path"]) == (None, None)
    assert failed_entry["error"] == "the symbol has no known exchange"

    (csv_file,) = Path(success_entry["file_path"]).glob("*.csv")
    header, *lines = csv_file.read_text().splitlines()
    assert header == b.STOCK_HEADER
    assert len(lines) == success_entry["record_count"] == 228
    second_bar_time = f"{MONDAY} 09:16:00"
    assert (
        lines[1]
        == f"AAA,{b.epoch(second_bar_time)},{second_bar_time},1.0,1.0,1.0,1.0,0.0,{MONDAY}"
    )


def test_single_response_file_is_parsed_in_many_small_partitions(
    spark, listings, warehouse, landing, monkeypatch
):
    def record_partition_sizes(entries_df):
        partition_sizes.extend(
            count for _, count in rows_of(entries_df.groupBy(partition_id).count())
        )
        return 1

    partition_sizes = []
    partition_id = spark_partition_id()
    rows = [
        b.make_price_response(f"S{i}", make_price_payload(i, MONDAY), resolution="1d")
        for i in range(200)
    ]
    write_landing_table(landing, "market_responses", rows)
    monkeypatch.setattr(price_job, "_RESPONSE_BYTES_PER_TASK", 128, raising=False)
    monkeypatch.setattr(prices, "tasks_to_stage", record_partition_sizes)
    responses_df = read_table(spark, landing, "market_responses")
    manifest_df = prices.stage_price_runs(responses_df, listings, warehouse)
    assert sum(partition_sizes) == 200 and max(partition_sizes) < 20
    assert rows_of(manifest_df, "status", "record_count") == [("success", 1)] * 200


def test_invalid_responses_are_quarantined_with_reason(spark, warehouse):
    valid_body = make_price_payload(1, MONDAY)
    invalid_bodies = {
        "not JSON": '{"t": [1',
        "feed's shape": '"closed"',
        "differ in length": {**valid_body, "c": []},
        "whole-number time": {**valid_body, "t": [1.5]},
    }
    rows = [
        b.make_price_response(reason, body) for reason, body in invalid_bodies.items()
    ]
    rows += [
        b.make_price_response("timeout", valid_body, error="timeout"),
        b.make_price_response("AAA", valid_body),
    ]
    bars_df = extract_bars(create_df(spark, "market_responses", rows), warehouse)
    assert rows_of(bars_df, "symbol") == [("AAA",)]
    quarantined_rows = rows_of(
        warehouse.table("quarantine/prices_responses").read(), "symbol", "problem"
    )
    assert len(quarantined_rows) == 5
    assert all(reason in message for reason, message in quarantined_rows)
