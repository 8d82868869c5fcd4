"""Queries over price responses in the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tidemark.functions.clock import DateLike, date_of
from tidemark.operators import runs
from tidemark.operators.bars import OHLCV
from tidemark.operators.futures import BASE_STOCK, DERIVATIVE, plan_requests
from tidemark.operators.keyed import filter_symbols
from tidemark.operators.runs import RUN_SYMBOL_KEY
from tidemark.operators.sessions import SESSIONS, has_sessions
from tidemark.plans import prices
from tidemark.plans.extracts import extract_bars
from tidemark.plans.maintenance import import_daily_bars
from tidemark.plans.price_job import MARKETS, STOCKS
from tidemark.plans.price_retry import retry_failed_prices, symbol_reports
from tidemark.plans.price_warehouse import run_price_jobs
from tidemark.queries import DEFAULT_RUN_DATE
from tidemark.sources.landing import filter_by_feed, read_table, stream_table
from tidemark.sources.responses import (
    PRICES,
    get_first_responses,
    get_latest_responses,
    parse_responses,
)
from tidemark.streaming import market
from tidemark.warehouse import Warehouse


def _load_and_read_market_tables(
    spark: SparkSession,
    folder: str,
    market_type: str,
    resolutions: Sequence[str] | None = None,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    responses = read_table(spark, folder, "market_responses")
    listings = read_table(spark, folder, "listings")
    prices.update_prices(
        responses, listings, warehouse, market_type=market_type, resolutions=resolutions
    )
    return prices.read_market(warehouse, MARKETS[market_type], resolutions)


def stock_price_update(spark: SparkSession, folder: str) -> DataFrame:
    """Load all 1m responses and return the gap-filled 1m, 5m, 30m and 1d stock tables."""
    return _load_and_read_market_tables(spark, folder, BASE_STOCK)


def futures_price_update(spark: SparkSession, folder: str) -> DataFrame:
    """Load the responses for all aliases and return the 1m and 1d futures tables by contract."""
    return _load_and_read_market_tables(spark, folder, DERIVATIVE)


def weekly_price_update(spark: SparkSession, folder: str) -> DataFrame:
    """Load all 1m responses and return the weekly stock bars, aggregated across runs."""
    return _load_and_read_market_tables(spark, folder, BASE_STOCK, ["1w"])


def coarse_base_price_update(spark: SparkSession, folder: str) -> DataFrame:
    """Load all 5m and 30m responses and return the 5m, 30m and 1d stock tables."""
    warehouse = Warehouse.scratch(spark)
    resolutions = ["5m", "30m", "1d"]
    inputs = (
        read_table(spark, folder, name) for name in ("coarse_responses", "listings")
    )
    prices.update_coarse_prices(*inputs, warehouse, resolutions=resolutions)
    return prices.read_market(warehouse, STOCKS, resolutions)


def price_download_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all price runs as CSV and return their manifests."""
    responses = read_table(spark, folder, "market_responses")
    listings = read_table(spark, folder, "listings")
    manifests = prices.stage_price_runs(responses, listings, Warehouse.scratch(spark))
    result_columns = ("status", "record_count", "file_path", "error")
    return manifests.select(*RUN_SYMBOL_KEY, "staged_symbol", *result_columns)


def daily_price_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load all daily responses and return the daily table; ``reloaded`` flags the new rows."""
    warehouse = Warehouse.scratch(spark)
    import_daily_bars(read_table(spark, folder, "daily_bars"), warehouse)
    prices.backfill_daily_prices(
        read_table(spark, folder, "market_responses"), warehouse
    )
    bar_date = date_of("bar_time").alias("bar_date")
    is_reloaded = isnotnull("run_date").alias("reloaded")
    return (
        warehouse.bars(STOCKS.name, "1d")
        .read()
        .select("symbol", bar_date, *OHLCV, is_reloaded)
    )


def partial_price_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load first attempts, retry failures and return status and load metrics per stock and table."""
    warehouse = Warehouse.scratch(spark)
    listings = read_table(spark, folder, "listings")
    stocks = listings.filter(
        (col("market_type") == BASE_STOCK) & has_sessions(SESSIONS)
    )
    responses = filter_by_feed(read_table(spark, folder, "market_responses"), PRICES)
    minute_responses = filter_symbols(
        responses.filter(col("resolution") == "1m"), stocks
    )
    prices.update_prices(
        get_first_responses(minute_responses), listings, warehouse, keep_days=0
    )
    retry_failed_prices(minute_responses, listings, warehouse)
    return symbol_reports(warehouse)


def price_warehouse_run(
    spark: SparkSession,
    folder: str,
    today: DateLike = DEFAULT_RUN_DATE,
    replayed: DateLike = "2026-06-18",
) -> DataFrame:
    """Run all price jobs, replay one earlier run and return the daily series."""
    warehouse = Warehouse.scratch(spark)
    import_daily_bars(read_table(spark, folder, "daily_bars"), warehouse)
    tables = (
        "market_responses",
        "coarse_responses",
        "listings",
        "corporate_actions",
        "live_ticks",
    )
    inputs = [read_table(spark, folder, name) for name in tables]
    run_price_jobs(*inputs, warehouse, today)
    return run_price_jobs(
        *inputs, warehouse, today, replayed, jobs=["stock_price_update"]
    )


def parse_price_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all valid price responses into typed bars in exchange local time."""
    return extract_bars(
        read_table(spark, folder, "market_responses"), Warehouse.scratch(spark)
    )


def download_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the successful, failed and retried symbols per market feed and run."""
    return runs.download_summary(
        parse_responses(read_table(spark, folder, "market_responses"))
    )


def resolve_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resolved symbol and request time range for each symbol in a price run."""
    responses = filter_by_feed(read_table(spark, folder, "market_responses"), PRICES)
    latest_responses = get_latest_responses(
        responses.select("feed", *RUN_SYMBOL_KEY, "response_id", "back_days")
    )
    planned_requests = plan_requests(
        latest_responses.join(read_table(spark, folder, "listings"), "symbol", "left")
    )
    return planned_requests.select(
        *RUN_SYMBOL_KEY, "market_type", "resolved_symbol", "from_epoch", "to_epoch"
    )


def stream_price_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all price responses and return the minute bars from the latest run for each date."""
    warehouse = Warehouse.scratch(spark)
    responses = stream_table(spark, folder, "market_responses")
    market.stream_price_reload(responses, warehouse).awaitTermination()
    return market.landed_bars_table(warehouse).read()
