"""Queries over the landed pages of the marketing feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import DateLike
from tidemark.operators.mapping import map_records
from tidemark.operators.payouts import LEDGER_COLUMNS, with_display_amounts
from tidemark.operators.revenue import revenue_by_day
from tidemark.operators.runs import RunDates
from tidemark.plans import affiliates
from tidemark.plans.ads import ad_report_table, sync_ad_pages
from tidemark.plans.extracts import (
    audit_feed_fields,
    export_conversions,
    extract_page_records,
)
from tidemark.plans.fetching import (
    paginate_requests,
    landed_page_source,
    plan_marketing_requests,
)
from tidemark.plans.maintenance import import_ledger
from tidemark.plans.marketing import run_marketing_day
from tidemark.queries import DEFAULT_KEYWORD, DEFAULT_RUN_DATE
from tidemark.sources.affiliate_orders import get_latest_affiliate_orders
from tidemark.sources.feeds import ORDERS
from tidemark.sources.landing import read_table, stream_table
from tidemark.sources.pages import REQUEST_KEY, parse_latest_pages, explode_page_records
from tidemark.streaming import marketing
from tidemark.warehouse import Warehouse

# Column mapping from order records to the sales report schema.
SALES_MAPPING = {
    "order_id": "orderId",
    "amount": ["settledAmount", "orderAmount"],
    "currency": {"source": "currency", "default": "USD"},
    "coupon": {"source": "couponCode", "type": "text"},
    "channel": {"default": "web"},
    "source_rank": 5,
    "product": "productName",
}
SALES_TARGETS = (
    "order_id",
    "amount",
    "currency",
    "coupon",
    "channel",
    "source_rank",
    "region",
)


def _read_report_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_pages")


def unwrap_report_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's state, record count and whether it has a next page."""
    return extract_page_records(
        _read_report_pages(spark, folder), Warehouse.scratch(spark)
    )


def paged_source(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each request from its first page using its feed's rule and return the outcome."""
    pages = _read_report_pages(spark, folder)
    requests = pages.select(*REQUEST_KEY).distinct()
    return paginate_requests(
        requests, landed_page_source(pages), Warehouse.scratch(spark)
    )


def marketing_request_plan(
    spark: SparkSession, folder: str, run_dates: RunDates = None
) -> DataFrame:
    """Return the date windows to fetch for each marketing request."""
    return plan_marketing_requests(
        _read_report_pages(spark, folder), Warehouse.scratch(spark), run_dates
    )


def map_order_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Project the order records from all valid pages using :data:`SALES_MAPPING`."""
    records = explode_page_records(
        parse_latest_pages(_read_report_pages(spark, folder), ORDERS), ORDERS
    )
    passthrough_cols = ["page_id", "position"]
    return map_records(
        records, ORDERS.fields, SALES_MAPPING, SALES_TARGETS, passthrough_cols
    )


def feed_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each marketing run's fields, types and schema drift (added, removed or retyped)."""
    return audit_feed_fields(
        _read_report_pages(spark, folder), Warehouse.scratch(spark)
    )


def affiliate_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily orders, sales and commission by affiliate feed, status and currency."""
    return revenue_by_day(
        get_latest_affiliate_orders(_read_report_pages(spark, folder))
    )


def conversion_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the conversions from all valid pages to CSV and read them back."""
    return export_conversions(
        _read_report_pages(spark, folder), Warehouse.scratch(spark)
    )


def conversion_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversions table after each account's backfill and daily incremental loads."""
    warehouse = Warehouse.scratch(spark)
    affiliates.sync_conversions(_read_report_pages(spark, folder), warehouse)
    return affiliates.conversions_table(warehouse).read()


def order_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all runs and return the travel orders table."""
    warehouse = Warehouse.scratch(spark)
    affiliates.sync_orders(_read_report_pages(spark, folder), warehouse)
    return (
        warehouse.table("orders").read().select(*affiliates.ORDER_MAPPING, "run_date")
    )


def payout_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all payout runs and return the ledger with formatted amount columns added."""
    warehouse = Warehouse.scratch(spark)
    import_ledger(read_table(spark, folder, "payout_ledger"), warehouse)
    affiliates.sync_payouts(_read_report_pages(spark, folder), warehouse)
    return with_display_amounts(warehouse.ledger().read().select(*LEDGER_COLUMNS))


def ad_page_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Load the provider's ranked ad report up to 99% of each request's spend, plus a total row."""
    warehouse = Warehouse.scratch(spark)
    sync_ad_pages(_read_report_pages(spark, folder), warehouse)
    return ad_report_table(warehouse).read()


def marketing_daily_run(
    spark: SparkSession,
    folder: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Stop a daily marketing run after its first task, resume it and return the run log."""
    warehouse = Warehouse.scratch(spark)
    import_ledger(read_table(spark, folder, "payout_ledger"), warehouse)
    inputs = (
        read_table(spark, folder, "ad_rows"),
        _read_report_pages(spark, folder),
        warehouse,
        run_date,
    )
    run = partial(run_marketing_day, *inputs, keyword=keyword, with_history=False)
    run(stop_after="ads")
    return run()


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all pages, ingesting each attempt exactly once, and return the conversion records."""
    warehouse = Warehouse.scratch(spark)
    pages = stream_table(spark, folder, "report_pages")
    marketing.stream_conversion_pages(pages, warehouse).awaitTermination()
    return marketing.landed_conversions_table(warehouse).read().drop("run_date")
