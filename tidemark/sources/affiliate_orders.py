"""Normalize the three affiliate feeds to a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from tidemark.functions.clock import date_of
from tidemark.functions.columns import ColumnOrName, as_column
from tidemark.functions.payouts import PAYOUT_CURRENCY, first_nonzero_payout, order_id
from tidemark.operators.keyed import concat_batches, latest_by_key
from tidemark.sources.feeds import CONVERSIONS, ORDERS, PAYOUTS, Feed
from tidemark.sources.pages import (
    ARRIVAL_ORDER,
    parse_latest_pages,
    explode_page_records,
)


def get_latest_affiliate_orders(pages: DataFrame) -> DataFrame:
    """Return the latest version of each order on the valid pages, keyed by ``feed`` and ``id``."""

    def normalize_feed(feed: Feed, **columns: ColumnOrName) -> DataFrame:
        projection = [as_column(value).alias(name) for name, value in columns.items()]
        records = explode_page_records(parse_latest_pages(pages, feed), feed)
        return records.select(lit(feed.name).alias("feed"), *projection, *ARRIVAL_ORDER)

    conversions = normalize_feed(
        CONVERSIONS,
        id="conversion_id",
        order_date=date_of("converted_at"),
        status="status",
        currency="currency",
        sale="sale_amount",
        commission="payout",
    )
    orders = normalize_feed(
        ORDERS,
        id="orderId",
        order_date="orderDate",
        status="orderStatus",
        currency="currency",
        sale="orderAmount",
        commission="commission",
    )
    payouts = normalize_feed(
        PAYOUTS,
        id=order_id(),
        order_date=date_of("order_time"),
        status="status",
        currency=lit(PAYOUT_CURRENCY),
        sale="sale_amount",
        commission=first_nonzero_payout(),
    )
    orders_with_id = concat_batches(conversions, orders, payouts).filter(
        isnotnull("id")
    )
    return latest_by_key(orders_with_id, ["feed", "id"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
