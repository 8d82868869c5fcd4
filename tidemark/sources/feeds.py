"""Definitions of the paginated marketing feeds: envelopes, record fields and pagination rules.

To add a feed, define a :class:`Feed` and pass it to ``parse_pages``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_size, col, lit, when

from tidemark.functions.payouts import PAYOUT_FIELDS
from tidemark.functions.typed import (
    ColumnParser,
    read_date,
    read_money,
    read_number,
    read_text,
    read_time,
    read_whole,
)

#: An expression over a page's parsed envelope. It may also use ``page_no`` and ``page_size``.
ColumnExpression = Callable[[Column], Column]


@dataclass(frozen=True)
class Feed:
    """A feed's response envelope and record fields.

    ``envelope`` declares records as strings so that a malformed record cannot invalidate its page.
    """

    name: str
    envelope: str
    accepted: ColumnExpression
    records: ColumnExpression
    has_next: ColumnExpression
    fields: Mapping[str, ColumnParser]
    totals: ColumnExpression = lambda page: lit(None).cast("string")


def _has_more_by_count(total_count: Column, page_size: Column) -> Column:
    return col("page_no").cast("bigint") * page_size < total_count


def _has_more_payouts(page: Column) -> Column:
    offset, limit, total_count = (
        read_number(page["meta"][key]) for key in ("skip", "limit", "total")
    )
    has_more_by_offset = offset + array_size(page["data"]) < total_count
    return when(offset.isNotNull(), has_more_by_offset).otherwise(
        _has_more_by_count(total_count, limit)
    )


CONVERSIONS = Feed(
    name="conversions",
    envelope="status STRING, data STRUCT<data ARRAY<STRING>, nextPage STRING>",
    accepted=lambda page: page["status"] == "success",
    records=lambda page: page["data"]["data"],
    has_next=lambda page: page["data"]["nextPage"].isNotNull(),
    fields={
        "conversion_id": read_whole,
        "converted_at": read_time,
        "offer": read_text,
        "status": read_text,
        "sale_amount": read_number,
        "payout": read_number,
        "currency": read_text,
    },
)

ORDERS = Feed(
    name="orders",
    envelope="""
        ResponseStatus STRUCT<Ack STRING>, orderCount STRING, allianceOrderList ARRAY<STRING>
    """,
    accepted=lambda page: page["ResponseStatus"]["Ack"] == "Success",
    records=lambda page: page["allianceOrderList"],
    has_next=lambda page: _has_more_by_count(
        read_number(page["orderCount"]), col("page_size")
    ),
    fields={
        "orderId": read_whole,
        "orderDate": read_date,
        "orderStatus": read_text,
        "productName": read_text,
        "orderAmount": read_number,
        "settledAmount": read_number,
        "commission": read_number,
        "currency": read_text,
    },
)

PAYOUTS = Feed(
    name="payouts",
    envelope="data ARRAY<STRING>, meta STRUCT<skip STRING, `limit` STRING, total STRING>",
    accepted=lambda page: page["data"].isNotNull(),
    records=lambda page: page["data"],
    has_next=_has_more_payouts,
    fields={
        "adv_order_id": read_text,
        "order_time": read_time,
        "advertiser": read_text,
        "status": read_text,
        "sale_amount": read_number,
        **dict.fromkeys(PAYOUT_FIELDS, read_number),
        "sub1": read_text,
    },
)

AD_REPORT = Feed(
    name="ad_report",
    envelope="`rows` ARRAY<STRING>, countRows STRING, total STRING",
    accepted=lambda page: lit(True),
    records=lambda page: page["rows"],
    has_next=lambda page: read_number(page["countRows"]) == col("page_size"),
    totals=lambda page: page["total"],
    fields={
        "id": read_text,
        "day": read_text,
        "campaign": read_text,
        "zone": read_text,
        "geo": read_text,
        "impressions": read_whole,
        "clicks": read_whole,
        "conversions": read_whole,
        "money": read_money,
    },
)

FEEDS = (CONVERSIONS, ORDERS, PAYOUTS, AD_REPORT)
