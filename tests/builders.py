"""Builders for synthetic landing table rows, with defaults for fields a test does not set."""

import json
from datetime import datetime, timedelta, timezone
from itertools import count

STOCK_HEADER = "symbol,timestamp,datetime,open,high,low,close,volume,date"
EVENT_HEADER = "symbol,timestamp,datetime,event"

# IDs increase monotonically in row creation order.
_ids = count(1)


def epoch(local_time):
    """Convert an exchange-local (UTC+7) timestamp to epoch seconds."""
    aware_dt = datetime.fromisoformat(local_time).replace(
        tzinfo=timezone(timedelta(hours=7))
    )
    return int(aware_dt.timestamp())


def _json(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def make_price_arrays(*bars):
    """Build column arrays from ``(time, price)`` or ``(time, open, high, low, close, volume)``."""
    rows = [
        (epoch(time), *(rest * 4 + [1] if len(rest) == 1 else rest))
        for time, *rest in bars
    ]
    return dict(zip("tohlcv", map(list, zip(*rows))))


def news(*events):
    """Build an events response body from ``(time, text)`` tuples."""
    return [{"time": epoch(time), "text": text} for time, text in events]


def make_price_response(symbol, body, run_date="2026-06-22", **changes):
    return {
        "response_id": next(_ids),
        "feed": "prices",
        "run_date": run_date,
        "back_days": 1,
        "symbol": symbol,
        "resolution": "1m",
        "fetched_at": f"{run_date} 15:00:00",
        "body": _json(body),
        **changes,
    }


def make_event_response(symbol, body, run_date="2026-06-22", **changes):
    return make_price_response(
        symbol, body, run_date, feed="events", resolution="1d", **changes
    )


def make_staged_entry(
    symbol, lines, run_folder="2026-06-15", dataset="stock", **changes
):
    header = STOCK_HEADER if dataset == "stock" else EVENT_HEADER
    return {
        "entry_id": next(_ids),
        "dataset": dataset,
        "run_folder": run_folder,
        "back_days": 1,
        "symbol": symbol,
        "status": "success",
        "file_path": f"{dataset}/{run_folder}/{symbol}.csv",
        "record_count": len(lines),
        "content": "\n".join([header, *lines, ""]),
        **changes,
    }


def make_stock_csv_line(time, price, volume=1):
    return f"ANY,0,{time},{price},{price},{price},{price},{volume},1999-01-01"


def _bar(symbol, price, changes):
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    return {
        "insert_seq": next(_ids),
        "symbol": symbol,
        **prices,
        "volume": 1.0,
        **changes,
    }


def make_minute_bar(symbol, time, price, **changes):
    return _bar(symbol, price, {"bar_time": time, "row_version": 1, **changes})


def make_daily_bar(symbol, day, price, **changes):
    return _bar(symbol, price, {"bar_date": day, **changes})


def make_tick(symbol, time, price, volume=1.0, received=None):
    return {
        "tick_id": next(_ids),
        "symbol": symbol,
        "tick_time": time,
        "received_at": received or time,
        "price": price,
        "volume": volume,
    }


def action(symbol, ex_date, ref_price=100.0, **changes):
    terms = dict.fromkeys(
        ("cash_amount", "bonus_rate", "issue_price", "issue_rate"), 0.0
    )
    key = {"insert_seq": next(_ids), "symbol": symbol, "ex_date": ex_date}
    return {**key, **terms, "ref_price": ref_price, **changes}


def make_stored_event(symbol, time, text, **changes):
    key = {"insert_seq": next(_ids), "symbol": symbol, "event_epoch": epoch(time)}
    return {**key, "event_date": time[:10], "event_text": text, **changes}


def make_ad_row(campaign, money, day="22/06/2026", **changes):
    metrics = {"impressions": 100, "clicks": 10, "conversions": 1, "money": money}
    return {
        "id": "1",
        "day": day,
        "campaign": campaign,
        "zone": "z",
        "geo": "VN",
        **metrics,
        **changes,
    }


def page(feed, body, page_no=1, account_id=1, run_date="2026-06-23", **changes):
    return {
        "page_id": next(_ids),
        "feed": feed,
        "account_id": account_id,
        "run_date": run_date,
        "page_no": page_no,
        "page_size": 2,
        "fetched_at": f"{run_date} 10:00:00",
        "body": _json(body),
        **changes,
    }


def make_conversions_page(records, next_page=None, **changes):
    body = {"status": "success", "data": {"nextPage": next_page, "data": records}}
    return page("conversions", body, **changes)


def make_orders_page(records, order_count=None, **changes):
    body = {"ResponseStatus": {"Ack": "Success"}, "orderCount": order_count}
    return page("orders", {**body, "allianceOrderList": records}, **changes)


def make_payouts_page(records, meta=None, **changes):
    return page("payouts", {"data": records, "meta": meta}, **changes)


def make_ad_page(amounts, total=None, **changes):
    rows = [make_ad_row("7 promo", amount) for amount in amounts]
    totals = None if total is None else {"money": str(total), "clicks": 50}
    return page(
        "ad_report", {"countRows": len(rows), "rows": rows, "total": totals}, **changes
    )


def payout_record(order, fetched_at="2026-06-01 10:00:00", **changes):
    return {
        "record_id": next(_ids),
        "fetched_at": fetched_at,
        "adv_order_id": order,
        "order_time": "2026-05-01 08:00:00",
        "advertiser": "Shop",
        "status": "pending",
        "sale_amount": 100.0,
        "payout_pending": 5.0,
        **changes,
    }
