"""Synthetic edge-case and deliberately malformed rows for a small landing folder."""

from tests import builders as b
from tests.support import NAN

EDGE_CASE_TEXTS = (
    ' padded, "quoted" ',
    "two\nlines",
    "windows\r\nbreak",
    "lone\rreturn",
    'back\\slash\\"',
    '"',
    "#hash",
    " ",
    "",
    None,
    "<b>R&D</b> 100%s",
    "📈" * 100,
    "ệ&" * 51,
)

_D, _E = "2026-06-22", "2026-06-23"
_ONE_BAR = b.make_price_arrays((f"{_D} 09:20:00", 7))
_BAR_EPOCH = b.epoch(f"{_D} 09:20:00")


def _listings():
    stocks = [
        (symbol, "hose_stock", "base_stock") for symbol in ("AAA", 'A,"B\n', " PAD ")
    ]
    futures = [
        (symbol, "hnx_derivative", "derivative")
        for symbol in ("VN30F1M", "VN30F2M", "VN30F9M")
    ]
    return [
        *stocks,
        *futures,
        ("UPC", "upcom_stock", "base_stock"),
        ("OTC", "otc_board", "base_stock"),
        ("BND", "hnx_stock", "bond"),
        ("41I1G7000", "hnx_derivative", "derivative"),
    ]


def _market_responses():
    bodies = [
        None,
        "",
        "null",
        "5",
        "[]",
        "{}",
        "[1]",
        "[null]",
        '{"t": 5}',
        '{"t": null}',
        '{"t": [1, 2',
        "{'s': 'ok'}",
        '{"s": "ok"}<html>',
        {**_ONE_BAR, "v": []},
        {**_ONE_BAR, "o": "x"},
        {**_ONE_BAR, "t": [_BAR_EPOCH + 0.5]},
        {
            **_ONE_BAR,
            "t": [float(_BAR_EPOCH)],
            "o": [True],
            "h": [{"a": 1}],
            "l": ["12f"],
            "c": [NAN],
        },
        [
            {
                "timestamp": None,
                "t": str(_BAR_EPOCH),
                "o": 1,
                "close": "2.5",
                "symbol": "ZZZ",
            }
        ],
    ]
    events = b.news(
        *(
            (f"{_D} 10:00:{second:02d}", text)
            for second, text in enumerate(EDGE_CASE_TEXTS)
        )
    )
    boundary_events = b.news(
        ("2026-06-21 23:59:59", "eve"), (f"{_D} 00:00:00", "a"), (f"{_D} 00:00:00", "b")
    )
    intraday_prices = b.make_price_arrays(
        (f"{_D} 14:45:00", 13),
        (f"{_D} 09:18:00", 11),
        (f"{_D} 09:18:00", 3, 4, 2, None, None),
        (f"{_D} 09:30:30", 50),
        (f"{_D} 12:00:00", 99),
        ("2026-06-21 09:30:00", 1),
        ("2026-06-19 09:30:00", 1),
    )
    daily_prices = b.make_price_arrays(
        ("2026-06-18 07:00:00", 5),
        ("2026-06-18 01:00:00", 6, 6, 6, 6, None),
        ("2026-06-19 07:00:00", 5),
        ("2026-06-19 07:00:00", None, None, None, None, 4),
    )
    return [
        *(b.make_price_response(f"P{i}", body) for i, body in enumerate(bodies)),
        *(b.make_event_response(f"E{i}", body) for i, body in enumerate(bodies)),
        *(b.make_price_response(symbol, _ONE_BAR) for symbol, _, _ in _listings()),
        b.make_price_response("AAA", intraday_prices, back_days=2),
        b.make_price_response(
            "UPC", b.make_price_arrays((f"{_E} 12:00:00", 1)), _E, back_days=2
        ),
        b.make_price_response(" PAD ", _ONE_BAR, _E, back_days=0),
        b.make_price_response("AAA", _ONE_BAR, _E, back_days=2),
        b.make_price_response("AAA", _ONE_BAR, _E, back_days=2, error="HTTP 502"),
        b.make_price_response(
            "VN30F2M", b.make_price_arrays(("2026-06-18 09:00:00", 1)), "2026-06-18"
        ),
        b.make_price_response(
            "VN30F1M",
            b.make_price_arrays(("2026-06-19 09:00:00", 2)),
            "2026-06-19",
            back_days=2,
        ),
        b.make_price_response(
            "AAA", daily_prices, "2026-06-20", resolution="1d", back_days=4
        ),
        b.make_price_response("AAA", "[]", feed="weather"),
        b.make_event_response("AAA", events),
        b.make_event_response('A,"B\n', boundary_events),
        b.make_event_response("UPC", boundary_events, back_days=-1),
        b.make_event_response('A,"B\n', b.news((f"{_E} 23:59:59", "late")), _E),
    ]


def _coarse_responses():
    def make_response(symbol, resolution, bars, *args, **overrides):
        return b.make_price_response(
            symbol,
            b.make_price_arrays(*bars),
            *args,
            resolution=resolution,
            **overrides,
        )

    session_bars = [
        (f"{_D} 09:15:00", None, None, None, None, 7),
        (f"{_D} 09:25:00", 2),
    ]
    session_bars += [
        (f"{_D} 09:25:00", 3),
        (f"{_D} 09:31:00", 9),
        (f"{_D} 14:45:00", 4),
    ]
    return [
        *(make_response(symbol, "5m", session_bars) for symbol, _, _ in _listings()),
        make_response(
            "AAA",
            "30m",
            [(f"{_D} 09:30:00", 5), (f"{_D} 09:45:00", 6)],
            _E,
            back_days=2,
        ),
        make_response("UPC", "30m", [(f"{_D} 09:30:00", 5)]),
        make_response(" PAD ", "5m", [(f"{_E} 12:00:00", 1)], _E, back_days=2),
        make_response("UPC", "15m", session_bars, _E, back_days=2),
    ]


def _quote_csv_field(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def _staged_files():
    time = "2026-06-15 09:15:00"
    valid_lines = [
        b.make_stock_csv_line(time, 1),
        "",
        b.make_stock_csv_line(time, 2) + ",surplus",
        f"X,0,{time[:-5]}16:30",
    ]
    event_lines = [
        f"X,0,{time[:-2]}{second:02d},{_quote_csv_field(text)}"
        for second, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        b.make_staged_entry("AAA", [b.make_stock_csv_line(time, 9)]),
        b.make_staged_entry("AAA", valid_lines),
        b.make_staged_entry(
            "UPC",
            [
                b.make_stock_csv_line(time, "NaN", "n/a"),
                b.make_stock_csv_line("2026-06-12 09:15:00", 1),
            ],
        ),
        b.make_staged_entry(
            "UPC",
            [b.make_stock_csv_line("2026-06-16 09:15:00", 3)],
            "2026-06-16",
            back_days=2,
        ),
        b.make_staged_entry(
            "CRLF",
            [],
            content=f"{b.STOCK_HEADER}\r\n{b.make_stock_csv_line(time, 1)}\r\n",
        ),
        b.make_staged_entry(
            "NOEND", [], content=f"{b.STOCK_HEADER}\n{b.make_stock_csv_line(time, 1)}"
        ),
        b.make_staged_entry(
            "BADTIME",
            [
                *valid_lines,
                b.make_stock_csv_line("2026-06-31 09:15:00", 1),
                b.make_stock_csv_line(time[:10], 1),
            ],
        ),
        b.make_staged_entry("SPACE", [*valid_lines, " "]),
        b.make_staged_entry("EMPTY", ["", ""]),
        b.make_staged_entry("BLANK", [], content=""),
        b.make_staged_entry(
            "WIDER", [], content=f"{b.STOCK_HEADER},more\n{valid_lines[0]}"
        ),
        b.make_staged_entry("GONE", valid_lines, content=None),
        b.make_staged_entry("NOPATH", valid_lines, file_path=None),
        b.make_staged_entry("UPPER", valid_lines, file_path="a.CSV"),
        b.make_staged_entry("FAILED", valid_lines, status="failed"),
        b.make_staged_entry(None, valid_lines),
        b.make_staged_entry(None, valid_lines),
        *(
            b.make_staged_entry("AAA", valid_lines, name)
            for name in ("2026-06-12", "2026-6-1", "20260601", "", "a/b %}ệ")
        ),
        b.make_staged_entry("AAA", valid_lines, dataset="other"),
        b.make_staged_entry("AAA", event_lines, dataset="stock_event"),
        b.make_staged_entry(
            "UPC",
            [f"X,0,{time}, plain \\ text ", f"X,0,{time[:-1]}1"],
            dataset="stock_event",
        ),
    ]


def _minute_bars():
    return [
        b.make_minute_bar("AAA", "2026-06-15 09:16:00", 10.0, row_version=2),
        b.make_minute_bar("AAA", "2026-06-15 09:16:00", 99.0),
        b.make_minute_bar("AAA", "2026-06-15 11:30:00", 11.0),
        b.make_minute_bar("AAA", "2026-06-15 11:30:00", 12.0, close=NAN, volume=NAN),
        b.make_minute_bar("AAA", "2026-06-15 13:00:00.000001", 77.0),
        b.make_minute_bar("AAA", "2026-06-16 23:59:59", 5.0),
        b.make_minute_bar("AAA", "2026-06-24 09:15:00", 5.0),
        b.make_minute_bar("AAA", "2026-03-08 02:30:00", 5.0),
        b.make_minute_bar("AAA", "1969-12-31 09:15:00", 5.0),
        b.make_minute_bar("UPC", "2026-06-15 15:00:00", None, volume=None),
        b.make_minute_bar("UPC", "2026-06-21 09:00:00", 0.0),
        b.make_minute_bar("OTC", "2026-06-15 09:30:00", 1.0),
        b.make_minute_bar("NEW", "2026-06-22 00:00:00", 1.0),
    ]


def _daily_bars():
    return [
        b.make_daily_bar("AAA", "2025-12-31", 50.0),
        b.make_daily_bar("AAA", "2026-01-02", 51.0, open=None),
        b.make_daily_bar("AAA", "2026-06-15", 10.0, volume=0.5),
        b.make_daily_bar("AAA", "2026-06-16", 8.0),
        b.make_daily_bar("AAA", "2026-06-16", 8.0),
        b.make_daily_bar("AAA", "2026-06-16", 8.0, close=NAN, insert_seq=2**40),
        b.make_daily_bar(
            "AAA", "2026-06-16", 8.0, close=None, high=9.0, insert_seq=2**50
        ),
        b.make_daily_bar("AAA", "2026-06-17", 0.0),
        b.make_daily_bar("AAA", "2026-06-19", 12.0),
        b.make_daily_bar("AAA", _E, 13.0),
        b.make_daily_bar("UPC", "2026-06-15", None, volume=None),
        b.make_daily_bar("UPC", _E, -1.0),
        *(
            b.make_daily_bar("41I1G6000", day, 1500.0)
            for day in ("2026-06-17", "2026-06-18", "2026-06-19")
        ),
        b.make_daily_bar("41I1G7000", "2026-06-17", 1510.0),
        b.make_daily_bar("41I1G7000", "2026-06-18", 0.0),
        b.make_daily_bar("41I1G7000", "2026-06-19", 1520.0),
    ]


def _live_ticks():
    duplicate_tick = b.make_tick("AAA", f"{_E} 09:15:00", 10.0)
    return [
        duplicate_tick,
        duplicate_tick,
        b.make_tick("AAA", f"{_E} 09:15:00", 11.0, -1.0, f"{_E} 09:25:00"),
        b.make_tick("AAA", f"{_E} 00:00:00", 9.0, NAN, f"{_E} 00:10:00.000001"),
        b.make_tick("AAA", f"{_E} 23:59:59.999999", NAN, 4.0),
        b.make_tick("AAA", f"{_D} 23:59:59.999999", 8.0, None, f"{_D} 23:59:59.999998"),
        b.make_tick("AAA", "2026-06-24 09:00:00", 7.0),
        b.make_tick("AAA", "2026-03-08 02:30:00", 6.0),
        b.make_tick("UPC", f"{_E} 09:15:00", None),
    ]


def _corporate_actions():
    return [
        b.action("AAA", "2026-01-02", 50.0, bonus_rate=1.0),
        b.action("AAA", "2026-06-17", cash_amount=50.0),
        b.action("AAA", "2026-06-17", 10.0, cash_amount=1.0, is_active=False),
        b.action("AAA", "2026-06-18", 0.0),
        b.action("AAA", "2026-06-19", NAN, adjust_rate=0.9),
        b.action("AAA", "2026-06-20", bonus_rate=-1.0),
        b.action("AAA", "2026-06-21", cash_amount=500.0),
        b.action("AAA", _E, adjust_price=80.0, adjust_rate=NAN),
        b.action("AAA", "2026-07-01", issue_price=10.0, issue_rate=0.25),
        b.action("NONE", "2026-06-01", cash_amount=NAN),
    ]


def _market_events():
    return [
        b.make_stored_event("AAA", f"{_D} 10:00:00", "first"),
        b.make_stored_event("AAA", f"{_D} 10:00:00", "amended"),
        b.make_stored_event("AAA", "2026-06-21 23:59:59", "", event_date=None),
        b.make_stored_event(
            "AAA", "2026-06-15 00:00:00", None, event_date="2020-01-01"
        ),
        b.make_stored_event("AAA", "2025-01-01 00:00:00", "before any bar"),
        b.make_stored_event("AAA", "2027-01-01 00:00:00", "after all bars"),
        b.make_stored_event("AAA", "1969-07-21 09:56:00", "negative epoch"),
        b.make_stored_event(
            "UPC", f"{_D} 08:00:00", "Pays 1.5 in cash, ex-date 2026-07-01"
        ),
    ]


def _ad_rows():
    days = (
        "5/6/2026",
        "31/02/2026",
        "22/06/2026\n",
        " 22/06/2026",
        "22/06/26",
        "",
        None,
    )
    names = (
        "7",
        "007 promo",
        "\t7 PROMO\n",
        "7\tpromo",
        "12a promo",
        "٣ promo",
        "Total",
        "",
        None,
    )
    return [
        *(b.make_ad_row("7 promo", 1, day) for day in days),
        *(b.make_ad_row(name, 2) for name in names),
        *(b.make_ad_row("7 promo", 0.01, zone=str(zone)) for zone in range(250)),
        b.make_ad_row("7 promo", 150, zone=None, geo=None),
        b.make_ad_row(
            "7 promo", None, impressions=None, clicks=None, conversions=None, geo="vn"
        ),
        *(
            b.make_ad_row("8 promo", 0, "20/6/2026", zone=str(zone))
            for zone in range(120)
        ),
        *(
            b.make_ad_row("8 promo", spend, "19/6/2026", zone=str(spend))
            for spend in (5, -5)
        ),
        *(
            b.make_ad_row("8 promo", spend, "18/6/2026", zone=str(spend))
            for spend in (1, 2, -9)
        ),
        {},
        {},
    ]


def _report_pages():
    time = f"{_D} 08:00:00"
    conversions = [
        {"conversion_id": i, "converted_at": time, "offer": text}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    malformed_records = [
        5,
        None,
        {},
        {"conversion_id": "7.5", "converted_at": _D, "sale_amount": [1], "payout": "2"},
    ]
    order = {"orderId": 1, "orderDate": _E, "orderAmount": 5, "orderStatus": "Done"}
    payout = {
        "adv_order_id": " 001 ",
        "order_time": time,
        "sale_amount": -0.4,
        "payout_expect": "2.5",
    }
    return [
        b.make_conversions_page(conversions, 2),
        b.make_conversions_page(malformed_records, 3, page_no=2),
        b.make_conversions_page(None, page_no=4),
        b.make_conversions_page(
            [{"conversion_id": 1, "status": "OLD"}], account_id=2, run_date="2026-06-21"
        ),
        b.make_conversions_page([{"conversion_id": 2}, conversions[1]], account_id=2),
        b.make_conversions_page([], account_id=3, run_date="2026-06-21"),
        b.make_conversions_page([{"conversion_id": 9}], account_id=3, page_no=0),
        b.make_conversions_page(conversions, account_id=4),
        b.page("conversions", {"status": "error"}, account_id=4),
        b.page("conversions", {"status": "success", "data": "none"}, account_id=5),
        b.make_orders_page(
            [order, {**order, "currency": None, "settledAmount": 0}], "3"
        ),
        b.make_orders_page(
            [{**order, "orderId": None, "settledAmount": "x", "couponCode": "C"}],
            3,
            page_no=2,
        ),
        b.make_orders_page(
            [{**order, "orderId": n, "orderDate": f"2026-03-2{n}"} for n in (4, 5)],
            account_id=2,
        ),
        b.make_payouts_page(
            [payout, {**payout, "adv_order_id": 77, "sale_amount": 1234.5}],
            {"skip": 0, "total": 3},
        ),
        b.make_payouts_page(
            [{**payout, "sale_amount": None}], {"limit": "2", "total": "9"}, page_no=2
        ),
        b.make_payouts_page(
            [{**payout, "order_time": f"{_E} 00:00:00"}], "none", account_id=2
        ),
        b.make_payouts_page({"a": 1}, account_id=3),
        b.make_ad_page([60, 30], 100),
        b.make_ad_page([9.5, 0.3], page_no=2),
        b.make_ad_page([0.2, 0], page_no=3),
        *(
            b.make_ad_page(amounts, page_no=n, account_id=2)
            for n, amounts in enumerate(([5, 0], [None, 1], [1, 1]), 1)
        ),
        b.make_ad_page([5, 1], 0, account_id=3),
        b.make_ad_page([1, 1], account_id=3, page_no=3),
        b.make_ad_page([1, 1], 9, account_id=4, page_no=2),
        b.page("ad_report", "[]", account_id=5),
        b.page("ad_report", "{}", account_id=6),
        b.page("ad_report", '{"rows": [', account_id=7),
        b.page("ad_report", "{}", account_id=8, error="timeout"),
        b.page("coupons", "{}"),
    ]


def _payout_records():
    statuses = enumerate(
        ("pending", "Pending", None, "approved", "pending", "pending ")
    )
    ids = ("", None, "1.0", "-1", "\t1", "1\n", "9" * 18, "9" * 19, "٣")
    return [
        *(
            b.payout_record("1", f"2026-06-01 10:0{n // 2}:0{n}", status=s)
            for n, s in statuses
        ),
        b.payout_record(
            " 01", "2026-06-02 10:00:00", status="pending ", sale_amount=NAN
        ),
        *(b.payout_record(raw_id) for raw_id in ids),
        b.payout_record("2", status="rejected"),
        b.payout_record(
            "2",
            status="approved",
            sub1="7",
            order_time=f"{_D} 23:59:59",
            payout_pending=NAN,
            payout_approved=2.5,
        ),
        b.payout_record("2", "2026-01-01 00:00:00", advertiser=None, order_time=None),
        b.payout_record(
            "3", "2026-05-01 00:00:00", sale_amount=-0.0, payout_pending=0.0
        ),
        b.payout_record("4", "2026-05-20 10:00:00", status=None, sale_amount=1235.5),
    ]


def _payout_ledger():
    base_row = {
        "order_time": "2026-03-31 23:59:59.123456",
        "status": "rejected",
        "sale_amount": 0.5,
    }
    updated_row = {**base_row, "updated_date": "2026-05-20 10:00:00"}
    return [
        {"id": 1, **base_row, "note": "keep me"},
        {"id": 3, **updated_row, "order_time": None},
        {"id": 4, **updated_row, "status": None, "payout": NAN},
        {"id": -5},
        *({"id": 100 + i, "note": text} for i, text in enumerate(EDGE_CASE_TEXTS)),
        {"id": 200, "note": "long " * 10_000},
    ]


TABLES = {
    "listings": _listings,
    "market_responses": _market_responses,
    "coarse_responses": _coarse_responses,
    "staged_files": _staged_files,
    "minute_bars": _minute_bars,
    "daily_bars": _daily_bars,
    "live_ticks": _live_ticks,
    "corporate_actions": _corporate_actions,
    "market_events": _market_events,
    "ad_rows": _ad_rows,
    "report_pages": _report_pages,
    "payout_records": _payout_records,
    "payout_ledger": _payout_ledger,
}
