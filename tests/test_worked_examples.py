"""Tests that run queries on small synthetic inputs and compare with hand-computed results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import builders as b
from tests.support import (
    NAN,
    assert_same_rows,
    write_landing_table,
    rows_of,
    side_by_side,
)
from tidemark.queries.catalog import QUERIES

MON, TUE, WED, THU, FRI = (f"2026-06-{day}" for day in range(15, 20))
NEXT_MON = "2026-06-22"
JUNE, JULY = "41I1G6000", "41I1G7000"

EXAMPLES = {}


def example(build):
    """Register a function, named after its query, that returns input tables and expected rows."""
    EXAMPLES[build.__name__] = build
    return build


def make_two_for_one_split(symbol, ex_date, **overrides):
    return b.action(symbol, ex_date, bonus_rate=1.0, **overrides)


def make_daily_bars(symbol, close_by_date):
    return [
        b.make_daily_bar(symbol, day, float(close))
        for day, close in close_by_date.items()
    ]


@example
def session_coverage():
    times = ["09:15:00", "09:15:00", "11:00:00", "11:00:30", "12:00:00", "14:20:00"]
    bars = [
        b.make_minute_bar(symbol, f"{MON} {time}", 1.0)
        for symbol in "AB"
        for time in times
    ]
    tables = {"minute_bars": bars, "listings": [("A", "hose_stock", "base_stock")]}
    # The longest gap spans the 30 minutes before the lunch break and the 80 minutes after it.
    return tables, [("A", MON, "hose_stock", 228, 3, 2, 110)]


@example
def missing_trading_days():
    bars = make_daily_bars("A", dict.fromkeys([MON, TUE, THU, FRI, NEXT_MON], 1))
    bars += make_daily_bars("B", {MON: 1, FRI: NAN}) + make_daily_bars(
        "C", {THU: 1, NEXT_MON: 1}
    )
    return {"daily_bars": bars}, [("B", TUE, THU, 2), ("C", FRI, FRI, 1)]


@example
def reconcile_daily_bars():
    minute_bars = [
        b.make_minute_bar(symbol, f"{MON} {time}", price)
        for symbol in "ABCDE"
        for time, price in (("09:15:00", 4.0), ("12:00:00", 5.0), ("14:00:00", NAN))
    ]
    daily_values = [
        ("A", 5.0, 3.0),
        ("B", 5.0, 2.0),
        ("C", 6.0, 2.0),
        ("D", None, 3.0),
        ("F", 1.0, 1.0),
    ]
    daily_bars = [
        b.make_daily_bar(symbol, MON, close, volume=volume)
        for symbol, close, volume in daily_values
    ]
    return {
        "minute_bars": minute_bars,
        "daily_bars": daily_bars + make_daily_bars("A", {TUE: 1}),
    }, [
        ("A", MON, 5.0, 5.0, 3.0, 3.0, "ok"),
        ("B", MON, 5.0, 5.0, 3.0, 2.0, "volume_short"),
        ("C", MON, 5.0, 6.0, 3.0, 2.0, "close_differs"),
        ("D", MON, 5.0, None, 3.0, 3.0, "no_close"),
        ("E", MON, 5.0, None, 3.0, None, "no_daily"),
        ("F", MON, None, 1.0, None, 1.0, "no_minutes"),
    ]


@example
def bar_revision_audit():
    versions = [{}, {}, {"close": 2.0, "volume": NAN}, {"close": 2.0, "volume": None}]
    bars = [
        b.make_daily_bar("A", MON, 1.0, insert_seq=i, **overrides)
        for i, overrides in enumerate(versions)
    ]
    return {"daily_bars": bars}, [
        (2, "close", "A", MON, 1.0, 2.0),
        (2, "volume", "A", MON, 1.0, None),
    ]


@example
def continuous_futures():
    # The June contract expires on Thursday the 18th.
    bars = make_daily_bars(JUNE, {WED: 100, THU: 110}) + make_daily_bars(
        JULY, {THU: 200, FRI: 210}
    )

    def make_row(alias, day, contract_code, price, is_roll, growth):
        return (alias, day, contract_code, *[price] * 4, 1.0, is_roll, growth)

    return {"daily_bars": bars}, [
        make_row("VN30F1M", WED, JUNE, 100.0, False, None),
        make_row("VN30F1M", THU, JUNE, 110.0, False, 1.1),
        make_row("VN30F1M", FRI, JULY, 210.0, True, 1.05),
        make_row("VN30F2M", THU, JULY, 200.0, False, None),
    ]


@example
def futures_hedge_ratios():
    # The May contract is the front month for the five weeks from April 17.
    days = [str(date(2026, 4, 17) + timedelta(days=i)) for i in range(32)]
    futures_closes = {day: math.exp(i % 3 / 100) for i, day in enumerate(days)}
    stock_closes = {
        day: futures_closes[day] ** 2 * math.exp(i / 1000) for i, day in enumerate(days)
    }
    stock_closes |= {day: stock_closes[day] / 2 for day in days[10:]}
    short_history = dict(list(stock_closes.items())[:30])
    return {
        "daily_bars": make_daily_bars("41I1G5000", futures_closes)
        + make_daily_bars("A", stock_closes)
        + make_daily_bars("B", short_history),
        "corporate_actions": [make_two_for_one_split("A", days[10])],
        "listings": [(symbol, "hose_stock", "base_stock") for symbol in "AB"],
    }, [("A", 31, 2.0, 0.001)]


@example
def event_price_reaction():
    times = [f"{MON} 23:59:59", f"{TUE} 00:00:00", "2026-06-20 12:00:00"]
    return {
        "daily_bars": make_daily_bars(
            "A", {MON: 100, TUE: 55, WED: 1, THU: 1, FRI: 40, NEXT_MON: 60}
        ),
        "corporate_actions": [make_two_for_one_split("A", TUE)],
        "market_events": [b.make_stored_event("A", time, "news") for time in times],
    }, [
        ("A", b.epoch(times[0]), MON, None, None, None),
        ("A", b.epoch(times[1]), TUE, MON, 1.1, 1.2),
        ("A", b.epoch(times[2]), "2026-06-20", FRI, 1.5, None),
    ]


@example
def adjusted_returns():
    days = [f"2026-05-{day:02d}" for day in range(1, 22)]
    # Adjusted closes alternate between 10 and 20, so each log return is plus or minus ln 2.
    raw_closes = {
        day: (20 if i % 2 else 10) * (2 if i < 5 else 1) for i, day in enumerate(days)
    }
    expected = [("A", days[0], 10.0, None, None, None, 1.0)]
    for i, day in enumerate(days[1:], 1):
        close, growth, ratio_to_peak = (20.0, 2.0, 1.0) if i % 2 else (10.0, 0.5, 0.5)
        volatility = math.log(2) * math.sqrt(20 / 19) if i == 20 else None
        expected.append(
            (
                "A",
                day,
                close,
                growth,
                15.0 if i >= 19 else None,
                volatility,
                ratio_to_peak,
            )
        )
    bars = make_daily_bars("A", raw_closes | {"2026-04-30": 0})
    return {
        "daily_bars": bars,
        "corporate_actions": [make_two_for_one_split("A", days[5])],
    }, expected


@example
def adjusted_weekly_bars():
    bars = make_daily_bars("A", {MON: 100, TUE: 120, WED: 55, THU: NAN, NEXT_MON: NAN})
    tables = {
        "daily_bars": bars,
        "corporate_actions": [make_two_for_one_split("A", WED)],
    }
    return tables, [("A", MON, 50.0, 60.0, 50.0, 55.0, 4.0, 4)]


@example
def adjusted_minute_bars():
    times = [f"{day} 10:00:00" for day in (MON, TUE, "2026-06-24")]
    actions = [
        make_two_for_one_split("A", TUE),
        make_two_for_one_split("A", WED, is_active=False),
        make_two_for_one_split("A", "2026-06-24"),
    ]
    bars = [b.make_minute_bar("A", time, 8.0, low=NAN) for time in times]
    return {"minute_bars": bars, "corporate_actions": actions}, [
        ("A", times[0], 0.5, 4.0, 4.0, None, 4.0, 1.0),
        ("A", times[1], 1.0, 8.0, 8.0, None, 8.0, 1.0),
    ]


@example
def action_reference_check():
    return {
        "daily_bars": make_daily_bars("A", {MON: 100, TUE: 0, WED: 90}),
        "corporate_actions": [b.action("A", day) for day in (MON, WED, THU)],
    }, [
        ("A", MON, 100.0, None, None, "no_price"),
        ("A", WED, 100.0, MON, 100.0, "ok"),
        ("A", THU, 100.0, WED, 90.0, "mismatch"),
    ]


@example
def campaign_return():
    def make_record(order_id, status, sub1="7"):
        return b.payout_record(
            order_id, status=status, sub1=sub1, order_time=f"{NEXT_MON} 08:00:00"
        )

    records = [
        make_record("1", "approved"),
        make_record("2", "approved"),
        make_record("02", "rejected"),
    ]
    return {
        "ad_rows": [
            b.make_ad_row("7 old", 1),
            b.make_ad_row("7 new", 3),
            b.make_ad_row("8 free", 0),
        ],
        "payout_records": [*records, make_record("3", "approved", "07")],
    }, [
        (NEXT_MON, "7", Decimal("4.0000"), 2, 1, 5.0, 1.25),
        (NEXT_MON, "8", 0, 0, 0, 0.0, None),
    ]


@example
def affiliate_revenue_by_day():
    def make_conversion(conversion_id, status, sale_amount):
        common_fields = {
            "converted_at": f"{MON} 23:00:00",
            "currency": "USD",
            "payout": 1,
        }
        return {
            "conversion_id": conversion_id,
            "status": status,
            "sale_amount": sale_amount,
            **common_fields,
        }

    conversions = [
        make_conversion(1, "Pending", 9),
        make_conversion(1, "PAID", 2),
        make_conversion(2, "paid", 3),
    ]
    payouts = [
        {
            "adv_order_id": "1",
            "sale_amount": 8,
            "payout_pending": 0,
            "payout_approved": 4,
        }
    ]
    pages = [
        b.make_conversions_page([*conversions, make_conversion(None, "paid", 50)]),
        b.make_orders_page([{"orderId": 1, "orderDate": TUE, "orderAmount": 6}]),
        b.make_payouts_page(payouts),
    ]
    return {"report_pages": pages}, [
        ("conversions", MON, "paid", "USD", 2, 5.0, 2.0),
        ("orders", TUE, None, None, 1, 6.0, 0.0),
        ("payouts", None, None, "VND", 1, 8.0, 4.0),
    ]


@example
def order_id_audit():
    raw_order_ids = ["7", "007", " 7", "8", "8", "9", "x", None]
    return {"payout_records": list(map(b.payout_record, raw_order_ids))}, [
        (8, 6, 3, 2, 2, 1, 3)
    ]


def ad_lines():
    no_activity = {"impressions": None, "clicks": 0, "conversions": 0, "zone": None}
    return [
        b.make_ad_row("7 a", 3),
        b.make_ad_row("7 a", -1, "never", zone="y"),
        b.make_ad_row(None, 1, **no_activity),
    ]


@example
def ad_campaign_report():
    return {"ad_rows": ad_lines()}, [
        ("7 a", 200, 20, 2, 2, 10.0, 0.1, 1.0, 10.0, 2),
        (None, 0, 0, 0, 1, None, None, None, None, 0),
    ]


@example
def ad_detail_with_totals():
    return {"ad_rows": ad_lines()}, [
        (NEXT_MON, False, "7 a", "z", "VN", 100, 10, 1, 3, 30.0, 0.3, 3.0, 10.0),
        (NEXT_MON, False, None, None, "VN", 0, 0, 0, 1, None, None, None, None),
        (
            NEXT_MON,
            True,
            "Total",
            "Total",
            "Total",
            100,
            10,
            1,
            4,
            40.0,
            0.4,
            4.0,
            10.0,
        ),
    ]


@example
def select_campaigns():
    ad_rows = [
        b.make_ad_row(name, 1)
        for name in ("7 xPROMOtion", "7 renamed", "7 renamed", "8 x", "promo")
    ]
    return {"ad_rows": [*ad_rows, b.make_ad_row("7 renamed", 1, "23/6/2026")]}, [
        (NEXT_MON, "7", 2, 3, 3)
    ]


@example
def download_summary():
    duplicate_bars = b.make_price_arrays(*[(f"{NEXT_MON} 09:15:00", 1)] * 2)
    attempts = [
        ("A", "<html>"),
        ("A", duplicate_bars),
        ("B", duplicate_bars),
        ("B", None),
        ("C", "[]"),
    ]
    responses = [b.make_price_response(*attempt) for attempt in attempts]
    return {"market_responses": responses}, [("prices", NEXT_MON, 3, 2, 1, 1, 2, 2)]


@example
def approx_spend_cutoff():
    ad_rows = [b.make_ad_row("7 a", spend) for spend in (90, 5, 4, 0.5, 0.5, 0, -3)]
    return {"ad_rows": ad_rows}, [(NEXT_MON, 5, 100, 4)]


@example
def filter_payouts():
    times = ["2026-03-31 23:59:59", "2026-04-01 00:00:00", f"{NEXT_MON} 23:59:59"]
    times += ["2026-06-23 00:00:00", None, f"{MON} 12:00:00"]
    records = [
        b.payout_record(str(n), status="approved", order_time=t)
        for n, t in enumerate(times)
    ]
    tables = {"payout_records": [*records, b.payout_record("5", status="rejected")]}
    return tables, [(n, times[n], "Shop", 100.0, 5.0, None) for n in (1, 2)]


@example
def daily_price_backfill():
    bars = [
        (f"{MON} 07:00:00", 9),
        (f"{WED} 08:00:00", 9),
        (f"{WED} 07:00:00", 2, 2, 2, 2, None),
    ]
    body = b.make_price_arrays(*bars, (f"{THU} 07:00:00", None, None, None, None, 5))
    return {
        "daily_bars": make_daily_bars("A", dict.fromkeys([MON, TUE, WED, THU], 1)),
        "market_responses": [
            b.make_price_response("A", body, THU, resolution="1d", back_days=3)
        ],
    }, [("A", MON, *[1.0] * 5, False), ("A", WED, *[2.0] * 4, 0.0, True)]


@example
def staged_event_load():
    prev_day_end = "2026-06-14 23:59:59"
    noon = f"{MON} 12:00:00"
    csv_lines = [
        f"X,0,{noon},first",
        f'X,0,{noon}," a,""b"" "',
        f"X,0,{TUE} 12:00:00,uncovered",
    ]
    return {
        "market_events": [
            b.make_stored_event("A", time, "old")
            for time in (prev_day_end, f"{MON} 00:00:00")
        ],
        "staged_files": [b.make_staged_entry("A", csv_lines, MON, "stock_event")],
    }, [
        ("A", b.epoch(prev_day_end), prev_day_end[:10], "old"),
        ("A", b.epoch(noon), MON, ' a,"b" '),
    ]


@example
def merge_daily_bars():
    trades = [("A", "10:00:00", 3.0), ("A", "09:00:00", 2.0), ("A", "11:00:00", NAN)]
    trades += [("B", "09:00:00", 4.0), ("C", "09:00:00", None)]
    ticks = [
        b.make_tick(symbol, f"{TUE} {time}", price) for symbol, time, price in trades
    ]
    return {
        "daily_bars": make_daily_bars("A", {MON: 1, TUE: 1}),
        "live_ticks": [*ticks, ticks[0]],
    }, [
        ("A", MON, *[1.0] * 5, "kept"),
        ("A", TUE, 2.0, 3.0, 2.0, 3.0, 3.0, "updated"),
        ("B", TUE, *[4.0] * 4, 1.0, "inserted"),
    ]


@example
def marketing_request_plan():
    pages = [
        b.make_conversions_page([], next_page=2, run_date=MON),
        b.make_conversions_page([], run_date=TUE),
        b.page("conversions", "<html>", run_date=WED),
        b.make_ad_page([], run_date=MON),
        b.make_ad_page([], run_date=TUE),
        b.make_orders_page([], run_date=MON),
        b.make_payouts_page([], run_date=MON),
        b.page("weather", "{}"),
    ]
    ad_days = [f"2026-06-{15 - days_back:02d}" for days_back in range(1, 15)]
    return {"report_pages": pages}, [
        ("conversions", 1, MON, 1, True, None, None),
        ("conversions", 1, TUE, 1, True, None, None),
        ("conversions", 1, WED, 1, False, TUE, TUE),
        *(("ad_report", 1, MON, n, True, day, day) for n, day in enumerate(ad_days, 1)),
        ("ad_report", 1, TUE, 1, False, MON, MON),
        ("orders", 1, MON, 1, False, "2026-03-17", MON),
        ("payouts", 1, MON, 1, False, "2026-04-01", "2026-06-14"),
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def compare(name):
        tables, expected = EXAMPLES[name]()
        for table, rows in tables.items():
            write_landing_table(root / name, table, rows)
        assert_same_rows(rows_of(QUERIES[name](spark, str(root / name))), expected)

    with side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(comparisons, request, name):
    comparisons[request.node.name].result()
