"""Tests for the ad and affiliate jobs: state, write modes, quarantine and restarts."""

from pathlib import Path

import pytest

from tests import builders as b
from tests.support import create_df, rows_of
from tidemark.operators import ads as ad_operators
from tidemark.plans import ads, affiliates, extracts
from tidemark.plans.marketing import run_marketing_day
from tidemark.sinks.csv_export import export_csv
from tidemark.streaming.marketing import stream_payouts

MONDAY, TUESDAY = "2026-06-22", "2026-06-23"


def make_conversion(conversion_id, day, status="pending"):
    return {
        "conversion_id": conversion_id,
        "converted_at": f"{day} 08:00:00",
        "status": status,
    }


def order(order_id, amount):
    return {"orderId": order_id, "orderDate": MONDAY, "orderAmount": amount}


def payout(order_id, **overrides):
    return {
        "adv_order_id": order_id,
        "order_time": f"{MONDAY} 08:00:00",
        "sale_amount": 1500.0,
        **overrides,
    }


def build_daily_detail(spark, amounts):
    ad_rows = [
        b.make_ad_row("7 promo", spend, zone=f"{index:04d}")
        for index, spend in enumerate(amounts)
    ]
    return ad_operators.daily_detail(
        ad_operators.dated_ad_rows(create_df(spark, "ad_rows", ad_rows))
    )


@pytest.mark.parametrize(
    ("amounts", "page_size", "kept"),
    [
        ([60, 30, 9.5, 0.3, 0.2, 0], 2, 4),
        ([60, 30, 9.5, 0.3, 0.2, 0], 1, 3),
        ([0, 0, 0, 0], 2, 2),
    ],
)
def test_spend_coverage_rounds_up_to_full_pages(spark, amounts, page_size, kept):
    ranked_df = ad_operators.rank_by_spend(build_daily_detail(spark, amounts))
    assert (
        ad_operators.limit_to_spend_coverage(ranked_df, 0.99, page_size).count() == kept
    )


@pytest.mark.parametrize("offset", [3, 1_100])
def test_spend_page_supports_small_and_large_offsets(spark, offset):
    page_df = ad_operators.spend_page(
        build_daily_detail(spark, [1] * 1_200), offset, limit=2
    )
    expected = [(rank + 1, f"{rank:04d}") for rank in (offset, offset + 1)]
    assert rows_of(page_df, "spend_rank", "zone") == expected


def test_ad_history_is_backfilled_until_first_run_commits(
    spark, warehouse, stopping_at
):
    def run_sync(run_date, spend):
        ad_rows = [
            b.make_ad_row("7 Promo", spend, f"{day}/6/2026") for day in (7, 8, 21, 22)
        ]
        return ads.sync_ad_spend(
            create_df(spark, "ad_rows", ad_rows), warehouse, run_date, keyword="PROMO"
        )

    with stopping_at("ad_spend"):
        run_sync(MONDAY, 1)
    assert [run_sync(MONDAY, 1), run_sync(TUESDAY, 2), run_sync(TUESDAY, 2)] == [
        4,
        2,
        2,
    ]
    totals_df = ads.ad_spend_table(warehouse).read().filter("campaign = 'Total'")
    assert rows_of(totals_df, "report_date", "money") == [
        ("2026-06-08", 1),
        ("2026-06-21", 1),
        (MONDAY, 2),
    ]


def test_incomplete_ad_requests_are_recorded(spark, warehouse):
    pages = [
        b.make_ad_page([60, 39], 100),
        b.make_ad_page([60, 30], 100, account_id=2),
        b.make_ad_page([60, 30], 100, account_id=3),
        b.page("ad_report", "<html>", 2, account_id=3),
    ]
    for _ in range(2):
        assert (
            ads.sync_ad_pages(create_df(spark, "report_pages", pages), warehouse) == 9
        )
    assert ads.ad_report_table(warehouse).read().count() == 9
    incomplete_df = warehouse.table("reports/ad_requests_cut_short").read()
    assert rows_of(incomplete_df, "account_id", "outcome") == [
        (2, "missing_page"),
        (3, "bad_page"),
    ]


def test_conversion_history_is_backfilled_once_per_account(
    spark, warehouse, stopping_at
):
    history = [
        make_conversion(1, "2026-01-01"),
        make_conversion(2, MONDAY),
        make_conversion(None, MONDAY),
    ]
    updates = [
        make_conversion(1, "2026-01-01", "approved"),
        make_conversion(2, MONDAY, "approved"),
    ]
    pages = [
        b.make_conversions_page(history, run_date=MONDAY),
        b.page("conversions", {"status": "error"}, account_id=2, run_date=MONDAY),
        *(
            b.make_conversions_page(updates, account_id=account_id)
            for account_id in (1, 2)
        ),
    ]
    pages_df = create_df(spark, "report_pages", pages)
    with stopping_at("conversions"):
        affiliates.sync_conversions(pages_df, warehouse, MONDAY)
    assert not warehouse.table("state/conversion_accounts").exists()

    run_dates = (MONDAY, TUESDAY, MONDAY)
    reports = [
        rows_of(affiliates.sync_conversions(pages_df, warehouse, run_date))
        for run_date in run_dates
    ]
    assert reports == [[(MONDAY, 2)], [(TUESDAY, 3)], [(MONDAY, 2)]]
    conversions_df = warehouse.table("conversions").read()
    assert rows_of(conversions_df, "account_id", "conversion_id", "status") == [
        (1, 1, "pending"),
        (1, 2, "approved"),
        (2, 1, "approved"),
        (2, 2, "approved"),
    ]
    invalid_pages_df = warehouse.table("quarantine/conversions_pages").read()
    assert rows_of(invalid_pages_df, "account_id", "state") == [(2, "refused")]
    invalid_records_df = warehouse.table("quarantine/conversions_records").read()
    assert rows_of(invalid_records_df, "reason") == [("no usable conversion_id",)]


@pytest.mark.parametrize(
    ("mode", "keys", "amounts"),
    [
        ("merge", ["no"], [3]),
        ("insert", ["no"], [2]),
        ("upsert", [], [1, 2, 3]),
    ],
)
def test_rerun_does_not_duplicate_rows_in_any_write_mode(
    spark, warehouse, mode, keys, amounts
):
    pages = [
        b.make_orders_page([order(1, 1), order(1, 2)], run_date=MONDAY),
        b.make_orders_page([order(1, 3)]),
    ]
    options = {
        "mapping": {"no": "orderId", "amount": "orderAmount"},
        "keys": keys,
        "mode": mode,
    }
    for run_dates in (MONDAY, [MONDAY, TUESDAY]):
        affiliates.sync_orders(
            create_df(spark, "report_pages", pages), warehouse, run_dates, **options
        )
    assert rows_of(warehouse.table("orders").read(), "no", "amount") == [
        (1, amount) for amount in amounts
    ]


@pytest.mark.parametrize(("keys", "stored"), [(["order_id"], 2), ([], 3)])
def test_insert_loads_late_arriving_pages_and_reports_row_count(
    spark, warehouse, keys, stored
):
    pages = [
        b.make_orders_page([order(1, 1)]),
        b.make_orders_page([order(1, 2), order(2, 3)], page_no=2),
    ]
    for landed_pages, expected_count in (
        (pages[:1], 1),
        (pages, stored),
        (pages, stored),
    ):
        pages_df = create_df(spark, "report_pages", landed_pages)
        report_df = affiliates.sync_orders(
            pages_df, warehouse, TUESDAY, keys=keys, mode="insert"
        )
        assert rows_of(report_df) == [(TUESDAY, expected_count)]
        assert warehouse.table("orders").read().count() == expected_count


def test_replaying_old_payout_run_leaves_ledger_unchanged(spark, warehouse):
    pages = [
        b.make_payouts_page(
            [payout("1", status="pending"), payout("2", status="pending")]
        ),
        b.make_payouts_page([payout("1", status="approved")], run_date="2026-06-24"),
    ]
    affiliates.sync_payouts(create_df(spark, "report_pages", pages), warehouse)
    rows_before = rows_of(warehouse.ledger().read())
    affiliates.sync_payouts(create_df(spark, "report_pages", pages), warehouse, TUESDAY)
    assert rows_of(warehouse.ledger().read()) == rows_before
    assert rows_of(warehouse.ledger().read(), "id", "status") == [
        (1, "approved"),
        (2, "pending"),
    ]


def test_records_with_null_mapped_key_are_quarantined(spark, warehouse):
    pages_df = create_df(
        spark, "report_pages", [b.make_orders_page([order(1, 5), order(2, None)])]
    )
    for _ in range(2):
        affiliates.sync_orders(pages_df, warehouse, keys=["order_id", "order_amount"])
    assert rows_of(warehouse.table("orders").read(), "order_id") == [(1,)]
    rejected_df = warehouse.table("quarantine/orders_records").read()
    assert rows_of(rejected_df, "position", "reason") == [(2, "no usable order_amount")]


def test_daily_run_resumes_from_failed_task(spark, warehouse, stopping_at):
    ad_rows_df = create_df(spark, "ad_rows", [b.make_ad_row("7 promo", 1)])
    pages = [
        b.make_conversions_page([make_conversion(1, MONDAY)]),
        b.make_payouts_page([payout("1"), payout("x")]),
    ]
    pages_df = create_df(spark, "report_pages", pages)
    with stopping_at("conversions"):
        run_marketing_day(ad_rows_df, pages_df, warehouse, TUESDAY, keyword="promo")
    assert not warehouse.ledger().exists()

    ad_spend_dirs = ads.ad_spend_table(warehouse).folders()
    run_log_df = run_marketing_day(
        ad_rows_df, pages_df, warehouse, TUESDAY, keyword="promo"
    )
    assert rows_of(run_log_df) == [
        ("ads", 1, 2, 1),
        ("conversions", 2, 1, 1),
        ("payouts", 3, 1, 1),
    ]
    assert ads.ad_spend_table(warehouse).folders() == ad_spend_dirs


def test_extract_page_records_writes_typed_table_per_feed(spark, warehouse):
    pages = [
        b.make_orders_page([order("7", "x"), order(7, 2)]),
        b.page("payouts", "{}"),
    ]
    extracts.extract_page_records(create_df(spark, "report_pages", pages), warehouse)
    records_df = warehouse.table("orders_records").read()
    assert rows_of(records_df, "position", "orderId", "orderAmount") == [
        (1, 7, None),
        (2, 7, 2),
    ]
    assert rows_of(
        warehouse.table("quarantine/report_pages").read(), "body", "state"
    ) == [("{}", "refused")]


def test_csv_export_overwrites_previous_export_unless_empty(spark, tmp_path):
    def export(*texts):
        return export_csv(
            create_df(spark, "text STRING", [(text,) for text in texts]), str(tmp_path)
        )

    export("first", "export")
    latest_export = export(' say "ệ" ')
    with pytest.raises(ValueError, match="no rows"):
        export()
    (export_dir,) = latest_export.folders()
    (csv_file,) = Path(export_dir).glob("*.csv")
    assert csv_file.read_text("utf-8") == 'text\n" say ""ệ"" "\n'
