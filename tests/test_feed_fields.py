"""Tests for the feed field audit: type, null and missing counts, and schema drift detection."""

from tests import builders as b
from tests.support import assert_matches_sql, create_df, write_landing_table, rows_of
from tidemark.plans.extracts import audit_feed_fields
from tidemark.queries.pages import feed_field_audit
from tidemark.queries.pages_sql import FEED_FIELD_AUDIT


def test_counts_values_by_source_json_type(spark, landing):
    values = [None, "7", "junk", 7, 7.5, 1e300, True, [1], {"a": None}]
    records = [{"orderAmount": value, "a/b.~": value} for value in values] + [
        {},
        5,
        None,
    ]
    superseded_page = b.make_orders_page([{"old": 1}])
    failed_page = b.page("orders", {}, page_no=2)
    write_landing_table(
        landing,
        "report_pages",
        [superseded_page, failed_page, b.make_orders_page(records)],
    )
    audit_df = feed_field_audit(spark, landing)
    stats_by_field = {
        field: stats for field, *stats in rows_of(audit_df.drop("feed", "run_date"))
    }
    assert stats_by_field["orderAmount"] == [
        True,
        12,
        3,
        1,
        2,
        3,
        1,
        1,
        1,
        4,
        "number",
        None,
    ]
    assert stats_by_field["a/b.~"] == [
        False,
        12,
        3,
        1,
        2,
        3,
        1,
        1,
        1,
        0,
        "number",
        None,
    ]
    assert stats_by_field["orderId"] == [True, 12, 12, 0, 0, 0, 0, 0, 0, 0, None, None]
    assert "old" not in stats_by_field
    assert_matches_sql(audit_df, FEED_FIELD_AUDIT, landing)


def test_detects_schema_drift_against_previous_non_empty_run_of_same_feed(
    spark, landing
):
    records_by_run_date = {
        "2026-06-16": [
            {"orderId": 1, "commission": 2, "currency": "USD", "coupon": None}
        ],
        "2026-06-17": [],
        "2026-06-19": [{"order_id": 1, "commission": {"value": 2}, "currency": None}],
        "2026-06-20": [{"order_id": 1, "commission": {"value": 2}, "currency": "USD"}],
    }
    pages = [
        b.make_orders_page(records, run_date=day)
        for day, records in records_by_run_date.items()
    ]
    write_landing_table(
        landing,
        "report_pages",
        [*pages, b.make_conversions_page([{"x": 1}], run_date="2026-06-18")],
    )
    audit_df = feed_field_audit(spark, landing)
    assert rows_of(
        audit_df.dropna(subset="change"), "run_date", "field", "change", "unreadable"
    ) == [
        ("2026-06-19", "commission", "retyped", 1),
        ("2026-06-19", "coupon", "gone", 0),
        ("2026-06-19", "orderId", "gone", 0),
        ("2026-06-19", "order_id", "new", 0),
    ]
    assert_matches_sql(audit_df, FEED_FIELD_AUDIT, landing)


def test_empty_input_produces_empty_report(spark, warehouse):
    assert (
        audit_feed_fields(create_df(spark, "report_pages", []), warehouse).count() == 0
    )
