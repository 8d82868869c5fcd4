"""Table-driven tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from tests.support import NAN, create_df, rows_of, settings
from tidemark.functions import ads, clock, futures, lookback, messages, payouts, typed
from tidemark.functions.resolutions import (
    get_derivable_resolutions,
    resolution_label,
    resolution_minutes,
)


def check(spark, kind, column_fn, expected):
    input_df = create_df(spark, f"place INT, value {kind}", enumerate(expected))
    results = [
        value for _, value in rows_of(input_df, "place", column_fn(col("value")))
    ]
    assert dict(zip(expected, results)) == expected


READER_CASES = [
    (
        typed.read_number,
        {
            "1.5": 1.5,
            " -2e3 ": -2000.0,
            ".5": 0.5,
            "NaN": None,
            "12f": None,
            "0x1p3": None,
            "": None,
        },
    ),
    (
        typed.read_whole,
        {"7": 7, "7.0": 7, "7e2": 700, "7.5": None, "9" * 19: None, "x": None},
    ),
    (
        typed.read_money,
        {"0.056": Decimal("0.0560"), "1e20": None, "1e-999999999": None},
    ),
    (
        typed.read_date,
        {
            "2026-06-22": "2026-06-22",
            "2026-06-31": None,
            "2026-6-1": None,
            "2026": None,
        },
    ),
    (
        typed.read_time,
        {
            "2026-03-08 02:30:00": "2026-03-08 02:30:00",
            "2026-06-22 24:00:00": None,
            "NaT": None,
        },
    ),
    (
        typed.json_shape,
        {
            " {}": "object",
            "[1]": "list",
            "5": "scalar",
            "{} x": None,
            "[1,": None,
            "": None,
            None: None,
        },
    ),
    (
        ads.report_date,
        {
            "29/03/2026": "2026-03-29",
            "5/3/2026": "2026-03-05",
            "31/02/2026": None,
            "5/3/26": None,
        },
    ),
    (
        ads.campaign_id,
        {"12 Spring": "12", " 77\n": "77", "12a promo": None, "12\tx": None},
    ),
    (
        payouts.order_id,
        {"001": 1, " 7 ": 7, "X4": None, "1.0": None, "9" * 19: None, "7\n": None},
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("reader", "expected"), READER_CASES)
def test_parsers_return_null_for_invalid_input(spark, reader, expected, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, "STRING", reader, expected)


def test_converts_epoch_seconds_to_exchange_local_time(spark):
    expected = {
        1727748960: "2024-10-01 09:16:00",
        -25201: "1969-12-31 23:59:59",
        2**62: None,
    }
    check(spark, "BIGINT", clock.epoch_to_local, expected)


@pytest.mark.parametrize("zone", [timedelta(hours=2), "Europe/Berlin"])
def test_epoch_conversion_round_trips_in_other_time_zones(spark, zone):
    check(
        spark,
        "BIGINT",
        lambda epoch: clock.epoch_to_local(epoch, zone),
        {1727748960: "2024-10-01 04:16:00"},
    )
    check(
        spark,
        "TIMESTAMP_NTZ",
        lambda ts: clock.local_to_epoch(ts, zone),
        {"2024-10-01 04:16:00": 1727748960},
    )


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(spark):
    dst_gap_time = "2026-03-08 02:44:59"
    check(spark, "TIMESTAMP_NTZ", clock.clock_text, {dst_gap_time: "02:44"})
    check(
        spark,
        "TIMESTAMP_NTZ",
        lambda ts: clock.bucket_start(ts, 30),
        {dst_gap_time: "2026-03-08 02:30:00"},
    )
    check(
        spark,
        "TIMESTAMP_NTZ",
        lambda ts: clock.epoch_to_local(clock.local_to_epoch(ts)),
        {dst_gap_time: dst_gap_time},
    )


def test_weekly_buckets_start_on_monday_unless_origin_is_given(spark):
    sunday = "2026-06-21 23:59:59"
    check(
        spark,
        "TIMESTAMP_NTZ",
        lambda ts: clock.bucket_start(ts, 10080),
        {sunday: "2026-06-15 00:00:00"},
    )
    origin = datetime(2030, 1, 6)
    check(
        spark,
        "TIMESTAMP_NTZ",
        lambda ts: clock.bucket_start(ts, 10080, origin),
        {sunday: "2026-06-21 00:00:00"},
    )


def test_futures_aliases_roll_on_day_after_expiry(spark):
    def resolve_contract_codes(day):
        return concat_ws(
            " ", *(futures.resolve_alias(lit(a), day) for a in futures.ALIASES)
        )

    expected = {
        "2026-01-15": "41I1G1000 41I1G2000 41I1G3000 41I1G6000",
        "2026-01-16": "41I1G2000 41I1G3000 41I1G6000 41I1G9000",
        "2025-10-16": "41I1FA000 41I1FB000 41I1FC000 41I1G3000",
        "2025-12-19": "41I1G1000 41I1G2000 41I1G3000 41I1G6000",
        "2019-06-03": "41I1X6000 41I1X7000 41I1X9000 41I1XC000",
    }
    check(spark, "DATE", resolve_contract_codes, expected)


def test_format_money_rounds_half_to_even(spark):
    expected = {
        1234.5: "1,234 VND",
        1235.5: "1,236 VND",
        -20.0: "-20 VND",
        -0.4: "-0 VND",
        NAN: None,
    }
    check(spark, "DOUBLE", payouts.format_money, expected)


def test_first_nonzero_payout_skips_null_nan_and_zero(spark):
    schema = ", ".join(f"{name} DOUBLE" for name in payouts.PAYOUT_FIELDS)
    df = create_df(
        spark, schema, [(0, None, 70000, 5), (0, NAN, 0, 0), (-20, 10, 0, 0)]
    )
    assert rows_of(df, payouts.first_nonzero_payout()) == [(None,), (-20,), (70000,)]


def test_event_lines_are_truncated_before_html_escaping(spark):
    def format_escaped_line(text):
        return messages.escape_html(
            messages.format_event_line(clock.time_literal("2024-10-01 09:16"), text)
        )

    expected = {
        "📈" * 100: "09:16: " + "📈" * 100,
        "&" * 101: "09:16: " + "&amp;" * 97 + "...",
        "<a>": "09:16: &lt;a&gt;",
        "": "09:16: N/A",
        None: "09:16: N/A",
    }
    check(spark, "STRING", format_escaped_line, expected)


def test_keyword_match_is_literal_and_case_insensitive(spark):
    expected = {"1 A.B (x) ƯU": True, "aXb (x) ưu": False, None: None}
    check(spark, "STRING", lambda name: ads.has_keyword(name, "a.b (x) ưu"), expected)


def test_share_threshold_uses_exact_decimal_comparison(spark):
    total = lit(Decimal("1000000000000.0000"))
    expected = {"990000000000.0000": True, "989999999999.9999": False}
    check(
        spark,
        "DECIMAL(38,4)",
        lambda amount: ads.reaches_share(amount, total, 0.99),
        expected,
    )


def test_lookback_window_covers_full_days_and_is_clamped_to_earliest_date(spark):
    def is_in_window(ts):
        return lookback.is_in_lookback_window(
            ts, clock.date_literal("2026-06-23"), 90, 1, "2026-04-01"
        )

    expected = {
        "2026-03-31 23:59:59": False,
        "2026-04-01 00:00:00": True,
        "2026-06-22 23:59:59": True,
        "2026-06-23 00:00:00": False,
    }
    check(spark, "TIMESTAMP_NTZ", is_in_window, expected)


def test_covered_dates_end_at_run_date(spark):
    def get_covered_dates(lookback_days):
        return lookback.covered_dates(clock.date_literal("2026-03-09"), lookback_days)

    check(
        spark,
        "INT",
        get_covered_dates,
        {2: [date(2026, 3, 8), date(2026, 3, 9)], 0: None, -(2**31): None},
    )


def test_resolution_labels():
    assert resolution_minutes("2H") == 120
    assert [resolution_label(minutes) for minutes in (1, 90, 180, 2880, 10080)] == [
        "1m",
        "90m",
        "3h",
        "2d",
        "1w",
    ]
    assert get_derivable_resolutions(["1m", "3M", "15M", "1d"], "5m") == {
        "15m": 15,
        "1d": 1440,
    }
    with pytest.raises(ValueError, match="Unknown resolution"):
        get_derivable_resolutions(["7m"], "1m")
