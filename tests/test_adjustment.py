"""Tests for corporate actions, adjusted prices and the indicators derived from them."""

import random
from datetime import date, timedelta
from itertools import accumulate

import pytest

from tests import builders as b
from tests.support import assert_same_rows, create_df, rows_of
from tidemark import Warehouse
from tidemark.operators.indicators import with_exponential_averages
from tidemark.plans import adjustments

DAYS = ("2024-10-02", "2024-10-03", "2024-10-06", "2024-10-07")


@pytest.fixture
def actions(spark):
    rows = [
        b.action("AAA", "2024-10-03", cash_amount=10.0),
        b.action("AAA", "2024-10-07", 80.0, bonus_rate=1.0),
        b.action("BBB", "2024-10-03", 20.0, issue_price=10.0, issue_rate=0.25),
        b.action("CCC", "2024-10-07", 0.0),
    ]
    return create_df(spark, "corporate_actions", rows)


@pytest.fixture
def daily(spark):
    rows = [
        b.make_daily_bar(symbol, day, 100.0)
        for symbol in ("AAA", "BBB", "CCC")
        for day in DAYS
    ]
    return create_df(spark, "daily_bars", rows)


def test_adjustment_ranges_cover_days_before_each_action(actions, warehouse):
    assert rows_of(adjustments.publish_adjustment_ranges(actions, warehouse)) == [
        ("AAA", "1970-01-01", "2024-10-02", 0.9, 0.45),
        ("AAA", "2024-10-03", "2024-10-06", 0.5, 0.5),
        ("BBB", "1970-01-01", "2024-10-02", 0.9, 0.9),
    ]
    assert rows_of(
        warehouse.table("quarantine/corporate_actions").read(), "symbol"
    ) == [("CCC",)]


def test_adjusted_history_is_published_as_sql_view(spark, daily, actions, warehouse):
    adjustments.publish_adjusted_history(daily, actions, warehouse, view="history")
    result = spark.sql(
        "SELECT bar_date, adjusted_close, volume FROM history WHERE symbol = 'AAA'"
    )
    assert rows_of(result) == [
        (day, close, 1) for day, close in zip(DAYS, (45, 50, 50, 100))
    ]


def test_uses_live_ticks_for_today_and_history_for_earlier_days(spark, daily, actions):
    ticks = [
        b.make_tick("AAA", "2024-10-02 14:00:00", 1.0),
        b.make_tick("AAA", "2024-10-03 09:15:00", 2.0),
    ]
    ticks_df = create_df(spark, "live_ticks", ticks)
    adjustments.publish_history_plus_live(
        daily, actions, ticks_df, "2024-10-03", view="series"
    )
    result = spark.sql(
        "SELECT bar_date, close, is_live FROM series WHERE symbol = 'AAA'"
    )
    assert rows_of(result) == [("2024-10-02", 45, False), ("2024-10-03", 2, True)]


def test_incremental_refresh_matches_full_rebuild(
    spark, daily, actions, warehouse, stopping_at
):
    adjustments.build_adjusted_table(daily, actions, warehouse, "2024-10-03")
    with stopping_at("adjusted_history"):
        adjustments.refresh_adjusted_table(actions, warehouse, "2024-10-07")
    restated_df = adjustments.refresh_adjusted_table(actions, warehouse, "2024-10-07")
    assert rows_of(restated_df) == [
        ("AAA", "2024-10-02", 0.9, 0.45, 45),
        ("AAA", "2024-10-03", 1, 0.5, 50),
        ("AAA", "2024-10-06", 1, 0.5, 50),
    ]
    assert (
        adjustments.refresh_adjusted_table(actions, warehouse, "2024-10-07").count()
        == 0
    )

    fresh_warehouse = Warehouse(spark, warehouse.path("anew"))
    adjustments.build_adjusted_table(daily, actions, fresh_warehouse, "2024-10-07")
    refreshed, rebuilt = map(adjustments.adjusted_table, (warehouse, fresh_warehouse))
    assert rows_of(refreshed.read()) == rows_of(rebuilt.read())
    assert refreshed.state()["as_of"] == rebuilt.state()["as_of"] == "2024-10-07"


def test_update_applies_corrections_and_late_arriving_rows(
    spark, daily, actions, warehouse, stopping_at
):
    adjustments.build_adjusted_table(daily, actions, warehouse)
    corrected_action = b.action("AAA", "2024-10-03", cash_amount=50.0)
    invalidated_action = b.action("BBB", "2024-10-03", 0.0)
    backdated_action = b.action("CCC", "2024-10-03", adjust_rate=0.25)
    late_actions_df = create_df(
        spark,
        "corporate_actions",
        [corrected_action, invalidated_action, backdated_action],
    )
    late_bars = [
        b.make_daily_bar("AAA", DAYS[2], 80.0),
        b.make_daily_bar("NEW", "2025-01-02", 7.0),
    ]
    update_args = (
        create_df(spark, "daily_bars", late_bars),
        late_actions_df,
        warehouse,
    )
    with stopping_at("adjusted_history"):
        adjustments.update_adjusted_table(*update_args)
    assert rows_of(adjustments.update_adjusted_table(*update_args)) == [
        ("AAA", DAYS[0], 0.45, 0.25, 25),
        ("AAA", DAYS[2], 0.5, 0.5, 40),
        ("BBB", DAYS[0], 0.9, 1, 100),
        ("CCC", DAYS[0], 1, 0.25, 25),
        ("NEW", "2025-01-02", None, 1, 7),
    ]
    assert adjustments.update_adjusted_table(daily, actions, warehouse).count() == 0

    fresh_warehouse = Warehouse(spark, warehouse.path("anew"))
    adjustments.build_adjusted_table(
        daily.union(update_args[0]), actions.union(late_actions_df), fresh_warehouse
    )
    updated, rebuilt = map(adjustments.adjusted_table, (warehouse, fresh_warehouse))
    assert rows_of(updated.read()) == rows_of(rebuilt.read())


def test_ema_matches_recursive_definition_over_long_history(spark):
    rng = random.Random(11)
    closes = list(
        accumulate(
            range(9_000), lambda close, _: close * rng.uniform(0.9, 1.1), initial=50.0
        )
    )
    rows = [
        ("AAA", date(1990, 1, 1) + timedelta(days=n), close)
        for n, close in enumerate(closes)
    ]
    history_df = create_df(
        spark, "symbol STRING, bar_date DATE, adjusted_close DOUBLE", rows
    )

    def compute_reference_ema(span):
        return accumulate(
            closes, lambda ema, close: ema + 2 / (span + 1) * (close - ema)
        )

    spans = (2, 12, 5_000)
    expected = [
        (*row, *averages)
        for row, *averages in zip(rows, *map(compute_reference_ema, spans))
    ]
    assert_same_rows(with_exponential_averages(history_df, spans).collect(), expected)
