"""Tests for the binned date range join and the adjustment factor lookup built on it."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tests import builders as b
from tests.support import create_df, rows_of, settings
from tidemark.operators import adjustment
from tidemark.operators.intervals import join_date_ranges
from tidemark.plans.adjustments import publish_adjustment_ranges


def day(number):
    return None if number is None else str(date(1970, 1, 1) + timedelta(number))


@pytest.mark.parametrize("bin_days", [1, 7, 1000])
def test_binned_join_matches_naive_range_join_for_any_bin_size(spark, bin_days):
    rng = random.Random(1)
    day_offsets = [None, *range(-20, 20)]
    points = [
        (n, rng.choice([None, *"abc"]), day(rng.choice(day_offsets)))
        for n in range(200)
    ]
    ranges = [
        (rng.choice([None, *"abd"]), *map(day, rng.sample(day_offsets, 2)), n)
        for n in range(30)
    ]
    points.append((200, "d", None))
    ranges.append(("c", "0001-01-01", day(0), 30))

    def find_range_ids(key, dt):
        candidates = (row for row in ranges if key and dt and row[0] == key)
        return [
            n for _, start, end, n in candidates if (start or dt) <= dt <= (end or dt)
        ] or [None]

    joined_df = join_date_ranges(
        create_df(spark, "id INT, key STRING, day DATE", points),
        col("day"),
        create_df(spark, "key STRING, first DATE, last DATE, found INT", ranges),
        ("first", "last"),
        ["key"],
        bin_days,
    )
    assert rows_of(joined_df) == [
        (*point, n) for point in points for n in find_range_ids(*point[1:])
    ]


def test_range_lookup_factors_match_merged_series_factors(spark, warehouse):
    rng = random.Random(2)
    # Some bars and actions predate the nominal start date of the first ranges.
    action_rows = [
        b.action(symbol, day(offset), cash_amount=rng.choice([25.0, 50.0, 100.0]))
        for symbol in "ABC"
        for offset in [0, *rng.sample(range(-300, 300), 6)]
    ]
    actions_df = create_df(spark, "corporate_actions", action_rows)
    bar_rows = [
        (symbol, day(offset)) for symbol in "BCD" for offset in range(-310, 310)
    ]
    bars_df = create_df(spark, "symbol STRING, bar_date DATE", bar_rows)
    ranges_df = publish_adjustment_ranges(actions_df, warehouse)
    actual_df = adjustment.look_up_factor(bars_df, col("bar_date"), ranges_df, 32)
    expected_df = adjustment.with_factor(bars_df, adjustment.stored_rates(actions_df))
    assert rows_of(actual_df) == rows_of(expected_df)


def test_skewed_symbol_is_distributed_across_partitions(spark, warehouse):
    action_rows = [
        b.action("HOT", f"2026-{month:02d}-15", cash_amount=50.0)
        for month in range(1, 7)
    ]
    ranges_df = publish_adjustment_ranges(
        create_df(spark, "corporate_actions", action_rows), warehouse
    )
    bar_time = expr("TIMESTAMP_NTZ '2026-01-01 00:00:00' + id * INTERVAL 10 MINUTES")
    ohlcv = dict.fromkeys(["open", "high", "low", "close", "volume"], lit(64.0))
    bars_df = spark.range(30_000).withColumns(
        {"symbol": lit("HOT"), "bar_time": bar_time, **ohlcv}
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        adjusted_df = adjustment.adjusted_intraday_bars(bars_df, ranges_df)
        partition_sizes = rows_of(
            adjusted_df.groupBy(spark_partition_id()).agg(count("close"))
        )
        assert rows_of(adjusted_df.select("close").distinct()) == [
            (2**n,) for n in range(7)
        ]
    assert (
        len(partition_sizes) == 8
        and max(size for _, size in partition_sizes) < 30_000 / 4
    )
