"""Tests that table layouts enable partition pruning and shuffle-free bucketed reads."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests import builders as b
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    rows_of,
    get_sample_folder,
    settings,
)
from tidemark import Warehouse
from tidemark.plans import bar_history
from tidemark.queries.bars_sql import LATEST_MINUTE_BARS
from tidemark.sinks.pruning import read_before, read_on_dates, read_slices
from tidemark.sources.landing import read_table

DAYS = ["2024-12-31", "2025-06-16", "2026-06-15", "2026-06-16"]
LATEST_COLUMNS = (
    "symbol bar_time open high low close volume row_version insert_seq".split()
)


def create_bars_table(warehouse, resolution):
    rows = [
        b.make_minute_bar(symbol, f"{day} 09:15:00", 1.0)
        for day in DAYS
        for symbol in "AB"
    ]
    table = warehouse.bars("stock", resolution)
    for batch in (rows[:3], rows[3:]):
        table.append(create_df(warehouse.spark, "minute_bars", batch))
    return table


def corrupt_other_partitions(table, *partition_values):
    """Corrupt the files of all other partitions, so any scan that opens one fails."""
    for folder in table.folders(
        table.parts() - {(value,) for value in partition_values}
    ):
        for file in Path(folder).glob("*.parquet"):
            file.write_bytes(b"not parquet")


def get_partition_filters(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return "".join(
            re.findall(r"PartitionFilters: \[(.*?)\], Pushed", get_physical_plan(df))
        )


def test_day_filter_prunes_partitions_across_all_writes(warehouse):
    table = create_bars_table(warehouse, "1m")
    corrupt_other_partitions(table, DAYS[1])
    assert table.scan().dtypes[-1] == ("part_day", "date")
    for df in (table.scan(), table.read()):
        filtered_df = df.filter(f"part_day = '{DAYS[1]}'")
        assert DAYS[1] in get_partition_filters(filtered_df)
        assert rows_of(filtered_df, "symbol") == [("A",), ("B",)]


@pytest.mark.parametrize(
    ("resolution", "opened"), [("1m", DAYS[::3]), ("1d", ["2024", "2026"])]
)
def test_join_on_dates_uses_dynamic_partition_pruning(
    spark, warehouse, resolution, opened
):
    table = create_bars_table(warehouse, resolution)
    corrupt_other_partitions(table, *opened)
    requested_slices = [
        ("A", DAYS[0]),
        ("B", DAYS[3]),
        ("B", DAYS[3]),
        ("A", None),
        ("C", "2030-01-01"),
    ]
    slices_df = create_df(spark, "symbol STRING, day DATE", requested_slices)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pruned_df = read_on_dates(table, slices_df)
        assert "dynamicpruning" in get_partition_filters(pruned_df)
        assert (
            pruned_df.columns == table.read().columns and len(pruned_df.collect()) == 4
        )
        actual = rows_of(read_slices(table, slices_df), "symbol", "bar_time")
    assert actual == [
        (symbol, f"{day} 09:15:00") for symbol, day in requested_slices[:2]
    ]


def test_read_before_prunes_later_year_partitions(warehouse):
    table = create_bars_table(warehouse, "1d")
    corrupt_other_partitions(table, "2024", "2025")
    assert (
        rows_of(read_before(table, DAYS[1]), "bar_time")
        == [(f"{DAYS[0]} 09:15:00",)] * 2
    )


def count_stages_per_job(spark, job_group, action):
    spark.sparkContext.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    }


def test_current_bars_are_read_and_compacted_without_shuffle(spark, tmp_path):
    sample_folder = get_sample_folder("sf0.01")
    warehouse = Warehouse(spark, str(tmp_path / "it's 100%41"), 3)
    minute_df, daily_df = (
        read_table(spark, sample_folder, name) for name in bar_history.HISTORY_SPECS
    )
    for parity_filter in ("insert_seq % 2 = 0", "insert_seq % 2 = 1"):
        bar_history.append_bar_history(
            minute_df.filter(parity_filter), daily_df, warehouse
        )
    table = bar_history.history_table(warehouse, "minute_bars")
    pre_compaction_df = bar_history.current_bars(warehouse, "minute_bars")

    def compact():
        return bar_history.compact_bar_history(warehouse)

    assert count_stages_per_job(spark, str(tmp_path), compact) == {1}
    for current_df in (
        pre_compaction_df,
        bar_history.current_bars(warehouse, "minute_bars"),
    ):
        assert "Exchange" not in get_physical_plan(
            current_df
        ) and "Bucketed: true" in get_physical_plan(current_df)
        assert "2026-06-15" in get_partition_filters(
            current_df.filter("part_day = '2026-06-15'")
        )
        assert_matches_sql(
            current_df.select(*LATEST_COLUMNS), LATEST_MINUTE_BARS, sample_folder
        )
    assert warehouse.table("minute_bars").read().count() == pre_compaction_df.count()
    for folder in table.folders():
        bucket_keys = [
            pq.ParquetFile(file).read(table.keys)
            for file in Path(folder).glob("*.parquet")
        ]
        assert len(bucket_keys) == 3
        assert all(
            t == t.sort_by([(key, "ascending") for key in table.keys])
            for t in bucket_keys
        )


def test_compaction_is_incremental_and_recovers_from_interruption(
    spark, warehouse, stopping_at
):
    def append(*bars):
        minute_df = create_df(spark, "minute_bars", bars)
        daily_df = create_df(spark, "daily_bars", [])
        bar_history.append_bar_history(minute_df, daily_df, warehouse)

    def compact():
        return bar_history.compact_bar_history(warehouse)["minute_bars"]

    times = [None, *(f"{day} 09:15:00" for day in DAYS)]
    append(
        *(b.make_minute_bar("A", time, price) for time in times for price in (1.0, 2.0))
    )
    assert [compact(), compact()] == [5, 0]
    append(b.make_minute_bar("A", times[-1], 3.0))
    with stopping_at("minute_bars"):
        compact()
    table = bar_history.history_table(warehouse, "minute_bars")
    assert table.read().count() == 6 and compact() == 1
    assert rows_of(table.read(), "close") == [(2,)] * 4 + [(3,)]


def test_skewed_symbol_spans_all_buckets_and_bucket_count_is_fixed(spark, warehouse):
    skewed_df = spark.range(3000).select(
        lit("HOT").alias("symbol"),
        expr("TIMESTAMP_NTZ '2026-06-15 00:00:00' + id * INTERVAL 1 SECOND").alias(
            "bar_time"
        ),
    )
    table = bar_history.history_table(warehouse, "minute_bars")
    table.append(skewed_df)
    bucket_sizes = [
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    ]
    assert len(bucket_sizes) == 2 and min(bucket_sizes) > 1300

    four_bucket_table = bar_history.history_table(
        Warehouse(spark, warehouse.root, 4), "minute_bars"
    )
    with pytest.raises(ValueError, match="4 buckets"):
        four_bucket_table.append(skewed_df)
    assert (
        four_bucket_table.overwrite(four_bucket_table.read())
        == four_bucket_table.append(skewed_df)
        == 3000
    )
    assert four_bucket_table.latest(["insert_seq"]).count() == 3000
