"""Tests for table storage and for keyed operations such as upsert, delete and compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import create_df, rows_of
from tidemark.files import Folder
from tidemark.sinks import loading
from tidemark.sinks import table as table_module
from tidemark.sinks.layout import (
    WriteDistribution,
    by_day,
    by_hash,
    by_month,
    by_value,
    by_year,
)

SCHEMA = "symbol STRING, bar_time TIMESTAMP_NTZ, close DOUBLE"
MONDAY = "2026-06-15 09:15:00"
TUESDAY = "2026-06-16 14:45:00"
STORED_ROWS = [
    ("A", MONDAY, 1.0),
    ("A", TUESDAY, 2.0),
    ("B", MONDAY, None),
    ("B", TUESDAY, 4.0),
]
KEY = ["symbol", "bar_time"]
FIRST_COMMIT_FILE = "000000000001.json"


@pytest.fixture
def table(spark, warehouse):
    bars_table = warehouse.table("bars", split=[by_day("bar_time")], order=KEY)
    assert (
        bars_table.overwrite(create_df(spark, SCHEMA, STORED_ROWS), {"loads": 1}) == 4
    )
    return bars_table


def list_parquet_files(*folders):
    return sorted(
        path for folder in folders for path in Path(folder).rglob("*.parquet")
    )


def test_missing_table_reads_empty_with_schema_and_raises_without(warehouse):
    assert warehouse.table("absent", SCHEMA).read().count() == 0
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_read_prunes_to_requested_partitions(table):
    df = table.read({("2026-06-16",)})
    assert rows_of(df, "close") == [(2.0,), (4.0,)]
    assert all("part_day=2026-06-16" in path for path in df.inputFiles())


@pytest.mark.parametrize("period", [by_day, by_month, by_year])
def test_single_day_read_scans_one_partition(spark, warehouse, period):
    other_rows = [
        ("A", time, 0.0)
        for time in ("2025-06-16 12:00:00", "2026-06-17 00:00:00", None)
    ]
    table = warehouse.table("bars", split=[period("bar_time")])
    table.overwrite(create_df(spark, SCHEMA, STORED_ROWS + other_rows))
    df = table.read_between("2026-06-16", "2026-06-16")
    assert rows_of(df) == STORED_ROWS[1::2]
    assert len({Path(path).parent for path in df.inputFiles()}) == 1


def test_latest_commit_lookup_lists_only_newest_commit_folders(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "_COMMITS_PER_SHELF", 2)
    table = warehouse.table("log", "n INT", spread=WriteDistribution.AS_IS)
    for commit_number in range(1, 6):
        table.append(table.read(()), {"last": commit_number})
    (Path(table.path) / "_commits" / "from-000000000006").mkdir()

    patterns, original_matches = [], Folder._matches
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda *args: patterns.append(args[1]) or original_matches(*args),
    )
    assert table.state() == {"last": 5}
    assert [pattern[-8] for pattern in patterns if pattern.endswith(".json")] == [
        "6",
        "4",
    ]
    assert sum(path.endswith(".json") for path in table.obsolete_paths()) == 4


def test_upsert_rewrites_only_affected_partitions(spark, table):
    monday_folders = table.folders({("2026-06-15",)})
    loading.upsert_into(table, create_df(spark, SCHEMA, [("A", TUESDAY, 9.0)]), KEY)
    assert table.folders({("2026-06-15",)}) == monday_folders
    assert rows_of(table.read(), "close") == [(None,), (1.0,), (4.0,), (9.0,)]


def test_upsert_on_non_partition_key_matches_across_partitions(spark, warehouse):
    table = warehouse.table("latest", split=[by_day("bar_time")])
    for row in STORED_ROWS[:2]:
        loading.upsert_into(table, create_df(spark, SCHEMA, [row]), ["symbol"])
    assert rows_of(table.read()) == [STORED_ROWS[1]]


def test_interrupted_write_leaves_rows_and_state_unchanged(spark, table, stopping_at):
    with stopping_at("bars"):
        table.overwrite(create_df(spark, SCHEMA, STORED_ROWS[:1]), {"loads": 2})
    assert rows_of(table.read()) == STORED_ROWS
    assert table.state() == {"loads": 1}


def test_uncommitted_write_is_obsolete_only_once_it_can_no_longer_commit(
    spark, table, stopping_at
):
    with stopping_at("bars"):
        table.append(create_df(spark, SCHEMA, STORED_ROWS[:1]))
    assert table.obsolete_paths() == []
    table.append(create_df(spark, SCHEMA, []))
    assert [Path(path).name for path in table.obsolete_paths()] == [
        "part_day=2026-06-15",
        FIRST_COMMIT_FILE,
    ]


def test_overwrite_retains_files_so_existing_readers_keep_their_snapshot(spark, table):
    snapshot_df = table.read()
    folders = table.folders()
    files = list_parquet_files(table.path)
    assert table.overwrite(create_df(spark, SCHEMA, [])) == 0
    assert table.read().count() == 0
    assert rows_of(snapshot_df) == STORED_ROWS
    assert list_parquet_files(table.path) == files
    assert table.obsolete_paths() == [
        *folders,
        f"{table.path}/_commits/{FIRST_COMMIT_FILE}",
    ]


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_partial_write_with_different_partitioning_is_rejected(spark, warehouse, table):
    bucketed_table = warehouse.table("bars", split=[by_hash(["symbol"], 4)])
    with pytest.raises(ValueError, match="is split by"):
        loading.upsert_into(bucketed_table, create_df(spark, SCHEMA, STORED_ROWS), KEY)


def test_append_casts_to_table_schema_and_allows_new_columns(spark, table):
    schema = "symbol STRING, bar_time TIMESTAMP_NTZ, close INT, venue STRING"
    table.append(create_df(spark, schema, [("C", MONDAY, 5, "otc")]))
    assert rows_of(table.read()) == [
        *((*row, None) for row in STORED_ROWS),
        ("C", MONDAY, 5.0, "otc"),
    ]


@pytest.mark.parametrize("spread", list(WriteDistribution))
def test_each_file_is_sorted_by_key(spark, warehouse, spread):
    rows = [
        (f"S{i * 37 % 101:03d}", time, 1.0)
        for i in range(101)
        for time in (TUESDAY, MONDAY)
    ]
    table = warehouse.table(
        "bars", split=[by_day("bar_time")], order=KEY, spread=spread
    )
    assert table.overwrite(create_df(spark, SCHEMA, rows)) == len(rows)
    for path in list_parquet_files(*table.folders()):
        symbols = pq.ParquetFile(path).read()["symbol"].to_pylist()
        assert symbols == sorted(symbols)


def test_overwriting_slices_with_empty_input_clears_them(spark, table):
    slices_df = create_df(
        spark, "symbol STRING, day DATE", [("A", "2026-06-15"), ("B", "2026-06-15")]
    )
    loading.overwrite_slices(table, create_df(spark, SCHEMA, []), slices_df, "bar_time")
    assert table.parts() == {("2026-06-16",)}


def test_delete_keeps_rows_where_predicate_is_null(table):
    assert loading.delete_from(table, "close < 3") == 2
    assert loading.delete_from(table, col("close") < 3) == 0
    assert rows_of(table.read()) == STORED_ROWS[2:]


@pytest.mark.parametrize(
    ("dates", "symbols", "valid", "left"),
    [
        (["2026-06-15", "2026-06-31", None], ["A"], 1, STORED_ROWS[1:]),
        (["2026-06-15"], None, 1, STORED_ROWS[1::2]),
        (["2026-06-15"], [], 1, STORED_ROWS),
        (["soon", None], None, 0, STORED_ROWS),
    ],
)
def test_deletes_rows_by_date_and_symbol(table, dates, symbols, valid, left):
    assert loading.delete_dates_from(table, dates, symbols) == valid
    assert rows_of(table.read()) == left


def test_compaction_keeps_highest_version_in_one_file_per_partition(spark, table):
    table.append(create_df(spark, SCHEMA, [("B", MONDAY, 3.0)]))
    assert [loading.compact(table, KEY, ["close"]) for _ in range(2)] == [4, 4]
    assert rows_of(table.read(), "close") == [(1.0,), (2.0,), (3.0,), (4.0,)]
    assert len(list_parquet_files(*table.folders())) == 2


def test_compacts_only_fragmented_partitions(spark, table):
    for _ in range(2):
        table.append(create_df(spark, SCHEMA, STORED_ROWS[:1]))
    rows_before = rows_of(table.read())
    tuesday_folders = table.folders({("2026-06-16",)})
    loading.fold_crowded_parts(table, max_folders=2)
    assert len(table.folders()) == 2
    assert table.folders({("2026-06-16",)}) == tuesday_folders
    assert (rows_of(table.read()), table.state()) == (rows_before, {"loads": 1})


def test_retention_drops_only_expired_date_partitions(spark, warehouse):
    runs = [
        "2024-10-05",
        "2024-10-06",
        "2024-10-32",
        "20241001",
        "2099-01-01",
        "manual",
    ]
    table = warehouse.table("runs", split=[by_value("run")])
    table.overwrite(create_df(spark, "run STRING", [(run,) for run in runs]))
    assert loading.drop_expired_partitions(table, "2024-10-10", keep_days=0) == set()
    assert loading.drop_expired_partitions(table, "2024-10-10", keep_days=5) == {
        ("2024-10-05",)
    }
    assert loading.drop_expired_partitions(table, "2024-10-10", keep_days=5) == set()
    assert rows_of(table.read()) == [(run,) for run in runs[1:]]


def test_resolves_and_validates_write_modes(spark):
    df = create_df(spark, SCHEMA, [])
    assert loading.resolve_write_operation("merge", KEY, df) == "merge"
    assert loading.resolve_write_operation("upsert", [], df) == "insert"
    for mode, keys in (("merge", []), ("merge", ["venue"]), ("replace", KEY)):
        with pytest.raises(ValueError):
            loading.resolve_write_operation(mode, keys, df)
